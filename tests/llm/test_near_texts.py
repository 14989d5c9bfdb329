from __future__ import annotations

import random

import numpy as np
import pytest

from clickpulse.llm.near_texts import near_text_groups, shared_elements
from clickpulse.llm.shingles import SKETCH_SIZE, shingle_hashes, sketch
from tests.conftest import data_dir


def shingle_set(text):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_components(rows):
    sets = {i: shingle_set(text) for i, text in rows}
    ids = sorted(sets)
    component = {i: i for i in ids}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for x in ids:
        for y in ids:
            if x < y and sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= 75 * len(sets[x] | sets[y]):
                low, high = sorted((root(x), root(y)))
                component[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_matches_brute_force_with_chains_copies_and_odd_texts(spark):
    draw = random.Random(5)
    word = lambda: "w%d" % draw.randrange(2000)
    rows = []
    for group in range(12):
        words = [word() for _ in range(draw.choice([3, 8, 40, 300]))]
        for _ in range(6):
            rows.append(" ".join(words))
            words = list(words)
            words[draw.randrange(len(words))] = word()  # a chain: each text is near to the one before
    rows += [None, "", " \n\t", "one", "ONE", "one  two", "É one", "é one", "a b c d", "x " * 30000, "x " * 29999]
    rows = list(enumerate(rows))
    draw.shuffle(rows)
    found = result(near_text_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)))
    assert found == brute_components(rows)


def test_large_group_of_near_copies_is_split_and_whole(spark):
    draw = random.Random(6)
    base = [str(draw.random()) for _ in range(120)]
    rows = []
    for i in range(400):
        words = list(base)
        words[i % 120] = f"only{i}"
        rows.append((i + 7, " ".join(words)))
    found = result(near_text_groups(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {c for _, c, _ in found.values()} == {7}
    assert sum(kept for *_, kept in found.values()) == 1


def test_empty_table_repeated_rows_null_ids_and_extra_columns(spark):
    schema = "doc_id bigint, text string, node string, band int, component string"
    assert near_text_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c", "x", 1, None), (1, "a b c", "x", 1, None), (None, "a b c", None, None, "y"),
            (None, "alone here", None, None, None), (2, "A b\tc", "z", 0, "")]
    found = near_text_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_real_table_matches_brute_force(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert result(near_text_groups(docs)) == brute_components(rows)


@pytest.mark.parametrize("size", [1, 2, 30, 400, 5000])
def test_sketch_agreement_estimates_similarity(size):
    draw = np.random.default_rng(size)
    shared, own = draw.integers(0, 2**64, size * 3, np.uint64), draw.integers(0, 2**64, (2, size), np.uint64)
    a, b = (sketch(np.concatenate([shared, o])) for o in own)
    assert len(a) == SKETCH_SIZE and (a == sketch(np.concatenate([own[0], shared]))).all()
    assert abs((a == b).mean() - 0.6) < 0.2
    assert (sketch(own[0]) != sketch(own[1])).all()


def test_intersection_sizes():
    sets = [shingle_hashes(t) for t in ("a b c d e f g", "a b c d e f", "x", "", "a b c d e f g h " * 900)]
    assert shared_elements(sets).tolist() == [[len(set(x.tolist()) & set(y.tolist())) for y in sets] for x in sets]
