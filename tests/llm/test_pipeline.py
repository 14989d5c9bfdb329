"""Stages of the corpus pipeline on rows with null and repeated ids and columns of clashing names."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline

WORDS = "one two three four five six seven eight nine ten eleven twelve"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, times int, form string, row string"


def stored(spark, folder, rows):
    spark.createDataFrame([(k, t, "en", "web", 1, 7, "own", "r") for k, t in rows], SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


def test_one_of_each_group_of_copies_stays(spark, scratch):
    docs = stored(spark, f"{scratch}/docs", [(1, WORDS), (1, WORDS), (None, WORDS), (None, WORDS), (2, "else"), (3, None), (3, None), (1, "another")])
    left = pipeline.keep_one_of_near_copies(spark, docs, scratch)
    assert left.columns == docs.columns
    assert Counter(r.text for r in left.collect()) == {WORDS: 1, "else": 1, None: 2, "another": 1}


def test_mixing_keeps_the_documents_own_columns(spark, scratch):
    docs = stored(spark, f"{scratch}/docs", [(k, WORDS) for k in range(20)])
    taken = pipeline.mix_sources(spark, docs, scratch)
    assert taken.columns == docs.columns
    assert {(r.times, r.form, r.row) for r in taken.collect()} == {(7, "own", "r")}
