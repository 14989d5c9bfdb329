from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.llm import byte_pairs, queries
from clickpulse.llm.byte_pairs import PIECES, BytePairs, Encoding, parse_ranks
from tests.conftest import data_dir

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
with open(RANKS_FILE, "rb") as f:
    RANKS = parse_ranks(f.read())
OURS = Encoding(RANKS)
OTHER = tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=RANKS, special_tokens={})


def ids(text):
    return np.frombuffer(OURS.encode(text), "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("aab the'sn\n\t 1", max_size=200), st.text("éß漢🙂é ", max_size=40)))
def test_same_ids_as_another_encoder_and_exact_round_trip(text):
    assert ids(text) == OTHER.encode_ordinary(text)
    assert OURS.text(OURS.encode(text)) == text


def test_long_pieces_and_texts_cut_into_windows(monkeypatch):
    monkeypatch.setattr(byte_pairs, "WINDOW", 50)
    monkeypatch.setattr(byte_pairs, "LOOKAHEAD", 40)
    for text in ("ab" * 3000 + "the" * 999, "some words,  and\n\n more \t" * 90, " " * 500, "x" + " " * 300 + "y"):
        assert ids(text) == OTHER.encode_ordinary(text)


def test_streamed_decoding_never_splits_a_character():
    text = "漢字🙂é" * 5
    packed = OURS.encode(text)
    parts = list(OURS.decode(packed[k:k + 4] for k in range(0, len(packed), 4)))
    assert "".join(parts) == text and "�" not in "".join(parts)
    half = np.array([RANKS["é".encode()[:1]]], "<u4").tobytes()
    assert OURS.text(half) == "�"


def test_columns(spark):
    pairs = BytePairs(spark, RANKS_FILE)
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, ""), (3, "")], "ids bigint, text string")
    rows = df.select("ids", pairs.encode("text").alias("packed")).withColumn("back", pairs.decode("packed")).collect()
    assert sorted((r.ids, len(r.packed), r.back) for r in rows) == [(1, 8, "a b"), (2, 0, ""), (3, 0, ""), (3, 0, "")]
    assert df.limit(0).select(pairs.encode("text")).count() == 0


def test_a_worker_gets_a_few_megabytes_of_text_at_once(spark):
    session = spark.newSession()
    BytePairs(session, RANKS_FILE)
    texts = session.range(0, 400, 1, 1).select(F.repeat(F.lit("x"), F.lit(100_000) + F.col("id").cast("int")).alias("text"))

    @F.pandas_udf("bigint")
    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    assert texts.select(held("text").alias("held")).agg(F.max("held")).first()[0] < 8_000_000


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, scale):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(data_dir(scale) + "/documents.parquet").collect()}
    for row in queries.token_ids(spark, data_dir(scale)).collect():
        expected = OTHER.encode_ordinary(docs[row.doc_id])
        assert row.n_tokens == len(expected)
        assert row.ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()
