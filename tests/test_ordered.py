"""The chunked prefix scans give the same answers for any number of chunks, with
one hot key holding most rows, as a single-machine scan of the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickpulse.operators.ordered import CHUNK, range_chunks, with_neighbor, with_running_max, with_running_sum
from clickpulse.session import bound_tasks


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    n = 3000
    keys = np.where(rng.random(n) < 0.6, "hot", rng.choice(["a", "b", "c", "d", "e"], n))
    return pd.DataFrame({"k": keys, "t": rng.integers(0, 500, n), "o": np.arange(n),
                         "v": rng.integers(-1000, 1000, n)})


def _expected(rows: pd.DataFrame) -> pd.DataFrame:
    df = rows.sort_values(["k", "t", "o"]).copy()
    g = df.groupby("k", sort=False)
    df["n"] = g.cumcount() + 1
    df["mx"] = g["v"].cummax()
    df["mx_before"] = g["v"].transform(lambda s: s.cummax().shift(1))
    df["nxt"] = g["v"].shift(-1)
    df["prv"] = g["v"].shift(1)
    return df.set_index("o")


@pytest.mark.parametrize("chunks", [1, 3, 17])
def test_keyed_scans_ignore_chunking(spark, rows, chunks):
    expected = _expected(rows)
    df = spark.createDataFrame(rows)
    order = ["t", "o"]
    ch = range_chunks(df, ["k"], order, num_chunks=chunks)
    out = with_running_sum(ch, ["k"], order, None, "n")
    out = with_running_max(out, ["k"], order, "v", "mx")
    out = with_running_max(out, ["k"], order, "v", "mx_before", inclusive=False)
    out = with_neighbor(out, ["k"], order, "v", "nxt")
    out = with_neighbor(out, ["k"], order, "v", "prv", direction="prev")
    got = out.drop(CHUNK).toPandas().set_index("o").loc[expected.index]
    assert (got["n"].to_numpy() == expected["n"].to_numpy()).all()
    assert (got["mx"].to_numpy() == expected["mx"].to_numpy()).all()
    for col in ["mx_before", "nxt", "prv"]:
        pd.testing.assert_series_equal(got[col].astype("float"), expected[col].astype("float"), check_names=False)


@pytest.mark.parametrize("chunks", [1, 5])
def test_global_running_max_ignores_chunking(spark, rows, chunks):
    df = spark.createDataFrame(rows)
    order = ["t", "o"]
    ch = range_chunks(df, [], order, num_chunks=chunks)
    got = with_running_max(ch, [], order, "v", "m", inclusive=False).toPandas().set_index("o")
    ordered = rows.sort_values(order)
    expected = ordered["v"].cummax().shift(1)
    expected.index = ordered["o"]
    pd.testing.assert_series_equal(got.loc[expected.index, "m"].astype("float"), expected.astype("float"),
                                   check_names=False)


def test_hot_key_spans_chunks(spark, rows):
    ch = range_chunks(spark.createDataFrame(rows), ["k"], ["t", "o"], num_chunks=8)
    spread = ch.where("k = 'hot'").select(CHUNK).distinct().count()
    assert spread > 1


def test_chunks_grow_in_number_with_the_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    bound_tasks(session)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1m"
    rows = session.range(1_500_000).select(F.xxhash64("id").alias("k"), F.xxhash64("id", F.lit(1)).alias("t"))
    chunks = range_chunks(rows, ["k"], ["t"]).groupBy(CHUNK).count()
    assert chunks.count() > 2 * int(session.conf.get("spark.sql.shuffle.partitions"))


def test_scans_grow_in_number_with_the_table(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")  # so that only the size of a part decides
    session.range(3_000_000).select(F.xxhash64("id").alias("k")).coalesce(1).write.parquet(f"{scratch}/table")
    bound_tasks(session)
    assert session.read.parquet(f"{scratch}/table").rdd.getNumPartitions() > 2
