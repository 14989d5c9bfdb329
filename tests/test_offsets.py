"""Resume points against their DuckDB SQL."""

from __future__ import annotations

import duckdb
import pytest

from clickpulse.operators.offsets import RESUME_POINTS_SQL
from clickpulse.plans import tables as T
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_resume_points_match_sql(spark, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    for name in ("activity_records", "offset_commits"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = sorted(tuple(r) for r in con.execute(RESUME_POINTS_SQL).fetchall())
    got = sorted((r.group_id, r.partition, r.start_offset, r.pending_records)
                 for r in T.resume_points(spark, folder).collect())
    assert got == expected
    assert len(got) == 5 * 12
