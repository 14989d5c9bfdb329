from __future__ import annotations

import pandas as pd

from clickpulse.operators.generator import sequence_rows


def test_a_profile_without_events_gives_no_rows(spark):
    profiles = spark.createDataFrame([("none", 0), ("few", 3)], "profile string, total_events bigint")
    assert sorted(map(tuple, sequence_rows(profiles).collect())) == [("few", 0), ("few", 1), ("few", 2)]
