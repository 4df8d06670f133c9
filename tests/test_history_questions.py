"""Gaps, pollution episodes, means of large values and CSV round trips, on made-up rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from airshed.functions.expressions import rounded_mean
from airshed.operators import analytics
from airshed.sources.catalog import publish_table


def test_gaps_at_the_edges_and_between(spark):
    rows = [("a", datetime(2025, 6, 1, h, 5)) for h in (0, 1, 4, 9)] + [("b", datetime(2025, 6, 1, 5))]
    got = sorted(map(tuple, analytics.history_gaps(spark.createDataFrame(rows, "city string, observed_at timestamp")).collect()))
    at = lambda h: datetime(2025, 6, 1, h)
    assert got == [("a", at(2), at(3), 2), ("a", at(5), at(8), 4), ("b", at(0), at(4), 5), ("b", at(6), at(9), 4)]


def test_episodes_end_on_days_without_values(spark):
    days = {1: 20.0, 2: 30.0, 3: None, 4: 16.0, 5: 15.0}
    rows = [("a", datetime(2025, 6, d, 12), v) for d, v in days.items()]
    got = sorted(map(tuple, analytics.pollution_episodes(spark.createDataFrame(rows, "city string, observed_at timestamp, pm2_5 double")).collect()))
    assert got == [("a", date(2025, 6, 1), date(2025, 6, 2), 2, 25.0, 30.0), ("a", date(2025, 6, 4), date(2025, 6, 4), 1, 16.0, 16.0)]


def test_mean_keeps_large_values(spark):
    assert spark.createDataFrame([(1.0,), (2e10,)], "x double").agg(rounded_mean("x", 1)).first()[0] == 10000000000.5


def test_an_empty_copy_does_not_replace_a_table(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS keepers")
    df = spark.range(3)
    publish_table(spark, df, "keepers.numbers", scratch, allow_empty=False)
    with pytest.raises(ValueError):
        publish_table(spark, df.where("id > 9"), "keepers.numbers", scratch, allow_empty=False)
    assert spark.table("keepers.numbers").count() == 3
