"""Distributed positions against a brute-force ranking."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from airshed.functions.positions import with_positions


def test_positions_match_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1.0, 2.0, 2.0, 3.5]), rnd.choice(["a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v double, k string").repartition(7)
    out = with_positions(df, [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_last(), F.col("id").asc()])
    got = {r["id"]: r["position"] for r in out.collect()}

    def key(r):
        return (r[1] is None, -(r[1] or 0), r[2] is None, r[2] or "", r[0])

    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == expected


def test_positions_restart_within_groups(spark):
    rows = [(g, i) for g in ["x", "y", "z"] for i in range(40)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(5)
    out = with_positions(df, [F.col("i").desc()], name="rank", within=["g"]).collect()
    assert all(r["rank"] == 40 - r["i"] for r in out)
    assert len(out) == 120
