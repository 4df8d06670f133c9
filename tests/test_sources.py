"""Round trips through the file formats: station list, landing NDJSON, CSV exports and sorted copies."""

from __future__ import annotations

import csv
import glob
import json
import os
import uuid

from airshed import schemas
from airshed.plans import backfill, dashboard


def fresh(scratch, name):
    path = os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_filtered_csv_holds_exactly_the_rows(spark, scratch, sf0001):
    out = os.path.join(fresh(scratch, "csv"), "export")
    rows = dashboard.export_filtered_csv(spark, sf0001, None, "2025-07-01", "2025-07-31", path=out)
    n = rows.count()
    read = 0
    for part in glob.glob(os.path.join(out, "part-*.csv")):
        with open(part, encoding="utf-8", newline="") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            assert header == schemas.HISTORY_COLUMNS + ["day"]
            read += sum(1 for _ in reader)
    assert read == n and n > 0


def test_build_history_publishes_profile_and_counts(spark, sf0001):
    hist = backfill.build_history(spark, sf0001)
    db, _ = backfill._database(spark, sf0001)
    profile = spark.table(f"{db}.history_profile").first()
    assert profile["rows"] == hist.count() > 0
    per_city = {r["city"]: r["rows"] for r in spark.table(f"{db}.history_rows_per_city").collect()}
    assert sum(per_city.values()) == profile["rows"] and len(per_city) == profile["cities"]
