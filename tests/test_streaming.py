"""Streaming jobs on files landed by the test: restart safety and equality with batch jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lakeshift.plans import trips
from lakeshift.storage import Layers
from lakeshift.streaming import trips_stream
from tests.compare import rows_of_spark


def land(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_trip_summary_stream_equals_batch_gold(spark, source_dir):
    raw = trips.read_trips(spark, source_dir)
    periods = [("2020", "01"), ("2020", "02"), ("2020", "03")]
    zones = trips.read_zones(spark, source_dir)
    layers = Layers.fresh(spark, "test-trip-stream")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    gold = layers.path("gold", "daily")
    checkpoint = layers.path("_checkpoints", "trips")
    for i, (y, m) in enumerate(periods):
        part = raw.filter((F.col("year") == y) & (F.col("month") == m)).drop("year", "month")
        land(part, f"{landing}/year={y}/month={m}")
        if i == 0:
            trips_stream.run_until_caught_up(spark, landing, zones, gold, checkpoint, layers.staging)
    trips_stream.run_until_caught_up(spark, landing, zones, gold, checkpoint, layers.staging)
    batch = trips.gold_daily(trips.enrich_trips(spark, trips.silver_rows(raw, periods), zones))
    got = sorted(rows_of_spark(trips.read_gold_daily(spark, gold)), key=str)
    want = sorted(rows_of_spark(batch.select(*trips.GOLD_DAILY_COLUMNS)), key=str)
    assert got == want
