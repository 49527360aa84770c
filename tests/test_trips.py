"""Trip and zone jobs against DuckDB SQL, plus edge cases on small hand-built rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeshift.plans import report_sql
from lakeshift.plans import trips as t
from lakeshift.plans import trips_jobs as jobs
from lakeshift.storage import Layers
from tests.compare import assert_same_rows

SIMPLE = [
    "trips_by_borough", "trip_duration_histogram", "payment_share", "trips_quality_profile",
    "trips_payment_counts", "trips_describe", "trips_file_counts", "trips_yearly_passengers",
    "zones_duplicate_check", "zones_column_widths", "borough_names_ci_ai", "trips_unmatched_zones",
]


@pytest.mark.parametrize("name", SIMPLE)
def test_reports(spark, source_dir, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, source_dir), duck, report_sql(name))


@pytest.mark.parametrize("name", ["trips_silver", "trips_gold_daily", "trips_by_route", "clean_trips"])
def test_layers(spark, source_dir, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, source_dir), duck, report_sql(name))


def test_rejects_limit(spark):
    layers = Layers.fresh(spark, "test-rejects")
    rows = [(i, "B" * 16, "z", "s") for i in range(11)] + [(100, "ok", "z", "s")]
    zones = spark.createDataFrame(rows, t.ZONES_SCHEMA)
    with pytest.raises(t.TooManyRejectsError):
        t.load_bronze_zones(spark, zones, layers.path("b", "z"), layers.path("b", "rej"))
    loaded = t.load_bronze_zones(spark, zones.limit(10).union(zones.filter("location_id = 100")), layers.path("b", "z2"), layers.path("b", "rej2"))
    assert loaded.count() == 1
    assert spark.read.parquet(layers.path("b", "rej2")).count() == 10


def test_period_rebuild_replaces_only_requested_months(spark, source_dir):
    layers = Layers.fresh(spark, "test-periods")
    path = layers.path("silver", "trips")
    raw = t.read_trips(spark, source_dir)
    t.build_silver(spark, raw, path)
    before = t.read_silver(spark, path).groupBy("year", "month").count().collect()
    # rebuild January 2020 from an input where that month is now empty
    t.build_silver(spark, raw.filter(~((F.col("year") == "2020") & (F.col("month") == "01"))), path, [("2020", "01"), ("2020", "02")])
    after = {(r.year, r.month): r["count"] for r in t.read_silver(spark, path).groupBy("year", "month").count().collect()}
    assert ("2020", "01") not in after
    assert {(r.year, r.month): r["count"] for r in before if (r.year, r.month) != ("2020", "01")} == after


def test_minute_boundaries_and_bands(spark):
    rows = spark.createDataFrame(
        [
            (datetime(2020, 1, 1, 0, 0, 59), datetime(2020, 1, 1, 0, 1, 1)),
            (datetime(2020, 1, 1, 1, 0, 0), datetime(2020, 1, 1, 0, 1, 0)),
            (datetime(2020, 1, 1, 1, 1, 0), datetime(2020, 1, 1, 0, 0, 0)),
        ],
        "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz",
    )
    got = {r.from_hour: r.number_of_trips for r in t.duration_histogram(rows).collect()}
    assert got == {0: 2, -1: 1}


def test_payment_share_golden_rows(spark):
    # made-up trips reproducing the two published example rows
    zones = spark.createDataFrame([(1, "Bronx", "a", "x"), (2, "Brooklyn", "b", "y")], t.ZONES_SCHEMA)
    counts = [(1, 2, 751), (1, 1, 1268), (2, 2, 2192), (2, 1, 4243), (1, 3, 5), (2, None, 7)]
    rows = [(z, p) for z, p, n in counts for _ in range(n)]
    trips = spark.createDataFrame(rows, "PULocationID int, payment_type int")
    got = {r.borough: (r.total_trips, float(r.cash_trips_percentage), float(r.card_trips_percentage)) for r in t.payment_share(trips, zones).collect()}
    assert got == {"Bronx": (2019, 37.20, 62.80), "Brooklyn": (6435, 34.06, 65.94)}
