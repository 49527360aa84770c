"""Trip jobs: one entry point per report, each taking (spark, source_dir).

``source_dir`` holds the raw ``trips`` extract (with its folder columns
``year`` and ``month``) and the ``zones`` lookup. Jobs that publish layers
write them to a fresh folder under the shared scratch root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshift.plans import trips as t
from lakeshift.storage import Layers

SILVER_COLUMNS = [
    "vendor_id", "lpep_pickup_datetime", "lpep_dropoff_datetime", "rate_code_id", "pu_location_id",
    "do_location_id", "passenger_count", "trip_distance", "fare_amount", "payment_type", "trip_type", "year", "month",
]
CLEAN_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "store_and_fwd_flag", "PickupLocationId", "DropLocationId",
    "passenger_count", "trip_distance", "fare_amount", "year", "month",
]


def trips_silver(spark: SparkSession, source_dir: str, periods: Sequence[t.Period] | None = None) -> DataFrame:
    """Raw monthly folders promoted to silver Parquet partitions."""
    layers = Layers.fresh(spark, "trips-silver")
    path = layers.path("silver", "trip_data_green")
    t.build_silver(spark, t.read_trips(spark, source_dir), path, periods)
    return t.read_silver(spark, path).select(*SILVER_COLUMNS)


def trips_gold_daily(spark: SparkSession, source_dir: str, periods: Sequence[t.Period] | None = None) -> DataFrame:
    """Silver, then gold daily summaries, for ``periods`` (default all)."""
    layers = Layers.fresh(spark, "trips-gold")
    silver = layers.path("silver", "trip_data_green")
    gold = layers.path("gold", "trip_data_green_daily")
    t.build_silver(spark, t.read_trips(spark, source_dir), silver, periods)
    t.build_gold_daily(spark, silver, t.read_zones(spark, source_dir), gold, periods)
    return t.read_gold_daily(spark, gold)


def trips_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route totals published to gold and loaded into the warehouse table."""
    layers = Layers.fresh(spark, "trips-route")
    silver = layers.path("silver", "trip_data_green")
    t.build_silver(spark, t.read_trips(spark, source_dir), silver)
    routes = t.route_totals(t.read_silver(spark, silver))
    return t.publish_routes(spark, routes, layers.path("gold", "trip_data_green_agg"), layers.path("warehouse", "trip_data_green_agg"))


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned trips, exported as CSV and Parquet; returns the Parquet copy."""
    layers = Layers.fresh(spark, "trips-clean")
    rows = t.clean_trips(t.read_trips(spark, source_dir))
    pq = layers.path("export", "trips_clean_parquet")
    t.export_clean_trips(rows, layers.path("export", "trips_clean_csv"), pq)
    return spark.read.parquet(pq).select(*CLEAN_COLUMNS)


def trips_unmatched_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.unmatched_zones(t.read_trips(spark, source_dir), t.read_zones(spark, source_dir))


def trips_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.trips_by_borough(t.read_trips(spark, source_dir), t.read_zones(spark, source_dir))


def trip_duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.duration_histogram(t.read_trips(spark, source_dir))


def payment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.payment_share(t.read_trips(spark, source_dir), t.read_zones(spark, source_dir))


def trips_quality_profile(spark: SparkSession, source_dir: str, period: t.Period | None = None) -> DataFrame:
    return t.quality_profile(t.read_trips(spark, source_dir), period)


def trips_payment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.payment_counts(t.read_trips(spark, source_dir))


def trips_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.describe_trips(t.read_trips(spark, source_dir))


def trips_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.file_counts(t.read_trips(spark, source_dir))


def trips_yearly_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.yearly_passengers(t.read_trips(spark, source_dir))


def zones_duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.zones_duplicates(t.read_zones(spark, source_dir))


def zones_column_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.zones_widths(t.read_zones(spark, source_dir))


def borough_names_ci_ai(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.boroughs_ignoring_case_and_accents(t.read_zones(spark, source_dir))


def zones_bronze_load(spark: SparkSession, source_dir: str, reject_limit: int = 10) -> DataFrame:
    """The zone lookup loaded with declared widths; bad rows go to a reject folder."""
    layers = Layers.fresh(spark, "zones-bronze")
    return t.load_bronze_zones(
        spark,
        t.read_zones(spark, source_dir),
        layers.path("bronze", "taxi_zone"),
        layers.path("bronze", "taxi_zone_rejects"),
        reject_limit,
    )


def zones_silver(spark: SparkSession, source_dir: str, reject_limit: int = 10) -> DataFrame:
    """The accepted zone rows rebuilt as Parquet in the silver layer."""
    layers = Layers.fresh(spark, "zones-silver")
    bronze = t.load_bronze_zones(
        spark,
        t.read_zones(spark, source_dir),
        layers.path("bronze", "taxi_zone"),
        layers.path("bronze", "taxi_zone_rejects"),
        reject_limit,
    )
    return t.promote_to_silver(spark, bronze, layers.path("silver", "taxi_zone"))


def zone_flow_daily(spark: SparkSession, source_dir: str, min_known: int = 2) -> DataFrame:
    """Where cabs gather and where they run short, per zone and day."""
    return t.zone_flow(t.read_trips(spark, source_dir), min_known)
