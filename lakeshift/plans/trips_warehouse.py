"""The trips warehouse: checked file loads, tables over the layers' files, and the views that analysts query.

Tables are defined over files that the layer jobs write and own none of them: dropping a table leaves its files.
Views name the tables, so a month that is rebuilt or added shows in them without defining them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.plans import trips as t
from lakeshift.sources.files import read_csv_checked, read_partitioned
from lakeshift.storage import Layers, new_run_folder

MAX_REJECTED_SHARE = 0.1
MONTH = ["year", "month"]
REJECTS_SCHEMA = "line STRING, fault STRING, year STRING, month STRING"

# Database, table, folder below the layers' root, and schema of each published table; its view is vw_<table>.
WAREHOUSE = [
    ("silver", "trips", "trip_data_green", t.silver_schema()),
    ("gold", "trips_daily", "trip_data_green_daily", t.gold_daily_schema()),
]
MONTHS_REPORT = "trips_warehouse_months"


# ------------------------------------------------------------------ monthly CSV files with broken lines


def load_checked_csv(
    spark: SparkSession, root: str, table_path: str, reject_path: str, max_rejected: float = MAX_REJECTED_SHARE
) -> DataFrame:
    """Load the CSV files below ``root`` into the table at ``table_path``; set broken lines aside at ``reject_path``.

    Files have a header and lie in ``year=.../month=...`` folders. Rejected lines are written as they stand, with
    what is wrong with them. If they exceed the share ``max_rejected`` of all lines, the load fails after writing
    them, and an earlier table stays as it was. Returns lines, loaded lines, rejected lines of each kind and the
    loaded amount per month.
    """
    columns = t.TRIPS_SCHEMA.partition(", year ")[0]
    folders = "/year=([^/]+)/month=([^/]+)/", MONTH
    staged = read_csv_checked(spark, root, columns, new_run_folder(spark, "checked-csv"), recursive=True, path_parts=folders)
    rejected = staged.where("fault IS NOT NULL").select(F.col("bad_line").alias("line"), "fault", *MONTH)
    rejected.write.mode("overwrite").partitionBy(*MONTH).parquet(reject_path)
    found = staged.agg(F.count("*").alias("lines"), F.count("fault").alias("rejected")).first()
    if found["rejected"] > max_rejected * found["lines"]:
        raise t.TooManyRejectsError(f"{found['rejected']} of {found['lines']} lines rejected, more than the share {max_rejected}")
    good = staged.where("fault IS NULL").drop("bad_line", "fault")
    good.hint("rebalance", *MONTH).write.mode("overwrite").partitionBy(*MONTH).parquet(table_path)
    return load_report(read_partitioned(spark, table_path, t.TRIPS_SCHEMA), read_partitioned(spark, reject_path, REJECTS_SCHEMA))


def load_report(loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per month, how many lines were loaded and rejected, and the amount of the loaded ones."""
    rows = loaded.select(*MONTH, F.lit("loaded").alias("fate"), "total_amount").unionByName(
        rejected.select(*MONTH, F.col("fault").alias("fate"), F.lit(None).cast("double").alias("total_amount"))
    )
    fates = [F.count_if(F.col("fate") == f).alias(f) for f in ("loaded", "too_short", "too_long", "unreadable")]
    return rows.groupBy(*MONTH).agg(F.count("*").alias("lines"), *fates, F.sum("total_amount").alias("loaded_amount"))


# ------------------------------------------------------------------ tables and views over the layers


def define_table(spark: SparkSession, database: str, table: str, path: str, schema: str) -> None:
    """Define a table over existing monthly files, in place of an earlier definition over other files.

    A table that owns its files is never replaced, because dropping it would delete them.
    """
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} owns its files and is not replaced")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY (year, month) LOCATION '{path}'")
    show_new_months(spark, name)


def show_new_months(spark: SparkSession, name: str) -> None:
    """Let a table and the views over it see months that were added or rebuilt since."""
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def publish_warehouse(spark: SparkSession, layers: Layers) -> None:
    """Define the tables of WAREHOUSE over the layers' files, and a stored view on each.

    Databases that do not exist yet are created below the layers' root.
    """
    for database, table, folder, schema in WAREHOUSE:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{layers.path('tables', database)}'")
        define_table(spark, database, table, layers.path(database, folder), schema)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.vw_{table} AS SELECT * FROM {database}.{table}")


def months_in_warehouse(spark: SparkSession, zones: DataFrame) -> DataFrame:
    """Per month, how many silver trips reach the daily summary and how many are left out, read through the views."""
    silver, gold = spark.table("silver.vw_trips"), spark.table("gold.vw_trips_daily")
    known = F.col("known").isNotNull()
    for column, codes in (("payment_type", t.PAYMENT_TYPES), ("trip_type", t.TRIP_TYPES)):
        known &= F.coalesce(F.col(column).isin([code for code, _ in codes]), F.lit(False))
    places = t.bounded_broadcast(zones.select(F.col("location_id").alias("known")).distinct(), t.LOOKUP_ROW_BOUND)
    trips = silver.join(places, F.col("pu_location_id") == F.col("known"), "left").groupBy(*MONTH).agg(
        F.count("*").alias("silver_trips"), F.count_if(~known).alias("left_out")
    )
    daily = gold.groupBy(*MONTH).agg(
        F.sum(F.col("street_hail_trip_count") + F.col("dispatch_trip_count")).alias("gold_trips"), F.sum("fare_amount").alias("fare_amount")
    )
    return trips.join(daily, MONTH, "left").select(
        *MONTH, "silver_trips", F.coalesce("gold_trips", F.lit(0)).alias("gold_trips"), "left_out", "fare_amount"
    )


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver and gold for all periods, publish them, and report every month.

    The report stays readable by name, as ``global_temp.trips_warehouse_months``, from every session of the
    application.
    """
    layers = Layers.fresh(spark, "trips-warehouse")
    silver, gold = (layers.path(database, folder) for database, _, folder, _ in WAREHOUSE)
    zones = t.read_zones(spark, source_dir)
    t.build_silver(spark, t.read_trips(spark, source_dir), silver)
    t.build_gold_daily(spark, silver, zones, gold)
    publish_warehouse(spark, layers)
    months_in_warehouse(spark, zones).createOrReplaceGlobalTempView(MONTHS_REPORT)
    return spark.table(f"global_temp.{MONTHS_REPORT}")
