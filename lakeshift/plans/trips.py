"""Taxi trips: raw monthly folders -> silver Parquet -> gold daily summaries.

Raw trips are filed in monthly folders; ``year`` and ``month`` are the
folder names as strings ('2020', '01'), never the pickup time, so a late
row stays in the folder it was filed in. Silver is the same rows as
Parquet partitioned by (year, month); gold aggregates silver per month,
borough and pickup day. Both layers are rebuilt per requested period:
dynamic partition overwrite replaces only those months, and a requested
month that comes out empty is cleared explicitly.

Scale notes
* Every lookup joined to trips (zones, calendar, payment and trip types)
  is a fixed-size dimension, broadcast behind a row bound; the trip fact
  is never shuffled for a join. Pickup zone 161 holds ~10% of all trips,
  which a broadcast join does not mind.
* Aggregations run with map-side partial aggregation, so hot zones and
  boroughs are reduced before the shuffle.
* Period filters are on the partition columns, so silver and gold reads
  are pruned to the requested folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.columns import hour_band, minutes_between, percentage, strip_accents
from lakeshift.operators.relational import bounded_broadcast, column_widths, describe_numeric, find_duplicate_keys
from lakeshift.sources.files import read_csv, read_json_text, read_partitioned, with_path_parts
from lakeshift.storage import raw_table

TRIPS_SCHEMA = (
    "VendorID INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "store_and_fwd_flag STRING, RatecodeID INT, PULocationID INT, DOLocationID INT, passenger_count INT, "
    "trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, "
    "tolls_amount DOUBLE, ehail_fee INT, improvement_surcharge DOUBLE, total_amount DOUBLE, "
    "payment_type INT, trip_type INT, congestion_surcharge DOUBLE, year STRING, month STRING"
)
ZONES_SCHEMA = "location_id INT, borough STRING, zone STRING, service_zone STRING"

# Raw column -> silver name; the other sixteen columns keep their names.
SILVER_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}

# Payment type codes and their descriptions.
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]
# Trip type codes and their descriptions.
TRIP_TYPES = [(1, "Street-hail"), (2, "Dispatch")]

# Declared warehouse widths of the zone lookup's text columns.
ZONE_WIDTHS = {"borough": 15, "zone": 50, "service_zone": 15}
LOOKUP_ROW_BOUND = 1_000_000

Period = tuple[str, str]


def read_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, "trips", TRIPS_SCHEMA)


def read_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, "zones", ZONES_SCHEMA)


def period_filter(periods: Sequence[Period] | None):
    """A predicate on the folder columns selecting the listed (year, month) periods."""
    if periods is None:
        return F.lit(True)
    cond = F.lit(False)
    for y, m in periods:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond


def _replace_periods(
    spark: SparkSession, rows: DataFrame, path: str, periods: Sequence[Period] | None
) -> None:
    """Write ``rows`` partitioned by (year, month), replacing only those periods.

    Requested periods with no rows are overwritten with an empty file, so a
    rebuilt month that is now empty ends up empty instead of keeping old data.
    """
    seen = Observation()
    counts = [F.count_if(period_filter([p])).alias(f"n{i}") for i, p in enumerate(periods or [])]
    watched = rows.observe(seen, *counts) if counts else rows
    watched.hint("rebalance", "year", "month").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("year", "month").parquet(path)
    if not periods:
        return
    present = {tuple(p) for i, p in enumerate(periods) if seen.get[f"n{i}"]}
    data_cols = [c for c in rows.columns if c not in ("year", "month")]
    for y, m in periods:
        if (y, m) not in present:
            rows.select(*data_cols).limit(0).write.mode("overwrite").parquet(f"{path}/year={y}/month={m}")


# ------------------------------------------------------------------ silver


def silver_rows(raw: DataFrame, periods: Sequence[Period] | None = None) -> DataFrame:
    """Raw trips of the listed periods with four columns renamed, unchanged otherwise."""
    return raw.filter(period_filter(periods)).withColumnsRenamed(SILVER_RENAMES)


def build_silver(spark: SparkSession, raw: DataFrame, path: str, periods: Sequence[Period] | None = None) -> None:
    """Promote raw monthly folders to silver Parquet partitions for ``periods``."""
    _replace_periods(spark, silver_rows(raw, periods), path, periods)


def silver_schema() -> str:
    out = TRIPS_SCHEMA
    for a, b in SILVER_RENAMES.items():
        out = out.replace(f"{a} ", f"{b} ")
    return out


def read_silver(spark: SparkSession, path: str, periods: Sequence[Period] | None = None) -> DataFrame:
    """Silver trips with string year/month partition columns ('01' stays '01')."""
    return spark.read.schema(silver_schema()).parquet(path).filter(period_filter(periods))


# ------------------------------------------------------------------ lookups


def payment_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PAYMENT_TYPES, "payment_type int, payment_type_desc string")


def trip_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TRIP_TYPES, "trip_type int, trip_type_desc string")


# ------------------------------------------------------------------ gold

GOLD_DAILY_COLUMNS = [
    "year", "month", "borough", "trip_date", "trip_day", "trip_day_weekend_ind", "card_trip_count",
    "cash_trip_count", "street_hail_trip_count", "dispatch_trip_count", "trip_distance", "trip_duration",
    "fare_amount",
]


def enrich_trips(spark: SparkSession, silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with their calendar day, joined to borough, payment and trip type descriptions.

    All three are inner joins: a trip with an unknown zone, a null payment or
    a null trip type drops; a zone listed twice counts its trips twice.
    """
    z = bounded_broadcast(zones.select(F.col("location_id"), "borough"), LOOKUP_ROW_BOUND)
    pay = F.broadcast(payment_types(spark))
    tt = F.broadcast(trip_types(spark))
    t = silver.withColumn("trip_date", F.to_date("lpep_pickup_datetime")).where("trip_date IS NOT NULL").withColumns(
        {
            "day_name": F.date_format("trip_date", "EEEE"),
            "weekend_ind": F.when(F.dayofweek("trip_date").isin(1, 7), "Y").otherwise("N"),
        }
    )
    return (
        t.join(z, t["pu_location_id"] == z["location_id"])
        .join(pay, "payment_type")
        .join(tt, "trip_type")
    )


def gold_daily(enriched: DataFrame) -> DataFrame:
    """Per folder month, borough and pickup day: counts, distance, minutes and fare."""
    return (
        enriched.groupBy(
            "year",
            "month",
            "borough",
            "trip_date",
            F.col("day_name").alias("trip_day"),
            F.col("weekend_ind").alias("trip_day_weekend_ind"),
        )
        .agg(
            F.count_if(F.col("payment_type_desc") == "Credit card").alias("card_trip_count"),
            F.count_if(F.col("payment_type_desc") == "Cash").alias("cash_trip_count"),
            F.count_if(F.col("trip_type_desc") == "Street-hail").alias("street_hail_trip_count"),
            F.count_if(F.col("trip_type_desc") == "Dispatch").alias("dispatch_trip_count"),
            F.sum("trip_distance").alias("trip_distance"),
            F.sum(minutes_between("lpep_pickup_datetime", "lpep_dropoff_datetime")).cast("bigint").alias("trip_duration"),
            F.sum("fare_amount").alias("fare_amount"),
        )
        .select(*GOLD_DAILY_COLUMNS)
    )


def build_gold_daily(
    spark: SparkSession, silver_path: str, zones: DataFrame, gold_path: str, periods: Sequence[Period] | None = None
) -> None:
    """Rebuild the gold daily partitions of ``periods`` from silver."""
    rows = gold_daily(enrich_trips(spark, read_silver(spark, silver_path, periods), zones))
    _replace_periods(spark, rows, gold_path, periods)


def gold_daily_schema() -> str:
    return (
        "borough STRING, trip_date DATE, trip_day STRING, trip_day_weekend_ind STRING, card_trip_count BIGINT, "
        "cash_trip_count BIGINT, street_hail_trip_count BIGINT, dispatch_trip_count BIGINT, trip_distance DOUBLE, "
        "trip_duration BIGINT, fare_amount DOUBLE, year STRING, month STRING"
    )


def read_gold_daily(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(gold_daily_schema()).parquet(path).select(*GOLD_DAILY_COLUMNS)


def route_totals(silver: DataFrame) -> DataFrame:
    """Trip count and fare per month, origin and destination zone.

    Fares are summed as exact decimals and rounded half-up to two places.
    """
    return silver.groupBy(
        "year", "month", F.col("pu_location_id"), F.col("do_location_id")
    ).agg(
        F.count(F.lit(1)).alias("total_trip_count"),
        F.round(F.sum(F.col("fare_amount").cast("decimal(38,10)")), 2).cast("double").alias("total_fare_amount"),
    ).select("year", "month", "pu_location_id", "do_location_id", "total_trip_count", "total_fare_amount")


def publish_routes(spark: SparkSession, routes: DataFrame, gold_path: str, warehouse_path: str) -> DataFrame:
    """Overwrite the whole gold route table, then load it into the warehouse table.

    The warehouse load appends the published rows and creates the table when
    it is absent; the rows are read back from gold, so the aggregation runs once.
    """
    routes.hint("rebalance", "year", "month").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("year", "month").parquet(gold_path)
    published = spark.read.schema(
        "pu_location_id INT, do_location_id INT, total_trip_count BIGINT, total_fare_amount DOUBLE, year STRING, month STRING"
    ).parquet(gold_path).select(*routes.columns)
    published.write.mode("append").parquet(warehouse_path)
    return published


# ------------------------------------------------------------------ cleaning


CLEAN_RENAMES = {"PULocationID": "PickupLocationId", "DOLocationID": "DropLocationId"}


def clean_trips(raw: DataFrame) -> DataFrame:
    """Drop trips without passengers, distance or locations, then fill text nulls with 'NA'.

    Both tests apply (a null fails either); repeats are kept.
    """
    kept = raw.filter(
        (F.col("passenger_count") > 0)
        & (F.col("trip_distance") > 0)
        & F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
    )
    text_cols = [f.name for f in raw.schema if f.dataType.simpleString() == "string"]
    return kept.na.fill("NA", subset=text_cols).withColumnsRenamed(CLEAN_RENAMES)


def export_clean_trips(rows: DataFrame, csv_path: str, parquet_path: str) -> None:
    """Write the cleaned rows as CSV with a header and as Parquet."""
    rows.write.mode("overwrite").option("header", True).csv(csv_path)
    rows.write.mode("overwrite").parquet(parquet_path)


# ------------------------------------------------------------------ discovery reports


def unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup zone values (null included) with no lookup entry, with their trip counts."""
    ids = bounded_broadcast(zones.select(F.col("location_id").alias("_id")).distinct(), LOOKUP_ROW_BOUND)
    missing = trips.join(ids, trips["PULocationID"] == ids["_id"], "left_anti")
    return missing.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))


def trips_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    z = bounded_broadcast(zones.select("location_id", "borough"), LOOKUP_ROW_BOUND)
    return (
        trips.join(z, trips["PULocationID"] == z["location_id"])
        .groupBy("borough")
        .agg(F.count(F.lit(1)).alias("number_of_trips"))
        .orderBy("number_of_trips")
    )


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per one-hour duration band (band 0 covers -59 to 59 minutes)."""
    band = hour_band(minutes_between("lpep_pickup_datetime", "lpep_dropoff_datetime"))
    return (
        trips.groupBy(band.alias("from_hour"))
        .agg(F.count(F.lit(1)).alias("number_of_trips"))
        .select("from_hour", (F.col("from_hour") + 1).alias("to_hour"), "number_of_trips")
        .orderBy("from_hour")
    )


def payment_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cash and card trip counts and exact percentages per pickup borough.

    Only card (1) and cash (2) trips count. Unmatched zones form a null
    borough group, and a zone listed twice counts twice.
    """
    z = bounded_broadcast(zones.select("location_id", "borough"), LOOKUP_ROW_BOUND)
    paid = trips.filter(F.col("payment_type").isin(1, 2)).select("PULocationID", "payment_type")
    agg = (
        paid.join(z, paid["PULocationID"] == z["location_id"], "left")
        .groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count_if(F.col("payment_type") == 2).alias("cash_trips"),
            F.count_if(F.col("payment_type") == 1).alias("card_trips"),
        )
    )
    return agg.select(
        "borough",
        "total_trips",
        "cash_trips",
        "card_trips",
        percentage("cash_trips", "total_trips").alias("cash_trips_percentage"),
        percentage("card_trips", "total_trips").alias("card_trips_percentage"),
    )


def quality_profile(trips: DataFrame, period: Period | None = None, column: str = "total_amount") -> DataFrame:
    """Range, mean and null count of one measure, for one folder period or all."""
    rows = trips if period is None else trips.filter(period_filter([period]))
    return rows.agg(
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
        F.avg(column).alias(f"avg_{column}"),
        F.count(F.lit(1)).alias("total_number_of_records"),
        F.count(column).alias("not_null_total_number_of_records"),
    )


def payment_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("number_of_records")).orderBy("payment_type")


def describe_trips(trips: DataFrame) -> DataFrame:
    return describe_numeric(trips, ["passenger_count", "trip_distance"])


def file_counts(trips: DataFrame) -> DataFrame:
    """Rows per monthly folder, to reconcile each load."""
    return trips.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


def yearly_passengers(trips: DataFrame) -> DataFrame:
    """Trips by calendar pickup year (not the folder) and passenger count."""
    return (
        trips.groupBy(F.year("lpep_pickup_datetime").alias("pickup_year"), "passenger_count")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("pickup_year", "passenger_count")
    )


# ------------------------------------------------------------------ zone lookup


def zones_duplicates(zones: DataFrame) -> DataFrame:
    """Zone ids and borough names occurring in more than one lookup row."""
    ids = find_duplicate_keys(zones, ["location_id"]).select(
        F.lit("location_id").alias("check"), F.col("location_id").cast("string").alias("value"), "row_count"
    )
    boroughs = find_duplicate_keys(zones.filter(F.col("borough").isNotNull()), ["borough"]).select(
        F.lit("borough").alias("check"), F.col("borough").alias("value"), "row_count"
    )
    return ids.unionByName(boroughs)


def zones_widths(zones: DataFrame) -> DataFrame:
    return column_widths(zones)


def boroughs_ignoring_case_and_accents(zones: DataFrame) -> DataFrame:
    """Group boroughs whose names match ignoring case and accents.

    Grouping uses Spark's case- and accent-insensitive collation, so the
    shuffle carries only collation keys; the readable key (lower case,
    accents removed) is computed afterwards on one row per class.
    """
    named = zones.filter(F.col("borough").isNotNull())
    classes = named.groupBy(F.collate("borough", "UNICODE_CI_AI").alias("_class")).agg(
        F.count(F.lit(1)).alias("zone_count"),
        F.count_distinct(F.collate("borough", "UTF8_BINARY")).alias("spellings"),
        F.min(F.collate("borough", "UTF8_BINARY")).alias("_name"),
    )
    return classes.select(strip_accents(F.col("_name")).alias("borough_key"), "zone_count", "spellings")


def validate_zone_widths(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lookup into accepted rows (typed) and rows breaking a declared width.

    Widths count Unicode characters, spaces included; nulls are accepted;
    location_id must fit a 16-bit integer.
    """
    ok_id = F.col("location_id").isNull() | F.col("location_id").try_cast("smallint").isNotNull()
    ok = ok_id
    for c, w in ZONE_WIDTHS.items():
        ok = ok & (F.col(c).isNull() | (F.length(c) <= w))
    flagged = zones.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    accepted = flagged.filter("_ok").select(
        F.col("location_id").cast("smallint").alias("location_id"), "borough", "zone", "service_zone"
    )
    rejected = flagged.filter(~F.col("_ok")).drop("_ok")
    return accepted, rejected


class TooManyRejectsError(RuntimeError):
    """More rows broke the declared schema than the load allows."""


def load_bronze_zones(
    spark: SparkSession, zones: DataFrame, table_path: str, reject_path: str, reject_limit: int = 10
) -> DataFrame:
    """Load the zone lookup with declared widths, diverting bad rows.

    Rejected rows are written unchanged to ``reject_path`` first; when more
    than ``reject_limit`` were rejected the load fails and writes no table.
    """
    accepted, rejected = validate_zone_widths(zones)
    rejected.write.mode("overwrite").parquet(reject_path)
    n_rejected = spark.read.parquet(reject_path).count()
    if n_rejected > reject_limit:
        raise TooManyRejectsError(f"{n_rejected} rows rejected, more than the limit of {reject_limit}")
    accepted.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def promote_to_silver(spark: SparkSession, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Rebuild a lookup as Parquet at a fixed silver location, replacing earlier files."""
    bronze.write.mode("overwrite").parquet(silver_path)
    return spark.read.parquet(silver_path)


def zone_flow(trips: DataFrame, min_known: int = 2) -> DataFrame:
    """Cabs that leave and arrive per zone and day, and what stays of them.

    A trip counts if at least ``min_known`` of its two zones are known; an end without a zone or a time does not.
    """
    known = trips.na.drop(thresh=min_known, subset=["PULocationID", "DOLocationID"])
    ends = F.array(*[
        F.struct(F.col(zone).alias("location_id"), F.to_date(time).alias("day"), F.lit(leaves).alias("leaves"))
        for zone, time, leaves in (("PULocationID", "lpep_pickup_datetime", True), ("DOLocationID", "lpep_dropoff_datetime", False))
    ])
    rows = known.select(F.inline(ends)).where("location_id IS NOT NULL AND day IS NOT NULL")
    flow = rows.groupBy("location_id", "day").agg(F.count_if("leaves").alias("departures"), F.count_if(~F.col("leaves")).alias("arrivals"))
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


# ------------------------------------------------------------------ labelled trips and CSV folders


def read_payment_types(spark: SparkSession, path: str) -> DataFrame:
    """(code, description) from a text file with one JSON object per line."""
    return read_json_text(spark, path).select(F.from_json("doc", "code INT, description STRING").alias("d")).select("d.*")


def read_trip_types(spark: SparkSession, path: str) -> DataFrame:
    """(code, description) from tab-separated text without a header."""
    return read_csv(spark, path, "code INT, description STRING", header=False, sep="\t")


def label_trips(trips: DataFrame, zones: DataFrame, payments: DataFrame, kinds: DataFrame) -> DataFrame:
    """Every trip with boroughs, zones, payment and trip type in words; an unknown code gives null.

    A code listed more than once takes its least entry, so no trip is repeated. All lookups are small and are
    broadcast behind a bound.
    """
    order = [F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("name")).alias(c) for c in ("borough", "zone")]
    places = zones.groupBy("location_id").agg(F.min(F.struct(*order)).alias("z"))
    out = trips
    for end, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        named = places.select(
            F.col("location_id").alias(f"_{end}"), F.col("z.borough.name").alias(f"{end}_borough"), F.col("z.zone.name").alias(f"{end}_zone")
        )
        out = out.join(bounded_broadcast(named, LOOKUP_ROW_BOUND), F.col(column) == F.col(f"_{end}"), "left")
    for name, codes, column in (("payment", payments, "payment_type"), ("trip_kind", kinds, "trip_type")):
        named = codes.groupBy(F.col("code").alias(f"_{name}")).agg(F.min("description").alias(name))
        out = out.join(bounded_broadcast(named, LOOKUP_ROW_BOUND), F.col(column) == F.col(f"_{name}"), "left")
    return out.select(
        "lpep_pickup_datetime", "lpep_dropoff_datetime", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
        "payment", "trip_kind", "trip_distance", "total_amount", "year", "month",
    )


def load_csv_tree(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Load every CSV file below ``root`` into one bronze table at ``path``, replacing it.

    Files have a header and lie in ``year=.../month=...`` folders at any depth; both names stay text.
    """
    columns = TRIPS_SCHEMA.partition(", year ")[0]
    files = with_path_parts(read_csv(spark, root, columns, recursive=True), "/year=([^/]+)/month=([^/]+)/", ["year", "month"])
    files.hint("rebalance", "year", "month").write.mode("overwrite").partitionBy("year", "month").parquet(path)
    return read_partitioned(spark, path, TRIPS_SCHEMA)
