"""The daily borough summary maintained as a stream while trip files arrive.

Trip files land in ``year=YYYY/month=MM`` folders. The stream renames the
columns as silver does, enriches each trip with the same broadcast lookups
as the batch gold job, and keeps the daily aggregates as streaming state.
In update mode each micro-batch emits the complete new values of the
(month, borough, day) groups it changed, and those rows replace the same
keys in the gold table, so replaying a batch after a failure writes the
same values again and no trip is counted twice.

No watermark is set: late rows stay in the folder they were filed in, and
nothing may be dropped for arriving late. The state therefore holds one row
per (folder month, borough, day) seen so far, which grows with the covered
calendar, not with the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeshift.operators.changes import upsert_into
from lakeshift.plans import trips

GOLD_KEYS = ["year", "month", "borough", "trip_date"]


def daily_summary(spark: SparkSession, stream: DataFrame, zones: DataFrame) -> DataFrame:
    return trips.gold_daily(trips.enrich_trips(spark, trips.silver_rows(stream), zones))


def upsert_batch(spark: SparkSession, batch: DataFrame, gold_path: str, staging: str) -> None:
    upsert_into(spark, batch, gold_path, GOLD_KEYS, ["year", "month"], staging=staging, match_nulls=True)


def start(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    gold_path: str,
    checkpoint: str,
    staging: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the summary stream; it processes what has landed, then stops."""
    reader = spark.readStream.schema(trips.TRIPS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arriving = reader.parquet(landing)
    return (
        daily_summary(spark, arriving, zones)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _epoch: upsert_batch(spark, batch, gold_path, staging))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_until_caught_up(
    spark: SparkSession, landing: str, zones: DataFrame, gold_path: str, checkpoint: str, staging: str
) -> None:
    query = start(spark, landing, zones, gold_path, checkpoint, staging)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
