"""Race reports from the lap, pit-stop and qualifying feeds.

The feeds send corrections in later drops. ``corrected`` keeps one row per key as an aggregation, so repeats
and corrections are reduced before the shuffle; laps then join stops on the keys they are already dealt by.
Windows run over one race's laps in the lead, at most one row per lap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.storage import raw_table


def corrected(rows: DataFrame, keys: Sequence[str], figures: Sequence[str]) -> DataFrame:
    """The row of the latest drop per key, with its keys and ``figures``.

    Of several rows in that drop the one with the smallest figures stays, compared in order, nulls last.
    """
    ranked = [F.struct(F.col(c).isNotNull().alias("known"), (-F.col(c)).alias("minus")).alias(c) for c in figures]
    last = rows.groupBy(*keys).agg(F.max(F.struct("file_date", *ranked)).alias("last"))
    return last.select(*keys, *[(-F.col(f"last.{c}.minus")).alias(c) for c in figures])


def strategy_report(lap_times: DataFrame, pit_stops: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Each driver's race in figures: pace, stops, time in the pits and places won since qualifying.

    One row per race and driver with laps. The clear pace is the mean of the laps without a stop. Unknown lap and
    stop times are left out of the figures; one with nothing to work on is null.
    """
    entry = ["raceId", "driverId"]
    stops = corrected(pit_stops, [*entry, "stop"], ["milliseconds", "lap"])
    stopped = stops.where("lap IS NOT NULL").select(*entry, "lap", F.lit(True).alias("stopped")).distinct()
    laps = corrected(lap_times, [*entry, "lap"], ["milliseconds", "position"]).join(stopped, [*entry, "lap"], "left")
    pace = laps.groupBy(*entry).agg(
        F.count("*").alias("laps"),
        F.min("milliseconds").alias("fastest_lap_ms"),
        F.avg(F.when(F.col("stopped").isNull(), F.col("milliseconds"))).alias("clear_lap_ms"),
        F.max_by("position", "lap").alias("last_position"),
    )
    pits = stops.groupBy(*entry).agg(F.count("*").alias("stops"), F.sum("milliseconds").alias("pit_ms"))
    grid = corrected(qualifying, entry, ["position"]).withColumnRenamed("position", "qualified")
    return pace.join(pits, entry, "left").join(grid, entry, "left").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "laps", "fastest_lap_ms", "clear_lap_ms",
        F.coalesce("stops", F.lit(0)).alias("stops"), "pit_ms", "qualified", "last_position",
        (F.col("qualified") - F.col("last_position")).alias("places_won"),
    )


def lead_stints(lap_times: DataFrame) -> DataFrame:
    """Who led each race and for how long: one row per unbroken run of laps with the same leader.

    Of several drivers in first place on a lap the one with the smallest id leads; a lap without a leader ends a run.
    """
    laps = corrected(lap_times, ["raceId", "driverId", "lap"], ["position"])
    leaders = laps.where("position = 1").groupBy("raceId", "lap").agg(F.min("driverId").alias("driver_id"))
    race = Window.partitionBy("raceId").orderBy("lap")
    same = (F.lag("driver_id").over(race) == F.col("driver_id")) & (F.lag("lap").over(race) == F.col("lap") - 1)
    runs = leaders.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("stint", F.sum("starts").over(race).cast("int"))
    return runs.groupBy(F.col("raceId").alias("race_id"), "stint", "driver_id").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").cast("int").alias("laps")
    )


def race_strategy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pace, stops and places won of every driver and race in the landed feeds."""
    return strategy_report(*(raw_table(spark, source_dir, feed) for feed in ("lap_times", "pit_stops", "qualifying")))


def race_lead_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every race's stints in the lead, from the landed lap times."""
    return lead_stints(raw_table(spark, source_dir, "lap_times"))
