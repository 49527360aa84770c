"""A forecast of trip starts per pickup zone and hour, from what the past says about zones, hours and weekdays.

A zone's mean rate is multiplied by factors for the hour of the day and the day of the week, which all zones share,
and by the zone's own departure from that hour's factor. Every factor is drawn towards 1 by SMOOTHING trips, so a zone
or hour with few trips is not taken at its word. All factors come from one table of trips per zone, weekday and hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.plans import trips as t

HOURS = 7 * 24
SMOOTHING = 50.0
DEFAULT_START = datetime(2021, 6, 24)


def _factor(found: Column, expected: Column | float) -> Column:
    return (found + SMOOTHING) / (expected + SMOOTHING)


def forecast_demand(trips: DataFrame, start: datetime = DEFAULT_START) -> DataFrame:
    """Trips and expected trips of each zone seen before ``start``, for each hour of the week from then on.

    Takes ``PULocationID`` and ``lpep_pickup_datetime``. Expectations rest on earlier trips alone.
    """
    first = F.lit(start).cast("timestamp_ntz")
    pickups = trips.select(F.col("PULocationID").alias("location_id"), F.col("lpep_pickup_datetime").alias("at"))
    past = pickups.where(F.col("at") < first)
    cells = past.where("location_id IS NOT NULL").groupBy(
        "location_id", F.dayofweek("at").alias("weekday"), F.hour("at").alias("clock")
    ).agg(F.count("*").alias("n"))
    hours, total = past.agg(F.timestamp_diff("HOUR", F.min("at"), first), F.count("location_id")).first()
    hours = max(1, hours or 0)

    zones = cells.groupBy("location_id").agg(F.sum("n").alias("zone_n"))
    clocks = cells.groupBy("clock").agg(F.sum("n").alias("clock_n"))
    weekdays = cells.groupBy("weekday").agg(F.sum("n").alias("weekday_n"))
    zone_clocks = cells.groupBy("location_id", "clock").agg(F.sum("n").alias("own_n"))

    ahead = pickups.where((F.col("at") >= first) & (F.timestamp_diff("HOUR", first, F.col("at")) < HOURS))
    actual = ahead.groupBy("location_id", F.timestamp_diff("HOUR", first, F.col("at")).cast("int").alias("step")).agg(F.count("*").alias("trips"))
    hour = first + F.make_dt_interval(hours=F.col("step"))
    grid = zones.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1)))).withColumn("hour", hour)
    grid = grid.withColumns({"weekday": F.dayofweek("hour"), "clock": F.hour("hour")})
    rows = (
        grid.join(F.broadcast(clocks), "clock", "left").join(F.broadcast(weekdays), "weekday", "left")  # 24 and 7 rows
        .join(zone_clocks, ["location_id", "clock"], "left").join(actual, ["location_id", "step"], "left")
        .na.fill(0, ["clock_n", "weekday_n", "own_n", "trips"])
    )
    by_clock = _factor(F.col("clock_n"), total / 24)
    usual = F.col("zone_n") / 24 * by_clock
    rate = F.col("zone_n") / hours * by_clock * _factor(F.col("weekday_n"), total / 7) * _factor(F.col("own_n"), usual)
    return rows.select("location_id", "hour", "trips", rate.alias("expected_trips"))


def trips_demand_forecast(spark: SparkSession, source_dir: str, start: datetime = DEFAULT_START) -> DataFrame:
    """Expected trip starts per zone and hour of the coming week."""
    return forecast_demand(t.read_trips(spark, source_dir), start)
