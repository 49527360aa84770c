"""Ratings of drivers and teams apart from each other.

A result is explained as a base score plus a value of the driver and one of the team. Results shrink to one cell per
driver and team; each driver's value follows from the teams', which leaves one equation per team. Those equations
are the only thing that is solved outside Spark, and their number is that of the teams.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.plans import racing
from lakeshift.storage import new_run_folder


def scored_results(results: DataFrame) -> DataFrame:
    """(driver_id, team_id, score) of the last result of each driver and race; 11 minus position in the top ten, else 0."""
    latest = Window.partitionBy("raceId", "driverId").orderBy(
        F.desc("file_date"), "resultId", F.asc_nulls_last("position"), F.asc_nulls_last("constructorId")
    )
    rows = results.withColumn("place", F.row_number().over(latest)).where("place = 1 AND constructorId IS NOT NULL")
    score = F.when(F.col("position").between(1, 10), 11 - F.col("position")).otherwise(0)
    return rows.select(F.col("driverId").alias("driver_id"), F.col("constructorId").alias("team_id"), score.cast("double").alias("score"))


def team_values(cells: DataFrame) -> dict[int, float]:
    """Each team's value; ``cells`` has driver_id, team_id, n and the summed ``rest`` above the base score.

    Values minimise the squared errors plus the squares of all values. A driver's value is then its errors' sum over
    one more than its starts, which is put into the teams' equations here.
    """
    drivers = cells.groupBy("driver_id").agg(F.sum("n").alias("starts"), F.sum("rest").alias("driver_rest"))
    own = cells.join(drivers, "driver_id").withColumn("weight", F.col("n") / (F.col("starts") + 1))
    right = own.groupBy("team_id").agg(F.sum("n").alias("n"), F.sum(F.col("rest") - F.col("weight") * F.col("driver_rest")).alias("rest")).collect()
    other = cells.select("driver_id", F.col("team_id").alias("other_id"), F.col("n").alias("other_n"))
    shared = own.join(other, "driver_id").groupBy("team_id", "other_id").agg(F.sum(F.col("weight") * F.col("other_n")).alias("shared"))
    place = {row["team_id"]: i for i, row in enumerate(right)}
    matrix = np.diag([row["n"] + 1.0 for row in right]) if right else np.empty((0, 0))
    for team, mate, amount in shared.collect():
        matrix[place[team], place[mate]] -= amount
    return dict(zip(place, np.linalg.solve(matrix, np.array([row["rest"] for row in right])).tolist())) if right else {}


def driver_team_ratings(spark: SparkSession, results: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Starts, average score and rating of every driver and team; ``drivers`` and ``teams`` give id and name."""
    scored = scored_results(results)
    cells = scored.groupBy("driver_id", "team_id").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    folder = new_run_folder(spark, "driver-team-cells")
    cells.write.parquet(folder)
    cells = spark.read.schema(cells.schema).parquet(folder)
    total = cells.agg(F.sum("score") / F.sum("n")).first()[0] or 0.0
    cells = cells.withColumn("rest", F.col("score") - total * F.col("n"))
    values = spark.createDataFrame(list(team_values(cells).items()), "team_id long, team_value double")

    sums = F.sum("n").alias("starts"), (F.sum("score") / F.sum("n")).alias("average_score")
    rated = cells.join(F.broadcast(values), "team_id")  # one row per team
    by_driver = rated.groupBy(F.col("driver_id").alias("id")).agg(
        *sums, (total + F.sum(F.col("rest") - F.col("n") * F.col("team_value")) / (F.sum("n") + 1)).alias("rating")
    )
    by_team = rated.groupBy(F.col("team_id").alias("id")).agg(*sums, (total + F.first("team_value")).alias("rating"))
    found = [
        rows.join(names, "id", "left").select(F.lit(kind).alias("kind"), "id", "name", "starts", "average_score", "rating")
        for kind, rows, names in (("driver", by_driver, drivers), ("team", by_team, teams))
    ]
    return found[0].unionByName(found[1])


def driver_car_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers and teams rated apart from each other over all results."""
    names = []
    for table, key in (("drivers", "driver_id"), ("constructors", "constructor_id")):
        raw, schema, conform, _ = racing.DIMENSIONS[table]
        names.append(conform(racing.read_raw(spark, source_dir, raw, schema)).select(F.col(key).alias("id"), "name"))
    return driver_team_ratings(spark, racing.read_raw(spark, source_dir, "results", racing.RESULTS_SCHEMA), *names)
