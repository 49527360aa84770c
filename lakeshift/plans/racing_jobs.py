"""Racing jobs: one entry point per report, each taking (spark, source_dir).

``source_dir`` is the landing folder holding the raw extracts
(``circuits``, ``races``, ``constructors``, ``drivers``, ``results``). Each job
builds its own layered store in a fresh folder under the shared scratch
root, replays what it needs, and returns the resulting table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.columns import split_part
from lakeshift.operators.relational import rank_within
from lakeshift.plans import racing as r
from lakeshift.storage import Layers

INGEST_COLUMNS = {
    "circuits": [
        "circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude",
        "data_source", "file_date", "ingestion_date",
    ],
    "races": [
        "race_id", "race_year", "round", "circuit_id", "name", "race_timestamp", "data_source", "file_date",
        "ingestion_date",
    ],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality", "data_source", "file_date", "ingestion_date"],
    "drivers": [
        "driver_id", "driver_ref", "number", "code", "name", "dob", "nationality", "data_source", "file_date",
        "ingestion_date",
    ],
}
PROCESSED_RESULTS_COLUMNS = list(r.RESULTS_RENAMES.values()) + ["data_source", "file_date", "ingestion_date"]
RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position", "file_date",
    "created_date",
]


def _ingest(table: str):
    def job(spark: SparkSession, source_dir: str, data_source: str = "", file_date: str = r.DEFAULT_FILE_DATE,
            clock: datetime | None = None) -> DataFrame:
        layers = Layers.fresh(spark, f"ingest-{table}")
        df = r.ingest_dimension(spark, source_dir, layers, table, data_source, file_date, clock)
        return df.select(*INGEST_COLUMNS[table])

    job.__name__ = f"ingest_{table}"
    job.__doc__ = f"Load the {table} extract into the processed layer, replacing the previous copy."
    return job


ingest_circuits = _ingest("circuits")
ingest_races = _ingest("races")
ingest_constructors = _ingest("constructors")
ingest_drivers = _ingest("drivers")


def processed_results(spark: SparkSession, source_dir: str, clock: datetime | None = None) -> DataFrame:
    """Upsert every results drop into an empty processed table; return it."""
    layers = Layers.fresh(spark, "ingest-results")
    r.ingest_results(spark, source_dir, layers, r.drop_dates(spark, source_dir), clock=clock)
    return r.read_layer(spark, layers.path("processed", "results")).select(*PROCESSED_RESULTS_COLUMNS)


def ingest_all_files(spark: SparkSession, source_dir: str, clock: datetime | None = None) -> DataFrame:
    """Run the per-date entry point for every drop, then rerun the last date.

    Returns the row count of each processed table after the last run; the
    rerun (a restart after a stop) changes no count.
    """
    layers = Layers.fresh(spark, "ingest-all")
    dates = r.drop_dates(spark, source_dir)
    for d in dates + dates[-1:]:
        r.ingest_all(spark, source_dir, layers, d, clock=clock)
    return r.table_row_counts(spark, layers, ["circuits", "races", "constructors", "drivers", "results"])


def _presentation(spark: SparkSession, source_dir: str, table: str, steps: tuple[str, ...], clock=None) -> DataFrame:
    layers = Layers.fresh(spark, table)
    r.run_drops(spark, source_dir, layers, steps, clock)
    return r.read_layer(spark, layers.path("presentation", table))


def race_results(spark: SparkSession, source_dir: str, clock: datetime | None = None) -> DataFrame:
    """Presentation race results after every drop has been ingested and upserted."""
    return _presentation(spark, source_dir, "race_results", ("race_results",), clock).select(*RACE_RESULTS_COLUMNS)


def driver_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season driver standings after every drop."""
    df = _presentation(spark, source_dir, "driver_standings", ("race_results", "driver_standings"))
    return df.select(*r.STANDINGS["driver_standings"][2])


def constructor_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season team standings after every drop."""
    df = _presentation(spark, source_dir, "constructor_standings", ("race_results", "constructor_standings"))
    return df.select(*r.STANDINGS["constructor_standings"][2])


def calculated_race_results(spark: SparkSession, source_dir: str, clock: datetime | None = None) -> DataFrame:
    """Rescored top-ten results with creation and update times, after every drop has been merged."""
    df = _presentation(spark, source_dir, "calculated_race_results", ("calculated_race_results",), clock)
    return df.select(*r.CALCULATED_COLUMNS, "created_date", "updated_date")


def dominant_drivers(spark: SparkSession, source_dir: str, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Drivers by average rescored points (at least 50 top-ten finishes)."""
    calc = calculated_race_results(spark, source_dir)
    return r.dominance(calc, "driver_name", 50, first_year, last_year)


def dominant_teams(spark: SparkSession, source_dir: str, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Teams by average rescored points (at least 100 top-ten finishes)."""
    calc = calculated_race_results(spark, source_dir)
    return r.dominance(calc, "team_name", 100, first_year, last_year)


def dominant_drivers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season-by-season figures for the all-time ten best drivers."""
    return r.dominance_by_year(calculated_race_results(spark, source_dir), "driver_name", 50, 10)


def dominant_teams_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season-by-season figures for the all-time five best teams."""
    return r.dominance_by_year(calculated_race_results(spark, source_dir), "team_name", 100, 5)


def driver_season_summary(spark: SparkSession, source_dir: str, years: list[int] | None = None) -> DataFrame:
    """Per season and driver: points, distinct races and rank."""
    return r.driver_season_summary(race_results(spark, source_dir), years).select(
        "race_year", "driver_name", "total_points", "number_of_races", "rank"
    )


def standings_two_seasons(spark: SparkSession, source_dir: str, year_a: int = 2019, year_b: int = 2020, kind: str = "inner") -> DataFrame:
    """Each driver's standing in two seasons side by side."""
    return r.standings_side_by_side(driver_standings(spark, source_dir), year_a, year_b, kind)


def results_duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated (race, driver) pairs in the raw feed and after ingestion."""
    raw = r.read_raw(spark, source_dir, "results", r.RESULTS_SCHEMA)
    return r.duplicate_pairs(raw, processed_results(spark, source_dir))


def results_overwrite_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every drop, each replacing only the race partitions it holds."""
    layers = Layers.fresh(spark, "results-by-race")
    r.overwrite_results_partitions(spark, source_dir, layers)
    return r.read_layer(spark, layers.path("processed", r.RESULTS_BY_RACE)).select("result_id", "race_id", "driver_id", "points", "file_date")


def races_circuits_join(spark: SparkSession, source_dir: str, year: int = 2019, kind: str = "inner") -> DataFrame:
    """One season's races joined to circuits with the chosen join kind."""
    races = r.read_raw(spark, source_dir, "races", r.RACES_SCHEMA)
    circuits = r.read_raw(spark, source_dir, "circuits", r.CIRCUITS_SCHEMA)
    return r.races_with_circuits(races, circuits, year, kind)


def _processed_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_drivers(spark, source_dir)


def driver_name_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text and date fields derived from each processed driver row."""
    d = _processed_drivers(spark, source_dir)
    return d.select(
        "driver_id",
        F.concat(F.col("driver_ref"), F.lit("-"), F.col("code")).alias("new_driver_ref"),
        split_part("name", " ", 0).alias("forename"),
        split_part("name", " ", 1).alias("surname"),
        F.date_format("dob", "dd-MM-yyyy").alias("dob_text"),
        F.date_add("dob", 1).alias("next_day"),
        F.upper("name").alias("name_upper"),
    )


def drivers_age_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers ranked youngest to oldest within their nationality."""
    d = _processed_drivers(spark, source_dir)
    ranked = rank_within(d, ["nationality"], [F.col("dob").desc_nulls_last()], "age_rank")
    return ranked.select("driver_id", "nationality", "name", "dob", "age_rank")


def nationalities_many_drivers(spark: SparkSession, source_dir: str, threshold: int = 100) -> DataFrame:
    """Nationalities with more than ``threshold`` drivers (exact text, null its own group)."""
    d = r.read_raw(spark, source_dir, "drivers", r.DRIVERS_SCHEMA)
    return (
        d.groupBy("nationality")
        .agg(F.count(F.lit(1)).alias("driver_count"))
        .filter(F.col("driver_count") > threshold)
        .orderBy("nationality")
    )


def title_race_by_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """The championship after each round of every season."""
    rounds = r.read_raw(spark, source_dir, "races", r.RACES_SCHEMA).select(F.col("raceId").alias("race_id"), "round")
    return r.title_race(race_results(spark, source_dir), rounds)


def layer_tables_refresh(spark: SparkSession, source_dir: str, season: int = 2020) -> DataFrame:
    """Rebuild both layers from all drops and publish them as tables that can be queried by name."""
    layers = Layers.fresh(spark, "layer-tables")
    r.run_drops(spark, source_dir, layers)
    return r.publish_tables(spark, layers, season)


def results_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race results that later drops corrected."""
    return r.corrections(r.read_raw(spark, source_dir, "results", r.RESULTS_SCHEMA))
