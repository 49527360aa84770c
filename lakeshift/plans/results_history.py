"""Versioned processed results: convert, update, delete, restore, time travel, vacuum.

The processed results table is adopted as version 0 of a versioned table
(see ``operators.snapshots``); each change is computed from the committed
previous version and committed as the next one, one hour apart by default:

0 CONVERT  the plain table as it is
1 UPDATE   top-ten results rescored as 11 minus position
2 DELETE   results placed below tenth removed (null positions stay)
3 MERGE    rows of version 1 whose result id is missing from version 2 restored
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import snapshots
from lakeshift.operators.changes import delete_where, merge_insert_only, update_where
from lakeshift.plans import racing_jobs
from lakeshift.storage import Layers

DEFAULT_COMMITTED_AT = datetime(2025, 12, 8, 0, 0, 0)
STEP = timedelta(hours=1)
HISTORY_STEPS = ("CONVERT", "UPDATE", "DELETE", "MERGE")


def convert(spark: SparkSession, plain: DataFrame, root: str, committed_at: datetime = DEFAULT_COMMITTED_AT) -> int:
    """Adopt a plain table as version 0, as a full copy."""
    return snapshots.commit(spark, root, plain, committed_at, "CONVERT")


def rescore_top_ten(rows: DataFrame) -> DataFrame:
    return update_where(rows, F.col("position") <= 10, {"points": (F.lit(11) - F.col("position")).cast("float")})


def drop_unplaced(rows: DataFrame) -> DataFrame:
    return delete_where(rows, F.col("position") > 10)


def build_history(
    spark: SparkSession, plain: DataFrame, root: str, upto: int = 3, committed_at: datetime = DEFAULT_COMMITTED_AT
) -> None:
    """Commit versions 0..``upto`` of the results history under ``root``."""
    convert(spark, plain, root, committed_at)
    if upto >= 1:
        v0 = snapshots.as_of_version(spark, root, 0)
        snapshots.commit(spark, root, rescore_top_ten(v0), committed_at + STEP, "UPDATE")
    if upto >= 2:
        v1 = snapshots.as_of_version(spark, root, 1)
        snapshots.commit(spark, root, drop_unplaced(v1), committed_at + 2 * STEP, "DELETE")
    if upto >= 3:
        v1 = snapshots.as_of_version(spark, root, 1)
        v2 = snapshots.as_of_version(spark, root, 2)
        snapshots.commit(spark, root, merge_insert_only(v2, v1, ["result_id"]), committed_at + 3 * STEP, "MERGE")


def _history_root(spark: SparkSession, source_dir: str, upto: int, committed_at: datetime = DEFAULT_COMMITTED_AT) -> str:
    plain = racing_jobs.processed_results(spark, source_dir)
    root = Layers.fresh(spark, "results-history").path("processed", "results_versioned")
    build_history(spark, plain, root, upto, committed_at)
    return root


def _version_rows(spark: SparkSession, source_dir: str, version: int, columns: list[str]) -> DataFrame:
    root = _history_root(spark, source_dir, version)
    return snapshots.as_of_version(spark, root, version, keep_version_columns=True).select(*columns)


def results_convert_versioned(spark: SparkSession, source_dir: str) -> DataFrame:
    return _version_rows(
        spark, source_dir, 0, ["result_id", "race_id", "driver_id", "position", "points", "version", "committed_at", "operation"]
    )


def results_update_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return _version_rows(spark, source_dir, 1, ["result_id", "race_id", "position", "points", "version", "operation"])


def results_delete_unplaced(spark: SparkSession, source_dir: str) -> DataFrame:
    return _version_rows(spark, source_dir, 2, ["result_id", "race_id", "position", "points", "version", "operation"])


def results_restore_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    return _version_rows(spark, source_dir, 3, ["result_id", "race_id", "position", "points", "version", "operation"])


def results_versions_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshots.history(spark, _history_root(spark, source_dir, 3))


def results_as_of_version(spark: SparkSession, source_dir: str, version: int = 1) -> DataFrame:
    root = _history_root(spark, source_dir, 3)
    return snapshots.as_of_version(spark, root, version).select("result_id", "race_id", "driver_id", "position", "points")


def results_as_of_time(spark: SparkSession, source_dir: str, at: datetime = datetime(2025, 12, 8, 2, 30, 0)) -> DataFrame:
    root = _history_root(spark, source_dir, 3)
    return snapshots.as_of_time(spark, root, at).select("result_id", "race_id", "driver_id", "position", "points")


def results_vacuum(
    spark: SparkSession, source_dir: str, as_of: datetime = datetime(2025, 12, 8, 4, 0, 0), retain_hours: float = 168
) -> DataFrame:
    root = _history_root(spark, source_dir, 3)
    return snapshots.vacuum(spark, root, root + "_vacuumed", as_of, retain_hours)
