"""Versioned tables on plain Parquet.

A versioned table is a folder with two Parquet tables:

``data/``  every version as a full copy, partitioned by ``version``; each
           row also carries ``committed_at`` and ``operation``.
``log/``   one row per commit: version, committed_at, operation, row_count.

Committing appends one new ``version=N`` partition and one log row, so older
versions are never rewritten. Reading a version is a filter on the partition
column, which Spark prunes at planning time. The log keeps versions that
have no rows visible, and it is what tells an unknown or expired version
from an empty one. One writer at a time is assumed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.columns import ts_literal
from lakeshift.storage import table_exists

VERSION_COLUMNS = ("version", "committed_at", "operation")


class UnknownVersionError(LookupError):
    """The requested version or instant is not in the table's history."""


def _data(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/log"


def history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version: version, committed_at, operation, row_count."""
    return spark.read.parquet(_log(root)).select("version", "committed_at", "operation", "row_count")


def commit(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    committed_at: datetime,
    operation: str,
) -> int:
    """Append ``rows`` as the next version and return its number.

    The new version is written as its own partition before the log row that
    makes it visible; the row count comes from the written files.
    """
    rows = rows.drop(*[c for c in VERSION_COLUMNS if c in rows.columns])
    if table_exists(spark, _log(root)):
        last = history(spark, root).agg(F.max("version")).first()[0]
        version = int(last) + 1
    else:
        version = 0
    stamped = rows.select(
        "*",
        ts_literal(committed_at).alias("committed_at"),
        F.lit(operation).alias("operation"),
    )
    # A commit that failed before its log row is repeated under the same number and replaces its rows.
    stamped.write.mode("overwrite").parquet(f"{_data(root)}/version={version}")
    written = spark.read.parquet(f"{_data(root)}/version={version}").count()
    spark.range(1).select(
        F.lit(version).cast("bigint").alias("version"),
        ts_literal(committed_at).alias("committed_at"),
        F.lit(operation).alias("operation"),
        F.lit(written).cast("bigint").alias("row_count"),
    ).write.mode("append").parquet(_log(root))
    return version


def _all_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_data(root)).withColumn("version", F.col("version").cast("bigint"))


def as_of_version(spark: SparkSession, root: str, version: int, keep_version_columns: bool = False) -> DataFrame:
    """The table as it was at ``version``; an unknown version raises."""
    known = history(spark, root).filter(F.col("version") == version).limit(1).collect()
    if not known:
        raise UnknownVersionError(f"version {version} is not in the table history")
    rows = _all_rows(spark, root).filter(F.col("version") == F.lit(version).cast("bigint"))
    return rows if keep_version_columns else rows.drop(*VERSION_COLUMNS)


def version_at(spark: SparkSession, root: str, at: datetime) -> int:
    """The highest version committed at or before ``at``; earlier raises."""
    row = history(spark, root).filter(F.col("committed_at") <= ts_literal(at)).agg(F.max("version")).first()
    if row is None or row[0] is None:
        raise UnknownVersionError(f"no version was committed at or before {at}")
    return int(row[0])


def as_of_time(spark: SparkSession, root: str, at: datetime, keep_version_columns: bool = False) -> DataFrame:
    """The table as it was at instant ``at``."""
    return as_of_version(spark, root, version_at(spark, root, at), keep_version_columns)


def latest(spark: SparkSession, root: str) -> DataFrame:
    """The current state: the highest version."""
    last = history(spark, root).agg(F.max("version")).first()[0]
    return as_of_version(spark, root, int(last))


def vacuum(
    spark: SparkSession,
    root: str,
    new_root: str,
    as_of: datetime,
    retain_hours: float = 168,
) -> DataFrame:
    """Rewrite the table at ``new_root`` without expired versions.

    Versions committed at or after ``as_of - retain_hours`` are kept, and the
    highest version always is. Reads of a dropped version from ``new_root``
    raise. The source folder is left untouched.
    """
    cutoff = as_of - timedelta(hours=retain_hours)
    log = history(spark, root)
    last = log.agg(F.max("version")).first()[0]
    kept_log = log.filter((F.col("committed_at") >= ts_literal(cutoff)) | (F.col("version") == last))
    kept_versions = kept_log.select("version")
    data = _all_rows(spark, root).join(kept_versions, "version", "left_semi")
    data.select(*[c for c in data.columns if c != "version"], "version").write.mode("overwrite").partitionBy(
        "version"
    ).parquet(_data(new_root))
    kept_log.coalesce(1).write.mode("overwrite").parquet(_log(new_root))
    return history(spark, new_root).select("version", "row_count")
