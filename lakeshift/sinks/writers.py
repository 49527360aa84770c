"""Writers: Parquet and CSV exports, batched table loads, mapped copies.

A database load is a Spark JDBC write: every executor partition opens one
connection and inserts its rows in batches of ``batch_size``; the number of
partitions caps the number of connections. The same contract is offered for
a Parquet warehouse table, where a batch is a file of at most
``batch_size`` rows. Both recreate the target, write every row (the last
batch may be partial) and reconcile source and target counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ReconciliationError(RuntimeError):
    """Source and target row counts differ after a load."""


def stack_extracts(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack numbered extracts by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _check_batch(batch_size: int) -> int:
    if not isinstance(batch_size, int) or batch_size <= 0:
        raise ValueError("batch_size must be a positive integer")
    return batch_size


def reconcile(source_count: int, target: DataFrame) -> int:
    written = target.count()
    if written != source_count:
        raise ReconciliationError(f"source has {source_count} rows, target has {written}")
    return written


def load_table_in_batches(
    spark: SparkSession, rows: DataFrame, path: str, batch_size: int, max_writers: int | None = None
) -> DataFrame:
    """Recreate a Parquet table from ``rows`` in files of at most ``batch_size`` rows."""
    _check_batch(batch_size)
    source_count = rows.count()
    if max_writers:
        rows = rows.coalesce(max_writers)
    rows.write.mode("overwrite").option("maxRecordsPerFile", batch_size).parquet(path)
    target = spark.read.parquet(path)
    reconcile(source_count, target)
    return target


def load_jdbc_in_batches(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    batch_size: int,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 8,
) -> DataFrame:
    """Drop, recreate and fill a database table through JDBC in batches.

    Overwrite mode without ``truncate`` drops and recreates the table;
    ``numPartitions`` caps concurrent connections.
    """
    _check_batch(batch_size)
    props = dict(properties or {})
    source_count = rows.count()
    (
        rows.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .jdbc(url, table, properties=props)
    )
    target = spark.read.jdbc(url, table, properties=props)
    reconcile(source_count, target)
    return target


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table in ``partitions`` parallel range slices of ``column``."""
    return spark.read.jdbc(url, table, column, lower, upper, partitions, properties=dict(properties or {}))


def copy_mapped(
    spark: SparkSession,
    source: DataFrame,
    mapping: Sequence[tuple[str, str, str]],
    target_path: str,
) -> DataFrame:
    """Truncate the target, then load it through a (source, target, type) mapping.

    Values that do not fit the target type fail the copy (ANSI casts), so no
    row is silently narrowed to null.
    """
    rows = source.select(*[F.col(src).cast(typ).alias(dst) for src, dst, typ in mapping])
    rows.write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)


def export_csv(rows: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    rows.write.mode("overwrite").option("header", header).option("sep", sep).csv(path)


def export_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    writer = rows.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
