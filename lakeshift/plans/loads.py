"""Typed bulk loads: a mapped sales copy, load-unit imports, run-log upkeep, account expiry.

These jobs move whole tables between systems. Each is one distributed read,
a typed projection with explicit validation, and one write; the row counts
of source and target are reconciled after the write.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.columns import ntz
from lakeshift.operators.changes import close_latest_open
from lakeshift.sinks.writers import load_table_in_batches, reconcile, stack_extracts
from lakeshift.sources.files import read_csv

# Sales extract column -> warehouse column and type. Unsigned byte columns
# become SMALLINT checked to 0..255; decimals narrow to (9,2).
SALES_MAPPING = [
    ("TransactionId", "TransactionId", "string"),
    ("CustomerId", "CustomerId", "int"),
    ("ProductId", "ProductId", "smallint"),
    ("Quantity", "Quantity", "smallint"),
    ("Price", "Price", "decimal(9,2)"),
    ("TotalAmount", "TotalAmount", "decimal(9,2)"),
    ("TransactionDate", "TransactionDateId", "int"),
    ("ProfitAmount", "ProfitAmount", "decimal(9,2)"),
    ("Hour", "Hour", "smallint"),
    ("Minute", "Minute", "smallint"),
    ("StoreId", "StoreId", "smallint"),
]
UNSIGNED_BYTE_COLUMNS = ("Quantity", "Hour", "Minute")
GUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


class CopyValidationError(ValueError):
    """A source row does not fit the target's types; the copy allows no errors."""


def sales_rows(extract: DataFrame, mapping: Sequence[tuple[str, str, str]] = SALES_MAPPING) -> DataFrame:
    """Project the extract through the mapping (ANSI casts: overflow fails, decimals round half-up)."""
    return extract.select(*[F.col(src).cast(typ).alias(dst) for src, dst, typ in mapping])


def sales_problems(extract: DataFrame) -> Column:
    """True for rows the warehouse would reject: a malformed id or a byte out of range."""
    bad = ~F.coalesce(F.col("TransactionId").rlike(GUID_PATTERN), F.lit(False))
    for c in UNSIGNED_BYTE_COLUMNS:
        bad = bad | ~F.coalesce(F.col(c).between(0, 255), F.lit(True))
    return bad


def copy_sales(spark: SparkSession, extract: DataFrame, target_path: str) -> DataFrame:
    """Truncate the warehouse sales table and copy the extract into it through the mapping."""
    bad = extract.filter(sales_problems(extract)).limit(1).collect()
    if bad:
        raise CopyValidationError(f"row does not fit the warehouse types: {bad[0].asDict()}")
    source_count = extract.count()
    sales_rows(extract).write.mode("overwrite").parquet(target_path)
    target = spark.read.parquet(target_path)
    reconcile(source_count, target)
    return target


LOAD_UNIT_SCHEMA = (
    "unit_licence_plate STRING, modification_time TIMESTAMP_NTZ, parent_lp STRING, handling_type_name STRING, urn STRING"
)


def import_load_units(
    spark: SparkSession, files: str, database_copy: DataFrame, target_path: str, batch_size: int = 33_475
) -> DataFrame:
    """Load pipe-delimited load-unit files plus a database copy into the load-units table.

    The files have no header; empty fields are null. Both inputs are stacked
    by column name and written in batches; every row is written.
    """
    from_files = read_csv(spark, files, LOAD_UNIT_SCHEMA, header=False, sep="|")
    rows = stack_extracts([from_files, database_copy.select(*from_files.columns)])
    return load_table_in_batches(spark, rows, target_path, batch_size)


def close_runs(log: DataFrame, end_time: datetime) -> DataFrame:
    """Close the newest still-open run of every process at ``end_time``."""
    return close_latest_open(log, ntz(end_time))


def expiring_users(
    spark: SparkSession, users: DataFrame, as_of: datetime, name_prefix: str = "", min_days: int = 0
) -> DataFrame:
    """Accounts expired at least ``min_days`` whole days before ``as_of``, with those days.

    A parameterised query: the caller's values are bound as parameters, not
    spliced into the SQL text.
    """
    return spark.sql(
        """
        SELECT user_, first_name, last_name, expires, days_since_expiry FROM (
          SELECT user_, first_name, last_name, expires,
                 CAST(floor((unix_timestamp(:as_of) - unix_timestamp(CAST(expires AS TIMESTAMP))) / 86400) AS BIGINT)
                   AS days_since_expiry
          FROM {users}
          WHERE startswith(user_, :prefix)
        ) WHERE days_since_expiry >= :min_days
        """,
        args={"as_of": as_of.strftime("%Y-%m-%d %H:%M:%S"), "prefix": name_prefix, "min_days": min_days},
        users=users,
    )

