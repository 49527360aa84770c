"""Path-based tables.

Tables are folders of Parquet files, optionally partitioned Hive-style.
Changes to a maintained table replace only the partitions they touch (see
``operators.changes``).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lakeshift.session import shared_root


def _read_or_none(reader: DataFrameReader, path: str) -> DataFrame | None:
    """None only for a missing or empty folder; any other failure is raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _as_text(spark: SparkSession, found: DataFrame | None, texts: Sequence[str], path: str, **options: str) -> DataFrame | None:
    """Read again with the named partition columns as text, so that ``01`` does not become 1."""
    if found is None or all(found.schema[c].dataType == StringType() for c in texts):
        return found
    fields = [StructField(f.name, StringType()) if f.name in texts else f for f in found.schema]
    return spark.read.options(**options).schema(StructType(fields)).parquet(path)


def try_read(spark: SparkSession, path: str, text_partitions: Sequence[str] = ()) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet.

    One listing serves both the existence check and the read that follows.
    """
    return _as_text(spark, _read_or_none(spark.read, path), text_partitions, path)


_PLAIN_VALUE = re.compile(r"^[A-Za-z0-9_.+-]+$")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_partitions(
    spark: SparkSession, root: str, columns: Sequence[str], values: Sequence[tuple], text_partitions: Sequence[str] = ()
) -> DataFrame | None:
    """Read only the ``column=value`` folders of a partitioned table, one tuple of values per folder.

    ``columns`` are the table's first partition columns, in their order.

    The folders are named with one brace glob, so only the table root is
    listed (once, on the driver) and only the named folders are scanned.
    Returns None when none of them exists. Raises ValueError for values
    that do not map plainly to folder names (the caller then filters a full
    read instead).
    """
    folders = set()
    for row in values:
        texts = [NULL_PARTITION if v is None else str(v) for v in row]
        if not all(_PLAIN_VALUE.match(t) for t in texts):
            raise ValueError(f"partition values {row!r} are not plain folder names")
        folders.add("/".join(f"{c}={t}" for c, t in zip(columns, texts)))
    if not folders:
        return None
    pattern = f"{root.rstrip('/')}/{{{','.join(sorted(folders))}}}"
    found = _read_or_none(spark.read.option("basePath", root), pattern)
    return _as_text(spark, found, text_partitions, pattern, basePath=root)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    return try_read(spark, path) is not None


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def raw_table(spark: SparkSession, source_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read the raw extract ``name`` from a landing folder of ``<name>.parquet`` files."""
    return read_table(spark, f"{source_dir.rstrip('/')}/{name}.parquet", schema)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared scratch root for one run of a job."""
    return f"{shared_root(spark)}/lakeshift/{label}-{uuid.uuid4().hex[:12]}"


def staging_path(spark: SparkSession) -> str:
    """A fresh staging location in the shared scratch root (never inside a target table)."""
    return f"{shared_root(spark)}/lakeshift/_staging/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Layers:
    """The layered store of one deployment: raw files in, curated tables out."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/_staging"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Layers":
        return cls(new_run_folder(spark, label))
