"""Tables that operators write between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshift.storage import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share and read it back.

    The rows are then safe from lost executors, their plan is computed once, and adaptive
    execution can split their hot keys in a later join.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
