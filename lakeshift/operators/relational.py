"""Joins, ranking and profiling building blocks.

Every helper returns a lazy DataFrame of built-in operators; nothing is
collected except the one-row size probe of ``bounded_broadcast``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

JOIN_KINDS = ("inner", "left", "right", "full", "semi", "anti")


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The probe counts at most ``max_rows + 1`` rows, so it stops early on a
    large input; beyond the bound the frame is returned unhinted and the
    planner (with adaptive execution measuring the real size) picks a
    shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_kind(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    kind: str,
    left_out: Sequence[str],
    right_out: Sequence[str],
) -> DataFrame:
    """Join with a chosen kind and a fixed output shape.

    ``left_out`` and ``right_out`` name the output columns of each side (the
    inputs are renamed beforehand so the names do not clash).
    ``inner``/``left``/``right``/``full`` keep both sides, null on a missing
    side. ``semi`` keeps each left row with a match once, right columns null;
    ``anti`` keeps right rows without a left match, left columns null.
    """
    if kind not in JOIN_KINDS:
        raise ValueError(f"join kind must be one of {JOIN_KINDS}")
    lcols = [left[c] for c in left_out]
    rcols = [right[c] for c in right_out]
    lnull = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_out]
    rnull = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_out]
    if kind == "semi":
        return left.join(right, condition, "left_semi").select(*lcols, *rnull)
    if kind == "anti":
        return right.join(left, condition, "left_anti").select(*lnull, *rcols)
    return left.join(right, condition, kind).select(*lcols, *rcols)


def skew_safe_full_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer equi-join written as inner join plus the two unmatched sides.

    Adaptive execution can split a hot key of an inner join across tasks but
    not of a full outer join. The unmatched sides are anti joins against the
    other side's distinct keys, which pre-aggregate before shuffling. Null
    keys never match, as in a full outer join.
    """
    inner = left.join(right, left[left_key] == right[right_key], "inner")
    right_keys = right.select(F.col(right_key).alias("_rk")).filter(F.col("_rk").isNotNull()).distinct()
    left_keys = left.select(F.col(left_key).alias("_lk")).filter(F.col("_lk").isNotNull()).distinct()
    left_only = left.join(right_keys, left[left_key] == right_keys["_rk"], "left_anti")
    right_only = right.join(left_keys, right[right_key] == left_keys["_lk"], "left_anti")
    left_only = left_only.select(*left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema])
    right_only = right_only.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema], *right.columns)
    cols = left.columns + right.columns
    return inner.select(*cols).unionByName(left_only).unionByName(right_only)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """SQL RANK(): ties share a rank and the next rank skips (1, 1, 3)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (row_number <= n).

    Spark plans this with a group limit before the shuffle, so a hot group
    is cut to ``n`` rows in every task before it is exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys occurring in more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev (sample), min and max per column, as doubles.

    One aggregation pass; the five statistics are then turned into rows.
    """
    stats = ("count", "mean", "stddev", "min", "max")
    fns = {
        "count": lambda c: F.count(c),
        "mean": lambda c: F.avg(c),
        "stddev": lambda c: F.stddev_samp(c),
        "min": lambda c: F.min(c),
        "max": lambda c: F.max(c),
    }
    agg = df.agg(*[fns[s](F.col(c)).cast("double").alias(f"{s}__{c}") for s in stats for c in columns])
    rows = [
        F.struct(F.lit(s).alias("summary"), *[F.col(f"{s}__{c}").alias(c) for c in columns]) for s in stats
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def column_widths(df: DataFrame) -> DataFrame:
    """Each column's Spark type name and longest value (trailing spaces ignored)."""
    lengths = df.agg(
        *[F.max(F.length(F.rtrim(F.col(f.name).cast("string")))).alias(f.name) for f in df.schema]
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"`{f.name}`").cast("int").alias("max_length"),
        )
        for f in df.schema
    ]
    return lengths.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def all_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))
