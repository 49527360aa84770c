"""Row changes on Parquet tables: upserts, audited merges, updates and deletes.

Parquet has no in-place UPDATE, DELETE or MERGE, so every operator here is a
pure DataFrame -> DataFrame function that returns the new state of the
table. ``upsert_into`` adds the I/O: it restricts the target to the
partitions the change touches, computes their new content, and
replaces only those partitions (dynamic partition overwrite). That is exact
whenever the partition columns are part of the merge key, which callers
ensure.

Merge keys use plain SQL equality, so null keys never match. Keys must be
unique on the source side; ``assert_unique`` checks that with one
distributed aggregation and raises before anything is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeshift.storage import read_partitions, staging_path, try_read


class DuplicateKeyError(ValueError):
    """A merge source (or target) holds the same key twice."""


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "merge source") -> None:
    """Raise when any non-null key occurs twice. Runs one aggregation job."""
    dup = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > 1)
        .filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.lit(True)))
        .limit(1)
        .collect()
    )
    if dup:
        raise DuplicateKeyError(f"{what} repeats key {dict(dup[0].asDict())}")


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the smallest by ``order``, then by every other column.

    Implemented as ``min`` over a struct, an aggregation with a map-side
    partial step, so a hot key is reduced in every task before the shuffle
    instead of being sorted whole in one task (as a row_number window would).
    Exact repeats collapse into one row.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_row")
    best = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return best.select(*[F.col(k) for k in keys], "_row.*").select(*df.columns)


def _other_keys(df: DataFrame, keys: Sequence[str], match_nulls: bool) -> tuple[list[Column], Column]:
    """The keys of ``df`` under other names, and the condition that they equal those of a joined frame."""
    names = {k: f"_key_{i}" for i, k in enumerate(keys)}
    same = [F.col(k).eqNullSafe(F.col(n)) if match_nulls else F.col(k) == F.col(n) for k, n in names.items()]
    return [df[k].alias(n) for k, n in names.items()], reduce(lambda a, b: a & b, same)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], match_nulls: bool = False) -> DataFrame:
    """Replace target rows whose key is in ``source``; insert the rest. With ``match_nulls`` two null keys are equal."""
    replaced, same = _other_keys(source, keys, match_nulls)
    return target.join(source.select(*replaced), same, "left_anti").unionByName(source)


# Up to this many later rows are broadcast to find the rows that they replace.
MAX_BROADCAST_CHANGES = 1_000_000


def newest_rows(
    table: DataFrame, keys: Sequence[str], by: str, only: Sequence[str] | None = None, match_nulls: bool = False
) -> DataFrame:
    """The rows with the greatest ``by`` of each key.

    With ``only``, the rows with one of these values of ``by``, without those that a later value outside ``only``
    replaces; rows of ``only`` do not replace each other.

    ``by`` has few values, such as drop dates, which are counted first. Only rows after the least one can replace
    others. In a table that begins with a full load, the corrections that followed are few, so that they are
    broadcast and the table is not shuffled.
    """
    chosen = None if only is None else F.col(by).isin(list(only))
    rows, others = (table, table) if chosen is None else (table.filter(chosen), table.filter(~chosen))
    sizes = {r[by]: r["count"] for r in others.groupBy(by).count().collect() if r[by] is not None}
    first = min(sizes if only is None else only, default=None)
    changes = sum(n for value, n in sizes.items() if first is not None and value > first)
    if not changes:
        return rows
    later = others.filter(F.col(by) > first)
    names, same = _other_keys(later, keys, match_nulls)
    later = later.select(*names, F.col(by).alias("_have"))
    later = F.broadcast(later) if changes <= MAX_BROADCAST_CHANGES else later
    return rows.join(later, same & (F.col("_have") > F.col(by)), "left_anti")


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key is missing from ``target``; update nothing."""
    missing = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(missing)


def merge_audited(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    clock: Column,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
    again: str | None = None,
) -> DataFrame:
    """MERGE with audit times.

    A matched key takes ``update_columns`` from the source and sets
    ``updated_col`` to ``clock``; other columns keep the target's values. A new
    key is inserted with ``created_col = clock`` and a null ``updated_col``,
    unless the source's column ``again`` says that it has been changed since
    (see ``fold_changes``). Target-only rows stay unchanged. One full outer join
    with presence flags.
    """
    columns = target.columns
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full")
    matched = F.col("t._in_t").isNotNull() & F.col("s._in_s").isNotNull()
    only_s = F.col("t._in_t").isNull()
    out = []
    for c in columns:
        if c == created_col:
            expr = F.when(only_s, clock).otherwise(F.col(f"t.{c}"))
        elif c == updated_col:
            updated = matched | F.col(f"s.{again}") if again else matched
            expr = F.when(updated, clock).when(only_s, F.lit(None)).otherwise(F.col(f"t.{c}"))
        elif c in update_columns:
            expr = F.when(F.col("s._in_s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(only_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def fold_changes(rows: DataFrame, keys: Sequence[str], by: str, update_columns: Sequence[str], again: str) -> DataFrame:
    """The changes of each key, in the order of ``by``, as one change for ``merge_audited``.

    ``update_columns`` come from the key's last row, the others from its first, as if the changes were merged one
    after the other. ``again`` tells whether there were several. Raises when a key repeats at one value of ``by``.
    """
    assert_unique(rows, [*keys, by])
    others = [c for c in rows.columns if c not in (*keys, *update_columns, by)]
    folded = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*others), by).alias("_first"),
        F.max_by(F.struct(*update_columns), by).alias("_last"),
        (F.count(F.lit(1)) > 1).alias(again),
    )
    return folded.select(*keys, "_first.*", "_last.*", again)


def merge_update_only(
    target: DataFrame, lookup: DataFrame, key: str, column: str
) -> DataFrame:
    """Fill ``column`` from a lookup keyed on ``key``; insert and delete nothing.

    A matched lookup value overwrites the target's, even when null. The lookup
    must hold one row per key.
    """
    lk = lookup.select(F.col(key).alias("_k"), F.col(column).alias("_v"), F.lit(True).alias("_hit"))
    joined = target.join(lk, target[key] == lk["_k"], "left")
    new = F.when(F.col("_hit").isNotNull(), F.col("_v")).otherwise(target[column])
    return joined.select(*[new.alias(c) if c == column else target[c] for c in target.columns])


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET c = e WHERE p: rows where p is true take the new values."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, e).otherwise(F.col(c)).cast(df.schema[c].dataType) for c, e in assignments.items()}
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """DELETE ... WHERE p: rows with a true predicate go; null predicates stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def not_in(df: DataFrame, column: str, keys: DataFrame, key_column: str) -> tuple[Column, DataFrame]:
    """SQL ``column NOT IN (SELECT key_column ...)``, with its null rules, as a join.

    Returns (condition, frame): ``frame`` is ``df`` with a helper column, and
    ``condition`` is true exactly where NOT IN is true. A null in the list
    makes it false everywhere; a null ``column`` is true only for an empty list. The list is
    reduced to its distinct keys first, and the null check is a one-row job.
    """
    has_null = bool(keys.filter(F.col(key_column).isNull()).limit(1).collect())
    is_empty = not has_null and keys.isEmpty()
    distinct_keys = keys.select(F.col(key_column).alias("_nk")).filter(F.col("_nk").isNotNull()).distinct()
    marked = df.join(
        distinct_keys.withColumn("_present", F.lit(True)), df[column] == F.col("_nk"), "left"
    ).drop("_nk")
    if has_null:
        cond = F.lit(False)
    elif is_empty:
        cond = F.lit(True)
    else:
        cond = F.col(column).isNotNull() & F.col("_present").isNull()
    return cond, marked


def close_latest_open(
    log: DataFrame,
    end_time: Column,
    process_col: str = "process",
    run_id_col: str = "run_id",
    end_col: str = "end_time",
) -> DataFrame:
    """Set the end time on the newest still-open run of each process.

    The newest open run is the greatest ``run_id`` among rows of the process
    whose end time is null; other rows are unchanged.
    """
    latest = (
        log.filter(F.col(end_col).isNull())
        .groupBy(process_col)
        .agg(F.max(run_id_col).alias("_latest"))
    )
    joined = log.join(latest, process_col, "left")
    hit = F.coalesce((F.col(run_id_col) == F.col("_latest")) & F.col(end_col).isNull(), F.lit(False))
    return joined.withColumn(
        end_col, F.when(hit, end_time.cast(log.schema[end_col].dataType)).otherwise(F.col(end_col))
    ).select(*log.columns)


# ---------------------------------------------------------------- table I/O

# Up to this many touched partitions are pruned by a literal list (read at
# planning time); beyond it the target is restricted by a semi-join instead.
MAX_PRUNED_PARTITIONS = 10_000


def bounded_values(df: DataFrame, columns: Sequence[str], limit: int = MAX_PRUNED_PARTITIONS) -> list[tuple] | None:
    """The distinct values of ``columns`` in ``df``, or None when there are more than ``limit``.

    Fetches at most ``limit + 1`` rows of an aggregated frame.
    """
    rows = df.select(*columns).distinct().limit(limit + 1).collect()
    return None if len(rows) > limit else [tuple(r) for r in rows]


def values_filter(columns: Sequence[str], values: Sequence[tuple]) -> Column:
    """A predicate true for rows whose ``columns`` equal one of ``values``."""
    if len(columns) == 1:
        own = F.col(columns[0])
        listed = F.coalesce(own.isin([v[0] for v in values if v[0] is not None]), F.lit(False))
        return listed | own.isNull() if any(v[0] is None for v in values) else listed
    cond = F.lit(False)
    for v in values:
        cond = cond | reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(x)) for c, x in zip(columns, v)])
    return cond


def _read_touched(
    spark: SparkSession, path: str, partition_by: Sequence[str], touched: list[tuple] | None, texts: Sequence[str]
) -> DataFrame | None:
    """The target, read only in the touched partition folders when they are known.

    None means there is nothing to merge with: no table yet, or none of the
    touched partitions exists.
    """
    if partition_by and touched:
        try:
            return read_partitions(spark, path, partition_by, touched, texts)
        except ValueError:
            pass
    return try_read(spark, path, texts)


def _check_and_list_partitions(source: DataFrame, keys: Sequence[str], partition_by: Sequence[str]) -> list[tuple] | None:
    """One aggregation that both checks key uniqueness and lists touched partitions.

    Keys are counted, then reduced to one row per partition value carrying
    the largest count of a fully non-null key. Beyond the pruning bound the
    uniqueness check runs on its own and None is returned.
    """
    non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    group = list(keys) + [c for c in partition_by if c not in keys]
    per_key = source.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.first(non_null).alias("_full"))
    per_part = per_key.groupBy(*partition_by).agg(F.max(F.when(F.col("_full"), F.col("_n"))).alias("_m"))
    rows = per_part.limit(MAX_PRUNED_PARTITIONS + 1).collect()
    if len(rows) > MAX_PRUNED_PARTITIONS:
        assert_unique(source, keys)
        return None
    for r in rows:
        if r["_m"] is not None and r["_m"] > 1:
            raise DuplicateKeyError(f"merge source repeats a key in partition {dict((c, r[c]) for c in partition_by)}")
    return [tuple(r[c] for c in partition_by) for r in rows]


def restrict_to(df: DataFrame, columns: Sequence[str], values: list[tuple] | None, keys: DataFrame) -> DataFrame:
    """``df`` restricted to the given partition values (pruned), or by semi-join to ``keys``."""
    if values is not None:
        return df.filter(values_filter(columns, values))
    wanted = keys.select(*[F.col(c).alias(f"_part_{i}") for i, c in enumerate(columns)]).distinct()
    same = [df[c].eqNullSafe(F.col(f"_part_{i}")) for i, c in enumerate(columns)]
    return df.join(wanted, reduce(lambda a, b: a & b, same), "left_semi")


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str] | None, mode: str = "overwrite") -> None:
    """Write ``df``; with partitions and overwrite, replace only those present.

    The rebalance hint groups rows by partition value so each partition gets
    few files, while adaptive execution still splits a hot partition value
    across several tasks and merges small ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    else:
        writer = df.write.mode(mode)
    writer.parquet(path)


# A value for the partition that holds an empty table, by the kind of the partition column.
_EMPTY_PARTITION = {"string": "none", "date": "1970-01-01", "boolean": "false"}


def write_without_rows(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Create a partitioned table with the columns of ``df`` and no rows.

    A partitioned write without rows leaves no file to read the columns from, so one partition is written as an
    empty file.
    """
    kinds = {c: df.schema[c].dataType.typeName() for c in partition_by}
    folder = "/".join([path.rstrip("/"), *(f"{c}={_EMPTY_PARTITION.get(kind, '0')}" for c, kind in kinds.items())])
    df.drop(*partition_by).limit(0).coalesce(1).write.mode("overwrite").parquet(folder)


def upsert_into(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] | None = None,
    change: str = "upsert",
    staging: str | None = None,
    match_nulls: bool = False,
    **merge_args,
) -> list[tuple] | None:
    """Merge ``source`` into the table at ``target_path``; create it on first load, be it without rows.

    Only the partitions that ``source`` touches are read, recomputed
    and replaced; others are not rewritten. ``change`` selects the merge:
    ``upsert`` (replace matches, insert the rest), ``replace`` (the same, but a key may come with
    several rows, which all take the place of its old ones), ``insert_only`` or
    ``audited`` (see ``merge_audited``; pass its arguments as keywords).
    ``staging`` is a folder under which a fresh sub-folder receives the source
    and, for a table without partitions, the merged rows. Returns the
    touched partition values (None when unpartitioned or beyond the bound).
    ``match_nulls`` is that of ``upsert``.
    """
    partition_by = list(partition_by or [])
    audit_type = merge_args.pop("audit_type", "timestamp")
    if not set(partition_by) <= set(keys) and change != "audited":
        raise ValueError("partition columns must be part of the merge key")
    # The source is used several times below; written once, its own plan runs once.
    stage = f"{staging.rstrip('/')}/{uuid.uuid4().hex}" if staging else staging_path(spark)
    source.write.parquet(f"{stage}/source")
    source = spark.read.schema(source.schema).parquet(f"{stage}/source")
    if change == "replace":
        touched = bounded_values(source, partition_by) if partition_by else None
    elif partition_by:
        touched = _check_and_list_partitions(source, keys, partition_by)
    else:
        touched = None
        assert_unique(source, keys)
    texts = [c for c in partition_by if source.schema[c].dataType == StringType()]
    target = _read_touched(spark, target_path, partition_by, touched, texts)
    if touched == [] and target is not None:
        return touched  # an empty source changes nothing
    if target is None:
        # no touched partition exists yet: the merge result is the source itself
        if change == "audited":
            source = merge_audited(_empty_like(source, merge_args, audit_type), source, keys, **merge_args)
        if touched == []:
            write_without_rows(source, target_path, partition_by)
        else:
            write_partitions(source, target_path, partition_by)
        return touched
    if partition_by:
        target = restrict_to(target, partition_by, touched, source)
    target = target.select(
        *[F.col(c).cast(source.schema[c].dataType) if c in source.columns else F.col(c) for c in target.columns]
    )
    if change in ("upsert", "replace"):
        new = upsert(target, source.select(*target.columns), keys, match_nulls)
    elif change == "insert_only":
        new = merge_insert_only(target, source.select(*target.columns), keys)
    elif change == "audited":
        new = merge_audited(target, source, keys, **merge_args)
    else:
        raise ValueError(f"unknown change {change!r}")
    if partition_by:
        # Replaced partitions are swapped in when the job commits, after they have been read.
        write_partitions(new, target_path, partition_by)
    else:
        new.write.parquet(f"{stage}/merged")
        spark.read.schema(new.schema).parquet(f"{stage}/merged").write.mode("overwrite").parquet(target_path)
    return touched


def _empty_like(source: DataFrame, merge_args, audit_type: str) -> DataFrame:
    created = merge_args.get("created_col", "created_date")
    updated = merge_args.get("updated_col", "updated_date")
    cols = [F.col(c) for c in source.columns if c not in (created, updated, merge_args.get("again"))]
    return source.select(
        *cols,
        F.lit(None).cast(audit_type).alias(created),
        F.lit(None).cast(audit_type).alias(updated),
    ).limit(0)
