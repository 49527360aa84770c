"""Shopper profiles: nested purchase and preference documents -> merged profile rows.

Purchases arrive as exported JSON documents (``file_name``, raw ``doc`` text)
whose values drift: ids and counts may be quoted or bare numbers, padded,
empty or junk, arrays may be empty, null or missing, and some documents
carry extra keys. Preferences arrive as typed cart documents. The merge
unrolls both, full-joins them on the user, flags each side and merges the
keys; the reports then rank products per user and overall.

Scale notes
* JSON is parsed once per document with ``from_json`` (JVM side); the
  lenient whole-number rule is a regular expression plus ``try_cast``.
* The user join is written as inner join + two anti joins against distinct
  keys (``skew_safe_full_join``): hot users (hundreds of items, several
  carts) are then split by adaptive skew handling instead of landing in one
  task, and the unmatched sides are computed against pre-aggregated keys.
* Top-five per user uses a row_number filter that Spark plans with a group
  limit before the shuffle, so a hot user contributes at most five rows per
  task to the exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.functions.columns import whole_number
from lakeshift.operators.relational import skew_safe_full_join, top_n_per_group
from lakeshift.sources.files import read_escaped_delimited, read_json_lines
from lakeshift.storage import raw_table

# Read every value as text: quoted and bare numbers both keep their digits,
# and the lenient whole-number rule is applied afterwards.
PURCHASE_DOC_SCHEMA = (
    "visitorId STRING, "
    "topProductPurchases ARRAY<STRUCT<productId: STRING, itemsPurchasedLast12Months: STRING>>, "
    "segment STRING, lastSeen STRING"
)
PREFERENCES_SCHEMA = (
    "cartId STRING, preferredProducts ARRAY<INT>, "
    "productReviews ARRAY<STRUCT<productId: INT, reviewDate: STRING, reviewText: STRING>>, userId INT"
)
PROFILE_COLUMNS = ["UserId", "ProductId", "ItemsPurchasedLast12Months", "IsTopProduct", "IsPreferredProduct"]
LAKE_COLUMNS = [
    "visitorId", "productId", "itemsPurchasedLast12Months", "preferredProductId", "userId", "isTopProduct",
    "isPreferredProduct",
]
# Merged rows repeat so much that a file holds about one row a byte. A task reads whole files, so their rows are bounded.
ROWS_PER_FILE = 1_000_000


class NoPurchaseFilesError(FileNotFoundError):
    """The purchase export holds no documents."""


def read_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, "purchases", "file_name STRING, doc STRING")


def read_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, "preferences", PREFERENCES_SCHEMA)


def read_preference_documents(spark: SparkSession, path: str) -> DataFrame:
    """Cart documents (JSON lines) in declared types; fields that nobody declared follow with inferred ones."""
    declared = StructType.fromDDL(PREFERENCES_SCHEMA)
    found = spark.read.json(path).schema
    extra = [field for field in found if field.name not in declared.names]
    return read_json_lines(spark, path, StructType([*declared, *extra]))


def parse_purchases(purchases: DataFrame) -> DataFrame:
    """Each document parsed into typed top-level fields (``d.*``), text kept."""
    return purchases.withColumn("d", F.from_json("doc", PURCHASE_DOC_SCHEMA))


def purchase_items(purchases: DataFrame) -> DataFrame:
    """One row per purchased product, with its 0-based position; empty arrays give none."""
    parsed = parse_purchases(purchases)
    return parsed.select(
        "file_name",
        whole_number("d.visitorId").alias("visitor_id"),
        F.posexplode("d.topProductPurchases").alias("position", "item"),
    ).select(
        "file_name",
        "visitor_id",
        F.col("position").cast("int").alias("position"),
        whole_number("item.productId").alias("product_id"),
        whole_number("item.itemsPurchasedLast12Months").alias("items"),
    )


def purchases_json_fields(purchases: DataFrame) -> DataFrame:
    """Typed top-level fields of each document, including drifting extra keys."""
    parsed = parse_purchases(purchases)
    arr = F.col("d.topProductPurchases")
    return parsed.select(
        "file_name",
        F.col("d.visitorId").alias("visitor_id_text"),
        whole_number(F.get(arr, 0).getField("productId")).alias("first_product_id"),
        F.when(arr.isNotNull(), F.size(arr)).cast("int").alias("item_count"),
        F.col("d.segment").alias("segment"),
        F.col("d.lastSeen").alias("last_seen"),
    )


def purchases_file_counts(purchases: DataFrame) -> DataFrame:
    """Documents per export file, with repeats and without."""
    return purchases.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("doc").alias("distinct_documents")
    )


def preferred_products_flat(preferences: DataFrame) -> DataFrame:
    """One row per preferred product of each cart; a cart with none keeps one null row."""
    return preferences.select("cartId", "userId", F.explode_outer("preferredProducts").alias("preferred_product"))


def flatten_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases unrolled: (visitorId, productId, items); an empty array keeps one null row."""
    parsed = parse_purchases(purchases)
    return parsed.select(
        whole_number("d.visitorId").alias("visitorId"), F.explode_outer("d.topProductPurchases").alias("item")
    ).select(
        "visitorId",
        whole_number("item.productId").alias("productId"),
        whole_number("item.itemsPurchasedLast12Months").alias("itemsPurchasedLast12Months"),
    )


def flatten_preferences(preferences: DataFrame) -> DataFrame:
    return preferences.select("userId", F.explode_outer("preferredProducts").alias("preferredProductId"))


def merged_profiles(purchases: DataFrame, preferences: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """Full outer join of both unrolled sources on the user, flags and merged keys.

    IsTopProduct / IsPreferredProduct tell whether each side supplied a
    product; ProductId and UserId take the purchase side first. A user with
    p purchases and q preferences yields p x q rows; null keys never match;
    rows without any product are dropped.

    The join reads each side three times (inner join and two anti joins);
    with ``stage_dir`` the unrolled sides are written there once as Parquet,
    so the JSON documents are parsed once and lineage is cut.
    """
    left, right = flatten_purchases(purchases), flatten_preferences(preferences)
    if stage_dir:
        spark = purchases.sparkSession
        left.write.mode("overwrite").parquet(f"{stage_dir}/purchases_flat")
        right.write.mode("overwrite").parquet(f"{stage_dir}/preferences_flat")
        left = spark.read.schema(left.schema).parquet(f"{stage_dir}/purchases_flat")
        right = spark.read.schema(right.schema).parquet(f"{stage_dir}/preferences_flat")
    joined = skew_safe_full_join(left, right, "visitorId", "userId")
    return joined.select(
        "visitorId",
        F.coalesce("productId", "preferredProductId").alias("productId"),
        "itemsPurchasedLast12Months",
        "preferredProductId",
        F.coalesce("userId", "visitorId").alias("userId"),
        F.col("productId").isNotNull().alias("isTopProduct"),
        F.col("preferredProductId").isNotNull().alias("isPreferredProduct"),
    ).filter(F.col("productId").isNotNull())


def profile_rows(merged: DataFrame, *extra: str | Column) -> DataFrame:
    """The warehouse profile shape of the merged rows, followed by ``extra`` columns."""
    return merged.select(*[F.col(c[0].lower() + c[1:]).alias(c) for c in PROFILE_COLUMNS], *extra)


def load_profiles(
    spark: SparkSession,
    purchases: DataFrame,
    preferences: DataFrame,
    warehouse_path: str,
    lake_path: str,
    stage_dir: str | None = None,
) -> DataFrame:
    """Truncate and load the lake and the warehouse profile table, each with its own columns.

    The merge runs once: the lake table keeps both source keys, and the warehouse table takes its five columns
    from there. Returns the warehouse table. Fails when the purchase export holds no documents.
    """
    if purchases.isEmpty():
        raise NoPurchaseFilesError("no purchase documents found")
    merged = merged_profiles(purchases, preferences, stage_dir)
    lake = profile_rows(merged, "visitorId", F.col("preferredProductId").alias("preferredProducts"))
    lake.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(lake_path)
    stored = spark.read.parquet(lake_path).select(*PROFILE_COLUMNS)
    stored.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(warehouse_path)
    return spark.read.parquet(warehouse_path)


def write_lake_profiles(
    spark: SparkSession, purchases: DataFrame, preferences: DataFrame, lake_path: str, stage_dir: str | None = None
) -> DataFrame:
    """Replace the lake profile table with the merged rows, both source keys kept."""
    merged_profiles(purchases, preferences, stage_dir).select(*LAKE_COLUMNS).write.mode("overwrite").parquet(lake_path)
    return spark.read.parquet(lake_path)


def top_products_per_user(profiles: DataFrame, n: int = 5) -> DataFrame:
    """Each user's ``n`` most-bought rows that are both a top and a preferred product.

    Rows are numbered first (items descending, nulls last, then product id),
    and the flags are tested after, so a user may keep fewer than ``n`` rows.
    Null users form one group.

    The merge repeats a purchase for every preferred product of its user. Equal rows are counted before they are
    sorted, so that a task sorts each of them once.
    """
    copies = profiles.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    order = [
        F.col("ItemsPurchasedLast12Months").desc_nulls_last(),
        F.col("ProductId").asc(),
        F.col("IsTopProduct").desc(),
        F.col("IsPreferredProduct").desc(),
    ]
    top = top_n_per_group(copies, ["UserId"], order, n)
    numbered = F.sum("_copies").over(Window.partitionBy("UserId").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    taken = F.least(F.col("_copies"), F.lit(n) - F.col("_last") + F.col("_copies")).cast("int")
    return (
        top.withColumn("_last", numbered)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), taken)))
        .filter(F.col("IsTopProduct") & F.col("IsPreferredProduct"))
        .select("UserId", "ProductId", "ItemsPurchasedLast12Months")
        .orderBy("UserId")
    )


def top_products_overall(selected: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest summed items (nulls last, ties by id)."""
    return (
        selected.groupBy("ProductId")
        .agg(F.sum("ItemsPurchasedLast12Months").cast("bigint").alias("Total"))
        .orderBy(F.col("Total").desc_nulls_last(), F.col("ProductId").asc())
        .limit(k)
    )


def product_interest(purchases: DataFrame, preferences: DataFrame) -> DataFrame:
    """How many shoppers buy, prefer and review each product.

    Repeated documents count once. Rows are reduced per product and shopper first, so counting distinct shoppers of
    a very popular product needs no list of them. A review date that is no calendar date is ignored.
    """
    bought = purchase_items(purchases.dropDuplicates(["doc"])).select(
        "product_id", F.col("visitor_id").alias("person"), F.lit(True).alias("buys"), "items"
    )
    carts = preferences.distinct()
    liked = carts.select(F.explode("preferredProducts").alias("product_id"), F.col("userId").alias("person"), F.lit(True).alias("likes"))
    day = F.when(F.col("r.reviewDate").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("r.reviewDate").try_cast("date"))
    reviewed = carts.select(F.explode("productReviews").alias("r")).select(
        F.col("r.productId").alias("product_id"), F.lit(1).alias("reviews"), day.alias("last_review")
    )
    rows = bought.unionByName(liked, True).unionByName(reviewed, True).where("product_id IS NOT NULL")
    people = rows.groupBy("product_id", "person").agg(
        F.max("buys").alias("buys"), F.max("likes").alias("likes"), F.sum("items").alias("items"),
        F.sum("reviews").alias("reviews"), F.max("last_review").alias("last_review"),
    )
    known = F.col("person").isNotNull()
    return people.groupBy("product_id").agg(
        F.count_if(known & F.col("buys")).alias("buyers"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
        F.count_if(known & F.col("likes")).alias("fans"),
        F.count_if(known & F.col("buys") & F.col("likes")).alias("buying_fans"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.max("last_review").alias("last_review"),
    )


# How the export of product reviews writes characters that its lines cannot hold, and a null.
REVIEW_CODES, REVIEW_NULL = {"n": "\n", "r": "\r"}, "\\N"
REVIEW_FIELDS = ["cart_id", "source", "product_id", "review_date", "review_text"]


def load_reviews(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Load exported review lines, whose free text may hold separators and backslashes, into one typed table.

    A date that is no calendar date written ``yyyy-MM-dd`` becomes null; texts come back exactly.
    """
    lines = read_escaped_delimited(spark, path, REVIEW_FIELDS, codes=REVIEW_CODES, null=REVIEW_NULL)
    day = F.when(F.col("review_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.col("review_date").try_cast("date"))
    typed = lines.withColumns({"product_id": F.col("product_id").try_cast("int"), "review_date": day})
    typed.write.mode("overwrite").parquet(table_path)
    return spark.read.schema(typed.schema).parquet(table_path)


# Pairs that a task holds before it adds equal ones up.
HELD_PAIRS = 1 << 21


def _shared_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many baskets hold each two products, the smaller id first; added up before they leave the task."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, shared = np.unique(np.concatenate(held), return_counts=True)
        columns = (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.uint32).view(np.int32), shared
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["product_id", "companion_id", "shared"])

    for batch in batches:
        baskets = batch.column("products")
        limits, products = baskets.offsets.to_numpy(), baskets.values.to_numpy().astype(np.int64)
        for start, end in zip(limits, limits[1:]):
            basket = np.sort(products[start:end])
            for i in range(len(basket) - 1):
                held.append((basket[i] << 32) | (basket[i + 1 :] & 0xFFFFFFFF))
                size += len(held[-1])
                if size > HELD_PAIRS:
                    yield counted()
                    held, size = [], 0
    if held:
        yield counted()


def product_companions(purchases: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that most buyers of each product also buy, with the number and share of those buyers.

    A visitor buys a product once, however often it is listed. Ties go to the companion with fewer buyers, then to
    the smaller id. A basket is at most the catalogue.
    """
    bought = purchase_items(purchases).select("visitor_id", "product_id").dropna().distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    baskets = bought.groupBy("visitor_id").agg(F.collect_list("product_id").alias("products")).where("size(products) > 1")
    pairs = baskets.select("products").mapInArrow(_shared_baskets, "product_id int, companion_id int, shared long")
    pairs = pairs.groupBy("product_id", "companion_id").agg(F.sum("shared").alias("shared"))
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "shared"))
    companions = buyers.select(F.col("product_id").alias("companion_id"), F.col("buyers").alias("companion_buyers"))
    order = Window.partitionBy("product_id").orderBy(F.desc("shared"), "companion_buyers", "companion_id")
    ranked = both.join(companions, "companion_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return ranked.join(buyers, "product_id").select(
        "product_id", "place", "companion_id", "shared", "buyers", (F.col("shared") / F.col("buyers")).alias("share")
    )
