"""Profile jobs: one entry point per report, each taking (spark, source_dir).

``source_dir`` holds the ``purchases`` export (file name and raw document
text per row) and the ``preferences`` cart documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.plans import profiles as p
from lakeshift.storage import Layers


def purchase_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return p.purchase_items(p.read_purchases(spark, source_dir))


def purchases_json_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return p.purchases_json_fields(p.read_purchases(spark, source_dir))


def purchases_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return p.purchases_file_counts(p.read_purchases(spark, source_dir))


def preferred_products_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    return p.preferred_products_flat(p.read_preferences(spark, source_dir))


def profile_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged profiles, loaded into the warehouse table and copied to the lake."""
    layers = Layers.fresh(spark, "profiles")
    return p.load_profiles(
        spark,
        p.read_purchases(spark, source_dir),
        p.read_preferences(spark, source_dir),
        layers.path("warehouse", "user_top_product_purchases"),
        layers.path("lake", "user_profiles"),
        layers.staging,
    ).select(*p.PROFILE_COLUMNS)


def profiles_to_datalake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lake variant of the merge, with both source keys kept."""
    layers = Layers.fresh(spark, "profiles-lake")
    return p.write_lake_profiles(
        spark,
        p.read_purchases(spark, source_dir),
        p.read_preferences(spark, source_dir),
        layers.path("lake", "user_profiles"),
        layers.staging,
    ).select(*p.LAKE_COLUMNS)


def top_products_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return p.top_products_per_user(profile_merge(spark, source_dir))


def top_products_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best products overall, written to a fresh Parquet path for this run."""
    layers = Layers.fresh(spark, "top-products")
    top = p.top_products_overall(top_products_per_user(spark, source_dir))
    out = layers.path("lake", "top_five_products")
    top.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("ProductId", "Total").orderBy(
        F.col("Total").desc_nulls_last(), F.col("ProductId").asc()
    )


def profile_publish_sinks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged profiles as read back from the warehouse and from the lake; ``sink`` tells which."""
    layers = Layers.fresh(spark, "profile-sinks")
    lake = layers.path("lake", "user_profiles")
    warehouse = p.load_profiles(
        spark, p.read_purchases(spark, source_dir), p.read_preferences(spark, source_dir),
        layers.path("warehouse", "user_top_product_purchases"), lake, layers.staging,
    )
    both = warehouse.withColumn("sink", F.lit("warehouse")).unionByName(
        spark.read.parquet(lake).withColumn("sink", F.lit("lake")), allowMissingColumns=True
    )
    return both.select("sink", *p.PROFILE_COLUMNS, "visitorId", "preferredProducts")


def product_interest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, fans and reviews of every product."""
    return p.product_interest(p.read_purchases(spark, source_dir), p.read_preferences(spark, source_dir))


def product_companions(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """What the buyers of each product most often buy as well."""
    return p.product_companions(p.read_purchases(spark, source_dir), k)
