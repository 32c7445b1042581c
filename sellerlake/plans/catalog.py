"""Catalogue queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators import catalog as C
from sellerlake.sources import read_table

# The load time stamped on rows a catalogue load inserts or updates.
LOAD_NOW = "2026-07-01T00:00:00"


def load_product_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = read_table(spark, base_dir, "product_rows")
    products = read_table(spark, base_dir, "products")
    return C.merge_products(products, C.dedupe_batches(rows), LOAD_NOW)


def product_batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.batch_report(read_table(spark, base_dir, "product_rows"),
                          read_table(spark, base_dir, "products"))


def dedupe_product_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    w = C.dedupe_batches(read_table(spark, base_dir, "product_rows"))
    return w.select("batch_id", "name_key", "position", "name", "category", "base_cost")


def effective_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.effective_products(read_table(spark, base_dir, "products"),
                                read_table(spark, base_dir, "cost_profiles"))


def product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.product_stats(read_table(spark, base_dir, "products"))


def distinct_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.distinct_categories(read_table(spark, base_dir, "products"))


def profile_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.profile_product_counts(read_table(spark, base_dir, "cost_profiles"),
                                    read_table(spark, base_dir, "products"))


def match_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored products matching each incoming catalogue name."""
    terms = C.trimmed_terms(read_table(spark, base_dir, "product_rows"), "name")
    return C.match_products(terms, read_table(spark, base_dir, "products"), k=10)


def search_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored products matching each sold item's description."""
    rows = read_table(spark, base_dir, "ledger_rows").where(F.col("type") == "Order")
    terms = C.trimmed_terms(rows, "description")
    return C.search_products(terms, read_table(spark, base_dir, "products"), k=20)


def merge_duplicate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded catalogue with products merged whose names differ only in case or outer white space."""
    merged, _ = C.merge_duplicates(load_product_batches(spark, base_dir), LOAD_NOW)
    return merged.select("name", "merged", *C.SHARED_PRODUCT_FIELDS)
