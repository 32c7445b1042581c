"""Listing and SKU-master queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators import listings as LI
from sellerlake.operators import skus as S
from sellerlake.operators.ledger import build_ledger
from sellerlake.sources import read_table

LOAD_NOW = "2026-07-01T00:00:00"


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def validate_listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = LI.validate_listing_rows(_t(spark, base_dir, "listing_rows"), _t(spark, base_dir, "products"),
                                       _t(spark, base_dir, "marketplaces"))
    return checked.select("batch_id", "position", "valid", "reason")


def load_listing_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = LI.validate_listing_rows(_t(spark, base_dir, "listing_rows"), _t(spark, base_dir, "products"),
                                       _t(spark, base_dir, "marketplaces"))
    _, outcome = LI.merge_listings(_t(spark, base_dir, "listings"), checked, LOAD_NOW)
    return outcome


def listings_with_marketplace(spark: SparkSession, base_dir: str) -> DataFrame:
    return LI.with_marketplace(_t(spark, base_dir, "listings"), _t(spark, base_dir, "marketplaces"))


def listings_with_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return LI.with_product(_t(spark, base_dir, "listings"), _t(spark, base_dir, "products"))


def unmatched_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return LI.unmatched(_t(spark, base_dir, "listings"), _t(spark, base_dir, "marketplaces"))


def link_unmatched_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product that each listing without one belongs to, where the evidence names just one."""
    return LI.find_products(_t(spark, base_dir, "listings"), _t(spark, base_dir, "products"), _t(spark, base_dir, "sku_master"))


def listing_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return LI.listing_stats(_t(spark, base_dir, "listings"), _t(spark, base_dir, "marketplaces"))


def link_products_by_shared_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    return LI.link_products(_t(spark, base_dir, "listings"))


def sync_sku_master(spark: SparkSession, base_dir: str) -> DataFrame:
    nxt, _ = S.sync_master(_t(spark, base_dir, "sku_master"), _t(spark, base_dir, "listings"),
                           _t(spark, base_dir, "products"), LOAD_NOW)
    return nxt


def sku_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sku_coverage(_t(spark, base_dir, "sku_master"))


def export_sku_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.export_mappings(_t(spark, base_dir, "sku_master"))


def export_sku_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.export_master(_t(spark, base_dir, "sku_master"))


def skus_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.skus_by_platform(_t(spark, base_dir, "sku_master"))


def register_missing_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = S.reported_skus(_t(spark, base_dir, "ledger_rows"))
    added, _, _ = S.register_missing(_t(spark, base_dir, "sku_master"), reports, LOAD_NOW)
    return added


def lookup_ledger_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = build_ledger(_t(spark, base_dir, "ledger_rows"), ["sku", "marketplace_code"])
    keys = (ledger.where(F.col("sku").isNotNull() & (F.col("sku") != "") & F.col("marketplace_code").isNotNull())
            .select("sku", "marketplace_code").distinct())
    return S.lookup_skus(keys, _t(spark, base_dir, "sku_master"))


def sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = build_ledger(_t(spark, base_dir, "ledger_rows"),
                          ["type", "marketplace_code", "sku", "date_only", "quantity", "product_sales"])
    return S.sales_by_category(ledger, _t(spark, base_dir, "sku_master"))
