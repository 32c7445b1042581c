"""Tables brought up to date from the log of write requests, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators import edits as E
from sellerlake.sources import read_table, read_tables


def replay_product_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue after all logged product edits and deletions."""
    products, _ = E.edit_products(*read_tables(spark, base_dir, "products", "edit_requests", "cost_profiles"))
    return products.select("id", "name", "category", "base_cost", "size", "weight", "width", "height", "length",
                           "cost_profile_id", "product_sku", "parent", "source", "updated_at")


def replay_cost_profile_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost profiles after all logged changes, with the products that use each."""
    profiles, _ = E.edit_cost_profiles(*read_tables(spark, base_dir, "cost_profiles", "edit_requests"))
    used = read_table(spark, base_dir, "products").groupBy("cost_profile_id").agg(F.count(F.lit(1)).alias("n"))
    items = lambda column: F.coalesce(F.json_array_length(column), F.lit(0))
    return profiles.join(used, F.col("id") == F.col("cost_profile_id"), "left").select(
        "id", "name", "base_cost", "weight", "width", "height", "length", "overhead_percent", "notes",
        items("materials").alias("material_count"), items("labor_items").alias("labor_count"),
        F.coalesce("n", F.lit(0)).alias("product_count"))


def replay_marketplace_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplaces after all logged changes, with their countries' codes."""
    marketplaces, _ = E.edit_marketplaces(*read_tables(spark, base_dir, "marketplaces", "edit_requests"))
    codes = F.coalesce(F.transform("countries", lambda c: c["code"]), F.array().cast("array<string>"))
    return marketplaces.select("id", "name", "short_name", "icon", "color", codes.alias("country_codes"),
                               "fulfillment_options", "default_fulfillment", "is_active")


def replay_carrier_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The carriers that the logged requests leave."""
    requests, configs = read_tables(spark, base_dir, "edit_requests", "route_shipping_config")
    carriers, _ = E.edit_carriers(E.no_carriers(requests), requests, configs)
    return carriers.drop("created_at", "updated_at")


def replay_profit_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit configurations after all logged changes, with the settings that pricing reads."""
    configs, _ = E.edit_profit_configs(*read_tables(spark, base_dir, "marketplace_profit_configs", "edit_requests"))
    number = lambda column, path: F.get_json_object(column, path).try_cast("double")
    return configs.select("marketplace_code", "marketplace_name", "currency",
                          F.get_json_object("fbm_config", "$.shippingRoute").alias("shipping_route"),
                          number("fba_config", "$.storagePercent").alias("storage_percent"),
                          number("gst_config", "$.rate").alias("gst_rate"), "is_active")


def replay_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored setting and the labor settings, with the request that set each."""
    settings, labor = E.replay_settings(read_table(spark, base_dir, "edit_requests"))
    stored = settings.select(F.lit("settings").alias("table_name"), "key", "request_id", "updated_at")
    return stored.unionByName(labor.withColumns({"table_name": F.lit("labor_settings"), "key": F.lit("")}),
                              allowMissingColumns=True)
