"""Schema-constraint checks over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlake.operators.quality import constraint_violations as _violations
from sellerlake.sources import read_table

CHECKED_TABLES = ["products", "listings", "marketplaces", "shipping_routes", "carrier_rates",
                  "cost_profiles", "sku_master"]


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _violations({t: read_table(spark, base_dir, t) for t in CHECKED_TABLES})
