"""Rows the relational schema would refuse: duplicate keys, orphan references,
missing required values and over-long text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unique business keys per table.
UNIQUE_KEYS = {
    "products": ["name"],
    "listings": ["product_id", "marketplace_id", "country_code", "sku"],
    "marketplaces": ["short_name"],
    "shipping_routes": ["from_country", "to_country"],
    "carrier_rates": ["carrier_id", "route_id"],
    "sku_master": ["sku", "marketplace", "country_code"],
}
# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("listings", "product_id", "products"),
    ("listings", "marketplace_id", "marketplaces"),
    ("products", "cost_profile_id", "cost_profiles"),
    ("cost_profiles", "product_id", "products"),
    ("carrier_rates", "route_id", "shipping_routes"),
]
# Columns that must not be NULL.
REQUIRED = {
    "products": ["name"],
    "listings": ["country_code"],
    "marketplaces": ["name", "short_name"],
    "shipping_routes": ["name", "from_country", "to_country"],
    "cost_profiles": ["name"],
}
# Maximum text length in characters.
MAX_LENGTH = {
    "products": {"name": 255, "category": 100, "source": 50},
    "marketplaces": {"name": 100, "short_name": 10, "icon": 10, "color": 20},
    "listings": {"country_code": 10, "sku": 100, "asin": 20, "status": 20, "fulfillment_type": 20},
    "shipping_routes": {"name": 100},
    "cost_profiles": {"name": 255},
}


def _row(table: str, df: DataFrame, violation: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                     F.lit(violation).alias("violation"), F.lit(column).alias("column_name"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, violation, column list) over the given tables."""
    parts = []
    for table, key in UNIQUE_KEYS.items():
        if table not in tables:
            continue
        df = tables[table]
        complete = df
        for k in key:
            complete = complete.where(F.col(k).isNotNull())
        dup_keys = complete.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
        parts.append(_row(table, complete.join(dup_keys, key, "left_semi"), "duplicate_key", ",".join(key)))
    for child, column, parent in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        ids = tables[parent].select(F.col("id").alias("__pk")).distinct()
        c = tables[child].where(F.col(column).isNotNull())
        orphans = c.join(ids, c[column] == ids["__pk"], "left_anti")
        parts.append(_row(child, orphans, "orphan_reference", column))
    # Row-local checks (missing values, over-long text) in one scan per table.
    for table in sorted(set(REQUIRED) | set(MAX_LENGTH)):
        if table not in tables:
            continue
        checks = [F.when(F.col(c).isNull(), F.struct(F.lit("null_required").alias("v"), F.lit(c).alias("c")))
                  for c in REQUIRED.get(table, [])]
        checks += [F.when(F.char_length(c) > limit, F.struct(F.lit("too_long").alias("v"), F.lit(c).alias("c")))
                   for c, limit in MAX_LENGTH.get(table, {}).items()]
        found = tables[table].select(
            "id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("x"))
        parts.append(found.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                                  F.col("x.v").alias("violation"), F.col("x.c").alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
