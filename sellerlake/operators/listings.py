"""Marketplace listings: validation and upsert of load batches, joins to
marketplaces and products, statistics, filters, and grouping products linked
by shared SKUs or ASINs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.ids import stable_uuid
from sellerlake.functions.text import is_blank
from sellerlake.operators.common import last_per_key, with_position
from sellerlake.operators.components import connected_components
from sellerlake.schemas import LISTING_COLUMNS

LISTING_KEY = ["product_id", "marketplace_id", "country_code", "sku"]
DEFAULT_LISTING_STATUS = "active"


def validate_listing_rows(rows: DataFrame, products: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """Every load row with ``reason`` (first failing rule, else NULL) and ``valid``.

    Rules in order: a required key field NULL or empty; unknown product;
    unknown marketplace; a price that does not fit ``decimal(10,2)``.
    """
    prod = products.select(F.col("id").alias("__prod")).distinct()
    mkt = marketplaces.select(F.col("id").alias("__mkt")).distinct()
    j = (rows.join(prod, rows["product_id"] == prod["__prod"], "left")
         .join(mkt, rows["marketplace_id"] == mkt["__mkt"], "left"))
    missing = F.lit(False)
    for c in LISTING_KEY:
        missing = missing | is_blank(F.col(c))
    price = F.col("listing_price").try_cast("decimal(10,2)")
    reason = (F.when(missing, F.lit("missing_field"))
              .when(F.col("__prod").isNull(), F.lit("unknown_product"))
              .when(F.col("__mkt").isNull(), F.lit("unknown_marketplace"))
              .when(F.col("listing_price").isNotNull() & price.isNull(), F.lit("bad_price")))
    return j.select(*rows.columns, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def merge_listings(listings: DataFrame, checked: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
    """Upsert valid load rows on (product, marketplace, country, sku).

    The last valid row per key wins and replaces asin, price, fulfillment type
    and status (``'active'`` when NULL), NULLs included.  Returns the next
    listings table and one row per touched key with ``outcome``.
    """
    valid = checked.where("valid").select(
        "batch_id", "position", *LISTING_KEY, "asin",
        F.col("listing_price").try_cast("decimal(10,2)").alias("listing_price"),
        "fulfillment_type", F.coalesce("status", F.lit(DEFAULT_LISTING_STATUS)).alias("status"))
    winners = last_per_key(valid, LISTING_KEY, ["batch_id", "position"]).drop("batch_id", "position")
    stored_keys = listings.select(*LISTING_KEY, F.col("id").alias("__id")).dropDuplicates(LISTING_KEY)
    touched = winners.join(stored_keys, LISTING_KEY, "left")
    outcome = touched.select(*LISTING_KEY, "asin", "listing_price", "fulfillment_type", "status",
                             F.when(F.col("__id").isNull(), F.lit("inserted")).otherwise(F.lit("updated"))
                             .alias("outcome"))
    ts = F.lit(now).cast("timestamp_ntz")
    upd = winners.select(*LISTING_KEY, *[F.col(c).alias(f"__n_{c}") for c in
                                         ["asin", "listing_price", "fulfillment_type", "status"]],
                         F.lit(True).alias("__hit"))
    j = listings.join(upd, LISTING_KEY, "left")
    updated = j.select(*[F.when(F.col("__hit"), F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c)
                         if c in ("asin", "listing_price", "fulfillment_type", "status")
                         else F.when(F.col("__hit"), ts).otherwise(F.col(c)).alias(c) if c == "updated_at"
                         else F.col(c) for c in LISTING_COLUMNS])
    inserted = winners.join(stored_keys, LISTING_KEY, "left_anti").select(
        stable_uuid(F.lit(now), *[F.col(c) for c in LISTING_KEY]).alias("id"),
        "product_id", "marketplace_id", "country_code", F.lit("{}").alias("column_values"),
        "fulfillment_type", "sku", "asin", "listing_price", "status",
        ts.alias("created_at"), ts.alias("updated_at"))
    return updated.unionByName(inserted), outcome


def with_marketplace(listings: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """Every listing with its marketplace's name, short name and icon (NULL if none)."""
    m = marketplaces.select(F.col("id").alias("__mid"), F.col("name").alias("marketplace_name"),
                            F.col("short_name").alias("marketplace_short_name"),
                            F.col("icon").alias("marketplace_icon"))
    return listings.join(m, listings["marketplace_id"] == m["__mid"], "left").drop("__mid")


def with_product(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Every listing with its product's name, category and own base cost."""
    p = products.select(F.col("id").alias("__pid"), F.col("name").alias("product_name"),
                        F.col("category").alias("product_category"),
                        F.col("base_cost").alias("product_base_cost"))
    return listings.join(p, listings["product_id"] == p["__pid"], "left").drop("__pid")


def unmatched(listings: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """Listings without a product, with the marketplace name, newest first."""
    m = marketplaces.select(F.col("id").alias("__mid"), F.col("name").alias("marketplace_name"))
    u = (listings.where(F.col("product_id").isNull())
         .join(m, listings["marketplace_id"] == m["__mid"], "left").drop("__mid"))
    return with_position(u, [F.col("created_at").desc_nulls_first(), F.col("id").asc()])


def products_named(rows: DataFrame, value: str) -> DataFrame:
    """Per non-blank ``value``: how many distinct ``product_id`` its rows have, and the smallest."""
    return rows.where(~is_blank(F.col(value)) & F.col("product_id").isNotNull()).groupBy(value).agg(
        F.count_distinct("product_id").alias("candidates"), F.min("product_id").alias("product_id"))


def first_evidence(rows: DataFrame, evidence: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Add the first kind of ``evidence`` that names a product: ``evidence``, ``candidates``, ``product_id``.

    ``evidence`` maps each kind to the column it is looked up by and a table
    from :func:`products_named`.  The product is set only if it is the only candidate.
    """
    found, kinds = rows.drop("product_id"), []
    for kind, (column, named) in evidence.items():
        value = named.columns[0]
        found = found.join(named.select(F.col(value).alias(column), F.struct(
            F.lit(kind).alias("kind"), "candidates", "product_id").alias(f"__{kind}")), column, "left")
        kinds.append(f"__{kind}")
    best = F.coalesce(*kinds)
    return found.withColumn("__best", best).select(
        *[c for c in rows.columns if c != "product_id"], F.col("__best.kind").alias("evidence"),
        F.coalesce("__best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("__best.candidates") == 1, F.col("__best.product_id")).alias("product_id"))


def find_products(listings: DataFrame, products: DataFrame, master: DataFrame) -> DataFrame:
    """For each listing without a product, the product that its SKU, else its
    ASIN, else its SKU master entry points to.

    A product has one internal SKU, so candidates are counted per internal SKU
    first and added up; no pairs of SKUs and products are built.
    """
    linked = listings.where(F.col("product_id").isNotNull()).join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    internal = products_named(products.select("product_sku", F.col("id").alias("product_id")), "product_sku")
    entries = master.select("sku", F.col("internal_sku").alias("product_sku")).where(~is_blank(F.col("sku"))).distinct()
    by_entry = entries.join(internal, "product_sku").groupBy("sku").agg(
        F.sum("candidates").alias("candidates"), F.min("product_id").alias("product_id"))
    unlinked = listings.where(F.col("product_id").isNull()).select("id", "sku", "asin")
    return first_evidence(unlinked, {
        "sku": ("sku", products_named(linked, "sku")), "asin": ("asin", products_named(linked, "asin")),
        "internal_sku": ("sku", by_entry)}).select("id", "evidence", "candidates", "product_id")


def set_products(listings: DataFrame, links: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
    """Set the products that ``links`` found (``id``, ``product_id``).

    A link that would repeat the key of another listing is left out; of new
    links with one key, the smallest id gets it.  A key with a NULL part
    repeats nothing.  Returns the next listings and the links left out.
    """
    new = listings.drop("product_id").join(links.where(F.col("product_id").isNotNull()).select("id", "product_id"), "id")
    new = new.select("id", *LISTING_KEY)
    whole = ~F.greatest(*[F.col(c).isNull() for c in LISTING_KEY])
    taken = listings.select(*LISTING_KEY).where(whole).distinct()
    first = new.where(whole).groupBy(*LISTING_KEY).agg(F.min("id").alias("id")).join(taken, LISTING_KEY, "left_anti")
    kept = first.select("id", "product_id").unionByName(new.where(~whole).select("id", "product_id"))
    joined = listings.join(kept.withColumnRenamed("product_id", "__link"), "id", "left")
    changed = {"product_id": F.coalesce("product_id", "__link"),
               "updated_at": F.when(F.col("__link").isNotNull(), F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at"))}
    return (joined.select(*[changed.get(c, F.col(c)).alias(c) for c in LISTING_COLUMNS]),
            new.join(kept.select("id"), "id", "left_anti"))


def listing_stats(listings: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """Totals and listings per marketplace short name ('Unknown' when unlinked)."""
    m = marketplaces.select(F.col("id").alias("__mid"), F.col("short_name").alias("__label"))
    labelled = listings.join(m, listings["marketplace_id"] == m["__mid"], "left")
    per_label = (labelled.groupBy(F.coalesce("__label", F.lit("Unknown")).alias("label"))
                 .agg(F.count(F.lit(1)).alias("n")))
    by_mkt = per_label.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("label", "n"))))
                           .alias("by_marketplace"))
    totals = listings.agg(F.count(F.lit(1)).alias("total_skus"),
                          F.count_distinct("product_id").alias("products_with_skus"),
                          F.count_distinct("marketplace_id").alias("marketplaces_used"))
    return totals.select("*", by_mkt.select(
        F.coalesce("by_marketplace", F.create_map().cast("map<string,bigint>"))).scalar()
        .alias("by_marketplace"))


def filter_rows(df: DataFrame, **equals) -> DataFrame:
    """AND of exact equality filters; NULL or empty parameters impose nothing."""
    cond = F.lit(True)
    for column, value in equals.items():
        if value is None or (isinstance(value, str) and value == ""):
            continue
        cond = cond & (F.col(column) == (value if isinstance(value, Column) else F.lit(value)))
    return df.where(cond)


def link_products(listings: DataFrame) -> DataFrame:
    """Connected components of products linked by listings sharing a SKU or ASIN.

    Every listing links its product to the smallest product with the same SKU
    or ASIN; no pair list is built, so a SKU shared by a third of all listings
    costs one row per listing, not one per pair.  Returns (product_id,
    group_id, group_size) for groups of two or more; group_id is the smallest
    product id of the group.
    """
    shared = (listings.where(F.col("product_id").isNotNull())
              .select("product_id", F.explode(F.array(
                  F.when(~is_blank(F.col("sku")), F.concat(F.lit("s:"), F.col("sku"))),
                  F.when(~is_blank(F.col("asin")), F.concat(F.lit("a:"), F.col("asin"))))).alias("v"))
              .where(F.col("v").isNotNull()).distinct())
    first = shared.groupBy("v").agg(F.min("product_id").alias("b"))
    linked = connected_components(shared.join(first, "v").select(F.col("product_id").alias("a"), "b"))
    members = linked.union(linked.select(F.col("component"), F.col("component")).distinct())
    sizes = linked.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    return members.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("group_id"), "group_size")


VALUES_KEY = ["product_id", "marketplace_id", "country_code"]


def merge_listing_values(listings: DataFrame, batch: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
    """Replace ``column_values`` (a whole JSON document) and ``fulfillment_type``
    of every listing with the batch row's (product, marketplace, country); the
    last row per key wins.  A key with no listing inserts one with a NULL sku.
    Returns the next listings and one row per key with ``outcome``."""
    ts = F.lit(now).cast("timestamp_ntz")
    win = last_per_key(batch.select(*VALUES_KEY, "column_values", "fulfillment_type", "seq"),
                       VALUES_KEY, ["seq"]).drop("seq")
    hits = win.select(*VALUES_KEY, F.col("column_values").alias("__cv"),
                      F.col("fulfillment_type").alias("__ft"), F.lit(True).alias("__hit"))
    j = listings.join(hits, VALUES_KEY, "left")
    h = F.col("__hit").isNotNull()
    updated = j.select(*[F.when(h, F.col("__cv")).otherwise(F.col(c)).alias(c) if c == "column_values"
                         else F.when(h, F.col("__ft")).otherwise(F.col(c)).alias(c) if c == "fulfillment_type"
                         else F.when(h, ts).otherwise(F.col(c)).alias(c) if c == "updated_at"
                         else F.col(c) for c in LISTING_COLUMNS])
    present = listings.select(*VALUES_KEY).distinct()
    new = win.join(present, VALUES_KEY, "left_anti")
    inserted = new.select(stable_uuid(F.lit(now), *[F.col(c) for c in VALUES_KEY]).alias("id"), *VALUES_KEY,
                          "column_values", "fulfillment_type", F.lit(None).cast("string").alias("sku"),
                          F.lit(None).cast("string").alias("asin"),
                          F.lit(None).cast("decimal(10,2)").alias("listing_price"),
                          F.lit(DEFAULT_LISTING_STATUS).alias("status"), ts.alias("created_at"),
                          ts.alias("updated_at"))
    outcome = win.join(present.withColumn("__p", F.lit(True)), VALUES_KEY, "left").select(
        *VALUES_KEY, F.when(F.col("__p"), F.lit("updated")).otherwise(F.lit("inserted")).alias("outcome"))
    return updated.unionByName(inserted.select(*LISTING_COLUMNS)), outcome


def templates_with_marketplace(templates: DataFrame, marketplaces: DataFrame,
                               marketplace_id: str | None = None) -> DataFrame:
    """Import templates with their marketplace's name and short name, default
    templates first, then by name."""
    m = marketplaces.select(F.col("id").alias("__mid"), F.col("name").alias("marketplace_name"),
                            F.col("short_name").alias("marketplace_short_name"))
    t = templates if marketplace_id is None else templates.where(F.col("marketplace_id") == marketplace_id)
    j = t.join(m, t["marketplace_id"] == m["__mid"], "left").drop("__mid")
    return with_position(j, [F.col("is_default").desc_nulls_last(), F.col("name").asc(), F.col("id").asc()])


def import_listing_files(spark, path: str, template: dict) -> tuple[DataFrame, DataFrame]:
    """Read delimited listing files with an import template.

    ``template`` has ``delimiter``, ``has_header_row`` and ``columns``, a list
    of ``{header, maps_to, required}``.  With a header row, columns map by
    the names in each file's own first line, so files may order their columns
    differently; without one, by position.  Returns the mapped rows (one
    column per ``maps_to``, plus the source file) and the rows lacking a
    required field, with the missing fields named.
    """
    sep, cols = template.get("delimiter") or ",", template["columns"]
    width = spark.read.text(path).agg(F.max(F.size(F.split("value", re.escape(sep))))).first()[0] or 1
    names = [f"_c{i}" for i in range(width)]
    rows = (spark.read.schema(", ".join(f"{n} string" for n in names)).option("sep", sep)
            .option("encoding", "UTF-8").option("mode", "PERMISSIVE").csv(path)
            .select(F.array(*names).alias("cells"), F.col("_metadata.file_path").alias("source_file"),
                    F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")))
    if template.get("has_header_row", True):
        headers = (rows.where(F.col("block") == 0).groupBy("source_file")
                   .agg(F.min_by("cells", "line").alias("header")))
        rows = rows.join(headers, "source_file").where(F.col("cells") != F.col("header"))
        places = [F.array_position("header", F.lit(c["header"])).cast("int") - 1 for c in cols]
    else:
        places = [F.lit(i) for i in range(len(cols))]
    mapped = rows.select(*[F.nullif(F.trim(F.get("cells", place)), F.lit("")).alias(c["maps_to"])
                           for place, c in zip(places, cols)], "source_file")
    missing = F.filter(F.array(*[F.when(F.col(c["maps_to"]).isNull(), F.lit(c["maps_to"]))
                                 for c in cols if c.get("required")] or [F.lit(None).cast("string")]),
                       lambda x: x.isNotNull())
    checked = mapped.withColumn("missing_fields", missing)
    valid = checked.where(F.size("missing_fields") == 0).drop("missing_fields")
    rejected = checked.where(F.size("missing_fields") > 0)
    return valid, rejected
