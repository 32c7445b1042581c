"""Listing exports of several marketplaces in one folder: each file is read
through the import template that its header fits, and each row finds its product."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.text import empty_to_null, is_blank
from sellerlake.operators.catalog import name_key
from sellerlake.operators.common import cut_lineage, last_per_key
from sellerlake.operators.listings import first_evidence, products_named

#: Fields that a template can map a file's columns to; the last two find the product.
FIELDS = ["sku", "asin", "listing_price", "fulfillment_type", "status", "match_sku", "match_name"]
MAPPING_SCHEMA = "array<struct<header:string,maps_to:string,required:boolean>>"


def _cells(line: Column, delimiter: str, width: int) -> Column:
    """The cells of a delimited line as an array; quotes are honoured."""
    names = [f"c{i}" for i in range(width)]
    parsed = F.from_csv(line, ", ".join(f"{n} string" for n in names), {"sep": delimiter})
    # Inside the lambda the parsed line is a value, so it isn't parsed once per cell.
    return F.transform(F.array(parsed), lambda row: F.array(*[row[n] for n in names]))[0]


def choose_templates(headers: DataFrame, templates: DataFrame, delimiters: list[str], width: int) -> DataFrame:
    """The template that fits each file's ``header`` best, with the ``places`` of its fields.

    A template fits if the header has all its required columns and one for the
    SKU.  Of several, the one with most columns in the header wins, then a
    default template, then the greatest id.  Files without a fitting template
    are absent.  Names are compared exactly but for outer spaces.
    """
    split = F.explode(F.array(*[F.struct(F.lit(d).alias("delimiter"), _cells(F.col("header"), d, width).alias("cells"))
                                for d in delimiters]))
    found = (headers.select("source_file", split.alias("s"))
             .select("source_file", "s.delimiter", F.posexplode("s.cells").alias("place", "name"))
             .groupBy("source_file", "delimiter", F.trim("name").alias("name")).agg(F.min("place").alias("place")))
    mapping = F.from_json("columns", MAPPING_SCHEMA)
    facts = ["template_id", "marketplace_id", "country_code", "delimiter", "is_default", "needed"]
    wanted = (templates.where("has_header_row").withColumn("mapping", mapping).select(
        F.col("id").alias("template_id"), "marketplace_id", "country_code", "delimiter",
        F.coalesce("is_default", F.lit(False)).alias("is_default"),
        F.size(F.filter("mapping", lambda c: c["required"])).alias("needed"), F.explode("mapping").alias("c"))
        .select(*facts, F.trim("c.header").alias("name"), "c.maps_to", "c.required"))
    field = lambda f: F.col("maps_to") == f
    fits = found.join(wanted, ["delimiter", "name"]).groupBy("source_file", *facts).agg(
        F.count(F.lit(1)).alias("matched"), F.count_if("required").alias("present"),
        F.struct(*[F.min(F.when(field(f), F.col("place"))).alias(f) for f in FIELDS]).alias("places"),
        F.collect_set(F.when(F.col("required"), F.col("maps_to"))).alias("required"))
    fits = fits.where((F.col("present") == F.col("needed")) & F.col("places.sku").isNotNull())
    return last_per_key(fits, ["source_file"], ["matched", "is_default", "template_id"]).select(
        "source_file", "template_id", "marketplace_id", "country_code", "delimiter", "places", "required")


def import_exports(spark: SparkSession, path: str, templates: DataFrame, products: DataFrame) -> DataFrame:
    """Every row of the delimited files under ``path``, mapped to listing fields.

    ``templates`` are stored import templates, their ``columns`` a JSON list of
    ``{header, maps_to, required}``.  A row's product is the only one with its
    internal SKU (``match_sku``), else the only one with its name, whatever its
    case.  ``problem`` says what keeps a row from being loaded:
    ``missing_field``, ``bad_price``, ``unknown_product`` or
    ``ambiguous_product``.  A file that no template fits gives one row with
    ``unknown_format``.  Lines equal to their file's header are skipped.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.regexp_replace("value", r"^\x{FEFF}", "").alias("line"), F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
             .where(F.trim("line") != ""))
    headers = cut_lineage(lines.where("block = 0").groupBy("source_file").agg(F.min_by("line", "place").alias("header")))
    # Delimiters are single characters, so there are few.
    delimiters = sorted(r[0] for r in templates.where("has_header_row").select("delimiter").distinct().collect() if r[0])
    if not delimiters:
        raise ValueError("no import template reads files by their header")
    pieces = [F.max(F.size(F.split("header", re.escape(d)))) for d in delimiters]
    width = max((n or 1 for n in headers.agg(*pieces).first()))
    chosen = choose_templates(headers, templates, delimiters, width)
    rows = lines.select("line", "source_file").join(headers, "source_file").where("line <> header").join(chosen, "source_file")
    cells = F.coalesce(*[F.when(F.col("delimiter") == d, _cells(F.col("line"), d, width)) for d in delimiters])
    facts = ["source_file", "template_id", "marketplace_id", "country_code"]
    value = lambda f: empty_to_null(F.trim(F.get("cells", F.col("places")[f]))).alias(f)
    mapped = rows.withColumn("cells", cells).select(*facts, "required", *[value(f) for f in FIELDS])
    named = lambda key: products_named(products.select(key.alias("value"), F.col("id").alias("product_id")), "value")
    matched = first_evidence(mapped.withColumn("name_key", name_key(F.col("match_name"))), {
        "match_sku": ("match_sku", named(F.col("product_sku"))), "match_name": ("name_key", named(name_key(F.col("name"))))})
    filled = F.array_compact(F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in FIELDS]))
    price = F.col("listing_price").try_cast("decimal(10,2)")
    missing = F.array_intersect(F.array_except("required", filled), F.array(*map(F.lit, FIELDS)))
    problem = (F.when(is_blank(F.col("sku")) | (F.size(missing) > 0), F.lit("missing_field"))
               .when(F.col("listing_price").isNotNull() & price.isNull(), F.lit("bad_price"))
               .when(F.col("candidates") == 0, F.lit("unknown_product"))
               .when(F.col("candidates") > 1, F.lit("ambiguous_product")))
    loaded = matched.select(*facts, "sku", "asin", price.alias("listing_price"), "fulfillment_type", "status", "product_id",
                            F.col("evidence").alias("matched_by"), problem.alias("problem"))
    unknown = headers.select("source_file").join(chosen.select("source_file"), "source_file", "left_anti")
    return loaded.unionByName(unknown.withColumn("problem", F.lit("unknown_format")), allowMissingColumns=True)
