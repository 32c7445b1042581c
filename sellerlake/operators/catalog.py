"""The product catalogue: batch de-duplication and upsert, cost inheritance from
profiles, statistics, name search and grouping products linked by listings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.ids import stable_uuid
from sellerlake.functions.text import is_blank, unicode_trim
from sellerlake.operators.common import cut_lineage, last_per_key, patch_value, replace_value, top_k_per_group, with_position
from sellerlake.schemas import PRODUCT_COLUMNS

# Batch fields patched onto a stored product (a NULL keeps the stored value),
# with their stored types.
PATCHED_PRODUCT_FIELDS = {
    "base_cost": "decimal(12,4)",
    "size": "decimal(10,4)",
    "weight": "decimal(10,3)",
    "width": "decimal(10,2)",
    "height": "decimal(10,2)",
    "length": "decimal(10,2)",
    "product_sku": "string",
    "parent": "string",
}
DEFAULT_PRODUCT_SOURCE = "csv"


def name_key(name: Column) -> Column:
    """Case- and padding-insensitive product key: Unicode-trimmed, lower-cased."""
    return F.lower(unicode_trim(name))


def dedupe_batches(rows: DataFrame) -> DataFrame:
    """Per batch and name key, the row with the highest position, whole.

    Rows whose key is NULL or empty drop out.  The winner keeps its original,
    untrimmed name.
    """
    keyed = rows.withColumn("name_key", name_key(F.col("name"))).where(~is_blank(F.col("name_key")))
    return last_per_key(keyed, ["batch_id", "name_key"], ["position"])


def _typed_batch(winners: DataFrame) -> DataFrame:
    return winners.select(
        "batch_id", "name", "category",
        *[F.col(c).try_cast(t).alias(c) for c, t in PATCHED_PRODUCT_FIELDS.items()],
        F.coalesce(F.nullif(F.col("source"), F.lit("")), F.lit(DEFAULT_PRODUCT_SOURCE)).alias("source"))


def merge_products(products: DataFrame, winners: DataFrame, now: str) -> DataFrame:
    """Apply de-duplicated batch rows to the catalogue, batches in ``batch_id`` order.

    Key is the exact name.  ``category`` is replaced even by NULL; the
    patched fields keep the stored value when the batch gives NULL; a new
    product takes ``source`` from its first batch row (default ``'csv'``);
    id, created_at, source, the profile and ``default_*`` columns of a stored
    product are kept.  Numbers round half up to the stored scale.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    batch = _typed_batch(winners).select(
        F.lit(1).alias("__src"), F.col("batch_id").alias("__seq"), "name", "category",
        *PATCHED_PRODUCT_FIELDS, "source")
    stored = products.select(F.lit(0).alias("__src"), F.lit(None).cast("bigint").alias("__seq"),
                             "name", "category", *PATCHED_PRODUCT_FIELDS, "source")
    order = F.struct("__src", "__seq")
    folded = stored.unionByName(batch).groupBy("name").agg(
        F.max("__src").alias("__touched"),
        F.min("__src").alias("__stored"),
        replace_value("category", order).alias("category"),
        *[patch_value(c, order).alias(c) for c in PATCHED_PRODUCT_FIELDS],
        F.min_by("source", order).alias("source"))
    keep = [c for c in PRODUCT_COLUMNS if c not in
            {"name", "category", "source", *PATCHED_PRODUCT_FIELDS, "created_at", "updated_at"}]
    joined = folded.join(products.select("name", *keep, "created_at", "updated_at"), "name", "left")
    new = F.col("__stored") == 1
    return joined.select(
        F.when(new, stable_uuid(F.lit(now), F.col("name"))).otherwise(F.col("id")).alias("id"),
        "name", "category",
        *[F.col(c) for c in ["base_cost", "size", "source", "weight", "width", "height", "length"]],
        *[F.col(c) for c in keep if c != "id"],
        "product_sku", "parent",
        F.when(new, ts).otherwise(F.col("created_at")).alias("created_at"),
        F.when(F.col("__touched") == 1, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*PRODUCT_COLUMNS)


def batch_report(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Per batch: rows received, dropped for an empty name, folded as duplicates,
    inserted as new products and applied as updates."""
    keyed = rows.withColumn("name_key", name_key(F.col("name")))
    received = keyed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(is_blank(F.col("name_key"))).alias("empty"))
    winners = dedupe_batches(rows).select("batch_id", "name")
    first_batch = winners.groupBy("name").agg(F.min("batch_id").alias("__first"))
    fresh = first_batch.join(products.select("name"), "name", "left_anti")
    flagged = winners.join(fresh, "name", "left").withColumn(
        "__ins", F.col("__first") == F.col("batch_id"))
    applied = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("winners"),
        F.count_if(F.coalesce(F.col("__ins"), F.lit(False))).alias("inserted"))
    out = received.join(applied, "batch_id", "left").fillna(0, ["winners", "inserted"])
    return out.select(
        "batch_id", "received", "empty",
        (F.col("received") - F.col("empty") - F.col("winners")).alias("folded"),
        "inserted", (F.col("winners") - F.col("inserted")).alias("updated"))


# Columns a product inherits from its cost profile (the profile wins when not NULL).
INHERITED_PRODUCT_FIELDS = ["base_cost", "weight", "width", "height", "length"]


def effective_products(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """Products with cost and dimensions taken from their profile, column by column."""
    prof = profiles.select(F.col("id").alias("__pid"), F.col("name").alias("cost_profile_name"),
                           *[F.col(c).alias(f"__p_{c}") for c in INHERITED_PRODUCT_FIELDS])
    j = products.join(prof, products["cost_profile_id"] == prof["__pid"], "left")
    source = (F.when(F.col("__p_base_cost").isNotNull(), F.lit("profile"))
              .when(F.col("base_cost").isNotNull(), F.lit("product")))
    inherited = {c: F.coalesce(F.col(f"__p_{c}"), F.col(c)) for c in INHERITED_PRODUCT_FIELDS}
    return j.select(
        "id", "name", "category", inherited["base_cost"].alias("base_cost"), "size",
        *[inherited[c].alias(c) for c in ["weight", "width", "height", "length"]],
        "cost_profile_id", "cost_profile_name", source.alias("cost_source"),
        "product_sku", "updated_at")


def product_stats(products: DataFrame) -> DataFrame:
    """Product count, distinct categories ('' counts, NULL does not), latest update."""
    return products.agg(F.count(F.lit(1)).alias("total_products"),
                        F.count_distinct("category").alias("categories_count"),
                        F.max("updated_at").alias("last_updated"))


def distinct_categories(products: DataFrame) -> DataFrame:
    """Distinct categories without NULL or '', in byte order."""
    cats = products.where(~is_blank(F.col("category"))).select("category").distinct()
    return with_position(cats, [F.col("category").asc()]).select("position", "category")


def profile_product_counts(profiles: DataFrame, products: DataFrame) -> DataFrame:
    """Products per cost profile, 0 for an unused one."""
    counts = (products.where(F.col("cost_profile_id").isNotNull())
              .groupBy(F.col("cost_profile_id").alias("id")).agg(F.count(F.lit(1)).alias("product_count")))
    return (profiles.select("id", "name").join(counts, "id", "left")
            .select("id", "name", F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count")))


def assign_cost_profiles(products: DataFrame, assign: DataFrame, unassign: DataFrame,
                         now: str) -> tuple[DataFrame, DataFrame]:
    """Point products at profiles, then unassign products from profiles.

    ``assign`` has (product_id, profile_id); ``unassign`` has (product_id,
    profile_id) and only clears a product that then points at that profile.  Of
    several profiles assigned to one product the greatest id is taken.
    Returns the next products table and the changed products with their old
    and new profile ids.
    """
    # One row per product, however often the changes name it.
    a = assign.groupBy(F.col("product_id").alias("id")).agg(F.max("profile_id").alias("__assign"))
    u = unassign.groupBy(F.col("product_id").alias("id")).agg(F.collect_set("profile_id").alias("__unassign"))
    j = products.join(a, "id", "left").join(u, "id", "left")
    after_assign = F.when(F.col("__assign").isNotNull(), F.col("__assign")).otherwise(F.col("cost_profile_id"))
    final = F.when(F.array_contains("__unassign", after_assign),
                   F.lit(None).cast("string")).otherwise(after_assign)
    j = j.withColumn("__old", F.col("cost_profile_id")).withColumn("__new", final)
    changed = ~F.col("__old").eqNullSafe(F.col("__new"))
    nxt = j.select(*[F.col("__new").alias(c) if c == "cost_profile_id"
                     else F.when(changed, F.lit(now).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c)
                     if c == "updated_at" else F.col(c) for c in PRODUCT_COLUMNS])
    report = j.where(changed).select("id", F.col("__old").alias("old_profile_id"),
                                     F.col("__new").alias("new_profile_id"))
    return nxt, report


LIKE_CONTAINS = r"__ln LIKE concat('%', replace(__lt, '\\', '\\\\'), '%') ESCAPE '\\'"


def _parts_of(text: Column, sizes: Sequence[int]) -> Column:
    """Distinct substrings of ``text`` that are ``sizes`` characters long."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    parts = F.flatten(F.transform(starts, lambda i: F.array(*[F.substring(text, i, n) for n in sizes])))
    return F.array_distinct(F.filter(parts, lambda g: F.length(g).isin(*sizes)))


def _literal_parts(term: Column) -> Column:
    """Index entries for a LIKE term: three-character substrings of the text
    between wildcards, and shorter texts between wildcards whole.

    Any name the term matches contains each of them.
    """
    literals = F.filter(F.split(term, "[%_]", -1), lambda t: t != "")
    return F.array_distinct(F.flatten(F.transform(
        literals, lambda t: F.when(F.length(t) < 3, F.array(t)).otherwise(_parts_of(t, [3])))))


#: Finds the products with given parts: from a table of parts ``__g`` to rows of ``id`` and ``__g``.
PartLookup = Callable[[DataFrame], DataFrame]


def name_parts(products: DataFrame, sizes: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """``id`` and each part ``__g`` of the lower-cased name that is as long as one of ``sizes``."""
    return products.select("id", F.explode(_parts_of(F.lower(F.col("name")), sizes)).alias("__g"))


def _match(terms: DataFrame, products: DataFrame, k: int, lookup: PartLookup | None = None) -> DataFrame:
    """Pairs (term, product) where the lower-cased name is LIKE '%term%' (lower-cased).

    ``%`` and ``_`` in a term are wildcards and a backslash is literal.  A term
    is joined by equality on the rarest of its literal parts to the products
    that contain it, and LIKE then checks only those.  A term of wildcards
    alone fits every name that is long enough: it gets the first ``k`` of
    those by name and id, and the names equal to it.  ``lookup`` finds products
    by part in a stored index; without one every name is cut into parts.

    Spark takes a table of parts for no larger than the names they come from,
    so joins with a row per product or per part, distinct ones too, say that
    they must not be broadcast: each broadcast is first built whole in the
    driver's memory.
    """
    p = products.select("id", "name", "category", "base_cost", "size",
                        F.lower(F.col("name")).alias("__ln"))
    # A match is at least as long as the term without its '%' wildcards, so a
    # term longer than every product name cannot match and is dropped before
    # any part is built (descriptions can be whole paragraphs).
    longest_name = p.select(F.max(F.length("__ln"))).scalar()
    t = cut_lineage(terms.select("term", F.lower(F.col("term")).alias("__lt"))
                    .withColumn("__least", F.length(F.replace(F.col("__lt"), F.lit("%"), F.lit(""))))
                    .where(F.col("__least") <= longest_name)
                    .withColumn("__parts", _literal_parts(F.col("__lt"))))
    # At most the sizes 1 to 3, and NULL if there are terms of wildcards alone.
    sizes = {r[0] for r in t.select(F.explode_outer("__parts").alias("__g")).select(F.length("__g")).distinct().collect()}
    term_parts = t.select("term", F.explode("__parts").alias("__g"))
    if lookup:
        parts = lookup(term_parts.select("__g").distinct())
    else:
        parts = name_parts(products, sorted(sizes - {None}) or [3])
    freq = parts.groupBy("__g").agg(F.count(F.lit(1)).alias("__f"))
    # A part that no name has rules its term out.
    rarest = (term_parts.join(freq.hint("merge"), "__g", "left").groupBy("term")
              .agg(F.min_by("__g", F.struct(F.coalesce("__f", F.lit(0)), "__g")).alias("__g")))
    cols = ["term", "__lt", "id", "name", "category", "base_cost", "size", "__ln"]
    wanted = parts.join(rarest.select("__g").distinct().hint("merge"), "__g", "left_semi")
    candidates = rarest.join(wanted.hint("merge"), "__g")
    indexed = (candidates.select("term", F.lower(F.col("term")).alias("__lt"), "id").join(p.hint("merge"), "id")
               .where(F.expr(LIKE_CONTAINS)).select(*cols))
    if None not in sizes:
        return indexed
    wild = t.where(F.size("__parts") == 0)
    by_name = [F.col("name").asc(), F.col("id").asc()]
    # At most k rows per length of a name, then k per least length.
    shown = top_k_per_group(p.where(F.col("__ln").isNotNull()).withColumn("__length", F.length("__ln")),
                            ["__length"], by_name, k)
    shown = top_k_per_group(wild.select("__least").distinct().join(shown, F.col("__least") <= F.col("__length")),
                            ["__least"], by_name, k)
    first = wild.join(shown, "__least").where(F.col("__lt") != F.col("__ln")).select(*cols)
    equal = wild.join(p.hint("merge"), F.col("__lt") == F.col("__ln")).select(*cols)
    return indexed.unionByName(first).unionByName(equal)


def match_products(terms: DataFrame, products: DataFrame, k: int = 10, lookup: PartLookup | None = None) -> DataFrame:
    """Up to ``k`` products per term whose name contains it; exact matches first."""
    m = _match(terms, products, k, lookup)
    ranked = top_k_per_group(m, ["term"], [(F.col("__ln") == F.col("__lt")).desc(),
                                           F.col("name").asc(), F.col("id").asc()], k)
    return ranked.select("term", "rank", "id", "name", "category", "base_cost", "size")


def search_products(terms: DataFrame, products: DataFrame, k: int = 20, lookup: PartLookup | None = None) -> DataFrame:
    """Up to ``k`` products per term whose name contains it, by name."""
    m = _match(terms, products, k, lookup)
    ranked = top_k_per_group(m, ["term"], [F.col("name").asc(), F.col("id").asc()], k)
    return ranked.select("term", "rank", "id", "name", "category", "base_cost", "size")


def trimmed_terms(values: DataFrame, column: str) -> DataFrame:
    """Distinct Unicode-trimmed, non-empty values of ``column`` as ``term``."""
    return (values.select(unicode_trim(F.col(column)).alias("term"))
            .where(~is_blank(F.col("term"))).distinct())


#: Values that a kept product takes from its duplicates where it has none.
SHARED_PRODUCT_FIELDS = ["category", "base_cost", "size", "weight", "width", "height", "length", "cost_profile_id",
                         "product_sku"]


def merge_duplicates(products: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
    """Merge products whose names differ only in case or outer white space.

    The oldest one stays (NULL times last, then by name and id) and takes each
    missing value from the next one that has it.  Blank names match nothing.
    Returns the next products, with ``merged`` counting those merged into each,
    and the merged products' ``id`` with the ``kept_id`` they went into.
    """
    key = name_key(F.col("name"))
    keyed = products.withColumn("__key", F.when(is_blank(key), F.concat(F.lit("id:"), "id")).otherwise(
        F.concat(F.lit("name:"), key)))
    order = F.struct(F.col("created_at").isNull(), "created_at", "name", "id")
    own = [c for c in PRODUCT_COLUMNS if c not in SHARED_PRODUCT_FIELDS]
    folded = keyed.groupBy("__key").agg(
        F.min_by(F.struct(*own), order).alias("__first"), (F.count(F.lit(1)) - 1).alias("merged"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in SHARED_PRODUCT_FIELDS])
    changed = F.when(F.col("merged") > 0, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("__first.updated_at"))
    value = lambda c: F.col(c) if c in SHARED_PRODUCT_FIELDS else F.col("__first")[c]
    merged = folded.select(*[(changed if c == "updated_at" else value(c)).alias(c) for c in PRODUCT_COLUMNS], "merged")
    kept = folded.where("merged > 0").select("__key", F.col("__first.id").alias("kept_id"))
    return merged, keyed.select("__key", "id").join(kept, "__key").where("id <> kept_id").select("id", "kept_id")


def point_to_kept(table: DataFrame, merges: DataFrame) -> DataFrame:
    """``table`` with the ``product_id`` of merged products replaced by that of the kept ones."""
    moved = merges.select(F.col("id").alias("product_id"), "kept_id")
    return table.join(moved, "product_id", "left").withColumn(
        "product_id", F.coalesce("kept_id", "product_id")).select(*table.columns)


def delete_products(products: DataFrame, doomed: DataFrame, listings: DataFrame,
                    profiles: DataFrame, others: Sequence[tuple[str, DataFrame]] = ()):
    """Delete products and apply the foreign keys: listings cascade, profiles set NULL.

    ``doomed`` has the product ``id`` values to delete.  Returns the next
    products, listings and cost_profiles tables and a per-table count of rows
    before, deleted and nulled (tables in ``others`` have no foreign key to
    products and are reported untouched).
    """
    ids = doomed.select(F.col("id").alias("__did")).distinct()
    next_products = products.join(ids, products["id"] == ids["__did"], "left_anti")
    next_listings = listings.join(ids, listings["product_id"] == ids["__did"], "left_anti")
    pj = profiles.join(ids, profiles["product_id"] == ids["__did"], "left")
    next_profiles = pj.select(*[F.when(F.col("__did").isNotNull(), F.lit(None).cast("string"))
                                .otherwise(F.col(c)).alias(c) if c == "product_id" else F.col(c)
                                for c in profiles.columns])

    def stat(name, before, deleted, nulled):
        return before.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before")) \
            .select("table_name", "rows_before", deleted.alias("rows_deleted"), nulled.alias("rows_nulled"))

    zero = F.lit(0).cast("bigint")
    parts = [
        stat("products", products, products.join(ids, products["id"] == ids["__did"], "left_semi")
             .select(F.count(F.lit(1))).scalar(), zero),
        stat("listings", listings, listings.join(ids, listings["product_id"] == ids["__did"], "left_semi")
             .select(F.count(F.lit(1))).scalar(), zero),
        stat("cost_profiles", profiles, zero,
             profiles.join(ids, profiles["product_id"] == ids["__did"], "left_semi")
             .select(F.count(F.lit(1))).scalar()),
    ] + [stat(n, df, zero, zero) for n, df in others]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return next_products, next_listings, next_profiles, report
