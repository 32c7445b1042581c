"""Bring stored tables up to date from a log of write requests.

A request creates (POST), replaces (PUT) or removes (DELETE) one row, in the
order (received_at, request_id).  Whether it succeeds depends on whether its
row exists at that moment, which only creations and deletions change.  So the
log is not applied request by request: the latest creation or deletion before
a request tells whether its row exists, and the last request that succeeds
gives the row.  Untouched stored rows take no part in this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.text import camel_case
from sellerlake.operators.common import last_per_key
from sellerlake.schemas import table_schema

LOG_ORDER = ["received_at", "request_id"]
LONG_AGO = "0001-01-01"


def requests_for(requests: DataFrame, resource: str, methods: Sequence[str] = ("POST", "PUT", "DELETE")) -> DataFrame:
    """The requests of one resource; ``document`` is the body, NULL unless it is a JSON object."""
    body = F.try_parse_json("body")
    return (requests.where((F.col("resource") == resource) & F.col("method").isin(*methods))
            .select(F.col("target_id").alias("id"), "method", *LOG_ORDER,
                    F.when(F.schema_of_variant(body).startswith("OBJECT"), body).alias("document")))


def field(name: str, dtype: str = "string", camel: bool = False) -> Column:
    """A field of ``document``.  With ``camel`` its camelCase name counts where
    the field is absent, NULL or empty."""
    own = F.try_variant_get("document", f"$.{name}", dtype)
    if not camel or "_" not in name:
        return own
    return (F.when(F.try_variant_get("document", f"$.{name}", "string") != "", own)
            .otherwise(F.try_variant_get("document", f"$.{camel_case(name)}", dtype)))


def json_field(name: str, camel: bool = False) -> Column:
    """A field of ``document`` as JSON text; NULL when absent, null or empty text."""
    return F.when(field(name, camel=camel) != "", F.to_json(field(name, "variant", camel)))


def _record(stored: DataFrame, values: dict[str, Column]) -> Column:
    """A row of ``stored`` from the given values; the request's time is its last update."""
    values = {"id": F.col("id"), "created_at": F.col("received_at"), "updated_at": F.col("received_at")} | values
    return F.struct(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.schema]).alias("row")


def _numbers(stored: DataFrame, names: Sequence[str]) -> tuple[dict[str, Column], Column]:
    """Fields as numbers rounded half up to their columns' scale, and whether one is no number or doesn't fit."""
    values, bad = {}, F.lit(False)
    for name in names:
        values[name] = field(name).try_cast(stored.schema[name].dataType)
        bad = bad | (field(name).isNotNull() & values[name].isNull())
    return values, bad


def _writes_only(reason: Column) -> Column:
    """What is wrong with a POST or PUT; a DELETE has no body."""
    return F.when(F.col("method") != "DELETE",
                  F.when(F.col("document").isNull(), F.lit("not_an_object")).otherwise(reason))


def apply_edits(stored: DataFrame, edits: DataFrame, fixed: Sequence[str] = (),
                patched: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Apply ``edits`` to the rows of ``stored`` by ``id``.

    ``edits`` has id, method, received_at, request_id, ``row`` (the whole new
    row) and ``reason`` (why the request fails in any case, else NULL).
    ``fixed`` columns keep the value that the row was created with, ``patched``
    ones their last value that isn't NULL.  Returns the next table and the
    failed requests (request_id, received_at, method, id, reason).

    Requests of one row are ordered day by day, with the state at the start of
    the day carried over, so no task sorts a busy row's whole history.
    """
    edits = edits.withColumn("reason", F.coalesce(F.when(F.col("id").isNull(), F.lit("missing_id")), "reason"))
    touched = edits.select(F.col("id").alias("__touched")).distinct()
    same = stored["id"] == F.col("__touched")
    first = stored.join(touched, same, "left_semi").select(
        "id", F.lit("POST").alias("method"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("bigint").alias("request_id"), F.struct(*stored.columns).alias("row"),
        F.lit(None).cast("string").alias("reason"))
    order, created = F.struct(*LOG_ORDER), F.col("method") == "POST"
    log = first.unionByName(edits).withColumns({
        "day": F.coalesce(F.to_date("received_at"), F.lit(LONG_AGO).cast("date")),
        "after": F.when(F.col("reason").isNull() & F.col("method").isin("POST", "DELETE"), created)})

    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    days = log.groupBy("id", "day").agg(
        F.max_by("after", F.when(F.col("after").isNotNull(), order)).alias("after"))
    opening = days.select(F.col("id").alias("__id"), F.col("day").alias("__day"), F.last("after", True).over(
        before(Window.partitionBy("id").orderBy("day"))).alias("opening"))
    earlier = F.last("after", True).over(before(Window.partitionBy("id", "day").orderBy(*LOG_ORDER)))
    judged = (log.withColumn("exists", earlier)
              .join(opening, F.col("id").eqNullSafe(F.col("__id")) & (F.col("day") == F.col("__day")))
              .withColumn("exists", F.coalesce("exists", "opening", F.lit(False)))
              .withColumn("reason", F.coalesce("reason", F.when(created & F.col("exists"), F.lit("id_exists"))
                                               .when(~created & ~F.col("exists"), F.lit("unknown_id")))))

    folded = judged.where(F.col("reason").isNull()).groupBy("id").agg(
        F.max_by(F.struct("method", "row"), order).alias("last"),
        F.max_by("row", F.when(created, order)).alias("created"),
        *[F.max_by(F.col("row")[c], F.when(F.col("row")[c].isNotNull(), order)).alias(f"__{c}") for c in patched])
    source = {c: F.col("created")[c] for c in fixed} | {c: F.col(f"__{c}") for c in patched}
    changed = folded.where(F.col("last.method") != "DELETE").select(
        *[source.get(c, F.col("last.row")[c]).alias(c) for c in stored.columns])
    failed = judged.where(F.col("reason").isNotNull()).select("request_id", "received_at", "method", "id", "reason")
    return stored.join(touched, same, "left_anti").unionByName(changed), failed


def edit_products(products: DataFrame, requests: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply product edits and deletions; products are created by catalogue loads, not by requests."""
    numbers, bad = _numbers(products, ["base_cost", "size", "weight", "width", "height", "length"])
    texts = {c: field(c) for c in ["name", "category", "cost_profile_id", "product_sku"]}
    known = profiles.select(F.col("id").alias("profile")).distinct()
    log = requests_for(requests, "products", ["PUT", "DELETE"]).withColumn("wanted", field("cost_profile_id"))
    reason = _writes_only(F.when(texts["name"].isNull(), F.lit("missing_name")).when(bad, F.lit("bad_number"))
                          .when(F.col("wanted").isNotNull() & F.col("profile").isNull(), F.lit("unknown_profile")))
    edits = log.join(known, F.col("wanted") == F.col("profile"), "left").select(
        "id", "method", *LOG_ORDER, _record(products, texts | numbers), reason.alias("reason"))
    replaced = {"id", "updated_at", *texts, *numbers}
    return apply_edits(products, edits, fixed=[c for c in products.columns if c not in replaced])


def shared_names(products: DataFrame) -> DataFrame:
    """Names that several products have, with their number."""
    return products.groupBy("name").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > 1)


def edit_cost_profiles(profiles: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply creations, edits and deletions of cost profiles."""
    numbers, bad = _numbers(profiles, ["base_cost", "weight", "width", "height", "length", "overhead_percent"])
    lists = {c: F.coalesce(json_field(c), F.lit("[]")) for c in ["materials", "labor_items"]}
    texts = {c: field(c) for c in ["name", "notes"]}
    reason = _writes_only(F.when(texts["name"].isNull(), F.lit("missing_name")).when(bad, F.lit("bad_number")))
    edits = requests_for(requests, "cost-profiles").select(
        "id", "method", *LOG_ORDER, _record(profiles, texts | numbers | lists), reason.alias("reason"))
    return apply_edits(profiles, edits, fixed=["product_id", "created_at"])


def release_products(products: DataFrame, profiles: DataFrame, before: DataFrame) -> DataFrame:
    """Products without references to profiles that were in ``before`` and are gone."""
    gone = before.select(F.col("id").alias("__gone")).join(profiles, F.col("__gone") == F.col("id"), "left_anti").distinct()
    kept = F.when(F.col("__gone").isNull(), F.col("cost_profile_id"))
    return (products.join(gone, F.col("cost_profile_id") == F.col("__gone"), "left")
            .withColumn("cost_profile_id", kept).select(*products.columns))


def edit_marketplaces(marketplaces: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply creations, edits and deletions of marketplaces; fields may come in camelCase."""
    names = ["name", "short_name", "icon", "color", "countries", "fulfillment_options", "default_fulfillment", "is_active"]
    values = {c: field(c, marketplaces.schema[c].dataType.simpleString(), camel=True) for c in names}
    values["is_active"] = _or_when_created(values["is_active"], F.lit(True))
    reason = _writes_only(F.when(values["name"].isNull() | values["short_name"].isNull(), F.lit("missing_name")))
    edits = requests_for(requests, "marketplaces").select(
        "id", "method", *LOG_ORDER, _record(marketplaces, values), reason.alias("reason"))
    return apply_edits(marketplaces, edits, fixed=["columns", "created_at"])


def _or_when_created(value: Column, default: Column) -> Column:
    return F.when(F.col("method") == "POST", F.coalesce(value, default)).otherwise(value)


def edit_carriers(carriers: DataFrame, requests: DataFrame, route_configs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply creations, edits and deletions of carriers.

    A carrier that is some route's default is never deleted.  An edit without a
    currency keeps the stored one.
    """
    filled = lambda value: F.when((F.col("method") != "POST") | (value != ""), value)  # a creation takes '' as missing
    name = field("name")
    values = {"name": name, "website": field("website"),
              "short_name": _or_when_created(filled(field("short_name", camel=True)), F.upper(F.substring(name, 1, 3))),
              "currency": _or_when_created(filled(field("currency")), F.lit("USD")),
              "is_default": _or_when_created(field("is_default", "boolean", True), F.lit(False)),
              "is_active": _or_when_created(field("is_active", "boolean", True), F.lit(True))}
    defaults = route_configs.select(F.col("default_carrier_id").alias("default_of")).distinct()
    reason = F.coalesce(
        _writes_only(F.when(name.isNull() | values["short_name"].isNull(), F.lit("missing_name"))),
        F.when((F.col("method") == "DELETE") & F.col("default_of").isNotNull(), F.lit("default_carrier")))
    edits = requests_for(requests, "carriers").join(defaults, F.col("id") == F.col("default_of"), "left").select(
        "id", "method", *LOG_ORDER, _record(carriers, values), reason.alias("reason"))
    return apply_edits(carriers, edits, fixed=["created_at"], patched=["currency"])


def no_carriers(requests: DataFrame) -> DataFrame:
    """An empty carrier table."""
    return requests.sparkSession.createDataFrame([], table_schema("carriers"))


def edit_profit_configs(configs: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace or remove whole profit configurations by marketplace code."""
    text = lambda name: F.nullif(field(name, camel=True), F.lit(""))
    log = requests_for(requests, "profit-configs", ["POST", "DELETE"]).withColumn(
        "marketplace_code", F.when(F.col("method") == "DELETE", F.col("id")).otherwise(text("marketplace_code")))
    reason = F.coalesce(_writes_only(F.lit(None).cast("string")),
                        F.when(F.col("marketplace_code").isNull(), F.lit("missing_code")))
    values = {"marketplace_code": F.col("marketplace_code"), "marketplace_name": text("marketplace_name"),
              "currency": F.coalesce(text("currency"), F.lit("USD")),
              "fba_config": F.coalesce(json_field("fba_config", True), F.lit("{}")),
              "fbm_config": F.coalesce(json_field("fbm_config", True), F.lit("{}")),
              "gst_config": json_field("gst_config", True),
              "is_active": F.coalesce(field("is_active", "boolean", True), F.lit(True))}
    edits = log.select("marketplace_code", "id", "method", *LOG_ORDER, _record(configs, values), reason.alias("reason"))
    good = edits.where(F.col("reason").isNull())
    last = last_per_key(good.select("marketplace_code", "method", "row", *LOG_ORDER), ["marketplace_code"], LOG_ORDER)
    untouched = configs.join(last.select("marketplace_code"), "marketplace_code", "left_anti")
    return (untouched.select(*configs.columns).unionByName(last.where(F.col("method") == "POST").select("row.*")),
            edits.where(F.col("reason").isNotNull()).select("request_id", "received_at", "method", "id", "reason"))


def replay_settings(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The settings (key, value as JSON text) and the single row of labor
    settings, with the request that set each.

    A labor number that is no number or doesn't fit its column is stored as NULL.
    """
    log = requests_for(requests, "settings", ["PUT", "DELETE"]).where(
        F.col("id").isNotNull() & ((F.col("method") == "DELETE") | F.col("document").isNotNull()))
    last = last_per_key(log.select(F.col("id").alias("key"), "method", json_value().alias("value"), *LOG_ORDER),
                        ["key"], LOG_ORDER)
    settings = last.where(F.col("method") == "PUT").select("key", "value", "request_id", F.col("received_at").alias("updated_at"))
    number = lambda name, dtype: field(name).try_cast(dtype)
    posts = requests_for(requests, "labor-settings", ["POST"]).where(F.col("document").isNotNull()).select(
        "request_id", F.col("received_at").alias("updated_at"),
        number("default_hourly_rate", "decimal(10,4)").alias("default_hourly_rate"),
        F.coalesce(F.nullif(field("currency"), F.lit("")), F.lit("USD")).alias("currency"),
        F.when(field("overhead_percent").isNull(), F.lit(0).cast("decimal(6,4)"))
        .otherwise(number("overhead_percent", "decimal(6,4)")).alias("overhead_percent"))
    return settings, posts.orderBy(F.desc("updated_at"), F.desc("request_id")).limit(1)


def json_value() -> Column:
    """The body's ``value`` as JSON text, kept even when it is empty text."""
    return F.to_json(field("value", "variant"))
