"""Table upkeep: keyed merges with per-column rules, updates by id, inserts
with defaults, schema conformance, request-field normalisation, config folds
and full refreshes.

The keyed merge gives the same table as applying the batch rows one after
another in ``seq`` order, but as one grouped aggregate over the union of the
stored rows and the batch:

* **replace** columns take the last value, even NULL;
* **patch** columns take the last non-NULL value;
* **insert-only** columns keep the stored value, or the first batch value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.ids import stable_uuid
from sellerlake.functions.text import is_blank
from sellerlake.operators.common import first_value, patch_value, replace_value, with_position
from sellerlake.schemas import TABLE_DDL, column_names


def _lit_typed(value, dtype) -> Column:
    return F.lit(value).cast(dtype)


def merge_keyed(target: DataFrame, batch: DataFrame, key: Sequence[str], *, replace: Sequence[str] = (),
                patch: Sequence[str] = (), insert_only: Sequence[str] = (), defaults: Mapping | None = None,
                now: str | None = None, seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Upsert ``batch`` into ``target`` on ``key``.

    ``defaults`` fill NULL batch values before the rules apply (so a NULL
    replaced by a default is stored as the default).  Columns of ``target``
    not named are kept; a new row gets NULL for them, a generated ``id`` and
    ``created_at = updated_at = now`` where the table has those columns.
    A value that the column's type cannot hold counts as NULL.
    Returns the next table and one row per touched key with ``outcome``
    ('inserted' or 'updated') and ``unfit``, the columns whose values in the
    key's last batch row did not fit.  Rows with a NULL key part are not merged.
    """
    defaults = dict(defaults or {})
    types = dict(target.dtypes)
    named = list(replace) + list(patch) + list(insert_only)
    b = batch
    for c in key:
        b = b.where(F.col(c).isNotNull())
    unfit = [F.when(F.col(c).isNotNull() & F.col(c).try_cast(types[c]).isNull(), F.lit(c)) for c in named]
    b = b.select(F.lit(1).alias("__src"), F.col(seq).alias("__seq"), *key,
                 F.array_compact(F.array(*unfit)).cast("array<string>").alias("__unfit"),
                 *[(F.coalesce(F.col(c), _lit_typed(defaults[c], types[c])) if c in defaults else F.col(c))
                   .try_cast(types[c]).alias(c) for c in named])
    seq_type = dict(batch.dtypes)[seq]
    others = [c for c in target.columns if c not in set(key) | set(named)]
    stored = target.select(F.lit(0).alias("__src"), F.lit(None).cast(seq_type).alias("__seq"), *key,
                           F.array().cast("array<string>").alias("__unfit"), *named,
                           F.struct(*others).alias("__rest") if others else F.lit(None).alias("__rest"))
    b = b.withColumn("__rest", F.lit(None).cast(stored.schema["__rest"].dataType))
    order = F.struct("__src", "__seq")
    folded = stored.unionByName(b).groupBy(*key).agg(
        F.min("__src").alias("__first_src"), F.max("__src").alias("__last_src"),
        replace_value("__unfit", order).alias("__unfit"),
        *[replace_value(c, order).alias(c) for c in replace],
        *[patch_value(c, order).alias(c) for c in patch],
        *[first_value(c, order).alias(c) for c in insert_only],
        F.max("__rest").alias("__rest"))
    new = F.col("__first_src") == 1
    touched = F.col("__last_src") == 1
    ts = F.lit(now).cast("timestamp_ntz") if now else None
    cols = []
    for c in target.columns:
        if c in key or c in named:
            cols.append(F.col(c))
        elif c == "id":
            cols.append(F.when(new, stable_uuid(F.lit(now), *[F.col(k) for k in key]))
                        .otherwise(F.col("__rest.id")).alias("id"))
        elif c == "created_at" and ts is not None:
            cols.append(F.when(new, ts).otherwise(F.col("__rest.created_at")).alias(c))
        elif c == "updated_at" and ts is not None:
            cols.append(F.when(touched, ts).otherwise(F.col("__rest.updated_at")).alias(c))
        else:
            cols.append(F.col(f"__rest.{c}").alias(c))
    out = folded.select(*cols, "__unfit", F.when(new, F.lit("inserted")).when(touched, F.lit("updated")).alias("__outcome"))
    outcome = out.where(F.col("__outcome").isNotNull()).select(
        *key, F.col("__outcome").alias("outcome"), F.col("__unfit").alias("unfit"))
    # NULL-key rows never conflict; they stay as stored.
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    kept = target.where(null_key)
    return out.where(~null_key).drop("__outcome", "__unfit").unionByName(kept), outcome


def update_rows(target: DataFrame, changes: DataFrame, *, patch: Sequence[str] = (),
                replace: Sequence[str] = (), replace_defaults: Mapping | None = None,
                now: str | None = None, seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Update rows by ``id``, never inserting.

    ``patch`` columns keep the stored value when the change gives NULL;
    ``replace`` columns take the change's value, an omitted (NULL) one
    becoming NULL or its ``replace_defaults`` entry.  Several changes to one
    id apply in ``seq`` order.  Returns the next table and the unknown ids.
    """
    known = target.select("id")
    unknown = changes.select("id").distinct().join(known, "id", "left_anti")
    valid = changes.join(known, "id", "left_semi")
    nxt, _ = merge_keyed(target, valid, ["id"], replace=replace, patch=patch,
                         defaults=replace_defaults, now=now, seq=seq)
    return nxt, unknown


def append_rows(target: DataFrame, rows: DataFrame, key: Sequence[str], *, defaults: Mapping | None = None,
                now: str, seq: str = "seq") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plain inserts with generated ids, timestamps and defaults.

    A row whose key already exists (in ``target`` or earlier in ``rows``) is
    rejected.  Returns the next table, the rejected rows with a reason, and
    one import-log row (inserted, rejected).
    """
    defaults = dict(defaults or {})
    types = dict(target.dtypes)
    ts = F.lit(now).cast("timestamp_ntz")
    first = rows.groupBy(*key).agg(F.min(seq).alias("__first"))
    ranked = rows.join(first, list(key), "left")
    existing = target.select(*key).distinct().withColumn("__exists", F.lit(True))
    checked = ranked.join(existing, list(key), "left")
    reason = (F.when(F.col("__exists"), F.lit("duplicate key"))
              .when(F.col(seq) != F.col("__first"), F.lit("duplicate key in batch")))
    checked = checked.withColumn("reason", reason)
    accepted = checked.where(F.col("reason").isNull())
    cols = []
    for c in target.columns:
        if c == "id":
            cols.append(stable_uuid(F.lit(now), *[F.col(k) for k in key]).alias("id"))
        elif c in ("created_at", "updated_at"):
            cols.append(ts.alias(c))
        elif c in rows.columns:
            value = F.col(c)
            if c in defaults:
                value = F.coalesce(value, _lit_typed(defaults[c], types[c]))
            cols.append(value.cast(types[c]).alias(c))
        elif c in defaults:
            cols.append(_lit_typed(defaults[c], types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    nxt = target.unionByName(accepted.select(*cols))
    rejected = checked.where(F.col("reason").isNotNull()).drop("__first", "__exists")
    log = checked.agg(F.count_if(F.col("reason").isNull()).alias("inserted"),
                      F.count_if(F.col("reason").isNotNull()).alias("rejected")).select(
        F.lit(now).cast("timestamp_ntz").alias("timestamp"), "inserted", "rejected")
    return nxt, rejected, log


# Columns added when bringing older data to the current shape: type and default.
CURRENT_COLUMNS = {
    "listings": {"sku": ("string", None), "asin": ("string", None), "listing_price": ("decimal(10,2)", None),
                 "status": ("string", "active"), "fulfillment_type": ("string", None)},
    "category_column_defaults": {"column_defaults": ("string", "{}"), "target_margin": ("decimal(5,2)", 30)},
    "shipping_carriers": {"currency": ("string", "USD")},
    "products": {"weight": ("decimal(10,3)", None), "width": ("decimal(10,2)", None),
                 "height": ("decimal(10,2)", None), "length": ("decimal(10,2)", None),
                 "cost_profile_id": ("string", None)},
    "cost_profiles": {"base_cost": ("decimal(12,4)", None), "weight": ("decimal(10,3)", None),
                      "width": ("decimal(10,2)", None), "height": ("decimal(10,2)", None),
                      "length": ("decimal(10,2)", None)},
}
# Legacy column names and their current names.
RENAMED_COLUMNS = {"category_column_defaults": {"column_values": "column_defaults"}}


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename legacy columns (only when the new name is absent) and add missing
    current columns with their defaults; existing columns are cast to the
    current type."""
    out = df
    for old, new in RENAMED_COLUMNS.get(table, {}).items():
        if old in out.columns and new not in out.columns:
            out = out.withColumnRenamed(old, new)
    for column, (dtype, default) in CURRENT_COLUMNS.get(table, {}).items():
        if column not in out.columns:
            out = out.withColumn(column, F.lit(default).cast(dtype))
        else:
            out = out.withColumn(column, F.col(column).cast(dtype))
    if table in TABLE_DDL:
        current = column_names(table)
        out = out.select(*[c for c in current if c in out.columns],
                         *[c for c in out.columns if c not in current])
    return out


def _is_set(value: Column, dtype: str) -> Column:
    """Neither NULL nor its type's empty value."""
    if dtype == "string":
        return ~is_blank(value)
    if dtype == "boolean":
        return value
    number = dtype.startswith("decimal") or dtype in ("tinyint", "smallint", "int", "bigint", "float", "double")
    return value != 0 if number else value.isNotNull()


def normalize_fields(df: DataFrame, fields: Mapping[str, tuple], keep: Sequence[str] = ()) -> DataFrame:
    """Read each field by its snake_case name, else its camelCase name, else a default.

    ``fields`` maps a snake_case name to ``(default, empty_falls_through)``:
    with ``empty_falls_through`` an empty string, the number 0 or the boolean
    false also falls through to the next source (the texts '0' and 'false' do not); otherwise only NULL does.  Absent source
    columns count as NULL.  ``keep`` columns are passed through first.
    """
    out, types = [], dict(df.dtypes)
    for snake, (default, empty_falls) in fields.items():
        head, *rest = snake.split("_")
        camel = head + "".join(p.capitalize() for p in rest)
        sources = [F.col(c) for c in (snake, camel) if c in df.columns]
        if empty_falls:
            sources = [F.when(_is_set(F.col(c), types[c]), F.col(c)) for c in (snake, camel) if c in types]
        value = F.coalesce(*sources, F.lit(default)) if sources else F.lit(default)
        out.append(value.alias(snake))
    return df.select(*keep, *out)


def fold_to_map(df: DataFrame, key: str, value: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Fold keyed rows into one map per ``by`` group (keys must be unique)."""
    v = F.col(value) if isinstance(value, str) else value
    agg = F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(key), v))))
    return df.groupBy(*by).agg(agg.alias("map")) if by else df.agg(agg.alias("map"))


def active_country_configs(configs: DataFrame) -> DataFrame:
    """Active profit configurations, one per marketplace code, folded into one
    document keyed by code: name, currency, fba and fbm (default ``{}``) and
    gst (default NULL)."""
    active = configs.where(F.col("is_active"))
    latest = active.groupBy("marketplace_code").agg(
        F.max_by(F.struct("marketplace_name", "currency", "fba_config", "fbm_config", "gst_config"),
                 F.struct("updated_at", "id")).alias("c"))
    doc = F.struct(F.col("c.marketplace_name").alias("name"), F.col("c.currency").alias("currency"),
                   F.coalesce("c.fba_config", F.lit("{}")).alias("fba"),
                   F.coalesce("c.fbm_config", F.lit("{}")).alias("fbm"),
                   F.col("c.gst_config").alias("gst"))
    return fold_to_map(latest.select("marketplace_code", doc.alias("config")), "marketplace_code", "config") \
        .select(F.coalesce("map", F.create_map().cast(
            "map<string,struct<name:string,currency:string,fba:string,fbm:string,gst:string>>")).alias("configs"))


def replace_tables(tables: Mapping[str, DataFrame], emptied: Sequence[str],
                   fresh: Mapping[str, DataFrame] | None = None) -> tuple[dict, DataFrame]:
    """Full refresh: the ``emptied`` tables lose their rows and get those that
    ``fresh`` has for them, if any; the rest are kept as they are.  Returns the
    next tables and a per-table count of rows before and after."""
    fresh = fresh or {}
    nxt = {name: fresh[name].select(*df.columns) if name in emptied and name in fresh
           else df.limit(0) if name in emptied else df for name, df in tables.items()}
    counts = [df.agg(F.count(F.lit(1)).alias("rows_before")).select(
        F.lit(name).alias("table_name"), "rows_before",
        nxt[name].select(F.count(F.lit(1))).scalar().alias("rows_after")) for name, df in tables.items()]
    return nxt, reduce(DataFrame.unionByName, counts)


def lookup_keys(keys: DataFrame, df: DataFrame, on: Sequence[str], order: Sequence[Column] = (),
                upper: Sequence[str] = ()) -> DataFrame:
    """Find the row for each key, with ``found`` instead of a not-found error.

    Columns in ``upper`` are compared upper-cased (currency codes).  When the
    key is partial and several rows match, the first in ``order`` (then the
    remaining columns) is returned, one row per key.
    """
    k = keys.select(*[F.upper(F.col(c)).alias(c) if c in upper else F.col(c) for c in on]).distinct()
    d = df.select(*[F.upper(F.col(c)).alias(f"__k_{c}") if c in upper else F.col(c).alias(f"__k_{c}")
                    for c in on], *df.columns)
    values = [c for c in d.columns if not c.startswith("__k_")]
    picked = d.groupBy(*[f"__k_{c}" for c in on]).agg(
        F.min_by(F.struct(*values), F.struct(*order, *[F.col(c) for c in values if c not in on][:1]))
        .alias("__row"))
    joined = k.join(picked, [k[c] == picked[f"__k_{c}"] for c in on], "left")
    return joined.select(*[k[c] for c in on], F.col("__row").isNotNull().alias("found"),
                         *[F.col("__row")[c].alias(c) for c in values if c not in on])


def split_valid(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Separate rows with a NULL or empty required field; rejected rows get a
    ``reject_reason`` naming the first missing field."""
    reason = None
    for c in required:
        cond = is_blank(F.col(c).cast("string"))
        reason = F.when(cond, F.lit(f"missing {c}")) if reason is None else reason.when(cond, F.lit(f"missing {c}"))
    flagged = df.withColumn("reject_reason", reason if reason is not None else F.lit(None).cast("string"))
    return (flagged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            flagged.where(F.col("reject_reason").isNotNull()))


def merge_report(outcomes: DataFrame, rejected: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Inserted, updated, skipped, rejected and total counts of a load, from the
    ``outcome`` column a merge emits (and the rows it rejected), per group of ``by``."""
    rows = outcomes.select(*by, "outcome")
    if rejected is not None:
        rows = rows.unionByName(rejected.select(*by, F.lit("rejected").alias("outcome")))
    return rows.groupBy(*by).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("inserted", "updated", "skipped", "rejected")],
        F.count("outcome").alias("total"))


def delete_rows(target: DataFrame, keys: DataFrame, on: Sequence[str],
                protect: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Delete rows matching ``keys`` on the given (full or partial) key columns.

    Rows for which ``protect`` is true are never deleted.  Returns the kept
    rows and one row with the number deleted.
    """
    k = keys.select(*on).distinct()
    doomed = target.join(k, list(on), "left_semi")
    if protect is not None:
        doomed = doomed.where(~protect)
    kept = target.join(k, list(on), "left_anti")
    if protect is not None:
        kept = kept.unionByName(target.join(k, list(on), "left_semi").where(protect))
    return kept, doomed.agg(F.count(F.lit(1)).alias("deleted"))


# Usual order of each table's full export: (column, descending, nulls first).
EXPORT_ORDERS = {
    "marketplaces": [("name", False, False)],
    "shipping_carriers": [("name", False, False)],
    "shipping_routes": [("name", False, False)],
    "raw_materials": [("name", False, False)],
    "labor_types": [("name", False, False)],
    "exchange_rates": [("currency_code", False, False)],
    "marketplace_profit_configs": [("marketplace_code", False, False)],
    "category_column_defaults": [("category", False, False)],
    "sku_master": [("sku", False, False)],
    "amz_fbm_overrides": [("updated_at", True, True)],
    "expenses": [("marketplace_code", False, False), ("fulfillment_type", False, False),
                 ("period_start", True, True)],
}


def sorted_export(df: DataFrame, table: str, tie_breaker: str = "id") -> DataFrame:
    """A whole table ranked in its usual order (``position`` from 1); NULL
    placement is explicit, and ``tie_breaker`` makes the order total."""
    order = []
    for column, desc, nulls_first in EXPORT_ORDERS[table]:
        c = F.col(column)
        order.append((c.desc_nulls_first() if nulls_first else c.desc_nulls_last()) if desc
                     else (c.asc_nulls_first() if nulls_first else c.asc_nulls_last()))
    if tie_breaker in df.columns:
        order.append(F.col(tie_breaker).asc())
    return with_position(df, order)


def default_short_name(name: Column) -> Column:
    """A carrier's short name when none is given: its first three characters, upper-cased."""
    return F.upper(F.substring(name, 1, 3))


def delete_with_dependents(name: str, rows: DataFrame, doomed: DataFrame,
                           dependents: dict[str, tuple[DataFrame, str]]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows by ``id`` together with the rows of other tables that refer to them.

    ``dependents`` maps a table's name to its rows and the column that refers
    to ``rows``; NULL and unknown references stay.  Returns the next version of
    every table and, per table, the rows before and the rows deleted.
    """
    ids = doomed.select(F.col("id").alias("__gone")).distinct()
    tables, counts = {}, []
    for table, (df, column) in {name: (rows, "id"), **dependents}.items():
        marked = df.join(ids, df[column] == ids["__gone"], "left")
        tables[table] = marked.where(F.col("__gone").isNull()).select(*[df[c] for c in df.columns])
        counts.append(marked.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_before"),
                                 F.count("__gone").alias("rows_deleted")))
    return tables, reduce(DataFrame.unionByName, counts)
