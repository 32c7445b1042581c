"""The transaction ledger: normalise raw uploads, fold them by transaction id,
and read the ledger back as pages, filters, statistics and audits.

Raw rows (``ledger_rows``) arrive in uploads; arrival order is
(received_at, upload_id, position).  A row is rejected when its id is NULL or
empty, or its time text is present but not strict ISO 8601.  Each accepted
transaction id keeps its last accepted row whole.  Rows delivered twice are
identical, so they collapse in every fold without a separate de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import is_invalid_time_text, local_day, parse_iso_instant
from sellerlake.functions.text import camel_case, is_blank
from sellerlake.operators.common import count_column, last_per_key, top_k_per_group, with_position
from sellerlake.schemas import LEDGER_COLUMNS, LEDGER_MONEY_COLUMNS, MONEY, UPLOAD_ORDER

#: Rows that the API returns at a time.
PAGE_ROWS = 50_000


def rejection_reason(rows: DataFrame) -> Column:
    """Why a raw row is refused: ``missing_id``, ``invalid_date`` or NULL."""
    return (F.when(is_blank(F.col("transaction_id")), F.lit("missing_id"))
            .when(is_invalid_time_text(F.col("transaction_date")), F.lit("invalid_date")))


def normalize_uploads(rows: DataFrame) -> DataFrame:
    """Raw upload rows with ledger types and the local day, plus ``reject_reason``.

    Keeps ``upload_id``, ``position`` and ``received_at`` for ordering.  NULL
    quantity and money become 0; other numbers are rounded half up to the
    stored scale.  The supplied ``date_only`` is ignored.
    """
    utc = parse_iso_instant(F.col("transaction_date"))
    typed = {
        "transaction_date": utc,
        "date_only": local_day(utc, F.col("marketplace_code")),
        "quantity": F.when(F.col("quantity").isNull(), F.lit(0)).otherwise(
            F.col("quantity").try_cast("int")),
    }
    for c in LEDGER_MONEY_COLUMNS:
        typed[c] = F.when(F.col(c).isNull(), F.lit(0).cast(MONEY)).otherwise(F.col(c).try_cast(MONEY))
    flagged = rows.withColumn("reject_reason", rejection_reason(rows))
    return flagged.withColumns(typed).select(*UPLOAD_ORDER, *LEDGER_COLUMNS, "reject_reason")


def accepted_rows(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("reject_reason").isNull()).drop("reject_reason")


def fold_transactions(accepted: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One row per transaction id: its last accepted row in arrival order, whole."""
    folded = last_per_key(accepted, ["transaction_id"], UPLOAD_ORDER)
    return folded if keep_arrival else folded.select(*LEDGER_COLUMNS)


def merge_transactions(ledger: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """Upsert accepted rows into an existing ledger by transaction id.

    The batch always wins over stored rows (stored rows sort before every
    arrival), whatever month the stored row sits in, so a corrected row can
    move between month partitions.
    """
    batch = accepted.select(F.lit(1).alias("__src"), *UPLOAD_ORDER, *LEDGER_COLUMNS)
    if ledger is not None:
        stored = ledger.select(F.lit(0).alias("__src"),
                               F.lit(None).cast("timestamp_ntz").alias("received_at"),
                               F.lit(None).cast("bigint").alias("upload_id"),
                               F.lit(None).cast("int").alias("position"),
                               *LEDGER_COLUMNS)
        batch = stored.unionByName(batch)
    folded = last_per_key(batch, ["transaction_id"], ["__src", *UPLOAD_ORDER])
    return folded.select(*LEDGER_COLUMNS)


def build_ledger(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The ledger that loading every raw row in arrival order produces.

    Rejected rows take part in the fold with a NULL ordering, which
    ``max_by`` skips, instead of being filtered out first: a filter would be
    pushed below the projection and evaluate the time parsing twice.
    ``columns`` limits the ledger to the columns a query needs (plus
    ``transaction_id``): the winning row is carried through the shuffle as a
    struct, which Spark cannot prune afterwards, so naming them here keeps
    unread columns out of the scan and the shuffle.
    """
    return fold_accepted(normalize_uploads(rows), columns)


def fold_accepted(normalized: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The last row without a ``reject_reason`` per transaction id (see ``build_ledger``)."""
    values = [c for c in LEDGER_COLUMNS if c != "transaction_id" and (columns is None or c in columns)]
    order = F.when(F.col("reject_reason").isNull(), F.struct(*UPLOAD_ORDER))
    folded = normalized.groupBy("transaction_id").agg(
        F.max_by(F.struct(*values), order).alias("__row"))
    return (folded.where(F.col("__row").isNotNull())
            .select("transaction_id", *[F.col("__row")[c].alias(c) for c in values]))


def distinct_deliveries(rows: DataFrame) -> DataFrame:
    """One row per (upload_id, position); copies of a delivery are identical."""
    return rows.dropDuplicates(["upload_id", "position"])


def local_dates(rows: DataFrame) -> DataFrame:
    """Every distinct raw row with its UTC instant and marketplace-local day."""
    utc = parse_iso_instant(F.col("transaction_date"))
    return distinct_deliveries(rows.select("upload_id", "position", "marketplace_code",
                                           "transaction_date")).select(
        "upload_id", "position", "marketplace_code",
        utc.alias("transaction_utc"), local_day(utc, F.col("marketplace_code")).alias("date_only"))


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Distinct raw rows the ledger refuses, with the reason."""
    narrow = rows.select("upload_id", "position", "transaction_id", "transaction_date")
    return (distinct_deliveries(narrow)
            .withColumn("reason", rejection_reason(narrow))
            .where(F.col("reason").isNotNull()))


def upload_report(rows: DataFrame) -> DataFrame:
    """Per upload: rows received, new transactions inserted, updates applied, rejects.

    ``inserted`` counts accepted ids that no earlier upload accepted; an id
    repeated inside one new upload is one insert and one update.
    """
    narrow = distinct_deliveries(rows.select(
        "upload_id", "position", "received_at", "transaction_id", "transaction_date"))
    flagged = narrow.withColumn("__ok", rejection_reason(narrow).isNull())
    first_upload = (flagged.where("__ok")
                    .groupBy("transaction_id")
                    .agg(F.min_by("upload_id", F.struct("received_at", "upload_id")).alias("upload_id"))
                    .groupBy("upload_id").agg(F.count(F.lit(1)).alias("inserted")))
    per_upload = flagged.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("__ok").alias("accepted"))
    return (per_upload.join(first_upload, "upload_id", "left")
            .select("upload_id", "received",
                    F.coalesce("inserted", F.lit(0)).alias("inserted"),
                    (F.col("accepted") - F.coalesce("inserted", F.lit(0))).alias("updated"),
                    (F.col("received") - F.col("accepted")).alias("rejected")))


def transaction_stats(ledger: DataFrame) -> DataFrame:
    """Row count and first and last local day; an empty ledger gives 0, NULL, NULL."""
    return ledger.agg(F.count(F.lit(1)).alias("total"),
                      F.min("date_only").alias("min_date"),
                      F.max("date_only").alias("max_date"))


def transaction_stats_by_marketplace(ledger: DataFrame) -> DataFrame:
    """The same statistics per exact marketplace code; NULL is its own group."""
    return ledger.groupBy("marketplace_code").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("date_only").alias("min_date"),
        F.max("date_only").alias("max_date"))


API_NAMES = {c: camel_case(c) for c in LEDGER_COLUMNS} | {
    "transaction_id": "id", "transaction_date": "date"}


def to_api_names(ledger: DataFrame) -> DataFrame:
    """Rename ledger columns to the API's camelCase field names."""
    return ledger.select(*[F.col(c).alias(API_NAMES[c]) for c in LEDGER_COLUMNS])


def filter_transactions(ledger: DataFrame, start: str | None = None, end: str | None = None,
                        marketplace: str | None = None) -> DataFrame:
    """Inclusive local-day bounds and exact marketplace code; absent filters drop out.

    On a stored ledger partitioned by ``month`` the bounds are also applied to
    the partition column, so only the months in range are scanned.
    """
    cond = F.lit(True)
    has_month = "month" in ledger.columns
    if start:
        cond = cond & (F.col("date_only") >= F.lit(start).cast("date"))
        if has_month:
            cond = cond & (F.col("month") >= F.trunc(F.lit(start).cast("date"), "month"))
    if end:
        cond = cond & (F.col("date_only") <= F.lit(end).cast("date"))
        if has_month:
            cond = cond & (F.col("month") <= F.trunc(F.lit(end).cast("date"), "month"))
    if marketplace:
        cond = cond & (F.col("marketplace_code") == F.lit(marketplace))
    return ledger.where(cond)


def page_transactions(ledger: DataFrame, limit: int = PAGE_ROWS, offset: int = 0,
                      total: Column | None = None) -> DataFrame:
    """One page, newest local day first (undated rows first), then id; with the total.

    One task merges the top ``offset + limit`` rows of every partition.  Of a
    ledger with many partitions, pass only the rows up to the page's end, which
    :func:`numbered_pages` finds from days and ids alone.  ``total`` is
    the unpaged row count; by default it is counted from ``ledger`` (pass a
    cheaper equivalent, such as :func:`ledger_size`, when the ledger is
    computed rather than stored).
    """
    order = [F.col("date_only").desc_nulls_first(), F.col("transaction_id").asc()]
    top = ledger.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    page = ranked.where(F.col("position") > offset)
    total_count = count_column(ledger, "total_count") if total is None else total.alias("total_count")
    return page.select("position", *[F.col(c).alias(API_NAMES[c]) for c in LEDGER_COLUMNS], total_count)


def numbered_pages(ledger: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Every row with its ``position`` in the order of :func:`page_transactions` and its ``page``, both from 1."""
    order = [F.col("date_only").desc_nulls_first(), F.col("transaction_id").asc()]
    return with_position(ledger, order, dtype="bigint").withColumn("page", F.expr(f"(position - 1) div {page_rows} + 1"))


def page_index(pages: DataFrame) -> DataFrame:
    """Per page its number of rows and the day and id of its first and last row."""
    ends = pages.groupBy("page").agg(
        F.count(F.lit(1)).alias("rows"), *[pick(F.struct("date_only", "transaction_id"), "position").alias(name)
                                           for name, pick in (("first", F.min_by), ("last", F.max_by))])
    return ends.select("page", "rows", F.col("first.date_only").alias("first_day"), F.col("first.transaction_id").alias("first_id"),
                       F.col("last.date_only").alias("last_day"), F.col("last.transaction_id").alias("last_id"))


def ledger_size(rows: DataFrame) -> Column:
    """The number of rows the ledger built from ``rows`` has (its distinct
    accepted transaction ids), as a scalar column; it reads only the id and
    time columns and needs no fold of whole rows."""
    narrow = rows.select("transaction_id", "transaction_date")
    accepted = narrow.where(rejection_reason(narrow).isNull())
    return accepted.select(F.count_distinct("transaction_id")).scalar()


def retract_files(ledger: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """The ledger without rows whose (last written) file is one of ``file_names``.

    Rows with a NULL file name stay; earlier versions are not restored.
    """
    return ledger.where(F.col("file_name").isNull() | ~F.col("file_name").isin(list(file_names)))


def corrections(rows: DataFrame) -> DataFrame:
    """Transactions with two or more accepted versions: count, first and last upload,
    first and last total, and whether the local day changed.

    Only the columns the audit reads are de-duplicated and shuffled.
    """
    narrow = distinct_deliveries(rows.select(*UPLOAD_ORDER, "transaction_id", "transaction_date",
                                             "marketplace_code", "total"))
    utc = parse_iso_instant(F.col("transaction_date"))
    acc = narrow.where(rejection_reason(narrow).isNull()).select(
        *UPLOAD_ORDER, "transaction_id",
        local_day(utc, F.col("marketplace_code")).alias("date_only"),
        F.when(F.col("total").isNull(), F.lit(0).cast(MONEY)).otherwise(F.col("total").try_cast(MONEY))
        .alias("total"))
    order = F.struct(*UPLOAD_ORDER)
    out = acc.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("upload_id", "total", "date_only"), order).alias("__first"),
        F.max_by(F.struct("upload_id", "total", "date_only"), order).alias("__last"))
    return out.where(F.col("versions") >= 2).select(
        "transaction_id", "versions",
        F.col("__first.upload_id").alias("first_upload_id"),
        F.col("__last.upload_id").alias("last_upload_id"),
        F.col("__first.total").alias("first_total"),
        F.col("__last.total").alias("last_total"),
        (~F.col("__first.date_only").eqNullSafe(F.col("__last.date_only"))).alias("day_changed"))


def daily_summary(ledger: DataFrame) -> DataFrame:
    """Per exact marketplace code and local day: rows, units and money sums."""
    sums = [F.sum(c).cast("decimal(28,4)").alias(c)
            for c in ["product_sales", "selling_fees", "fba_fees", "vat", "total"]]
    return ledger.groupBy("marketplace_code", "date_only").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("quantity"), *sums)


def top_skus(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Per marketplace code, the ``k`` SKUs with the highest net product sales."""
    per_sku = (ledger.where(F.col("marketplace_code").isNotNull() & ~is_blank(F.col("sku")))
               .groupBy("marketplace_code", "sku")
               .agg(F.sum("product_sales").cast("decimal(28,4)").alias("product_sales"),
                    F.sum("quantity").cast("bigint").alias("quantity")))
    ranked = top_k_per_group(per_sku, ["marketplace_code"],
                             [F.col("product_sales").desc(), F.col("sku").asc()], k)
    return ranked.select("marketplace_code", "rank", "sku", "product_sales", "quantity")


def late_rows(rows: DataFrame, days: int = 30) -> DataFrame:
    """Accepted raw rows whose local day is more than ``days`` before their arrival day."""
    acc = accepted_rows(normalize_uploads(rows)).where(F.col("date_only").isNotNull())
    lag = F.date_diff(F.to_date("received_at"), F.col("date_only"))
    return (acc.select("upload_id", "position", "transaction_id", "date_only", "received_at",
                       lag.alias("lag_days"))
            .where(F.col("lag_days") > days)
            .dropDuplicates(["upload_id", "position"]))


def distinct_orders_by_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-empty order ids per marketplace code and local month.

    HyperLogLog++ sketches merge map-side, so no order id is shuffled; with
    ``rsd=0.01`` the estimate stays well inside a 5% error.
    """
    base = ledger.where(F.col("marketplace_code").isNotNull() & F.col("date_only").isNotNull())
    order = F.when(~is_blank(F.col("order_id")), F.col("order_id"))
    return (base.groupBy("marketplace_code", F.trunc("date_only", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(order, rsd).alias("orders")))


def sales_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of order sales per marketplace code.

    ``percentile_approx`` merges bounded summaries; its rank error is at most
    ``1/accuracy`` of the group size.
    """
    orders = ledger.where((F.col("type") == "Order") & F.col("marketplace_code").isNotNull())
    sales = F.col("product_sales").cast("double")
    return orders.groupBy("marketplace_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(sales, 0.5, accuracy).alias("p50"),
        F.percentile_approx(sales, 0.95, accuracy).alias("p95"))


def import_log(rows: DataFrame) -> DataFrame:
    """One entry per upload: arrival time, distinct rows and distinct file names."""
    d = distinct_deliveries(rows.select("upload_id", "position", "received_at", "file_name"))
    return d.groupBy("upload_id").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(~is_blank(F.col("file_name")), F.col("file_name"))).alias("files"))


def recent_imports(log: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest log entries, newest first."""
    order = [F.col("received_at").desc_nulls_first(), F.col("upload_id").desc()]
    top = log.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "upload_id", "received_at", "rows", "files")


def sku_sales_span(ledger: DataFrame) -> DataFrame:
    """Per SKU: first and last local day of an order, order rows and units."""
    orders = ledger.where((F.col("type") == "Order") & ~is_blank(F.col("sku")))
    return orders.groupBy("sku").agg(
        F.min("date_only").alias("first_day"), F.max("date_only").alias("last_day"),
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units"))


def row_digest(rows: DataFrame) -> Column:
    """SHA-256 of all values of a row, equal for equal rows only: each value has its length before it, NULL has none."""
    # Adding zero makes -0.0 the 0.0 that it equals.
    texts = [(F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string") for c, kind in rows.dtypes]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def duplicate_deliveries(rows: DataFrame) -> DataFrame:
    """Deliveries seen more than once, and whether every copy is identical.

    Copies are compared by digest, so no whole row is kept or moved.
    """
    digests = rows.select("upload_id", "position", F.unhex(row_digest(rows)).alias("__digest"))
    return (digests.groupBy("upload_id", "position")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("__digest").alias("__least"), F.max("__digest").alias("__most"))
            .where(F.col("copies") > 1)
            .select("upload_id", "position", "copies", (F.col("__least") == F.col("__most")).alias("identical")))


FEE_COLUMNS = ["selling_fees", "fba_fees", "other_transaction_fees"]


def fee_share_by_month(ledger: DataFrame) -> DataFrame:
    """Per marketplace code and local month: product sales, marketplace fees
    (selling, fulfilment and other transaction fees, signed as charged) and the
    fees' share of sales (NULL when there are no sales)."""
    base = ledger.where(F.col("marketplace_code").isNotNull() & F.col("date_only").isNotNull())
    fees = sum((F.col(c) for c in FEE_COLUMNS[1:]), F.col(FEE_COLUMNS[0]))
    out = base.groupBy("marketplace_code", F.trunc("date_only", "month").alias("month")).agg(
        F.sum("product_sales").cast("decimal(28,4)").alias("product_sales"),
        F.sum(fees).cast("decimal(28,4)").alias("fees"))
    share = F.try_divide(-F.col("fees"), F.col("product_sales"))
    return out.withColumn("fee_share", F.when(F.col("product_sales") != 0, F.round(share, 6).cast("double")))


def net_proceeds_by_sku(ledger: DataFrame) -> DataFrame:
    """Per marketplace code and SKU: rows, units and the sum of ``total``
    (what the marketplace paid out after fees, refunds and taxes)."""
    base = ledger.where(F.col("marketplace_code").isNotNull() & ~is_blank(F.col("sku")))
    return base.groupBy("marketplace_code", "sku").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total").cast("decimal(28,4)").alias("net_proceeds"))
