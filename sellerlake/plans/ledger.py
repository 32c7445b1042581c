"""Ledger queries over a folder of tables: the load itself and what reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators import ledger as L
from sellerlake.sources import read_table
from sellerlake.sources.uploads import normalize_bodies


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ledger_rows")


def ledger(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The ledger built by loading every raw upload row in arrival order,
    limited to ``columns`` (and the id) when given."""
    return L.build_ledger(_rows(spark, base_dir), columns)


def ingest_transaction_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger(spark, base_dir)


def ingest_json_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger that the JSON bodies of transaction uploads give."""
    return L.fold_accepted(normalize_bodies(read_table(spark, base_dir, "upload_bodies")))


def marketplace_local_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.local_dates(_rows(spark, base_dir))


def rejected_transaction_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.rejected_rows(_rows(spark, base_dir))


def transaction_upload_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.upload_report(_rows(spark, base_dir))


def ledger_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.transaction_stats(ledger(spark, base_dir, ["date_only"]))


def ledger_stats_by_marketplace(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.transaction_stats_by_marketplace(ledger(spark, base_dir, ["marketplace_code", "date_only"]))


def ledger_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first page; only its own transactions are folded as whole rows."""
    rows = _rows(spark, base_dir)
    pages = L.numbered_pages(L.build_ledger(rows, ["date_only"]), page_rows=50000)
    on_page = rows.join(F.broadcast(pages.where("page = 1").select("transaction_id")), "transaction_id", "left_semi")
    return L.page_transactions(L.build_ledger(on_page), limit=50000, offset=0, total=L.ledger_size(rows))


def ledger_page_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each page of the ledger starts and ends."""
    return L.page_index(L.numbered_pages(ledger(spark, base_dir, ["date_only"])))


def ledger_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.corrections(_rows(spark, base_dir))


def daily_ledger_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.daily_summary(ledger(spark, base_dir, ["marketplace_code", "date_only", "quantity", "product_sales",
                                                   "selling_fees", "fba_fees", "vat", "total"]))


def top_skus_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.top_skus(ledger(spark, base_dir, ["marketplace_code", "sku", "product_sales", "quantity"]), k=10)


def late_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.late_rows(_rows(spark, base_dir), days=30)


def approx_distinct_orders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.distinct_orders_by_month(ledger(spark, base_dir, ["marketplace_code", "date_only", "order_id"]))


def approx_sales_quantiles_by_marketplace(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.sales_quantiles(ledger(spark, base_dir, ["type", "marketplace_code", "product_sales"]))


def recent_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.recent_imports(L.import_log(_rows(spark, base_dir)), n=50)


def sku_sales_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.sku_sales_span(ledger(spark, base_dir, ["type", "sku", "date_only", "quantity"]))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.duplicate_deliveries(_rows(spark, base_dir))


def fee_share_by_marketplace_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.fee_share_by_month(ledger(spark, base_dir, ["marketplace_code", "date_only", "product_sales", "selling_fees",
                                                        "fba_fees", "other_transaction_fees"]))


def net_proceeds_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.net_proceeds_by_sku(ledger(spark, base_dir, ["marketplace_code", "sku", "quantity", "total"]))
