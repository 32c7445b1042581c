"""Expense and exchange-rate queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlake.operators import expenses as E
from sellerlake.operators import rates as R
from sellerlake.operators.ledger import build_ledger
from sellerlake.sources import read_table


def _entries(spark, base_dir):
    return E.flatten_reports(read_table(spark, base_dir, "expense_reports"))


def flatten_expense_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    flat, _ = _entries(spark, base_dir)
    return flat.drop("received_at")


def import_expense_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    flat, _ = _entries(spark, base_dir)
    return E.import_reports(None, flat)


def expense_import_report(spark: SparkSession, base_dir: str) -> DataFrame:
    flat, flags = _entries(spark, base_dir)
    return E.import_report(flat, flags)


def latest_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.latest_expenses(import_expense_reports(spark, base_dir))


def export_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.export_expenses(import_expense_reports(spark, base_dir))


def invert_fx_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.invert_quotes(read_table(spark, base_dir, "fx_quotes"))


def refresh_exchange_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.refresh_rates(None, invert_fx_quotes(spark, base_dir))


def fx_snapshot_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.snapshot_quality(read_table(spark, base_dir, "fx_quotes"))


def lookup_marketplace_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = R.marketplace_currencies(read_table(spark, base_dir, "marketplaces"))
    return R.lookup_currencies(keys, refresh_exchange_rates(spark, base_dir))


def expense_coverage_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with marketplace orders and the expense periods that cover them."""
    ledger = build_ledger(read_table(spark, base_dir, "ledger_rows"),
                          ["type", "marketplace_code", "date_only", "product_sales"])
    return E.expense_coverage(ledger, import_expense_reports(spark, base_dir))
