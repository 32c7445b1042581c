"""Profit, shipping price and fee queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlake.operators import profit as P
from sellerlake.plans.ledger import ledger
from sellerlake.plans.catalog import effective_products
from sellerlake.plans.money import import_expense_reports, invert_fx_quotes, refresh_exchange_rates
from sellerlake.plans.shipping import build_rate_cards
from sellerlake.sources import read_table

SOLD = ["type", "marketplace_code", "date_only", "sku", "quantity", "total", "fulfillment"]


def _facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.sku_facts(read_table(spark, base_dir, "sku_master"))


def _configs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "marketplace_profit_configs")


def rate_card_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shipping price of every order row that the seller ships."""
    rows = ledger(spark, base_dir, ["type", "marketplace_code", "date_only", "sku", "fulfillment"])
    orders = rows.where(P.merchant_orders()).select("transaction_id", "marketplace_code", "date_only", "sku")
    priced = P.shipping_prices(P.with_facts(orders, _facts(spark, base_dir), "size"), _configs(spark, base_dir),
                               build_rate_cards(spark, base_dir))
    return priced.select("transaction_id", "marketplace_code", "date_only", "sku", "route_code", "size", "status",
                         "currency", "price")


def sku_profit_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each SKU earns per month, in US dollars."""
    rates = P.code_rates(_configs(spark, base_dir), refresh_exchange_rates(spark, base_dir))
    return P.profit_by_sku(ledger(spark, base_dir, SOLD), _facts(spark, base_dir), rates)


def profit_by_marketplace_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each marketplace code earns per month after product and shipping costs, in US dollars."""
    return P.profit_by_marketplace(ledger(spark, base_dir, SOLD), _facts(spark, base_dir), _configs(spark, base_dir),
                                   build_rate_cards(spark, base_dir), refresh_exchange_rates(spark, base_dir))


def derive_category_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fee percentages per category and marketplace code, from the ledger's orders."""
    columns = ["type", "marketplace_code", "date_only", "sku", "product_sales", "selling_fees", "fba_fees", "vat"]
    return P.category_fee_shares(ledger(spark, base_dir, columns), _facts(spark, base_dir))


def ledger_in_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction in US dollars, at the exchange rate in force when it happened."""
    columns = ["marketplace_code", "transaction_date", "product_sales", "total"]
    return P.ledger_in_dollars(ledger(spark, base_dir, columns), _configs(spark, base_dir), invert_fx_quotes(spark, base_dir))


def recommend_listing_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's margin at today's price, and the price that reaches the target margin."""
    return P.recommend_prices(read_table(spark, base_dir, "listings"), effective_products(spark, base_dir),
                              derive_category_expenses(spark, base_dir), _configs(spark, base_dir),
                              refresh_exchange_rates(spark, base_dir))


def reconcile_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imported expense periods against the ledger's own orders."""
    columns = ["type", "marketplace_code", "date_only", "fulfillment", "product_sales", "selling_fees"]
    return P.reconcile_expenses(import_expense_reports(spark, base_dir), ledger(spark, base_dir, columns))
