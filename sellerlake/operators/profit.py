"""What sales earn: shipping prices, profit, fee shares, and imported expenses against the ledger.

The ledger is summed per SKU, month and marketplace code before it meets any
other table, so those joins see a busy SKU once a month, not once a sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.text import is_blank
from sellerlake.operators.rates import with_rate_in_force
from sellerlake.operators.skus import PLATFORM, UNKNOWN_CATEGORY, platform_rows
from sellerlake.operators.upkeep import merge_keyed

AMOUNT = "decimal(28,4)"
# An amount times a rate keeps all decimals in these types.
SUM, RATE = "decimal(24,4)", "decimal(13,8)"
#: Fulfillment types of expense reports and what the ledger calls them.
FULFILLMENTS = {"FBA": "Marketplace", "FBM": "Seller"}
#: Margin that recommended prices reach, in percent.
TARGET_MARGIN = 30.0
#: Percentages of the category expense table.
PERCENTS = ["selling_fee_percent", "fba_fee_percent", "refund_loss_percent", "vat_percent", "ads_percent",
            "fba_cost_percent", "fbm_cost_percent", "shipping_cost_percent", "customs_duty_percent",
            "warehouse_cost_percent"]


def sku_facts(master: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """Cost, size and category per SKU and marketplace code; the lowest id of several."""
    return platform_rows(master, platform).groupBy("sku", F.col("country_code").alias("marketplace_code")).agg(
        F.min_by(F.struct("cost", "size", "category"), "id").alias("fact")).select("sku", "marketplace_code", "fact.*")


def code_rates(configs: DataFrame, rates: DataFrame) -> DataFrame:
    """Dollar value of each marketplace code's currency."""
    return configs.select("marketplace_code", F.col("currency").alias("currency_code")).join(
        rates, "currency_code").select("marketplace_code", F.col("rate_to_usd").cast(RATE).alias("rate"))


def ledger_in_dollars(ledger: DataFrame, configs: DataFrame, inverted: DataFrame) -> DataFrame:
    """Sales and total of every transaction in US dollars, at the rate in force when it happened."""
    currencies = configs.select("marketplace_code", "currency")
    rows = ledger.select("transaction_id", "marketplace_code", "transaction_date", "product_sales", "total").join(
        currencies, "marketplace_code", "left")
    dollars = lambda amount: (F.col(amount) * F.col("rate_to_usd")).cast(AMOUNT).alias(f"{amount}_usd")
    return with_rate_in_force(rows, inverted).select(
        "transaction_id", "marketplace_code", "transaction_date", "currency", "rate_to_usd", "quoted_at",
        dollars("product_sales"), dollars("total"))


def with_facts(rows: DataFrame, facts: DataFrame, *names: str) -> DataFrame:
    """Add columns of ``facts`` to rows with a SKU and marketplace code."""
    key = ["sku", "marketplace_code"]
    return rows.join(facts.select(*key, *names), key, "left").select(*rows.columns, *names)


def shipping_prices(orders: DataFrame, configs: DataFrame, cards: DataFrame) -> DataFrame:
    """Add route_code, status, currency and price to rows with a marketplace code and a size.

    The price is that of the lightest bracket of the code's rate card that
    holds the size.  ``status`` says why a row has none.
    """
    routes = configs.where("is_active").select(
        "marketplace_code", F.get_json_object("fbm_config", "$.shippingRoute").alias("route_code"))
    card = cards.select("route_code", F.col("currency").alias("card_currency"), "brackets")
    joined = orders.join(routes, "marketplace_code", "left").join(card, "route_code", "left")
    fitting = F.get(F.filter("brackets", lambda b: b["maxWeight"] >= F.col("size")), F.lit(0))
    status = (F.when(F.col("brackets").isNull(), F.lit("no_route")).when(F.col("size").isNull(), F.lit("no_size"))
              .when(fitting.isNull(), F.lit("too_heavy")).otherwise(F.lit("priced")))
    priced = status == "priced"
    return joined.select(*orders.columns, "route_code", status.alias("status"),
                         F.when(priced, F.col("card_currency")).alias("currency"),
                         F.when(priced, fitting["rate"].try_cast("decimal(18,4)")).alias("price"))


def merchant_orders() -> Column:
    """Order rows that the seller ships."""
    return (F.col("type") == "Order") & (F.col("fulfillment") == "Seller")


def monthly_sums(ledger: DataFrame) -> DataFrame:
    """Rows, units sold and proceeds per SKU, month and marketplace code, transfers left out."""
    sold = F.when(F.col("type").eqNullSafe("Refund"), 0).otherwise(F.col("quantity"))
    return ledger.where(~F.col("type").eqNullSafe("Transfer")).groupBy(
        "sku", "marketplace_code", F.trunc("date_only", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(sold), F.lit(0)).alias("units"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(SUM).alias("total"),
        F.count_if(merchant_orders()).alias("shipped"))


def _sum(value: Column, dtype: str = AMOUNT) -> Column:
    """A sum rounded at the end; 0 for nothing."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(dtype)


def profit_by_sku(ledger: DataFrame, facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Per SKU and month in US dollars: proceeds less units times unit cost.

    Rows without a cost, and other rows whose currency has no rate, are only counted.
    """
    sums = with_facts(monthly_sums(ledger.where(~is_blank(F.col("sku")))), facts, "cost").join(
        rates, "marketplace_code", "left")
    no_cost = F.col("cost").isNull()
    no_rate = ~no_cost & F.col("rate").isNull()
    known = ~no_cost & ~no_rate
    return sums.groupBy("sku", "month").agg(
        _sum(F.when(known, F.col("rows")), "bigint").alias("rows"), _sum(F.when(known, F.col("units")), "bigint").alias("units"),
        _sum(F.when(known, F.col("total") * F.col("rate"))).alias("net_proceeds"),
        _sum(F.when(known, F.col("units") * F.col("cost"))).alias("product_cost"),
        _sum(F.when(no_cost, F.col("rows")), "bigint").alias("rows_without_cost"),
        _sum(F.when(no_rate, F.col("rows")), "bigint").alias("rows_without_rate")).select(
        "sku", "month", "rows", "units", "net_proceeds", "product_cost",
        (F.col("net_proceeds") - F.col("product_cost")).cast(AMOUNT).alias("profit"), "rows_without_cost", "rows_without_rate")


def profit_by_marketplace(ledger: DataFrame, facts: DataFrame, configs: DataFrame, cards: DataFrame,
                          rates: DataFrame) -> DataFrame:
    """Per marketplace code and month in US dollars: proceeds less product and shipping costs."""
    sums = monthly_sums(ledger.where(F.col("date_only").isNotNull())).join(code_rates(configs, rates), "marketplace_code")
    card_rates = rates.select(F.col("currency_code").alias("currency"), F.col("rate_to_usd").cast(RATE).alias("card_rate"))
    priced = shipping_prices(with_facts(sums, facts, "cost", "size"), configs, cards).join(card_rates, "currency", "left")
    shipping = F.col("price").cast(SUM) * F.col("card_rate")
    return priced.groupBy("marketplace_code", "month").agg(
        _sum(F.col("total") * F.col("rate")).alias("net_proceeds"),
        _sum(F.col("units") * F.col("cost")).alias("product_cost"),
        _sum(shipping.cast("decimal(26,12)") * F.col("shipped").cast("decimal(11,0)")).alias("shipping_cost"),
        _sum(F.when(~is_blank(F.col("sku")) & F.col("cost").isNull(), F.col("rows")), "bigint").alias("rows_without_cost"),
        _sum(F.when(shipping.isNull(), F.col("shipped")), "bigint").alias("orders_without_price")).select(
        "marketplace_code", "month", "net_proceeds", "product_cost", "shipping_cost",
        (F.col("net_proceeds") - F.col("product_cost") - F.col("shipping_cost")).cast(AMOUNT).alias("profit"),
        "rows_without_cost", "orders_without_price")


def category_fee_shares(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Fees of orders as percentages of their sales, per category and marketplace code."""
    fees = {"selling_fees": "selling_fee_percent", "fba_fees": "fba_fee_percent", "vat": "vat_percent"}
    orders = ledger.where((F.col("type") == "Order") & F.col("marketplace_code").isNotNull() & ~is_blank(F.col("sku")))
    per_sku = orders.groupBy("sku", "marketplace_code").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_only").alias("first"), F.max("date_only").alias("last"),
        *[F.sum(c).alias(c) for c in ["product_sales", *fees]])
    category = F.coalesce(F.nullif("category", F.lit("")), F.lit(UNKNOWN_CATEGORY))
    sums = with_facts(per_sku, facts, "category").groupBy(
        category.alias("category"), "marketplace_code").agg(
        F.sum("n").alias("sample_size"), F.min("first").alias("period_start"), F.max("last").alias("period_end"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["product_sales", *fees]])
    share = lambda c: (-F.col(c)).cast("double") * 100 / F.col("product_sales").cast("double")
    return sums.where(F.col("product_sales") > 0).select(
        "category", "marketplace_code", *[share(c).alias(name) for c, name in fees.items()],
        "sample_size", "period_start", "period_end")


def recommend_prices(listings: DataFrame, products: DataFrame, shares: DataFrame, configs: DataFrame,
                     rates: DataFrame, target_percent: float = TARGET_MARGIN) -> DataFrame:
    """Each listing's margin at its price, and the price that earns ``target_percent``.

    ``products`` have their effective cost in US dollars, ``shares`` the fee
    percentages per category and marketplace code.  A merchant-shipped listing
    pays no fulfilment fee.  What can't be worked out is NULL.
    """
    costs = products.select(F.col("id").alias("product_id"), "category", F.col("base_cost").alias("unit_cost"))
    percent = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    fees = shares.select("category", F.col("marketplace_code").alias("country_code"),
                         (percent("selling_fee_percent") + percent("vat_percent")).alias("always"),
                         percent("fba_fee_percent").alias("fulfilment"))
    money = configs.select(F.col("marketplace_code").alias("country_code"), "currency").join(
        rates.select(F.col("currency_code").alias("currency"), F.col("rate_to_usd").cast("double").alias("rate")),
        "currency", "left").withColumn("rate", F.when(F.col("rate") > 0, F.col("rate")))
    own_shipping = F.col("fulfillment_type").eqNullSafe("FBM")
    fee = F.col("always") + F.when(own_shipping, F.lit(0.0)).otherwise(F.col("fulfilment"))
    priced = (listings.select("id", "product_id", "country_code", "fulfillment_type", "listing_price")
              .join(costs, "product_id", "left").join(fees, ["category", "country_code"], "left")
              .join(money, "country_code", "left").withColumn("fee_percent", fee))
    cost, price = F.col("unit_cost").cast("double"), F.col("listing_price").cast("double")
    kept = 100 - (F.col("fee_percent") + target_percent)
    return priced.select(
        "id", "unit_cost", "fee_percent", "currency",
        F.when(price > 0, 100 - F.col("fee_percent") - 100 * cost / (price * F.col("rate"))).alias("margin_percent"),
        F.when(kept > 0, cost / F.col("rate") / (kept / 100)).alias("target_price"))


def merge_category_expenses(stored: DataFrame, batch: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
    """Upsert fee percentages by category, platform and marketplace code.

    Omitted percentages are stored as NULL.  Returns the next table and one row
    per key of the batch, with the percentages that were too large to store.
    """
    return merge_keyed(stored, batch, ["category", "platform", "marketplace_code"],
                       replace=[*PERCENTS, "sample_size", "period_start", "period_end", "data_source"],
                       defaults={"data_source": "manual"}, now=now)


def store_fee_shares(stored: DataFrame, shares: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
    """Upsert derived fee shares for the seller's platform; percentages that orders don't tell stay as they are."""
    key = ["category", "platform", "marketplace_code"]
    known = [c for c in PERCENTS if c in shares.columns]
    others = stored.select(*key, *[c for c in PERCENTS if c not in known])
    batch = shares.withColumns({"platform": F.lit(PLATFORM), "data_source": F.lit("ledger"), "seq": F.lit(1)})
    return merge_category_expenses(stored, batch.join(others, key, "left"), now)


def reconcile_expenses(expenses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each imported expense period beside the ledger's own orders of those days.

    Orders are summed per day; a period looks up its days one by one, so the
    join has equal keys only.
    """
    name = F.create_map(*[F.lit(x) for pair in FULFILLMENTS.items() for x in pair])
    days = ledger.where((F.col("type") == "Order") & F.col("date_only").isNotNull()).groupBy(
        "marketplace_code", "fulfillment", F.col("date_only").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_sales").alias("sales"), F.sum("selling_fees").alias("fees"))
    key = ["marketplace_code", "fulfillment_type", "period_start", "period_end"]
    periods = expenses.select(*key, "total_revenue", "total_orders")
    spans = periods.where(F.col("period_start") <= F.col("period_end")).select(
        *key, name[F.col("fulfillment_type")].alias("fulfillment"), F.explode(F.sequence("period_start", "period_end")).alias("day"))
    found = spans.join(days, ["marketplace_code", "fulfillment", "day"]).groupBy(*key).agg(
        F.sum("orders").alias("orders"), F.sum("sales").alias("sales"), F.sum("fees").alias("fees"))
    amount = lambda value: F.coalesce(value, F.lit(0)).cast(AMOUNT)
    return periods.join(found, key, "left").select(
        *key, "total_revenue", "total_orders", F.coalesce("orders", F.lit(0)).alias("ledger_orders"),
        amount(F.col("sales")).alias("ledger_sales"), amount(-F.col("fees")).alias("ledger_selling_fees"),
        (F.col("total_revenue") - amount(F.col("sales"))).cast(AMOUNT).alias("revenue_gap"))
