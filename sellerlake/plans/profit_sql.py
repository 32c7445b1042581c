"""DuckDB SQL that restates the profit, shipping price and fee queries."""

from sellerlake.plans.catalog_sql import EFFECTIVE_PRODUCTS
from sellerlake.plans.ledger_sql import INGEST_TRANSACTION_UPLOADS
from sellerlake.plans.money_sql import IMPORT_EXPENSE_REPORTS, INVERT_FX_QUOTES, REFRESH_EXCHANGE_RATES
from sellerlake.plans.shipping_sql import BUILD_RATE_CARDS

FACTS_CTE = f"""
WITH ledger AS ({INGEST_TRANSACTION_UPLOADS}),
facts AS (
  SELECT sku, country_code, cost, size, category FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, country_code ORDER BY id) AS rn
    FROM sku_master WHERE marketplace = 'amazon') WHERE rn = 1)
"""

PRICES_CTE = FACTS_CTE + f"""
, cards AS ({BUILD_RATE_CARDS}),
sized AS (
  SELECT l.*, f.size, c.fbm_config ->> '$.shippingRoute' AS route_code
  FROM ledger l LEFT JOIN facts f ON f.sku = l.sku AND f.country_code = l.marketplace_code
  LEFT JOIN marketplace_profit_configs c ON c.marketplace_code = l.marketplace_code AND c.is_active
  WHERE l.type = 'Order' AND l.fulfillment = 'Seller'),
fitted AS (
  SELECT s.*, k.route_code IS NOT NULL AS has_card, k.currency AS card_currency,
    list_filter(k.brackets, lambda b: b.maxWeight >= CAST(s.size AS DOUBLE)) AS fitting
  FROM sized s LEFT JOIN cards k ON k.route_code = s.route_code),
prices AS (
  SELECT transaction_id, marketplace_code, date_only, sku, route_code, size,
    CASE WHEN NOT has_card THEN 'no_route' WHEN size IS NULL THEN 'no_size'
         WHEN len(fitting) = 0 THEN 'too_heavy' ELSE 'priced' END AS status,
    CASE WHEN has_card AND size IS NOT NULL AND len(fitting) > 0 THEN card_currency END AS currency,
    CASE WHEN has_card AND size IS NOT NULL THEN CAST(fitting[1].rate AS DECIMAL(18,4)) END AS price
  FROM fitted)
"""

DOLLARS_CTE = f"""
, dollars AS ({REFRESH_EXCHANGE_RATES}),
valued AS (
  SELECT l.*, CAST(date_trunc('month', date_only) AS DATE) AS month, f.cost, CAST(d.rate_to_usd AS DECIMAL(19,8)) AS rate,
    CASE WHEN type IS DISTINCT FROM 'Refund' THEN quantity ELSE 0 END AS sold
  FROM ledger l LEFT JOIN facts f ON f.sku = l.sku AND f.country_code = l.marketplace_code
  LEFT JOIN marketplace_profit_configs c ON c.marketplace_code = l.marketplace_code
  LEFT JOIN dollars d ON d.currency_code = c.currency
  WHERE type IS DISTINCT FROM 'Transfer')
"""

RATE_CARD_LOOKUP = PRICES_CTE + "SELECT * FROM prices"

SKU_PROFIT_BY_MONTH = FACTS_CTE + DOLLARS_CTE + """
SELECT sku, month, count(*) FILTER (WHERE cost IS NOT NULL AND rate IS NOT NULL) AS rows,
  coalesce(sum(sold) FILTER (WHERE cost IS NOT NULL AND rate IS NOT NULL), 0) AS units,
  CAST(coalesce(sum(CAST(total AS DECIMAL(19,4)) * rate) FILTER (WHERE cost IS NOT NULL), 0) AS DECIMAL(28,4)) AS net_proceeds,
  CAST(coalesce(sum(sold * CAST(cost AS DECIMAL(19,4))) FILTER (WHERE rate IS NOT NULL), 0) AS DECIMAL(28,4)) AS product_cost,
  net_proceeds - product_cost AS profit, count(*) FILTER (WHERE cost IS NULL) AS rows_without_cost,
  count(*) FILTER (WHERE cost IS NOT NULL AND rate IS NULL) AS rows_without_rate
FROM valued WHERE sku <> '' GROUP BY sku, month"""

PROFIT_BY_MARKETPLACE_MONTH = PRICES_CTE + DOLLARS_CTE + """
, shipping AS (
  SELECT marketplace_code, CAST(date_trunc('month', date_only) AS DATE) AS month, sum(CAST(price AS DECIMAL(19,4)) * CAST(rate_to_usd AS DECIMAL(19,8))) AS cost,
    count(*) FILTER (WHERE CAST(price AS DECIMAL(19,4)) * CAST(rate_to_usd AS DECIMAL(19,8)) IS NULL) AS unpriced
  FROM prices LEFT JOIN dollars ON currency_code = currency GROUP BY ALL),
sums AS (
  SELECT marketplace_code, month, CAST(coalesce(sum(CAST(total AS DECIMAL(19,4)) * rate), 0) AS DECIMAL(28,4)) AS net_proceeds,
    CAST(coalesce(sum(sold * CAST(cost AS DECIMAL(19,4))), 0) AS DECIMAL(28,4)) AS product_cost,
    count(*) FILTER (WHERE sku <> '' AND cost IS NULL) AS rows_without_cost
  FROM valued WHERE rate IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT marketplace_code, month, net_proceeds, product_cost,
  CAST(coalesce(cost, 0) AS DECIMAL(28,4)) AS shipping_cost, net_proceeds - product_cost - shipping_cost AS profit,
  rows_without_cost, coalesce(unpriced, 0) AS orders_without_price
FROM sums LEFT JOIN shipping USING (marketplace_code, month)"""

DERIVE_CATEGORY_EXPENSES = FACTS_CTE + """
SELECT coalesce(nullif(category, ''), 'Unknown') AS category, marketplace_code,
  -100 * CAST(sum(selling_fees) AS DOUBLE) / CAST(sum(product_sales) AS DOUBLE) AS selling_fee_percent,
  -100 * CAST(sum(fba_fees) AS DOUBLE) / CAST(sum(product_sales) AS DOUBLE) AS fba_fee_percent,
  -100 * CAST(sum(vat) AS DOUBLE) / CAST(sum(product_sales) AS DOUBLE) AS vat_percent,
  count(*) AS sample_size, min(date_only) AS period_start, max(date_only) AS period_end
FROM ledger l LEFT JOIN facts f ON f.sku = l.sku AND f.country_code = l.marketplace_code
WHERE type = 'Order' AND marketplace_code IS NOT NULL AND l.sku <> ''
GROUP BY coalesce(nullif(category, ''), 'Unknown'), marketplace_code HAVING sum(product_sales) > 0"""

RECONCILE_EXPENSES = f"""
WITH ledger AS ({INGEST_TRANSACTION_UPLOADS}), expenses AS ({IMPORT_EXPENSE_REPORTS})
SELECT e.marketplace_code, e.fulfillment_type, e.period_start, e.period_end, e.total_revenue, e.total_orders,
  count(l.transaction_id) AS ledger_orders, CAST(coalesce(sum(l.product_sales), 0) AS DECIMAL(28,4)) AS ledger_sales,
  CAST(coalesce(-sum(l.selling_fees), 0) AS DECIMAL(28,4)) AS ledger_selling_fees,
  e.total_revenue - CAST(coalesce(sum(l.product_sales), 0) AS DECIMAL(28,4)) AS revenue_gap
FROM expenses e LEFT JOIN ledger l ON l.type = 'Order' AND l.marketplace_code = e.marketplace_code
  AND l.date_only BETWEEN e.period_start AND e.period_end
  AND l.fulfillment = CASE e.fulfillment_type WHEN 'FBA' THEN 'Marketplace' WHEN 'FBM' THEN 'Seller' END
GROUP BY e.marketplace_code, e.fulfillment_type, e.period_start, e.period_end, e.total_revenue, e.total_orders"""


LEDGER_IN_USD = f"""
WITH ledger AS ({INGEST_TRANSACTION_UPLOADS}), quotes AS ({INVERT_FX_QUOTES}),
found AS (
  SELECT l.*, c.currency, q.fetched_at AS quoted_at,
    CASE WHEN c.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE q.rate_to_usd END AS rate_to_usd
  FROM ledger l LEFT JOIN marketplace_profit_configs c ON c.marketplace_code = l.marketplace_code
  LEFT JOIN quotes q ON q.currency_code = c.currency AND c.currency <> 'USD' AND q.fetched_at <= l.transaction_date
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY q.fetched_at DESC, q.snapshot_id DESC) = 1)
SELECT transaction_id, marketplace_code, transaction_date, currency, rate_to_usd, quoted_at,
  CAST(CAST(product_sales AS DECIMAL(19,4)) * CAST(rate_to_usd AS DECIMAL(19,8)) AS DECIMAL(28,4)) AS product_sales_usd,
  CAST(CAST(total AS DECIMAL(19,4)) * CAST(rate_to_usd AS DECIMAL(19,8)) AS DECIMAL(28,4)) AS total_usd
FROM found"""

RECOMMEND_LISTING_PRICES = f"""
WITH shares AS ({DERIVE_CATEGORY_EXPENSES}), costs AS ({EFFECTIVE_PRODUCTS}), dollars AS ({REFRESH_EXCHANGE_RATES}),
found AS (
  SELECT l.id, p.base_cost AS unit_cost, c.currency, CAST(l.listing_price AS DOUBLE) AS price,
    CASE WHEN d.rate_to_usd > 0 THEN CAST(d.rate_to_usd AS DOUBLE) END AS rate,
    CASE WHEN s.category IS NOT NULL THEN coalesce(selling_fee_percent, 0) + coalesce(vat_percent, 0)
      + CASE WHEN fulfillment_type IS DISTINCT FROM 'FBM' THEN coalesce(fba_fee_percent, 0) ELSE 0 END END AS fee_percent
  FROM listings l LEFT JOIN costs p ON p.id = l.product_id
  LEFT JOIN shares s ON s.category = p.category AND s.marketplace_code = l.country_code
  LEFT JOIN marketplace_profit_configs c ON c.marketplace_code = l.country_code
  LEFT JOIN dollars d ON d.currency_code = c.currency)
SELECT id, unit_cost, fee_percent, currency,
  CASE WHEN price > 0 THEN 100 - fee_percent - 100 * CAST(unit_cost AS DOUBLE) / (price * rate) END AS margin_percent,
  CASE WHEN fee_percent + 30 < 100 THEN CAST(unit_cost AS DOUBLE) / rate / (1 - (fee_percent + 30) / 100) END AS target_price
FROM found"""
