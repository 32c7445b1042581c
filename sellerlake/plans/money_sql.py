"""DuckDB SQL that restates the expense and exchange-rate queries."""

from sellerlake.plans.ledger_sql import LEDGER_CTE

_MEASURES = [
    ("sellingFees", "selling_fees", "DECIMAL(18,4)"), ("fbaFees", "fba_fees", "DECIMAL(18,4)"),
    ("otherTransactionFees", "other_transaction_fees", "DECIMAL(18,4)"), ("vat", "vat", "DECIMAL(18,4)"),
    ("advertisingCost", "advertising_cost", "DECIMAL(18,4)"), ("refundLoss", "refund_loss", "DECIMAL(18,4)"),
    ("liquidations", "liquidations", "DECIMAL(18,4)"), ("totalRevenue", "total_revenue", "DECIMAL(18,4)"),
    ("totalOrders", "total_orders", "BIGINT"), ("totalQuantity", "total_quantity", "BIGINT"),
    ("sellingFeePercent", "selling_fee_percent", "DECIMAL(9,4)"),
    ("fbaFeePercent", "fba_fee_percent", "DECIMAL(9,4)"),
    ("advertisingPercent", "advertising_percent", "DECIMAL(9,4)"),
    ("refundLossPercent", "refund_loss_percent", "DECIMAL(9,4)"),
]
_MEASURE_SQL = ",\n    ".join(
    f"coalesce(CAST(try_cast(json_extract(entry, '$.{camel}') AS DOUBLE) AS {t}), CAST(0 AS {t})) AS {col}"
    for camel, col, t in _MEASURES)

ENTRIES_CTE = """
WITH checked AS (
  SELECT report_id, received_at, payload,
    coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
             AND json_type(payload, '$.period') = 'OBJECT'
             AND json_type(payload, '$.marketplaces') = 'OBJECT' END, false) AS accepted
  FROM expense_reports),
codes AS (
  SELECT report_id, received_at, payload, unnest(json_keys(payload, '$.marketplaces')) AS code
  FROM checked WHERE accepted),
ff2 AS (
  SELECT report_id, received_at, payload, code, json_extract(payload, '$.marketplaces') -> code AS market FROM codes),
ent AS (
  SELECT report_id, received_at, payload, code, ft, market -> ft AS entry FROM (
    SELECT *, unnest(CASE WHEN json_type(market) = 'OBJECT' THEN json_keys(market) ELSE [] END) AS ft FROM ff2)),
entries AS (
  SELECT report_id, received_at, code AS marketplace_code, ft AS fulfillment_type,
    try_cast(json_extract_string(payload, '$.period.start') AS DATE) AS period_start,
    try_cast(json_extract_string(payload, '$.period.end') AS DATE) AS period_end,
    MEASURES,
    nullif(json_extract_string(payload, '$.sourceFile'), '') AS source_file
  FROM ent WHERE json_type(entry) = 'OBJECT'),
expenses AS (
  SELECT * EXCLUDE (rn, report_id, received_at) FROM (
    SELECT *, received_at AS imported_at,
      row_number() OVER (PARTITION BY marketplace_code, fulfillment_type, period_start, period_end
                         ORDER BY received_at DESC, report_id DESC) AS rn FROM entries) WHERE rn = 1)
""".replace("MEASURES", _MEASURE_SQL)

FLATTEN_EXPENSE_REPORTS = ENTRIES_CTE + "SELECT * EXCLUDE (received_at) FROM entries"

IMPORT_EXPENSE_REPORTS = ENTRIES_CTE + "SELECT * FROM expenses"

EXPENSE_IMPORT_REPORT = ENTRIES_CTE + """
, firsts AS (SELECT arg_min(report_id, (received_at, report_id)) AS report_id
             FROM entries GROUP BY marketplace_code, fulfillment_type, period_start, period_end),
ins AS (SELECT report_id, count(*) AS inserted FROM firsts GROUP BY report_id),
per AS (SELECT report_id, count(*) AS entries FROM entries GROUP BY report_id)
SELECT c.report_id, c.accepted, coalesce(per.entries, 0) AS entries, coalesce(ins.inserted, 0) AS inserted,
  coalesce(per.entries, 0) - coalesce(ins.inserted, 0) AS updated
FROM checked c LEFT JOIN per USING (report_id) LEFT JOIN ins USING (report_id)"""

LATEST_EXPENSES = ENTRIES_CTE + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY marketplace_code, fulfillment_type
                               ORDER BY period_end DESC NULLS FIRST, period_start DESC NULLS FIRST) AS rn
  FROM expenses) WHERE rn = 1"""

EXPORT_EXPENSES = ENTRIES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY marketplace_code, fulfillment_type, period_start DESC NULLS FIRST,
                                        period_end ASC NULLS LAST) AS INT) AS position,
  marketplace_code, fulfillment_type, period_start, period_end, total_revenue, imported_at
FROM expenses"""

_LISTED = ("'EUR','GBP','TRY','JPY','CNY','CAD','AUD','AED','SAR','MXN',"
           "'INR','BRL','PLN','SEK','SGD','ZAR','EGP','NZD','CHF','HKD'")

QUOTES_CTE = """
WITH snaps AS (
  SELECT DISTINCT snapshot_id, fetched_at, payload,
    coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.rates') = 'OBJECT' END, false) AS valid
  FROM fx_quotes),
quotes AS (
  SELECT snapshot_id, fetched_at, k AS currency_code, payload -> '$.rates' -> k AS q
  FROM (SELECT *, unnest(json_keys(payload, '$.rates')) AS k FROM snaps WHERE valid)
  WHERE k IN (LISTED)),
good AS (
  SELECT * FROM quotes WHERE json_type(q) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(q AS DOUBLE) <> 0),
inverted AS (
  SELECT snapshot_id, fetched_at, currency_code, CAST(1.0 / CAST(q AS DOUBLE) AS DECIMAL(18,8)) AS rate_to_usd
  FROM good
  UNION ALL SELECT snapshot_id, fetched_at, 'USD', CAST(1 AS DECIMAL(18,8)) FROM snaps WHERE valid),
rates AS (
  SELECT currency_code, arg_max(rate_to_usd, (fetched_at, snapshot_id)) AS rate_to_usd, 'api' AS source,
         max(fetched_at) AS fetched_at
  FROM inverted GROUP BY currency_code)
""".replace("LISTED", _LISTED)

INVERT_FX_QUOTES = QUOTES_CTE + "SELECT * FROM inverted"

REFRESH_EXCHANGE_RATES = QUOTES_CTE + "SELECT * FROM rates"

FX_SNAPSHOT_QUALITY = QUOTES_CTE + """
SELECT s.snapshot_id, s.fetched_at, s.valid,
  CASE WHEN s.valid THEN count(g.currency_code) ELSE 0 END AS supplied,
  CASE WHEN s.valid THEN 20 - count(g.currency_code) ELSE 0 END AS missing
FROM snaps s LEFT JOIN good g USING (snapshot_id) GROUP BY s.snapshot_id, s.fetched_at, s.valid"""

LOOKUP_MARKETPLACE_CURRENCIES = QUOTES_CTE + """
, k AS (SELECT DISTINCT upper(c.currency) AS currency_code
        FROM (SELECT unnest(countries) AS c FROM marketplaces) WHERE c.currency IS NOT NULL AND c.currency <> '')
SELECT k.currency_code, r.currency_code IS NOT NULL AS found, r.rate_to_usd, r.fetched_at
FROM k LEFT JOIN rates r USING (currency_code)"""


# Both the ledger and the expense table, as one chain of expressions.
_LEDGER_AND_EXPENSES = LEDGER_CTE + ", " + ENTRIES_CTE.replace("WITH checked AS (", "checked AS (", 1)

EXPENSE_COVERAGE_BY_MONTH = _LEDGER_AND_EXPENSES + """
, months AS (
  SELECT marketplace_code, CAST(date_trunc('month', date_only) AS DATE) AS month, count(*) AS orders,
    CAST(sum(product_sales) AS DECIMAL(28,4)) AS product_sales
  FROM ledger WHERE type = 'Order' AND marketplace_code IS NOT NULL AND date_only IS NOT NULL GROUP BY ALL)
SELECT m.marketplace_code, m.month, m.orders, m.product_sales, count(e.marketplace_code) AS expense_periods,
  count(e.marketplace_code) > 0 AS covered
FROM months m LEFT JOIN expenses e ON e.marketplace_code = m.marketplace_code
  AND e.period_start <= last_day(m.month) AND e.period_end >= m.month
GROUP BY m.marketplace_code, m.month, m.orders, m.product_sales"""
