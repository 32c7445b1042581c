"""DuckDB SQL that restates the ledger queries, used to test them.

Each constant computes one query's rows from views named after the tables.
They restate the rules independently of the DataFrame code: strict ISO 8601
times, fixed marketplace offsets, last accepted row per transaction id.
"""

# The ledger, as common table expressions ending in ``ledger`` (plus the
# typed raw rows ``typed`` with ``reason``).
LEDGER_CTE = r"""
WITH parts AS (
  SELECT *,
    regexp_matches(coalesce(transaction_date, ''),
      '^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$') AS iso_ok,
    regexp_extract(coalesce(transaction_date, ''),
      '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 1) AS wall,
    regexp_extract(coalesce(transaction_date, ''),
      '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 3) AS zone
  FROM ledger_rows
), instants AS (
  SELECT *,
    CASE WHEN iso_ok THEN
      CAST(try_cast(replace(wall, 'T', ' ') AS TIMESTAMP)
        - to_minutes(CASE WHEN zone IN ('', 'Z') THEN 0
                          ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(substr(zone, 2, 2) AS INT) * 60 + CAST(substr(zone, 5, 2) AS INT)) END)
        AS TIMESTAMP) END AS utc,
    CASE WHEN marketplace_code IS NULL OR marketplace_code = '' THEN -480
         WHEN marketplace_code IN ('US', 'CA') THEN -480
         WHEN marketplace_code = 'MX' THEN -360
         WHEN marketplace_code = 'BR' THEN -180
         WHEN marketplace_code = 'UK' THEN 0
         WHEN marketplace_code IN ('DE', 'FR', 'IT', 'ES', 'NL', 'PL', 'SE') THEN 60
         WHEN marketplace_code IN ('SA', 'TR') THEN 180
         WHEN marketplace_code = 'AE' THEN 240
         WHEN marketplace_code = 'IN' THEN 330
         WHEN marketplace_code = 'SG' THEN 480
         WHEN marketplace_code = 'JP' THEN 540
         WHEN marketplace_code = 'AU' THEN 600
         ELSE 0 END AS offset_min
  FROM parts
), typed AS (
  SELECT upload_id, position, received_at, transaction_id, file_name,
    utc AS transaction_date,
    CAST(utc + to_minutes(offset_min) AS DATE) AS date_only,
    type, category_type, order_id, sku, description, marketplace, fulfillment, order_postal,
    CAST(coalesce(quantity, 0) AS INT) AS quantity,
    CAST(coalesce(product_sales, 0) AS DECIMAL(18,4)) AS product_sales,
    CAST(coalesce(promotional_rebates, 0) AS DECIMAL(18,4)) AS promotional_rebates,
    CAST(coalesce(selling_fees, 0) AS DECIMAL(18,4)) AS selling_fees,
    CAST(coalesce(fba_fees, 0) AS DECIMAL(18,4)) AS fba_fees,
    CAST(coalesce(other_transaction_fees, 0) AS DECIMAL(18,4)) AS other_transaction_fees,
    CAST(coalesce(other, 0) AS DECIMAL(18,4)) AS other,
    CAST(coalesce(vat, 0) AS DECIMAL(18,4)) AS vat,
    CAST(coalesce(liquidations, 0) AS DECIMAL(18,4)) AS liquidations,
    CAST(coalesce(total, 0) AS DECIMAL(18,4)) AS total,
    marketplace_code,
    transaction_date AS transaction_date_text,
    CASE WHEN transaction_id IS NULL OR transaction_id = '' THEN 'missing_id'
         WHEN transaction_date IS NOT NULL AND transaction_date <> '' AND utc IS NULL THEN 'invalid_date'
    END AS reason
  FROM instants
), accepted AS (
  SELECT DISTINCT * EXCLUDE (reason, transaction_date_text) FROM typed WHERE reason IS NULL
), ledger AS (
  SELECT * EXCLUDE (upload_id, position, received_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY received_at DESC, upload_id DESC, position DESC) AS rn
    FROM accepted) WHERE rn = 1
)
"""

INGEST_TRANSACTION_UPLOADS = LEDGER_CTE + "SELECT * FROM ledger"

LEDGER_STATS = LEDGER_CTE + """
SELECT count(*) AS total, min(date_only) AS min_date, max(date_only) AS max_date FROM ledger"""

LEDGER_STATS_BY_MARKETPLACE = LEDGER_CTE + """
SELECT marketplace_code, count(*) AS count, min(date_only) AS min_date, max(date_only) AS max_date
FROM ledger GROUP BY marketplace_code"""

MARKETPLACE_LOCAL_DATES = LEDGER_CTE + """
SELECT DISTINCT upload_id, position, marketplace_code, transaction_date AS transaction_utc, date_only
FROM typed"""

REJECTED_TRANSACTION_ROWS = LEDGER_CTE + """
SELECT DISTINCT upload_id, position, transaction_id, transaction_date_text AS transaction_date, reason
FROM typed WHERE reason IS NOT NULL"""

TRANSACTION_UPLOAD_REPORT = LEDGER_CTE + """
, d AS (SELECT DISTINCT upload_id, position, received_at, transaction_id, reason FROM typed),
firsts AS (
  SELECT transaction_id, arg_min(upload_id, (received_at, upload_id)) AS upload_id
  FROM d WHERE reason IS NULL GROUP BY transaction_id),
ins AS (SELECT upload_id, count(*) AS inserted FROM firsts GROUP BY upload_id)
SELECT d.upload_id, count(*) AS received,
  coalesce(any_value(ins.inserted), 0) AS inserted,
  count(*) FILTER (WHERE reason IS NULL) - coalesce(any_value(ins.inserted), 0) AS updated,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM d LEFT JOIN ins USING (upload_id) GROUP BY d.upload_id"""

DAILY_LEDGER_SUMMARY = LEDGER_CTE + """
SELECT marketplace_code, date_only, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(product_sales) AS DECIMAL(28,4)) AS product_sales,
  CAST(sum(selling_fees) AS DECIMAL(28,4)) AS selling_fees,
  CAST(sum(fba_fees) AS DECIMAL(28,4)) AS fba_fees,
  CAST(sum(vat) AS DECIMAL(28,4)) AS vat,
  CAST(sum(total) AS DECIMAL(28,4)) AS total
FROM ledger GROUP BY marketplace_code, date_only"""

TOP_SKUS_BY_SALES = LEDGER_CTE + """
, s AS (
  SELECT marketplace_code, sku, CAST(sum(product_sales) AS DECIMAL(28,4)) AS product_sales,
         CAST(sum(quantity) AS BIGINT) AS quantity
  FROM ledger WHERE marketplace_code IS NOT NULL AND sku IS NOT NULL AND sku <> ''
  GROUP BY marketplace_code, sku)
SELECT marketplace_code, rank, sku, product_sales, quantity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY marketplace_code ORDER BY product_sales DESC, sku ASC) AS INT) AS rank
  FROM s) WHERE rank <= 10"""

LEDGER_CORRECTIONS = LEDGER_CTE + """
SELECT transaction_id, count(*) AS versions,
  arg_min(upload_id, (received_at, upload_id, position)) AS first_upload_id,
  arg_max(upload_id, (received_at, upload_id, position)) AS last_upload_id,
  arg_min(total, (received_at, upload_id, position)) AS first_total,
  arg_max(total, (received_at, upload_id, position)) AS last_total,
  arg_min_null(date_only, (received_at, upload_id, position)) IS DISTINCT FROM
    arg_max_null(date_only, (received_at, upload_id, position)) AS day_changed
FROM accepted GROUP BY transaction_id HAVING count(*) >= 2"""

LATE_TRANSACTIONS = LEDGER_CTE + """
SELECT DISTINCT upload_id, position, transaction_id, date_only, received_at,
  CAST(date_diff('day', date_only, CAST(received_at AS DATE)) AS INT) AS lag_days
FROM accepted
WHERE date_only IS NOT NULL AND date_diff('day', date_only, CAST(received_at AS DATE)) > 30"""

RECENT_UPLOADS = """
WITH d AS (SELECT DISTINCT upload_id, position, received_at, file_name FROM ledger_rows),
log AS (
  SELECT upload_id, max(received_at) AS received_at, count(*) AS rows,
         count(DISTINCT CASE WHEN file_name <> '' THEN file_name END) AS files
  FROM d GROUP BY upload_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY received_at DESC NULLS FIRST, upload_id DESC) AS INT) AS rank,
         upload_id, received_at, rows, files FROM log) WHERE rank <= 50"""

SKU_SALES_SPAN = LEDGER_CTE + """
SELECT sku, min(date_only) AS first_day, max(date_only) AS last_day, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units
FROM ledger WHERE type = 'Order' AND sku IS NOT NULL AND sku <> '' GROUP BY sku"""

DUPLICATE_DELIVERIES = """
SELECT upload_id, position, count(*) AS copies, count(DISTINCT ledger_rows) = 1 AS identical
FROM ledger_rows GROUP BY upload_id, position HAVING count(*) > 1"""

LEDGER_PAGE = LEDGER_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY date_only DESC NULLS FIRST, transaction_id ASC) AS INT) AS position,
    transaction_id AS id, file_name AS fileName, transaction_date AS date, date_only AS dateOnly, type,
    category_type AS categoryType, order_id AS orderId, sku, description, marketplace, fulfillment,
    order_postal AS orderPostal, quantity, product_sales AS productSales,
    promotional_rebates AS promotionalRebates, selling_fees AS sellingFees, fba_fees AS fbaFees,
    other_transaction_fees AS otherTransactionFees, other, vat, liquidations, total,
    marketplace_code AS marketplaceCode, count(*) OVER () AS total_count
  FROM ledger) WHERE position <= 50000"""

LEDGER_PAGE_INDEX = LEDGER_CTE + """, ranked AS (
  SELECT date_only, transaction_id,
    row_number() OVER (ORDER BY date_only DESC NULLS FIRST, transaction_id ASC) - 1 AS place FROM ledger)
SELECT place // 50000 + 1 AS page, count(*) AS rows,
  min_by({'d': date_only}, place).d AS first_day, min_by(transaction_id, place) AS first_id,
  max_by({'d': date_only}, place).d AS last_day, max_by(transaction_id, place) AS last_id
FROM ranked GROUP BY page"""

APPROX_DISTINCT_ORDERS_EXACT = LEDGER_CTE + """
SELECT marketplace_code, date_trunc('month', date_only) AS month, count(*) AS rows,
  count(DISTINCT CASE WHEN order_id <> '' THEN order_id END) AS orders
FROM ledger WHERE marketplace_code IS NOT NULL AND date_only IS NOT NULL GROUP BY ALL"""

FEE_SHARE_BY_MARKETPLACE_MONTH = LEDGER_CTE + """
, m AS (
  SELECT marketplace_code, CAST(date_trunc('month', date_only) AS DATE) AS month,
    CAST(sum(product_sales) AS DECIMAL(28,4)) AS product_sales,
    CAST(sum(selling_fees + fba_fees + other_transaction_fees) AS DECIMAL(28,4)) AS fees
  FROM ledger WHERE marketplace_code IS NOT NULL AND date_only IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN product_sales <> 0 THEN round(CAST(-fees AS DOUBLE) / CAST(product_sales AS DOUBLE), 6) END
  AS fee_share FROM m"""

NET_PROCEEDS_BY_SKU = LEDGER_CTE + """
SELECT marketplace_code, sku, count(*) AS rows, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(total) AS DECIMAL(28,4)) AS net_proceeds
FROM ledger WHERE marketplace_code IS NOT NULL AND sku IS NOT NULL AND sku <> '' GROUP BY ALL"""
