"""DuckDB SQL that restates the listing and SKU-master queries."""

from sellerlake.plans.ledger_sql import LEDGER_CTE

VALIDATE_LISTING_ROWS = """
SELECT r.batch_id, r.position,
  CASE WHEN r.product_id IS NULL OR r.product_id = '' OR r.marketplace_id IS NULL OR r.marketplace_id = ''
            OR r.country_code IS NULL OR r.country_code = '' OR r.sku IS NULL OR r.sku = '' THEN 'missing_field'
       WHEN p.id IS NULL THEN 'unknown_product'
       WHEN m.id IS NULL THEN 'unknown_marketplace'
       WHEN r.listing_price IS NOT NULL AND try_cast(r.listing_price AS DECIMAL(10,2)) IS NULL THEN 'bad_price'
  END AS reason
FROM listing_rows r
LEFT JOIN (SELECT DISTINCT id FROM products) p ON r.product_id = p.id
LEFT JOIN (SELECT DISTINCT id FROM marketplaces) m ON r.marketplace_id = m.id"""

VALIDATE_LISTING_ROWS = ("SELECT batch_id, position, reason IS NULL AS valid, reason FROM ("
                         + VALIDATE_LISTING_ROWS + ")")

LOAD_LISTING_BATCHES = """
WITH v AS (""" + VALIDATE_LISTING_ROWS + """),
ok AS (SELECT r.* FROM listing_rows r JOIN v USING (batch_id, position) WHERE v.valid),
w AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, marketplace_id, country_code, sku
                               ORDER BY batch_id DESC, position DESC) AS rn FROM ok) WHERE rn = 1)
SELECT w.product_id, w.marketplace_id, w.country_code, w.sku, w.asin,
  CAST(w.listing_price AS DECIMAL(10,2)) AS listing_price, w.fulfillment_type,
  coalesce(w.status, 'active') AS status,
  CASE WHEN EXISTS (SELECT 1 FROM listings l WHERE l.product_id = w.product_id AND l.marketplace_id = w.marketplace_id
                    AND l.country_code = w.country_code AND l.sku = w.sku) THEN 'updated' ELSE 'inserted' END AS outcome
FROM w"""

LISTINGS_WITH_MARKETPLACE = """
SELECT l.*, m.name AS marketplace_name, m.short_name AS marketplace_short_name, m.icon AS marketplace_icon
FROM listings l LEFT JOIN marketplaces m ON l.marketplace_id = m.id"""

LISTINGS_WITH_PRODUCT = """
SELECT l.*, p.name AS product_name, p.category AS product_category, p.base_cost AS product_base_cost
FROM listings l LEFT JOIN products p ON l.product_id = p.id"""

UNMATCHED_LISTINGS = """
SELECT l.*, m.name AS marketplace_name,
  CAST(row_number() OVER (ORDER BY l.created_at DESC NULLS FIRST, l.id) AS INT) AS position
FROM listings l LEFT JOIN marketplaces m ON l.marketplace_id = m.id WHERE l.product_id IS NULL"""

SKU_COVERAGE = """
SELECT count(*) AS total, count(cost) AS with_cost, count(size) AS with_size
FROM sku_master WHERE marketplace = 'amazon'"""

EXPORT_SKU_MAPPINGS = """
SELECT CAST(row_number() OVER (ORDER BY country_code, sku, id) AS INT) AS position, sku,
  coalesce(asin, '') AS asin, coalesce(name, '') AS name,
  coalesce(nullif(parent, ''), nullif(name, ''), '') AS parent, coalesce(category, '') AS category,
  cost, size, coalesce(country_code, '') AS marketplace, custom_shipping AS customShipping,
  nullif(fbm_source, '') AS fbmSource, nullif(fulfillment, '') AS fulfillment
FROM sku_master WHERE marketplace = 'amazon'"""

EXPORT_SKU_MASTER = """
SELECT CAST(row_number() OVER (ORDER BY sku, marketplace, country_code, id) AS INT) AS position,
  sku, marketplace, country_code, asin, internal_sku, name, parent, category, cost, size,
  custom_shipping, fbm_source, fulfillment
FROM sku_master"""

SKUS_BY_PLATFORM = "SELECT marketplace AS platform, count(*) AS count FROM sku_master GROUP BY marketplace"

SYNC_SKU_MASTER = """
WITH src AS (
  SELECT l.id AS lid, l.sku, l.country_code, l.asin, p.product_sku AS internal_sku, p.name,
    coalesce(p.parent, p.product_sku) AS parent, p.category, p.base_cost AS cost, p.size,
    p.default_custom_shipping AS custom_shipping, p.default_fbm_source AS fbm_source
  FROM listings l JOIN products p ON l.product_id = p.id),
best AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sku, country_code ORDER BY lid) AS rn FROM src) WHERE rn = 1),
upd AS (
  SELECT m.id, m.sku, m.marketplace, m.country_code, m.asin, m.internal_sku,
    CASE WHEN b.lid IS NOT NULL THEN b.name ELSE m.name END AS name,
    CASE WHEN b.lid IS NOT NULL THEN b.parent ELSE m.parent END AS parent,
    CASE WHEN b.lid IS NOT NULL THEN b.category ELSE m.category END AS category,
    CASE WHEN b.lid IS NOT NULL THEN b.cost ELSE m.cost END AS cost,
    CASE WHEN b.lid IS NOT NULL THEN b.size ELSE m.size END AS size,
    CASE WHEN b.lid IS NOT NULL THEN b.custom_shipping ELSE m.custom_shipping END AS custom_shipping,
    CASE WHEN b.lid IS NOT NULL THEN b.fbm_source ELSE m.fbm_source END AS fbm_source,
    m.fulfillment,
    CASE WHEN b.lid IS NOT NULL THEN TIMESTAMP '2026-07-01 00:00:00' ELSE m.updated_at END AS updated_at
  FROM sku_master m LEFT JOIN best b ON m.marketplace = 'amazon' AND m.sku = b.sku AND m.country_code = b.country_code),
ins AS (
  SELECT NULL AS id, b.sku, 'amazon' AS marketplace, b.country_code, b.asin, b.internal_sku, b.name, b.parent,
    b.category, b.cost, b.size, b.custom_shipping, b.fbm_source, NULL AS fulfillment,
    TIMESTAMP '2026-07-01 00:00:00' AS updated_at
  FROM best b WHERE b.sku IS NOT NULL AND b.sku <> '' AND NOT EXISTS (
    SELECT 1 FROM sku_master m WHERE m.marketplace = 'amazon' AND m.sku = b.sku AND m.country_code = b.country_code))
SELECT * EXCLUDE (id) FROM upd UNION ALL SELECT * EXCLUDE (id) FROM ins"""

REGISTER_MISSING_SKUS = """
WITH r AS (SELECT DISTINCT received_at, upload_id, position, sku, marketplace_code AS country_code, fulfillment
           FROM ledger_rows WHERE sku <> '' AND marketplace_code <> ''),
fresh AS (SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM sku_master m WHERE m.marketplace = 'amazon' AND m.sku = r.sku AND m.country_code = r.country_code)),
first AS (SELECT sku, country_code, arg_min_null(fulfillment, (received_at, upload_id, position)) AS fulfillment
          FROM fresh GROUP BY sku, country_code)
SELECT sku, 'amazon' AS marketplace, country_code, sku AS name, 'Unknown' AS category,
  CAST(NULL AS VARCHAR) AS asin, nullif(fulfillment, '') AS fulfillment FROM first"""

LOOKUP_LEDGER_SKUS = LEDGER_CTE + """
, k AS (SELECT DISTINCT sku, marketplace_code FROM ledger
        WHERE sku IS NOT NULL AND sku <> '' AND marketplace_code IS NOT NULL)
SELECT k.sku, k.marketplace_code, m.id IS NOT NULL AS found, m.id AS sku_master_id, m.name, m.cost
FROM k LEFT JOIN sku_master m ON m.marketplace = 'amazon' AND m.sku = k.sku AND m.country_code = k.marketplace_code"""

SALES_BY_CATEGORY = LEDGER_CTE + """
, o AS (SELECT * FROM ledger WHERE type = 'Order' AND marketplace_code IS NOT NULL AND sku IS NOT NULL AND sku <> ''),
c AS (SELECT sku, country_code, any_value(category) AS category FROM sku_master WHERE marketplace = 'amazon'
      GROUP BY sku, country_code)
SELECT o.marketplace_code, CAST(date_trunc('month', o.date_only) AS DATE) AS month,
  coalesce(nullif(c.category, ''), 'Unknown') AS category,
  count(*) AS orders, CAST(sum(o.quantity) AS BIGINT) AS units,
  CAST(sum(o.product_sales) AS DECIMAL(28,4)) AS product_sales
FROM o LEFT JOIN c ON c.sku = o.sku AND c.country_code = o.marketplace_code
GROUP BY ALL"""

LINK_PRODUCTS_BY_SHARED_SKU = """
WITH RECURSIVE e AS (
  SELECT DISTINCT product_id, v FROM (
    SELECT product_id, 's:' || sku AS v FROM listings WHERE product_id IS NOT NULL AND sku <> ''
    UNION ALL SELECT product_id, 'a:' || asin FROM listings WHERE product_id IS NOT NULL AND asin <> '')),
pairs AS (SELECT DISTINCT a.product_id AS x, b.product_id AS y FROM e a JOIN e b USING (v)),
reach(x, y) AS (
  SELECT x, y FROM pairs
  UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
g AS (SELECT x AS product_id, min(y) AS group_id FROM reach GROUP BY x),
s AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id)
SELECT product_id, group_id, group_size FROM g JOIN s USING (group_id) WHERE group_size >= 2"""

LINK_UNMATCHED_LISTINGS = """
WITH named AS (
  SELECT l.id, 1 AS place, 'sku' AS evidence, p.id AS product_id FROM listings l
  JOIN listings o ON o.sku = l.sku JOIN products p ON p.id = o.product_id WHERE l.product_id IS NULL AND l.sku <> ''
  UNION ALL SELECT l.id, 2, 'asin', p.id FROM listings l
  JOIN listings o ON o.asin = l.asin JOIN products p ON p.id = o.product_id WHERE l.product_id IS NULL AND l.asin <> ''
  UNION ALL SELECT l.id, 3, 'internal_sku', p.id FROM listings l JOIN sku_master m ON m.sku = l.sku
  JOIN products p ON p.product_sku = m.internal_sku WHERE l.product_id IS NULL AND l.sku <> '' AND m.internal_sku <> ''),
best AS (
  SELECT id, evidence, count(DISTINCT product_id) AS candidates, min(product_id) AS product_id
  FROM named GROUP BY id, place, evidence QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1)
SELECT l.id, evidence, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN b.product_id END AS product_id
FROM listings l LEFT JOIN best b USING (id) WHERE l.product_id IS NULL"""
