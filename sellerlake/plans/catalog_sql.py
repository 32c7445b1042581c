"""DuckDB SQL that restates the catalogue queries, used to test them."""

# Unicode White_Space characters, as a regular-expression class.
_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

WINNERS_CTE = r"""
WITH keyed AS (
  SELECT *, lower(regexp_replace(name, '^WS+|WS+$', '', 'g')) AS name_key FROM product_rows
), winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, name_key ORDER BY position DESC) AS rn
    FROM keyed WHERE name_key IS NOT NULL AND name_key <> '') WHERE rn = 1
)
""".replace("WS", _WS)

DEDUPE_PRODUCT_BATCHES = WINNERS_CTE + """
SELECT batch_id, name_key, position, name, category, base_cost FROM winners"""

PRODUCT_BATCH_REPORT = WINNERS_CTE + """
, firsts AS (SELECT name, min(batch_id) AS first_batch FROM winners GROUP BY name),
flags AS (
  SELECT w.batch_id, (f.first_batch = w.batch_id AND p.name IS NULL) AS ins
  FROM winners w JOIN firsts f USING (name) LEFT JOIN (SELECT DISTINCT name FROM products) p USING (name)),
per AS (SELECT batch_id, count(*) AS winners, count(*) FILTER (WHERE ins) AS inserted FROM flags GROUP BY batch_id),
recv AS (SELECT batch_id, count(*) AS received,
                count(*) FILTER (WHERE name_key IS NULL OR name_key = '') AS empty
         FROM keyed GROUP BY batch_id)
SELECT batch_id, received, empty, received - empty - coalesce(winners, 0) AS folded,
       coalesce(inserted, 0) AS inserted, coalesce(winners, 0) - coalesce(inserted, 0) AS updated
FROM recv LEFT JOIN per USING (batch_id)"""

# The merged catalogue without the id column (new products get generated ids).
LOAD_PRODUCT_BATCHES = WINNERS_CTE + """
, batch AS (
  SELECT 1 AS src, batch_id AS seq, name, category,
    CAST(base_cost AS DECIMAL(12,4)) AS base_cost, CAST(size AS DECIMAL(10,4)) AS size,
    CAST(weight AS DECIMAL(10,3)) AS weight, CAST(width AS DECIMAL(10,2)) AS width,
    CAST(height AS DECIMAL(10,2)) AS height, CAST(length AS DECIMAL(10,2)) AS length,
    product_sku, parent, coalesce(nullif(source, ''), 'csv') AS source
  FROM winners),
stored AS (
  SELECT 0 AS src, NULL AS seq, name, category, base_cost, size, weight, width, height, length,
         product_sku, parent, source FROM products),
u AS (SELECT * FROM stored UNION ALL SELECT * FROM batch),
folded AS (
  SELECT name, max(src) AS touched, min(src) AS first_src,
    arg_max_null(category, (src, seq)) AS category,
    arg_max(base_cost, (src, seq)) AS base_cost, arg_max(size, (src, seq)) AS size,
    arg_max(weight, (src, seq)) AS weight, arg_max(width, (src, seq)) AS width,
    arg_max(height, (src, seq)) AS height, arg_max(length, (src, seq)) AS length,
    arg_max(product_sku, (src, seq)) AS product_sku, arg_max(parent, (src, seq)) AS parent,
    arg_min_null(source, (src, coalesce(seq, -1))) AS source
  FROM u GROUP BY name)
SELECT f.name, f.category, f.base_cost, f.size,
  f.source, f.weight, f.width, f.height, f.length, p.cost_profile_id, f.product_sku, f.parent,
  p.default_custom_shipping, p.default_fbm_source,
  CASE WHEN first_src = 1 THEN TIMESTAMP '2026-07-01 00:00:00' ELSE p.created_at END AS created_at,
  CASE WHEN touched = 1 THEN TIMESTAMP '2026-07-01 00:00:00' ELSE p.updated_at END AS updated_at
FROM folded f LEFT JOIN products p USING (name)"""

EFFECTIVE_PRODUCTS = """
SELECT p.id, p.name, p.category, coalesce(c.base_cost, p.base_cost) AS base_cost, p.size,
  coalesce(c.weight, p.weight) AS weight, coalesce(c.width, p.width) AS width,
  coalesce(c.height, p.height) AS height, coalesce(c.length, p.length) AS length,
  p.cost_profile_id, c.name AS cost_profile_name,
  CASE WHEN c.base_cost IS NOT NULL THEN 'profile' WHEN p.base_cost IS NOT NULL THEN 'product' END AS cost_source,
  p.product_sku, p.updated_at
FROM products p LEFT JOIN cost_profiles c ON p.cost_profile_id = c.id"""

PRODUCT_STATS = """
SELECT count(*) AS total_products, count(DISTINCT category) AS categories_count,
       max(updated_at) AS last_updated FROM products"""

DISTINCT_CATEGORIES = """
SELECT CAST(row_number() OVER (ORDER BY category COLLATE "binary") AS INT) AS position, category
FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL AND category <> '')"""

PROFILE_PRODUCT_COUNTS = """
SELECT c.id, c.name, count(p.id) AS product_count
FROM cost_profiles c LEFT JOIN products p ON p.cost_profile_id = c.id GROUP BY c.id, c.name"""

_MATCH = r"""
, terms AS (SELECT DISTINCT {TERMEXPR} AS term FROM {SRC} WHERE {FILTER}),
t AS (SELECT term FROM terms WHERE term IS NOT NULL AND term <> ''),
m AS (
  SELECT t.term, p.id, p.name, p.category, p.base_cost, p.size, lower(p.name) = lower(t.term) AS exact
  FROM t JOIN products p
    ON lower(p.name) LIKE '%' || replace(lower(t.term), '\', '\\') || '%' ESCAPE '\')
SELECT term, rank, id, name, category, base_cost, size FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY term ORDER BY {ORDERING}) AS INT) AS rank FROM m)
WHERE rank <= {K}"""

_TRIM = r"regexp_replace(COL, '^WS+|WS+$', '', 'g')".replace("WS", _WS)

MATCH_PRODUCTS = "WITH x AS (SELECT 1)" + (
    _MATCH.replace("{TERMEXPR}", _TRIM.replace("COL", "name")).replace("{SRC}", "product_rows")
    .replace("{FILTER}", "true").replace("{ORDERING}", 'exact DESC, name COLLATE "binary", id').replace("{K}", "10"))

SEARCH_PRODUCTS = "WITH x AS (SELECT 1)" + (
    _MATCH.replace("{TERMEXPR}", _TRIM.replace("COL", "description")).replace("{SRC}", "ledger_rows")
    .replace("{FILTER}", "type = 'Order'").replace("{ORDERING}", 'name COLLATE "binary", id').replace("{K}", "20"))

MERGE_DUPLICATE_PRODUCTS = f"""
WITH catalogue AS ({LOAD_PRODUCT_BATCHES}),
keyed AS (
  SELECT *, lower({_TRIM.replace("COL", "name")}) AS name_key,
    (coalesce(created_at, TIMESTAMP '9999-12-31 00:00:00'), name) AS place FROM catalogue)
SELECT arg_min(name, place) AS name, count(*) - 1 AS merged, arg_min(category, place) AS category,
  arg_min(base_cost, place) AS base_cost, arg_min(size, place) AS size, arg_min(weight, place) AS weight,
  arg_min(width, place) AS width, arg_min(height, place) AS height, arg_min(length, place) AS length,
  arg_min(cost_profile_id, place) AS cost_profile_id, arg_min(product_sku, place) AS product_sku
FROM keyed GROUP BY name_key, CASE WHEN name_key = '' THEN name END"""
