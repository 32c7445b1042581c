"""DuckDB SQL that restates the shipping queries."""

_NUM = r"'^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)'"

BRACKETS_CTE = """
WITH kinds AS (
  SELECT *, CASE WHEN json_valid(weight_brackets) THEN json_type(weight_brackets) END AS kind FROM carrier_rates),
obj AS (
  SELECT id, k AS w, weight_brackets ->> k AS r
  FROM (SELECT id, weight_brackets, unnest(json_keys(weight_brackets)) AS k FROM kinds WHERE kind = 'OBJECT')),
arr AS (
  SELECT id, e ->> 'maxWeight' AS w, e ->> 'rate' AS r
  FROM (SELECT id, unnest(CAST(weight_brackets AS JSON[])) AS e FROM kinds WHERE kind = 'ARRAY')),
entries AS (
  SELECT id, try_cast(nullif(regexp_extract(w, NUM, 1), '') AS DOUBLE) AS mw,
             try_cast(nullif(regexp_extract(r, NUM, 1), '') AS DOUBLE) AS rt
  FROM (SELECT * FROM obj UNION ALL SELECT * FROM arr)),
brackets AS (
  SELECT k.id, coalesce(list({'maxWeight': mw, 'rate': rt} ORDER BY mw, rt)
                        FILTER (WHERE mw IS NOT NULL AND rt IS NOT NULL), []) AS brackets
  FROM kinds k LEFT JOIN entries e USING (id) GROUP BY k.id)
""".replace("NUM", _NUM)

PARSE_WEIGHT_BRACKETS = BRACKETS_CTE + "SELECT id, brackets FROM brackets"

RATES_WITH_ROUTE = """
SELECT c.id, c.carrier_id, c.route_id, c.weight_brackets, c.currency, r.from_country || '_' || r.to_country AS route_key
FROM carrier_rates c JOIN shipping_routes r ON c.route_id = r.id"""

BUILD_RATE_CARDS = BRACKETS_CTE + """
, keyed AS (
  SELECT r.from_country || '-' || r.to_country AS route_code, c.carrier_id,
    coalesce(nullif(c.currency, ''), 'USD') AS currency, b.brackets
  FROM carrier_rates c JOIN shipping_routes r ON c.route_id = r.id JOIN brackets b ON b.id = c.id),
cards AS (
  SELECT route_code, carrier_id, currency, brackets FROM (
    SELECT *, row_number() OVER (PARTITION BY route_code ORDER BY len(brackets) DESC, carrier_id) AS rn
    FROM keyed) WHERE rn = 1)
SELECT * FROM cards
UNION ALL
SELECT 'TR-US', carrier_id, currency, brackets FROM cards
WHERE route_code = 'US-TR' AND NOT EXISTS (SELECT 1 FROM cards WHERE route_code = 'TR-US')"""
