"""DuckDB SQL that restates the constraint check."""

CONSTRAINT_VIOLATIONS = """
WITH v AS (
  SELECT 'products' AS t, id, 'duplicate_key' AS violation, 'name' AS col FROM products
    WHERE name IN (SELECT name FROM products WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
  UNION ALL SELECT 'listings', id, 'duplicate_key', 'product_id,marketplace_id,country_code,sku' FROM listings
    WHERE (product_id, marketplace_id, country_code, sku) IN (
      SELECT (product_id, marketplace_id, country_code, sku) FROM listings
      WHERE product_id IS NOT NULL AND marketplace_id IS NOT NULL AND country_code IS NOT NULL AND sku IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'marketplaces', id, 'duplicate_key', 'short_name' FROM marketplaces
    WHERE short_name IN (SELECT short_name FROM marketplaces GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'shipping_routes', id, 'duplicate_key', 'from_country,to_country' FROM shipping_routes
    WHERE (from_country, to_country) IN (SELECT (from_country, to_country) FROM shipping_routes
      WHERE from_country IS NOT NULL AND to_country IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'carrier_rates', id, 'duplicate_key', 'carrier_id,route_id' FROM carrier_rates
    WHERE (carrier_id, route_id) IN (SELECT (carrier_id, route_id) FROM carrier_rates
      WHERE carrier_id IS NOT NULL AND route_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'sku_master', id, 'duplicate_key', 'sku,marketplace,country_code' FROM sku_master
    WHERE (sku, marketplace, country_code) IN (SELECT (sku, marketplace, country_code) FROM sku_master
      WHERE sku IS NOT NULL AND marketplace IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'listings', id, 'orphan_reference', 'product_id' FROM listings
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'listings', id, 'orphan_reference', 'marketplace_id' FROM listings
    WHERE marketplace_id IS NOT NULL AND marketplace_id NOT IN (SELECT id FROM marketplaces)
  UNION ALL SELECT 'products', id, 'orphan_reference', 'cost_profile_id' FROM products
    WHERE cost_profile_id IS NOT NULL AND cost_profile_id NOT IN (SELECT id FROM cost_profiles)
  UNION ALL SELECT 'cost_profiles', id, 'orphan_reference', 'product_id' FROM cost_profiles
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'carrier_rates', id, 'orphan_reference', 'route_id' FROM carrier_rates
    WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT id FROM shipping_routes)
  UNION ALL SELECT 'products', id, 'null_required', 'name' FROM products WHERE name IS NULL
  UNION ALL SELECT 'listings', id, 'null_required', 'country_code' FROM listings WHERE country_code IS NULL
  UNION ALL SELECT 'marketplaces', id, 'null_required', 'name' FROM marketplaces WHERE name IS NULL
  UNION ALL SELECT 'marketplaces', id, 'null_required', 'short_name' FROM marketplaces WHERE short_name IS NULL
  UNION ALL SELECT 'shipping_routes', id, 'null_required', 'name' FROM shipping_routes WHERE name IS NULL
  UNION ALL SELECT 'shipping_routes', id, 'null_required', 'from_country' FROM shipping_routes WHERE from_country IS NULL
  UNION ALL SELECT 'shipping_routes', id, 'null_required', 'to_country' FROM shipping_routes WHERE to_country IS NULL
  UNION ALL SELECT 'cost_profiles', id, 'null_required', 'name' FROM cost_profiles WHERE name IS NULL
  UNION ALL SELECT 'products', id, 'too_long', 'name' FROM products WHERE length(name) > 255
  UNION ALL SELECT 'products', id, 'too_long', 'category' FROM products WHERE length(category) > 100
  UNION ALL SELECT 'products', id, 'too_long', 'source' FROM products WHERE length(source) > 50
  UNION ALL SELECT 'marketplaces', id, 'too_long', 'name' FROM marketplaces WHERE length(name) > 100
  UNION ALL SELECT 'marketplaces', id, 'too_long', 'short_name' FROM marketplaces WHERE length(short_name) > 10
  UNION ALL SELECT 'marketplaces', id, 'too_long', 'icon' FROM marketplaces WHERE length(icon) > 10
  UNION ALL SELECT 'marketplaces', id, 'too_long', 'color' FROM marketplaces WHERE length(color) > 20
  UNION ALL SELECT 'listings', id, 'too_long', 'country_code' FROM listings WHERE length(country_code) > 10
  UNION ALL SELECT 'listings', id, 'too_long', 'sku' FROM listings WHERE length(sku) > 100
  UNION ALL SELECT 'listings', id, 'too_long', 'asin' FROM listings WHERE length(asin) > 20
  UNION ALL SELECT 'listings', id, 'too_long', 'status' FROM listings WHERE length(status) > 20
  UNION ALL SELECT 'listings', id, 'too_long', 'fulfillment_type' FROM listings WHERE length(fulfillment_type) > 20
  UNION ALL SELECT 'shipping_routes', id, 'too_long', 'name' FROM shipping_routes WHERE length(name) > 100
  UNION ALL SELECT 'cost_profiles', id, 'too_long', 'name' FROM cost_profiles WHERE length(name) > 255)
SELECT DISTINCT t AS table_name, id AS row_id, violation, col AS column_name FROM v"""
