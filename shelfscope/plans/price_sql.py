"""DuckDB SQL stating what the price jobs return, used by the tests as an independent check."""

from shelfscope.plans.listing_sql import PRODUCT_PRICE_HISTORY

PRICE_AT_SALE = f"""
SELECT sale_id, sold_at, s.product_id, unit_price, discounted_price AS listed_price, valid_from AS listed_since
FROM order_lines s ASOF LEFT JOIN ({PRODUCT_PRICE_HISTORY}) h
  ON s.product_id = h.product_id AND s.sold_at >= h.valid_from
"""

BEST_VALUE_PRODUCTS = """
WITH rated AS (
    SELECT id, category, product_id, product_name, CAST(discounted_price AS DOUBLE) AS discounted_price,
           CAST(rating AS DOUBLE) AS rating, rating_count
    FROM product_catalog WHERE discounted_price > 0 AND rating IS NOT NULL AND rating_count IS NOT NULL)
SELECT * FROM rated r WHERE NOT EXISTS (
    SELECT 1 FROM rated b
    WHERE b.category = r.category AND b.discounted_price <= r.discounted_price AND b.rating >= r.rating
      AND b.rating_count >= r.rating_count
      AND (b.discounted_price < r.discounted_price OR b.rating > r.rating OR b.rating_count > r.rating_count))
"""
