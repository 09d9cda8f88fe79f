"""DuckDB SQL stating what the product jobs return, used by the tests as an independent check."""

from shelfscope.plans.catalog_sql import REVIEW_TOKENS
from shelfscope.plans.listing_sql import PRODUCT_PRICE_HISTORY

PRODUCT_ANALYSIS = f"""
WITH newest AS (
    SELECT * FROM product_catalog WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY id DESC) = 1),
prices AS (
    SELECT product_id, arg_max(discounted_price, valid_from) AS price, min(discounted_price) AS lowest_price,
           max(discounted_price) AS highest_price
    FROM ({PRODUCT_PRICE_HISTORY}) GROUP BY product_id),
sold AS (
    SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(quantity * CAST(unit_price AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue
    FROM order_lines GROUP BY product_id),
counted AS (
    SELECT product_id, word, count(*) AS n FROM ({REVIEW_TOKENS}) JOIN product_catalog USING (id)
    WHERE product_id IS NOT NULL GROUP BY product_id, word),
most AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, word) <= 10),
top AS (SELECT product_id, list(word ORDER BY n DESC, word) AS top_words FROM most GROUP BY product_id)
SELECT product_id, product_name, category, CAST(rating AS DOUBLE) AS rating, rating_count, price, lowest_price, highest_price,
       coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue, coalesce(top_words, []) AS top_words
FROM newest LEFT JOIN prices USING (product_id) LEFT JOIN sold USING (product_id) LEFT JOIN top USING (product_id)
"""
