"""DuckDB SQL stating the final results of the streaming jobs whose output is fixed."""

from shelfscope.plans.catalog_sql import _mean2, review_words_sql
from shelfscope.plans.listing_sql import TYPES, migration

STREAM_CATEGORY_COUNTS = "SELECT coalesce(category, '') AS category, count(*) AS count FROM listing_raw GROUP BY 1"

STREAM_REVIEW_WORDS = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest({review_words_sql('review_content')}) AS word FROM listing_raw WHERE review_content IS NOT NULL)
GROUP BY word
"""

STREAM_PRICE_KPIS = f"""
SELECT count(*) AS priced_rows, coalesce(CAST(sum(p) AS DOUBLE), 0.0) AS total_revenue,
       coalesce({_mean2('p')}, 0.0) AS average_ticket, coalesce({_mean2('d')}, 0.0) AS average_discount
FROM (SELECT {migration('discounted_price', TYPES['discounted_price'])} AS p,
             {migration('discount_percentage', TYPES['discount_percentage'])} AS d FROM listing_raw)
WHERE p IS NOT NULL
"""
