"""DuckDB SQL stating what the storing jobs return, used by the tests as an independent check."""

from shelfscope.plans.catalog_sql import DETAILS
from shelfscope.plans.listing_sql import TYPES, migration

_TEXT = ["product_id", "product_name", "about_product", "user_id", "user_name", "review_id", "review_title",
         "review_content", "img_link", "product_link"]
_ALL = ["id", "product_id", "product_name", "category", "discounted_price", "actual_price", "discount_pct", "rating",
        "rating_count", "about_product", "user_id", "user_name", "review_id", "review_title", "review_content",
        "img_link", "product_link"]

CATALOG_TABLE = "SELECT * FROM product_catalog"

WRITE_CLEAN_CSV = "SELECT " + ", ".join(f"nullif(CAST({c} AS VARCHAR), '') AS {c}" for c in _ALL) + \
    " FROM product_catalog"

WRITE_RESULT_JSON = f"SELECT {DETAILS} FROM product_catalog"


def _migrated(src: str = "listing_raw") -> str:
    return f"""SELECT product_id, product_name, coalesce(category, '') AS category,
       {migration('discounted_price', TYPES['discounted_price'])} AS discounted_price,
       {migration('actual_price', TYPES['actual_price'])} AS actual_price,
       {migration('discount_percentage', TYPES['discount_percentage'])} AS discount_pct,
       {migration('rating', TYPES['rating'])} AS rating,
       {migration('rating_count', TYPES['rating_count'])} AS rating_count,
       about_product, user_id, user_name, review_id, review_title, review_content, img_link, product_link,
       file_name, line_no, scraped_at
FROM {src}"""


_COLS = ", ".join(_ALL[1:])

MIGRATE_LISTING_TABLE = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no, scraped_at, review_id NULLS FIRST) AS id, {_COLS}
FROM ({_migrated()})
"""

APPEND_LISTING_DROPS = f"""
SELECT * FROM product_catalog
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM product_catalog)
       + row_number() OVER (ORDER BY file_name, line_no, scraped_at, review_id NULLS FIRST) AS id, {_COLS}
FROM ({_migrated()})
"""

_LATEST = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, review_id
                               ORDER BY scraped_at DESC, file_name DESC, line_no DESC) AS r
  FROM ({_migrated()}) WHERE product_id IS NOT NULL AND review_id IS NOT NULL) WHERE r = 1
"""

_VALUES = [c for c in _ALL if c not in ("id", "product_id", "review_id")]

UPSERT_CATALOG_BY_REVIEW = f"""
WITH l AS ({_LATEST})
SELECT c.id, c.product_id,
       {", ".join(f"CASE WHEN l.product_id IS NULL THEN c.{v} ELSE l.{v} END AS {v}" for v in _VALUES[:10])},
       c.review_id,
       {", ".join(f"CASE WHEN l.product_id IS NULL THEN c.{v} ELSE l.{v} END AS {v}" for v in _VALUES[10:])}
FROM product_catalog c LEFT JOIN l ON c.product_id = l.product_id AND c.review_id = l.review_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM product_catalog)
       + row_number() OVER (ORDER BY file_name, line_no, product_id, review_id) AS id, {_COLS}
FROM l WHERE NOT EXISTS (SELECT 1 FROM product_catalog c
                         WHERE c.product_id = l.product_id AND c.review_id = l.review_id)
"""
