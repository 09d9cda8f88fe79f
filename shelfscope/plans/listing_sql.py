"""DuckDB SQL stating what the raw-listing jobs return, used by the tests as an independent check.

Each constant matches the job of the same name in ``listing_jobs`` over a view
named ``listing_raw`` (and ``product_catalog`` for the catalog checks).
"""


def _digits_dots(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9.]', '', 'g')"


def recipe_number(c: str) -> str:
    s = _digits_dots(c)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') THEN TRY_CAST({s} AS DOUBLE) END"


def recipe_rating(c: str) -> str:
    s = f"regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def recipe_count(c: str) -> str:
    return f"TRY_CAST(nullif(regexp_replace({c}, '[^0-9]', '', 'g'), '') AS BIGINT)"


def migration_raw(c: str, typ: str) -> str:
    if typ == "BIGINT":
        return recipe_count(c)
    s = _digits_dots(c)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') THEN TRY_CAST({s} AS {typ}) END"


def migration(c: str, typ: str) -> str:
    return f"nullif({migration_raw(c, typ)}, 0)"


TYPES = {
    "discounted_price": "DECIMAL(12,2)",
    "actual_price": "DECIMAL(12,2)",
    "discount_percentage": "DECIMAL(6,2)",
    "rating": "DECIMAL(3,1)",
    "rating_count": "BIGINT",
}

CLEAN_PRICES = f"""
SELECT file_name, line_no, {recipe_number('discounted_price')} AS discounted_price,
       {recipe_number('actual_price')} AS actual_price FROM listing_raw
"""

CLEAN_DISCOUNT = f"SELECT file_name, line_no, {recipe_number('discount_percentage')} AS discount_pct FROM listing_raw"

CLEAN_RATING = f"SELECT file_name, line_no, {recipe_rating('rating')} AS rating FROM listing_raw"

CLEAN_RATING_COUNT = f"SELECT file_name, line_no, {recipe_count('rating_count')} AS rating_count FROM listing_raw"

CLEAN_CATALOG = f"""
SELECT file_name, line_no, scraped_at, product_id, product_name, category,
       {recipe_number('discounted_price')} AS discounted_price, {recipe_number('actual_price')} AS actual_price,
       {recipe_number('discount_percentage')} AS discount_pct, {recipe_rating('rating')} AS rating,
       {recipe_count('rating_count')} AS rating_count, about_product, user_id, user_name, review_id,
       review_title, review_content, img_link, product_link
FROM listing_raw
"""

MIGRATE_NUMERICS = f"""
SELECT file_name, line_no,
       {migration('discounted_price', TYPES['discounted_price'])} AS discounted_price,
       {migration('actual_price', TYPES['actual_price'])} AS actual_price,
       {migration('discount_percentage', TYPES['discount_percentage'])} AS discount_pct,
       {migration('rating', TYPES['rating'])} AS rating,
       {migration('rating_count', TYPES['rating_count'])} AS rating_count
FROM listing_raw
"""

NORMALIZE_CATEGORY = """
SELECT file_name, line_no, coalesce(category, '') AS category, length(coalesce(category, '')) > 255 AS too_long
FROM listing_raw
"""

_BLANK = "regexp_full_match({c}, '[ \\t\\n\\r\\f\\v]*')"


def _profile(c: str) -> str:
    v = migration_raw(c, TYPES[c])
    blank = _BLANK.format(c=c)
    present = f"{c} IS NOT NULL AND NOT {blank}"
    return f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS null_values,
  count(*) FILTER (WHERE {blank}) AS empty_values,
  count(*) FILTER (WHERE {present} AND {v} = 0) AS zero_values,
  count(*) FILTER (WHERE {present} AND {v} <> 0) AS parsed_values,
  count(*) FILTER (WHERE {present} AND {v} IS NULL) AS unparsable_values
FROM listing_raw"""


RAW_NUMERIC_PROFILE = "\nUNION ALL\n".join(_profile(c) for c in TYPES)


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {_BLANK.format(c=c)} AND {migration_raw(c, TYPES[c])} IS NULL)"


_REASON = "nullif(concat_ws(',', " + ", ".join(f"CASE WHEN {_bad(c)} THEN '{c}' END" for c in TYPES) + "), '')"

QUARANTINE_RAW_LISTINGS = f"""
SELECT file_name, line_no, review_id, {_REASON} IS NOT NULL AS quarantined, {_REASON} AS reason FROM listing_raw
"""

ASSIGN_ROW_IDS = """
SELECT row_number() OVER (ORDER BY file_name, line_no, scraped_at, review_id NULLS FIRST) AS id,
       file_name, line_no, scraped_at, review_id FROM listing_raw
"""

DEDUPE_RAW_LISTINGS = "SELECT *, count(*) AS copies FROM listing_raw GROUP BY ALL"

LATEST_LISTING_PER_REVIEW = """
SELECT product_id, review_id, file_name, line_no, scraped_at, captures FROM (
  SELECT *, count(*) OVER (PARTITION BY product_id, review_id) AS captures,
         row_number() OVER (PARTITION BY product_id, review_id
                            ORDER BY scraped_at DESC, file_name DESC, line_no DESC) AS r
  FROM listing_raw WHERE product_id IS NOT NULL AND review_id IS NOT NULL) WHERE r = 1
"""

CATEGORY_DAILY_PRICES = f"""
SELECT coalesce(category, '') AS category, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS captures,
       count(p) AS priced, min(p) AS min_price, quantile_cont(p, 0.5) AS median_price, max(p) AS max_price
FROM (SELECT *, CAST({migration('discounted_price', TYPES['discounted_price'])} AS DOUBLE) AS p FROM listing_raw)
GROUP BY ALL
"""

CATEGORY_PRICE_DRIFT = f"""
SELECT category, min(day) AS first_day, max(day) AS last_day, arg_min(median_price, day) AS first_median,
       arg_max(median_price, day) AS last_median, arg_max(median_price, day) - arg_min(median_price, day) AS change
FROM ({CATEGORY_DAILY_PRICES}) WHERE priced > 0
GROUP BY category
"""

PRODUCT_PRICE_HISTORY = f"""
WITH priced AS (
    SELECT product_id, scraped_at, file_name, line_no, {migration('discounted_price', TYPES['discounted_price'])} AS price
    FROM listing_raw WHERE product_id IS NOT NULL),
captures AS (
    SELECT product_id, scraped_at, price FROM priced WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, scraped_at
                               ORDER BY file_name DESC, line_no DESC, price) = 1),
begun AS (
    SELECT * FROM captures
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY scraped_at))
SELECT product_id, scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY product_id ORDER BY scraped_at) AS valid_to, price AS discounted_price
FROM begun
"""
