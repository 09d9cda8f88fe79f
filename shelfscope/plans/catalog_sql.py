"""DuckDB SQL stating what the catalog jobs return, used by the tests as an independent check.

Each constant computes the same result as the job of the same name in
``catalog_jobs`` (default parameters) over a view named ``product_catalog``.
Rounding half up is done on integer hundredths so that it is exact.
"""

# Words of a review as the tokenizer defines them: maximal runs of letters, digits
# and underscores that consist only of a-z and are at least three long.
_WORDS = r"""list_filter(regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]+'),
             lambda w: regexp_full_match(w, '[a-z]{{3,}}') AND NOT list_contains({stop}, w))"""

STOP_LIST = (
    "['amazon','after','all','also','and','are','been','best','but','buy','can','could','did','for','from',"
    "'get','good','got','great','had','has','have','her','his','item','its','just','like','money','more','nice',"
    "'not','one','our','price','product','quality','she','than','that','the','their','they','this','time','use',"
    "'used','using','value','very','was','well','when','which','will','with','would','you','your']"
)


def review_words_sql(text: str) -> str:
    return _WORDS.format(text=text, stop=STOP_LIST)


# Half-up mean of a scale-2 decimal column over the rows of a group, as double.
def _mean2(col: str) -> str:
    c = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) / 100.0 END")


DETAILS = """product_id, product_name, category, CAST(discounted_price AS DOUBLE) AS discounted_price,
  CAST(actual_price AS DOUBLE) AS actual_price, CAST(discount_pct AS DOUBLE) AS discount_pct,
  CAST(rating AS DOUBLE) AS rating, rating_count, img_link, product_link, id, about_product,
  review_title, review_content"""

TOP_REVIEWED = """
SELECT product_id, product_name, CAST(rating AS DOUBLE) AS rating, rating_count
FROM product_catalog WHERE rating_count IS NOT NULL
ORDER BY rating_count DESC, id LIMIT 10
"""

SEARCH_PRODUCTS = f"""
SELECT {DETAILS} FROM product_catalog WHERE category ILIKE '%cables%'
ORDER BY rating DESC NULLS LAST, id LIMIT 50
"""

LIST_PRODUCTS = f"SELECT {DETAILS} FROM product_catalog ORDER BY id LIMIT 20"

FILTER_CATEGORY = "SELECT id FROM product_catalog WHERE category ILIKE '%audio%'"

REVIEW_SAMPLE = """
SELECT id, review_content FROM product_catalog WHERE review_content IS NOT NULL ORDER BY id LIMIT 300
"""

BEST_RATED = """
SELECT id, product_name, CAST(rating AS DOUBLE) AS rating, rating_count FROM product_catalog
WHERE rating IS NOT NULL ORDER BY rating DESC, rating_count DESC NULLS LAST, id LIMIT 1
"""

CATEGORY_COUNTS = """
SELECT category, count(*) AS count FROM product_catalog GROUP BY category ORDER BY count DESC, category
"""

PRICE_KPIS = f"""
SELECT coalesce(CAST(sum(discounted_price) AS DOUBLE), 0.0) AS total_revenue,
       coalesce({_mean2('discounted_price')}, 0.0) AS average_ticket,
       coalesce({_mean2('discount_pct')}, 0.0) AS average_discount
FROM product_catalog WHERE discounted_price IS NOT NULL
"""

KPI_SUMMARY = f"""
WITH k AS ({PRICE_KPIS}),
b AS (SELECT product_name FROM product_catalog WHERE rating IS NOT NULL
      ORDER BY rating DESC, rating_count DESC NULLS LAST, id LIMIT 1)
SELECT k.*, coalesce((SELECT product_name FROM b), 'N/A') AS best_rated_product FROM k
"""

_STATS = f"""
SELECT category, CAST(sum(discounted_price) AS DOUBLE) AS total_revenue,
       coalesce({_mean2('discount_pct')}, 0.0) AS avg_discount, count(*) AS product_count
FROM product_catalog WHERE discounted_price IS NOT NULL AND category <> ''
GROUP BY category ORDER BY total_revenue DESC, category LIMIT 20
"""
CATEGORY_STATS = _STATS


def _top(n: int) -> str:
    return f"""SELECT category, count(*) AS count FROM product_catalog WHERE category <> ''
GROUP BY category ORDER BY count DESC, category LIMIT {n}"""


TOP_CATEGORIES = _top(10)


def _points(n: int) -> str:
    return f"""SELECT category, CAST(discounted_price AS DOUBLE) AS discounted_price FROM product_catalog
WHERE discounted_price > 0 AND category IN (SELECT category FROM ({_top(n)}))"""


PRICE_POINTS = _points(10)

CATEGORY_MEDIAN_PRICES = f"""
SELECT category, quantile_cont(discounted_price, 0.5) AS median_price FROM ({_points(8)})
GROUP BY category ORDER BY median_price DESC, category
"""

CATEGORY_PRICE_BOXES = f"""
SELECT category, min(discounted_price) AS min_price, quantile_cont(discounted_price, 0.25) AS q1,
       quantile_cont(discounted_price, 0.5) AS median_price, quantile_cont(discounted_price, 0.75) AS q3,
       max(discounted_price) AS max_price, count(*) AS points
FROM ({_points(8)}) GROUP BY category ORDER BY median_price DESC, category
"""

CATEGORY_PRICE_OUTLIERS = f"""
WITH b AS (SELECT category, q1, q3 FROM ({CATEGORY_PRICE_BOXES})),
p AS ({_points(8)})
SELECT p.category, p.discounted_price,
       CASE WHEN p.discounted_price < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM p JOIN b USING (category)
WHERE p.discounted_price < q1 - 1.5 * (q3 - q1) OR p.discounted_price > q3 + 1.5 * (q3 - q1)
"""

DISCOUNT_RATING_CORRELATION = """
SELECT category, count(*) AS pairs,
       CASE WHEN min(discount_pct) = max(discount_pct) OR min(rating) = max(rating) THEN NULL
            ELSE greatest(-1.0, least(1.0, corr(CAST(discount_pct AS DOUBLE), CAST(rating AS DOUBLE)))) END
         AS correlation
FROM product_catalog
WHERE discount_pct IS NOT NULL AND rating IS NOT NULL AND category <> ''
GROUP BY category HAVING count(*) >= 2
"""

CATEGORY_LEVEL_ROLLUP = """
WITH s AS (SELECT category, string_split(category, '|') AS seg, discounted_price FROM product_catalog
           WHERE category <> ''),
p AS (SELECT array_to_string(seg[1:d], '|') AS prefix, d AS depth, discounted_price
      FROM s, range(1, len(seg) + 1) t(d))
SELECT prefix, CAST(depth AS INTEGER) AS depth, count(*) AS rows, count(discounted_price) AS priced_rows,
       coalesce(CAST(sum(discounted_price) AS DOUBLE), 0.0) AS total_revenue
FROM p GROUP BY prefix, depth
"""

_LEAF = r"regexp_replace(split_part(category, '|', -1), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"

CATEGORY_LEAF_STATS = f"""
SELECT {_LEAF} AS leaf, CAST(sum(discounted_price) AS DOUBLE) AS total_revenue,
       count(*) AS product_count, count(DISTINCT category) AS paths
FROM product_catalog WHERE discounted_price IS NOT NULL AND category <> '' GROUP BY leaf
"""

TOP_REVIEWED_BY_CATEGORY = """
SELECT category, CAST(rank AS INTEGER) AS rank, id, product_id, rating_count FROM (
  SELECT category, id, product_id, rating_count,
         row_number() OVER (PARTITION BY category ORDER BY rating_count DESC, id) AS rank
  FROM product_catalog WHERE category <> '' AND rating_count IS NOT NULL) WHERE rank <= 3
"""

BEST_RATED_BY_CATEGORY = """
SELECT category, id, product_name, CAST(rating AS DOUBLE) AS rating, rating_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY rating DESC, rating_count DESC NULLS LAST, id) AS r
  FROM product_catalog WHERE rating IS NOT NULL) WHERE r = 1
"""

PRODUCT_ROLLUP = """
SELECT product_id, count(*) AS listings, count(DISTINCT review_id) AS reviews,
       count(DISTINCT category) AS categories, CAST(min(discounted_price) AS DOUBLE) AS min_price,
       CAST(max(discounted_price) AS DOUBLE) AS max_price, avg(CAST(rating AS DOUBLE)) AS mean_rating,
       max(rating_count) AS max_rating_count
FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id
"""

_OTHER = ("product_id, product_name, category, discounted_price, actual_price, discount_pct, rating, "
          "rating_count, about_product, user_id, user_name, review_id, review_title, review_content, "
          "img_link, product_link")

DUPLICATE_CATALOG_LISTINGS = f"""
WITH g AS (SELECT {_OTHER}, min(id) AS first_id, count(*) AS copies FROM product_catalog
           GROUP BY ALL HAVING count(*) >= 2)
SELECT c.id, g.first_id, g.copies FROM product_catalog c JOIN g ON
""" + " AND ".join(f"c.{x} IS NOT DISTINCT FROM g.{x}" for x in _OTHER.split(", "))

REVIEW_TOKENS = f"""
SELECT id, unnest({review_words_sql('review_content')}) AS word
FROM product_catalog WHERE review_content IS NOT NULL
"""

REVIEW_WORDS = f"""
WITH s AS (SELECT id, review_content FROM product_catalog WHERE review_content IS NOT NULL ORDER BY id LIMIT 300),
t AS (SELECT unnest({review_words_sql('review_content')}) AS word FROM s)
SELECT word, count(*) AS count FROM t GROUP BY word ORDER BY count DESC, word LIMIT 25
"""

REVIEW_WORDS_BY_CATEGORY = f"""
WITH t AS (SELECT category, unnest({review_words_sql('review_content')}) AS word FROM product_catalog
           WHERE review_content IS NOT NULL AND category IN (SELECT category FROM ({_top(10)}))),
c AS (SELECT category, word, count(*) AS count FROM t GROUP BY category, word)
SELECT category, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY count DESC, word) AS rank FROM c) WHERE rank <= 25
"""

CATEGORY_REVENUE_PANEL = f"""
SELECT category, total_revenue, avg_discount, product_count, {_LEAF} AS cat_short,
       '₹' || CAST(CAST(round_even(total_revenue / 1000, 0) AS BIGINT) AS VARCHAR) || 'k' AS label
FROM ({_STATS}) ORDER BY total_revenue, category
"""

TOP_REVIEWED_PANEL = """
WITH t AS (SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, id) AS INTEGER) AS rank, product_id,
                  CASE WHEN product_name IS NULL THEN NULL ELSE substring(product_name, 1, 40) || '…' END AS short_name,
                  coalesce(CAST(rating AS DOUBLE), 0.0) AS rating, coalesce(rating_count, 0) AS rating_count
           FROM (SELECT * FROM product_catalog WHERE rating_count IS NOT NULL ORDER BY rating_count DESC, id LIMIT 10))
SELECT *, sum(rating_count) OVER (PARTITION BY short_name) AS label_total FROM t ORDER BY label_total, rank
"""

_SEARCH_CABLES = """SELECT * FROM product_catalog WHERE category ILIKE '%cables%'
ORDER BY rating DESC NULLS LAST, id"""

DISCOUNT_RATING_POINTS = f"""
SELECT id, product_name, CAST(discount_pct AS DOUBLE) AS discount_pct, CAST(rating AS DOUBLE) AS rating,
       coalesce(rating_count, 1) AS rating_count
FROM ({_SEARCH_CABLES} LIMIT 100) WHERE discount_pct IS NOT NULL AND rating IS NOT NULL
"""

PRODUCT_CARDS = f"""
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, id) AS INTEGER) AS position, id,
       coalesce(nullif(img_link, ''), 'https://via.placeholder.com/150?text=No+Image') AS img,
       substring(coalesce(nullif(product_name, ''), 'Produto sem nome'), 1, 90) AS name,
       coalesce(nullif(product_link, ''), '#') AS link,
       CASE WHEN discounted_price IS NULL OR discounted_price = 0 THEN '—'
            ELSE '₹ ' || format('{{:,}}', CAST(round_even(discounted_price, 0) AS BIGINT)) END AS price_text,
       CASE WHEN rating IS NULL OR rating = 0 THEN '⭐ —' ELSE '⭐ ' || CAST(rating AS VARCHAR) END AS rating_text
FROM ({_SEARCH_CABLES} LIMIT 20)
"""

CATALOG_VIOLATIONS = """
SELECT * FROM (UNPIVOT (SELECT
  count(*) FILTER (WHERE id IS NULL) AS id_null,
  count(id) - count(DISTINCT id) AS id_repeated,
  count(*) FILTER (WHERE product_id IS NULL) AS product_id_null,
  count(*) FILTER (WHERE product_name IS NULL) AS product_name_null,
  count(*) FILTER (WHERE category IS NULL) AS category_null,
  count(*) FILTER (WHERE length(product_id) > 20) AS product_id_too_long,
  count(*) FILTER (WHERE length(category) > 255) AS category_too_long
  FROM product_catalog) ON COLUMNS(*) INTO NAME rule VALUE violations)
"""

DISCOUNT_MISMATCHES = """
SELECT id, category, CAST(discounted_price AS DOUBLE) AS discounted_price, CAST(actual_price AS DOUBLE) AS actual_price,
       CAST(discount_pct AS DOUBLE) AS discount_pct,
       (CAST(actual_price AS DOUBLE) - CAST(discounted_price AS DOUBLE)) * 100 / CAST(actual_price AS DOUBLE)
         AS implied_pct
FROM product_catalog
WHERE actual_price IS NOT NULL AND discounted_price IS NOT NULL AND discount_pct IS NOT NULL AND actual_price > 0
  AND abs(discount_pct * actual_price - (actual_price - discounted_price) * 100) > 1.0 * actual_price
"""
