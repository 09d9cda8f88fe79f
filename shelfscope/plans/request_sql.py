"""DuckDB SQL stating what the request-log jobs return, used by the tests as an independent check."""

_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num_ok(p: str) -> str:
    return f"({p} IS NULL OR regexp_full_match({p}, {_NUMBER}))"


def _int(p: str) -> str:
    return f"CASE WHEN regexp_full_match({p}, '[+-]?[0-9]+') THEN TRY_CAST({p} AS BIGINT) END"


def _int_ok(p: str, ranges: dict) -> str:
    cases = " ".join(
        f"WHEN endpoint = '{e}' THEN coalesce({_int(p)} >= {lo}" + (f" AND {_int(p)} <= {hi}" if hi is not None else "")
        + ", false)"
        for e, (lo, hi) in ranges.items()
    )
    return f"({p} IS NULL OR CASE {cases} ELSE false END)"


_TAKES = {
    "category": ["/products/by-category", "/products/", "/products/review-words"],
    "min_price": ["/products/by-category", "/products/"],
    "max_price": ["/products/by-category", "/products/"],
    "min_rating": ["/products/by-category", "/products/"],
    "top_n": ["/products/category-stats", "/products/review-words", "/products/price-distribution"],
    "skip": ["/products/"],
    "row_limit": ["/products/by-category", "/products/"],
}
_OK = {
    "category": "NOT (endpoint = '/products/by-category' AND category IS NULL)",
    "min_price": _num_ok("min_price"),
    "max_price": _num_ok("max_price"),
    "min_rating": _num_ok("min_rating"),
    "top_n": _int_ok("top_n", {"/products/category-stats": (5, 50), "/products/review-words": (5, 50),
                               "/products/price-distribution": (3, 30)}),
    "skip": _int_ok("skip", {"/products/": (0, None)}),
    "row_limit": _int_ok("row_limit", {"/products/by-category": (1, 200), "/products/": (1, 100)}),
}


def _takes(p: str) -> str:
    return "endpoint IN (" + ", ".join(f"'{e}'" for e in _TAKES[p]) + ")"


_REASON = "CASE " + " ".join(f"WHEN {_takes(p)} AND NOT {_OK[p]} THEN '{p}'" for p in _OK) + " END"


def _typed(p: str, value: str) -> str:
    return f"CASE WHEN {_takes(p)} AND {p} IS NOT NULL AND {_OK[p]} THEN {value} END"


VALIDATE_API_REQUESTS = f"""
SELECT request_id, endpoint, ({_REASON}) IS NULL AS valid, {_REASON} AS reason,
       CASE WHEN {_takes('category')} THEN category END AS category,
       {_typed('min_price', 'TRY_CAST(min_price AS DOUBLE)')} AS min_price,
       {_typed('max_price', 'TRY_CAST(max_price AS DOUBLE)')} AS max_price,
       {_typed('min_rating', 'TRY_CAST(min_rating AS DOUBLE)')} AS min_rating,
       CAST({_typed('top_n', _int('top_n'))} AS INTEGER) AS top_n,
       {_typed('skip', _int('skip'))} AS skip,
       CAST({_typed('row_limit', _int('row_limit'))} AS INTEGER) AS row_limit
FROM api_requests
"""

REQUESTED_CATEGORY_COUNTS = """
SELECT endpoint, lower(regexp_replace(category, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')) AS search_text,
       count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM api_requests WHERE category IS NOT NULL GROUP BY ALL
"""

DAILY_REQUEST_COUNTS = f"""
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE ({_REASON}) IS NULL) AS valid_requests,
       count(*) FILTER (WHERE client = 'dashboard') AS dashboard_requests
FROM api_requests GROUP BY ALL
"""


def _valid(endpoint: str) -> str:
    return f"(SELECT * FROM ({VALIDATE_API_REQUESTS}) WHERE valid AND endpoint = '{endpoint}')"


def _match(text: str) -> str:
    return f"c.category ILIKE '%' || replace({text}, '\\', '\\\\') || '%' ESCAPE '\\'"


_BOUNDS = """(v.min_price IS NULL OR c.discounted_price >= v.min_price)
  AND (v.max_price IS NULL OR c.discounted_price <= v.max_price)
  AND (v.min_rating IS NULL OR c.rating >= v.min_rating)"""

_SEARCH_MATCHES = f"""
SELECT v.request_id, coalesce(v.row_limit, 50) AS lim, c.id, c.rating
FROM {_valid('/products/by-category')} v JOIN product_catalog c ON {_match('v.category')} AND {_BOUNDS}
"""

BATCH_SEARCH_PRODUCTS = f"""
SELECT request_id, CAST(rank AS INTEGER) AS rank, id FROM (
  SELECT request_id, lim, id, row_number() OVER (PARTITION BY request_id ORDER BY rating DESC NULLS LAST, id) AS rank
  FROM ({_SEARCH_MATCHES})) WHERE rank <= lim
"""

SEARCH_MATCH_COUNTS = f"""
SELECT v.request_id, count(m.id) AS matches, least(count(m.id), coalesce(v.row_limit, 50)) AS returned
FROM {_valid('/products/by-category')} v LEFT JOIN ({_SEARCH_MATCHES}) m USING (request_id)
GROUP BY v.request_id, v.row_limit
"""

_LIST = """(SELECT request_id, coalesce(category, '') AS category, nullif(min_rating, 0) AS min_rating,
   nullif(min_price, 0) AS min_price, nullif(max_price, 0) AS max_price, coalesce(skip, 0) AS skip,
   coalesce(row_limit, 20) AS lim FROM """ + _valid("/products/") + ")"

BATCH_LIST_PRODUCTS = f"""
SELECT request_id, CAST(rn - skip AS INTEGER) AS position, id FROM (
  SELECT v.request_id, v.skip, v.lim, c.id, row_number() OVER (PARTITION BY v.request_id ORDER BY c.id) AS rn
  FROM {_LIST} v JOIN product_catalog c ON {_match('v.category')} AND {_BOUNDS})
WHERE rn > skip AND rn <= skip + lim
"""


def _batch_words() -> str:
    from shelfscope.plans.catalog_sql import review_words_sql

    return f"""
WITH v AS (SELECT request_id, coalesce(category, '') AS text, coalesce(top_n, 25) AS top_n
           FROM {_valid('/products/review-words')}),
t AS (SELECT DISTINCT text FROM v),
s AS (SELECT t.text, c.review_content,
             row_number() OVER (PARTITION BY t.text ORDER BY c.id) AS n
      FROM t JOIN product_catalog c ON {_match('t.text')} AND c.review_content IS NOT NULL),
w AS (SELECT text, unnest({review_words_sql('review_content')}) AS word FROM s WHERE n <= 300),
k AS (SELECT text, word, count(*) AS count,
             row_number() OVER (PARTITION BY text ORDER BY count(*) DESC, word) AS rank
      FROM w GROUP BY text, word)
SELECT v.request_id, CAST(k.rank AS INTEGER) AS rank, k.word, k.count FROM v JOIN k USING (text)
WHERE k.rank <= v.top_n
"""


BATCH_REVIEW_WORDS = _batch_words()

SEARCH_TEXT_MATCHES = f"""
WITH a AS (SELECT category AS text, count(*) AS requests FROM {_valid('/products/by-category')} GROUP BY 1),
m AS (SELECT a.text, c.category, count(*) AS n FROM a JOIN product_catalog c ON {_match('a.text')}
      GROUP BY a.text, c.category)
SELECT a.text AS search_text, a.requests, count(m.category) AS categories, coalesce(sum(m.n), 0) AS rows
FROM a LEFT JOIN m USING (text) GROUP BY a.text, a.requests
"""
