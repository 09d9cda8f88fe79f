"""The query API's request log: parameter validation and request statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.parsing import parse_integer, parse_number, strip_outer_space

BY_CATEGORY = "/products/by-category"
LIST = "/products/"
STATS = "/products/category-stats"
WORDS = "/products/review-words"
PRICES = "/products/price-distribution"

# Which parameters each endpoint takes, and integer ranges (None: no upper bound).
TAKES = {
    "category": [BY_CATEGORY, LIST, WORDS],
    "min_price": [BY_CATEGORY, LIST],
    "max_price": [BY_CATEGORY, LIST],
    "min_rating": [BY_CATEGORY, LIST],
    "top_n": [STATS, WORDS, PRICES],
    "skip": [LIST],
    "row_limit": [BY_CATEGORY, LIST],
}
INT_RANGES = {
    "top_n": {STATS: (5, 50), WORDS: (5, 50), PRICES: (3, 30)},
    "skip": {LIST: (0, None)},
    "row_limit": {BY_CATEGORY: (1, 200), LIST: (1, 100)},
}
PARAM_ORDER = ["category", "min_price", "max_price", "min_rating", "top_n", "skip", "row_limit"]


def _takes(param: str) -> Column:
    return F.col("endpoint").isin(TAKES[param])


def _int_ok(param: str) -> Column:
    """Integer parameter within its endpoint's range (reads the parsed column ``_v_<param>``)."""
    v = F.col(f"_v_{param}")
    ok = F.lit(False)
    for endpoint, (lo, hi) in INT_RANGES[param].items():
        in_range = (v >= lo) if hi is None else v.between(lo, hi)
        ok = F.when(F.col("endpoint") == endpoint, F.coalesce(in_range, F.lit(False))).otherwise(ok)
    return ok


def validate_api_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request: valid, the first failing parameter, and typed parameter values.

    Parameters are parsed once into helper columns and then checked by name, so
    each regular expression runs once per row. ``keep`` names extra input columns
    to carry along after the typed ones.
    """
    numbers = ("min_price", "max_price", "min_rating")
    integers = ("top_n", "skip", "row_limit")
    parsed = requests.select(
        "request_id", "endpoint", *PARAM_ORDER, *[c for c in keep if c not in PARAM_ORDER],
        *[parse_number(p).alias(f"_v_{p}") for p in numbers],
        *[parse_integer(p).alias(f"_v_{p}") for p in integers],
    )
    ok = {"category": ~((F.col("endpoint") == BY_CATEGORY) & F.col("category").isNull())}
    for p in numbers:
        ok[p] = F.col(p).isNull() | F.col(f"_v_{p}").isNotNull()
    for p in integers:
        ok[p] = F.col(p).isNull() | _int_ok(p)
    checked = parsed.select(
        "*", *[(~_takes(p) | ok[p]).alias(f"_ok_{p}") for p in PARAM_ORDER]
    )
    reason = F.lit(None).cast("string")
    for p in reversed(PARAM_ORDER):
        reason = F.when(~F.col(f"_ok_{p}"), F.lit(p)).otherwise(reason)

    def typed(p: str) -> Column:
        return F.when(_takes(p) & F.col(p).isNotNull() & F.col(f"_ok_{p}"), F.col(f"_v_{p}"))

    return checked.select(
        "request_id", "endpoint",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(_takes("category"), F.col("category")).alias("category"),
        typed("min_price").alias("min_price"),
        typed("max_price").alias("max_price"),
        typed("min_rating").alias("min_rating"),
        typed("top_n").cast("int").alias("top_n"),
        typed("skip").alias("skip"),
        typed("row_limit").cast("int").alias("row_limit"),
        *[F.col(c).alias(f"raw_{c}") if c in PARAM_ORDER else F.col(c) for c in keep],
    )


def requested_category_counts(requests: DataFrame) -> DataFrame:
    """Requests per endpoint and normalised search text, with first and last request time."""
    text = F.lower(strip_outer_space("category"))
    return (
        requests.where(F.col("category").isNotNull())
        .groupBy("endpoint", text.alias("search_text"))
        .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_at"),
             F.max("requested_at").alias("last_at"))
    )


def utc_day(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def daily_request_counts(requests: DataFrame) -> DataFrame:
    """Requests, valid requests and dashboard requests per UTC day and endpoint."""
    rows = validate_api_requests(requests, keep=("requested_at", "client"))
    return rows.groupBy(utc_day("requested_at").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("valid").alias("valid_requests"),
        F.count_if(F.col("client") == "dashboard").alias("dashboard_requests"),
    )
