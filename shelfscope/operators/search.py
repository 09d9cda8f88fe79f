"""Product search, paging and ranking over the typed catalog.

All of these end in a sort plus a small limit, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own top rows and only those are
merged, so no keyed shuffle of the catalog happens. Filters are plain range and
null tests that reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.search import category_matches
from shelfscope.operators.validation import check_range
from shelfscope.schema import DETAIL_COLUMNS

_DECIMALS = ("discounted_price", "actual_price", "discount_pct", "rating")


def product_details(df: DataFrame) -> DataFrame:
    """The 14 product-detail columns, decimals as double (reviewer ids left out)."""
    return df.select(
        *[F.col(c).cast(T.DoubleType()).alias(c) if c in _DECIMALS else F.col(c) for c in DETAIL_COLUMNS]
    )


def filter_category(df: DataFrame, category: str, accent_insensitive: bool = False) -> DataFrame:
    """Rows whose category contains ``category``, ignoring case; ``%`` and ``_`` are wildcards.

    With ``accent_insensitive`` the text is matched literally (no wildcards) under
    the ``UNICODE_CI_AI`` collation, so ``cafe`` also finds ``Café``.
    """
    if category is None:
        raise ValueError("category must not be None")
    if category == "":
        return df
    if accent_insensitive:
        return df.where(F.contains(F.collate(F.col("category"), "UNICODE_CI_AI"), F.lit(category)))
    return df.where(category_matches(category))


def _dec(x) -> Column:
    return F.lit(Decimal(str(x)))


def filter_price(df: DataFrame, min_price=None, max_price=None) -> DataFrame:
    """Inclusive bounds on discounted_price; any given bound drops NULL prices."""
    if min_price is not None:
        df = df.where(F.col("discounted_price") >= _dec(min_price))
    if max_price is not None:
        df = df.where(F.col("discounted_price") <= _dec(max_price))
    return df


def filter_rating(df: DataFrame, min_rating=None) -> DataFrame:
    """Inclusive lower bound on rating; when given, drops NULL ratings."""
    if min_rating is not None:
        df = df.where(F.col("rating") >= _dec(min_rating))
    return df


def top_reviewed(df: DataFrame, n: int = 10) -> DataFrame:
    """Rows with the most ratings, ties by id; a product may appear more than once."""
    check_range("n", n, 1)
    return (
        df.where(F.col("rating_count").isNotNull())
        .orderBy(F.desc("rating_count"), F.asc("id"))
        .limit(n)
        .select("product_id", "product_name", F.col("rating").cast("double").alias("rating"), "rating_count")
    )


def best_order():
    """Highest rating, then most ratings (NULL lowest), then lowest id."""
    return [F.desc("rating"), F.desc_nulls_last("rating_count"), F.asc("id")]


def best_rated(df: DataFrame) -> DataFrame:
    """The rated row with the highest rating, then most ratings (NULL lowest), then lowest id."""
    return (
        df.where(F.col("rating").isNotNull())
        .orderBy(*best_order())
        .limit(1)
        .select("id", "product_name", F.col("rating").cast("double").alias("rating"), "rating_count")
    )


def search_order():
    """Best rated first, unrated last, then id."""
    return [F.desc_nulls_last("rating"), F.asc("id")]


def search_filtered(df: DataFrame, category: str, min_price=None, max_price=None, min_rating=None) -> DataFrame:
    """The rows a search matches, before ordering and limit (bounds of 0 are applied)."""
    df = filter_category(df, category)
    df = filter_price(df, min_price, max_price)
    return filter_rating(df, min_rating)


def search_products(df: DataFrame, category: str, min_price=None, max_price=None, min_rating=None,
                    limit: int = 50) -> DataFrame:
    """Category search with optional bounds, best rated first, unrated last."""
    check_range("limit", limit, 1, 200)
    rows = search_filtered(df, category, min_price, max_price, min_rating)
    return product_details(rows.orderBy(*search_order()).limit(limit))


def _active(x) -> bool:
    return x is not None and x != "" and x != 0


def list_filtered(df: DataFrame, category=None, min_rating=None, min_price=None, max_price=None) -> DataFrame:
    """Rows of a listing page's filter: NULL, empty or 0 filters are ignored."""
    if _active(category):
        df = filter_category(df, category)
    df = filter_rating(df, min_rating if _active(min_rating) else None)
    return filter_price(df, min_price if _active(min_price) else None, max_price if _active(max_price) else None)


def list_products(df: DataFrame, category=None, min_rating=None, min_price=None, max_price=None,
                  skip: int = 0, limit: int = 20) -> DataFrame:
    """One page of filtered rows in id order (offset paging)."""
    check_range("skip", skip, 0)
    check_range("limit", limit, 1, 100)
    rows = list_filtered(df, category, min_rating, min_price, max_price).orderBy("id")
    if skip:
        rows = rows.offset(skip)
    return product_details(rows.limit(limit))


def review_sample(df: DataFrame, category: str | None = None, max_reviews: int | None = 300) -> DataFrame:
    """The first non-NULL review texts in id order after an optional category search.

    Empty reviews keep their place. ``max_reviews=None`` keeps every matching review.
    """
    rows = df.where(F.col("review_content").isNotNull())
    if category:
        rows = filter_category(rows, category)
    rows = rows.select("id", "review_content")
    if max_reviews is None:
        return rows
    check_range("max_reviews", max_reviews, 1)
    return rows.orderBy("id").limit(max_reviews)
