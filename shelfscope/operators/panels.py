"""Datasets behind the dashboard panels (the charts themselves are not drawn here)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.operators.metrics import category_stats, leaf_name
from shelfscope.operators.search import search_filtered, search_order

# Display defaults of the product gallery for a missing image, name or link.
NO_IMAGE = "https://via.placeholder.com/150?text=No+Image"
NO_NAME = "Produto sem nome"
NO_LINK = "#"


def dashboard_bounds(min_price=None, max_price=None, min_rating=None):
    """Map the dashboard's slider extremes (0, 100000, 0) to 'no bound'."""
    return (
        None if min_price in (None, 0) else min_price,
        None if max_price in (None, 100000) else max_price,
        None if min_rating in (None, 0) else min_rating,
    )


def category_revenue_panel(df: DataFrame, top_n: int = 20) -> DataFrame:
    """category_stats with a short leaf name and a label in thousands, smallest first."""
    stats = category_stats(df, top_n)
    thousands = F.bround(F.col("total_revenue").cast(T.DecimalType(24, 2)) / F.lit(1000), 0).cast("bigint")
    return stats.select(
        "category", "total_revenue", "avg_discount", "product_count",
        leaf_name().alias("cat_short"),
        F.concat(F.lit("₹"), thousands.cast("string"), F.lit("k")).alias("label"),
    ).orderBy("total_revenue", "category")


def top_reviewed_panel(df: DataFrame) -> DataFrame:
    """The top-ten rows with a shortened name, NULL numbers as 0, ordered by label total.

    The ranking and the per-label total run over the ten-row result only.
    """
    rows = (
        df.where(F.col("rating_count").isNotNull())
        .orderBy(F.desc("rating_count"), F.asc("id"))
        .limit(10)
    )
    short = F.when(F.col("product_name").isNotNull(), F.concat(F.substring("product_name", 1, 40), F.lit("…")))
    ranked = rows.select(
        F.row_number().over(Window.orderBy(F.desc("rating_count"), F.asc("id"))).cast("int").alias("rank"),
        "product_id",
        short.alias("short_name"),
        F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("rating_count"), F.lit(0)).cast("bigint").alias("rating_count"),
    )
    return ranked.withColumn(
        "label_total", F.sum("rating_count").over(Window.partitionBy("short_name"))
    ).orderBy("label_total", "rank")


def discount_rating_points(df: DataFrame, category: str, min_price=None, max_price=None, min_rating=None) -> DataFrame:
    """Searched rows (limit 100) that have both discount and rating; NULL count becomes 1."""
    lo, hi, r = dashboard_bounds(min_price, max_price, min_rating)
    rows = search_filtered(df, category, lo, hi, r).orderBy(*search_order()).limit(100)
    return rows.where(F.col("discount_pct").isNotNull() & F.col("rating").isNotNull()).select(
        "id", "product_name", F.col("discount_pct").cast("double").alias("discount_pct"),
        F.col("rating").cast("double").alias("rating"),
        F.coalesce(F.col("rating_count"), F.lit(1)).cast("bigint").alias("rating_count"),
    )


def _default_if_blank(c: str, default: str):
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(default))


def product_cards(df: DataFrame, category: str, min_price=None, max_price=None, min_rating=None) -> DataFrame:
    """The first twenty searched rows with display defaults and formatted price and rating."""
    lo, hi, r = dashboard_bounds(min_price, max_price, min_rating)
    rows = search_filtered(df, category, lo, hi, r).orderBy(*search_order()).limit(20)
    price = F.col("discounted_price")
    rating = F.col("rating")
    price_text = F.when(price.isNull() | (price == 0), F.lit("—")).otherwise(
        F.concat(F.lit("₹ "), F.format_number(F.bround(price, 0), 0))
    )
    rating_text = F.when(rating.isNull() | (rating == 0), F.lit("⭐ —")).otherwise(
        F.concat(F.lit("⭐ "), F.format_number(rating, 1))
    )
    # Twenty rows at most: numbering them in one partition is free.
    return rows.select(
        F.row_number().over(Window.orderBy(*search_order())).cast("int").alias("position"),
        "id",
        _default_if_blank("img_link", NO_IMAGE).alias("img"),
        F.substring(_default_if_blank("product_name", NO_NAME), 1, 90).alias("name"),
        _default_if_blank("product_link", NO_LINK).alias("link"),
        price_text.alias("price_text"),
        rating_text.alias("rating_text"),
    )
