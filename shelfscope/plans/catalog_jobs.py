"""Jobs over the typed catalog table (``product_catalog``) with the API's default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import metrics, panels, search, text, variants
from shelfscope.sources.tables import read_catalog


def top_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API's top-ten list: rows with the most ratings."""
    return search.top_reviewed(read_catalog(spark, tables_dir), 10)


def search_products(spark: SparkSession, tables_dir: str, category: str = "cables", min_price=None,
                    max_price=None, min_rating=None, limit: int = 50) -> DataFrame:
    """Category search (default: the dashboard's 'cables' search), best rated first."""
    return search.search_products(read_catalog(spark, tables_dir), category, min_price, max_price, min_rating, limit)


def list_products(spark: SparkSession, tables_dir: str, category=None, min_rating=None, min_price=None,
                  max_price=None, skip: int = 0, limit: int = 20) -> DataFrame:
    """One page of the catalog in id order."""
    return search.list_products(read_catalog(spark, tables_dir), category, min_rating, min_price, max_price, skip, limit)


def filter_category(spark: SparkSession, tables_dir: str, category: str = "audio") -> DataFrame:
    """Ids of rows whose category contains the search text."""
    return search.filter_category(read_catalog(spark, tables_dir), category).select("id")


def review_sample(spark: SparkSession, tables_dir: str, category=None, max_reviews=300) -> DataFrame:
    return search.review_sample(read_catalog(spark, tables_dir), category, max_reviews)


def best_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.best_rated(read_catalog(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_counts(read_catalog(spark, tables_dir))


def price_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.price_kpis(read_catalog(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpi_summary(read_catalog(spark, tables_dir))


def category_stats(spark: SparkSession, tables_dir: str, top_n: int = 20) -> DataFrame:
    return metrics.category_stats(read_catalog(spark, tables_dir), top_n)


def top_categories(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    return metrics.top_categories(read_catalog(spark, tables_dir), top_n)


def price_points(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    return metrics.price_points(read_catalog(spark, tables_dir), top_n)


def category_median_prices(spark: SparkSession, tables_dir: str, top_n: int = 8) -> DataFrame:
    return metrics.category_median_prices(read_catalog(spark, tables_dir), top_n)


def category_price_boxes(spark: SparkSession, tables_dir: str, top_n: int = 8) -> DataFrame:
    return metrics.category_price_boxes(read_catalog(spark, tables_dir), top_n)


def category_price_outliers(spark: SparkSession, tables_dir: str, top_n: int = 8) -> DataFrame:
    return metrics.category_price_outliers(read_catalog(spark, tables_dir), top_n)


def approx_category_median_prices(spark: SparkSession, tables_dir: str, top_n: int = 8) -> DataFrame:
    return metrics.approx_category_median_prices(read_catalog(spark, tables_dir), top_n)


def approx_category_price_boxes(spark: SparkSession, tables_dir: str, top_n: int = 8) -> DataFrame:
    return metrics.approx_category_price_boxes(read_catalog(spark, tables_dir), top_n)


def approx_distinct_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_distinct_products_per_category(read_catalog(spark, tables_dir))


def discount_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.discount_rating_correlation(read_catalog(spark, tables_dir))


def category_level_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_level_rollup(read_catalog(spark, tables_dir))


def category_leaf_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_leaf_stats(read_catalog(spark, tables_dir))


def top_reviewed_by_category(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return metrics.top_reviewed_by_category(read_catalog(spark, tables_dir), n)


def best_rated_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.best_rated_by_category(read_catalog(spark, tables_dir))


def product_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.product_rollup(read_catalog(spark, tables_dir))


def duplicate_catalog_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.duplicate_catalog_listings(read_catalog(spark, tables_dir))


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.review_tokens(read_catalog(spark, tables_dir))


def review_words(spark: SparkSession, tables_dir: str, top_n: int = 25, category=None, max_reviews=300) -> DataFrame:
    return text.review_words(read_catalog(spark, tables_dir), top_n, category, max_reviews)


def review_words_by_category(spark: SparkSession, tables_dir: str, top_n: int = 10, k: int = 25) -> DataFrame:
    return text.review_words_by_category(read_catalog(spark, tables_dir), top_n, k)


def approx_review_words(spark: SparkSession, tables_dir: str, top_n: int = 25) -> DataFrame:
    return text.approx_review_words(read_catalog(spark, tables_dir), top_n)


def category_revenue_panel(spark: SparkSession, tables_dir: str, top_n: int = 20) -> DataFrame:
    return panels.category_revenue_panel(read_catalog(spark, tables_dir), top_n)


def top_reviewed_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panels.top_reviewed_panel(read_catalog(spark, tables_dir))


def discount_rating_points(spark: SparkSession, tables_dir: str, category: str = "cables", min_price=0,
                           max_price=100000, min_rating=0) -> DataFrame:
    return panels.discount_rating_points(read_catalog(spark, tables_dir), category, min_price, max_price, min_rating)


def product_cards(spark: SparkSession, tables_dir: str, category: str = "cables", min_price=0,
                  max_price=100000, min_rating=0) -> DataFrame:
    return panels.product_cards(read_catalog(spark, tables_dir), category, min_price, max_price, min_rating)


def discount_mismatches(spark: SparkSession, tables_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Catalog rows whose stated discount disagrees with their prices."""
    return metrics.discount_mismatches(read_catalog(spark, tables_dir), tolerance)


def group_product_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product code: the group of codes with nearly the same titles."""
    return variants.group_product_variants(read_catalog(spark, tables_dir))
