"""Jobs over the raw listing drops (``listing_raw``): cleaners, profiles and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import cleaning, dedupe, history, ids
from shelfscope.sources.tables import read_catalog, read_listing_raw


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_prices(read_listing_raw(spark, tables_dir))


def clean_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_discount(read_listing_raw(spark, tables_dir))


def clean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_rating(read_listing_raw(spark, tables_dir))


def clean_rating_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_rating_count(read_listing_raw(spark, tables_dir))


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_catalog(read_listing_raw(spark, tables_dir))


def migrate_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.migrate_numerics(read_listing_raw(spark, tables_dir))


def normalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_category(read_listing_raw(spark, tables_dir))


def cleaner_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaner_disagreements(read_listing_raw(spark, tables_dir))


def raw_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.raw_numeric_profile(read_listing_raw(spark, tables_dir))


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_listing_raw(spark, tables_dir).select("file_name", "line_no", "scraped_at", "review_id")
    return ids.assign_row_ids(raw)


def dedupe_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_raw_listings(read_listing_raw(spark, tables_dir))


def latest_listing_per_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.latest_listing_per_review(read_listing_raw(spark, tables_dir))


def catalog_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.catalog_violations(read_catalog(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.load_summary(read_catalog(spark, tables_dir))


def quarantine_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row flagged loadable or quarantined, with the failing columns."""
    return cleaning.quarantine_raw_listings(read_listing_raw(spark, tables_dir))


def category_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and capture day: captures and the spread of migrated prices."""
    return history.category_daily_prices(read_listing_raw(spark, tables_dir))


def category_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: how its median price changed from its first to its last capture day."""
    return history.category_price_drift(read_listing_raw(spark, tables_dir))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: which price held from when to when."""
    return history.product_price_history(read_listing_raw(spark, tables_dir))
