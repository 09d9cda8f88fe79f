"""Jobs over the query API's request log (``api_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import api_batch, requests
from shelfscope.sources.tables import read_catalog, read_requests


def requested_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.requested_category_counts(read_requests(spark, tables_dir))


def daily_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.daily_request_counts(read_requests(spark, tables_dir))


def validate_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request with its validity, first failing parameter and typed values."""
    return requests.validate_api_requests(read_requests(spark, tables_dir))


def batch_search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids every valid logged category search returns."""
    return api_batch.batch_search_products(read_requests(spark, tables_dir), read_catalog(spark, tables_dir))


def search_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_batch.search_match_counts(read_requests(spark, tables_dir), read_catalog(spark, tables_dir))


def batch_list_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_batch.batch_list_products(read_requests(spark, tables_dir), read_catalog(spark, tables_dir))


def batch_review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_batch.batch_review_words(read_requests(spark, tables_dir), read_catalog(spark, tables_dir))


def search_text_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many catalog rows each logged search text reaches; zero marks a dead search."""
    return api_batch.search_text_matches(read_requests(spark, tables_dir), read_catalog(spark, tables_dir))
