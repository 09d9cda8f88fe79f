"""Jobs on how clients use the query API (``api_requests``): repeated questions, page runs and dead searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import page_runs, product_search, requests, result_cache, suggestions
from shelfscope.session import scratch_dir
from shelfscope.sources.tables import read_catalog, read_requests


def replay_result_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which logged requests a result stored for 120 seconds would have answered."""
    return result_cache.replay_result_cache(read_requests(spark, tables_dir))


def dashboard_page_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests of each client in runs without a pause, and how many of them ask the same again."""
    return page_runs.dashboard_page_runs(read_requests(spark, tables_dir))


def suggest_search_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every logged category search that reaches no product, the nearest category name or word that does."""
    return suggestions.suggest_search_texts(read_requests(spark, tables_dir), read_catalog(spark, tables_dir))


def search_product_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store an index of the catalog's words, and answer every logged search text from it."""
    stored = scratch_dir(spark, "product-words")
    product_search.product_word_index(read_catalog(spark, tables_dir)).write.parquet(stored)
    asked = requests.requested_category_counts(read_requests(spark, tables_dir))
    return product_search.search_product_words(spark.read.parquet(stored), asked)
