"""Streaming jobs run over a table folder: the raw table file is read as a stream,
processed until caught up, and the job's output table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.migration import catalog_table, read_stored_catalog
from shelfscope.session import scratch_dir
from shelfscope.sources.partitions import scratch_table
from shelfscope.sources.tables import read_catalog
from shelfscope.streaming import jobs


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table file: file stream sources take a folder or a pattern."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.listing_stream(spark, table_glob(tables_dir, "listing_raw"))


def stream_migrate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, base = scratch_table(spark, "stream-migrate")
    jobs.stream_migrate_listings(_listing(spark, tables_dir), table, f"{base}/checkpoint", f"{base}/out")
    return jobs.read_migrated_listings(spark, table)


def stream_dedupe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_dir(spark, "stream-dedupe")
    jobs.stream_dedupe_listings(_listing(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")
    return jobs.read_deduped_listings(spark, f"{base}/out")


def stream_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, base = scratch_table(spark, "stream-categories")
    jobs.stream_category_counts(_listing(spark, tables_dir), table, f"{base}/checkpoint", f"{base}/out")
    return jobs.read_category_counts(spark, table)


def stream_review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, base = scratch_table(spark, "stream-words")
    jobs.stream_review_words(_listing(spark, tables_dir), table, f"{base}/checkpoint", f"{base}/out")
    return jobs.read_review_words(spark, table)


def stream_price_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, base = scratch_table(spark, "stream-kpis")
    jobs.stream_price_kpis(_listing(spark, tables_dir), table, f"{base}/checkpoint", f"{base}/out")
    return jobs.read_price_kpis(spark, table)


def stream_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, base = scratch_table(spark, "stream-requests")
    stream = jobs.request_stream(spark, table_glob(tables_dir, "api_requests"))
    jobs.stream_request_counts(stream, table, f"{base}/checkpoint", f"{base}/out")
    return jobs.read_request_counts(spark, table)


def stream_upsert_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, base = scratch_table(spark, "stream-upsert")
    catalog_table(read_catalog(spark, tables_dir), table, f"{base}/catalog")
    jobs.stream_upsert_catalog(_listing(spark, tables_dir), table, f"{base}/checkpoint")
    return read_stored_catalog(spark, table)
