"""Readers for the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.schema import CATALOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of ``tables_dir`` by name; filters and projections push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def read_listing_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_raw")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_requests")


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def catalog_from_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored catalog with the fixed catalog schema (id and category never NULL)."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)
