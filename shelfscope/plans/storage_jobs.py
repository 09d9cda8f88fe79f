"""Jobs that store tables and results; each run writes below a fresh scratch folder
of the cluster's shared checkpoint location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import cleaning, requests
from shelfscope.operators.layout import cluster_rows
from shelfscope.operators.search import product_details
from shelfscope.plans import dashboard, migration, quarantine, refresh
from shelfscope.schema import CATALOG_COLUMNS
from shelfscope.session import scratch_dir
from shelfscope.sources import files
from shelfscope.sources.partitions import scratch_table
from shelfscope.sources.tables import read_catalog, read_listing_raw, read_requests


def catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalog as a new table (created once) and scan it back with its schema."""
    return migration.catalog_table(read_catalog(spark, tables_dir), *scratch_table(spark, "catalog"))


def cluster_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalog so that searches by price and rating skip most of it, and scan it back."""
    path = scratch_dir(spark, "clustered-catalog")
    catalog = read_catalog(spark, tables_dir)
    cluster_rows(catalog, ["discounted_price", "rating"]).write.parquet(path)
    return spark.read.schema(catalog.schema).parquet(path)


def migrate_listing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full migration of the raw drops into a new typed catalog."""
    return migration.migrate_listing_table(read_listing_raw(spark, tables_dir), *scratch_table(spark, "migrated-catalog")).table


def append_listing_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalog, then append the raw drops with ids after its largest id."""
    table, location = scratch_table(spark, "catalog")
    migration.catalog_table(read_catalog(spark, tables_dir), table, location)
    return migration.append_listing_drops(read_listing_raw(spark, tables_dir), table)


def upsert_catalog_by_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalog, then merge the raw drops into it keyed by product and review."""
    table, location = scratch_table(spark, "catalog")
    migration.catalog_table(read_catalog(spark, tables_dir), table, location)
    return migration.upsert_catalog_by_review(read_listing_raw(spark, tables_dir), table)


def nightly_catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalog, then run the scheduled refresh with the raw drops; one row per figure of its report."""
    table, location = scratch_table(spark, "catalog")
    migration.catalog_table(read_catalog(spark, tables_dir), table, location)
    return refresh.refresh_catalog(read_listing_raw(spark, tables_dir), table, scratch_dir(spark, "refresh"))


def write_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog as CSV and read it back as text."""
    path = scratch_dir(spark, "catalog-csv")
    files.write_csv(read_catalog(spark, tables_dir), path)
    return files.read_text_csv(spark, path, CATALOG_COLUMNS)


def write_result_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog's product details as JSON records and read them back."""
    details = product_details(read_catalog(spark, tables_dir))
    path = scratch_dir(spark, "details-json")
    files.write_result_json(details, path)
    return files.read_result_json(spark, path, details.schema)


def dashboard_snapshot(spark: SparkSession, tables_dir: str, category=None, min_price=0, max_price=100000,
                       min_rating=0) -> DataFrame:
    """Store every dashboard panel for one choice of filters; one row per written panel."""
    return dashboard.dashboard_snapshot(read_catalog(spark, tables_dir), scratch_dir(spark, "dashboard"),
                                        category, min_price, max_price, min_rating)


def quarantine_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write staging and quarantine tables, and return every row's outcome."""
    raw = read_listing_raw(spark, tables_dir)
    quarantine.split_raw_listings(raw, scratch_dir(spark, "listing-quarantine"))
    return cleaning.quarantine_raw_listings(raw)


def validate_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid (typed) and quarantined requests, and return every request's outcome."""
    req = read_requests(spark, tables_dir)
    quarantine.split_requests(req, scratch_dir(spark, "request-quarantine"))
    return requests.validate_api_requests(req)
