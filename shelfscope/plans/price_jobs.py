"""Jobs that compare prices: between listings, over days, and with what buyers paid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import best_value, history, price_summaries
from shelfscope.session import scratch_dir
from shelfscope.sources.tables import read_catalog, read_listing_raw, read_sales


def price_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every sale, the listed price that held when it was made."""
    return history.price_at_sale(read_sales(spark, tables_dir), read_listing_raw(spark, tables_dir))


def merged_price_summaries(spark: SparkSession, tables_dir: str, first_day: date | None = None,
                           last_day: date | None = None) -> DataFrame:
    """Store a price summary per category and day, and tell the spread of a range of days from these alone."""
    stored = scratch_dir(spark, "price-summaries")
    summaries = price_summaries.daily_price_summaries(read_listing_raw(spark, tables_dir))
    summaries.repartition("day").write.partitionBy("day").parquet(stored)
    return price_summaries.price_spread(spark.read.schema(summaries.schema).parquet(stored), first_day, last_day)


def best_value_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings of each category that no other beats on price, rating and number of ratings."""
    return best_value.best_value_products(read_catalog(spark, tables_dir))
