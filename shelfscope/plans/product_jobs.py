"""Jobs that bring together what is known about products: listings, reviews, captured prices and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import product_analysis as analysis
from shelfscope.operators import review_phrases
from shelfscope.sources.tables import read_catalog, read_listing_raw, read_sales


def product_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of figures per product: newest listing, prices, sales and the words of its reviews."""
    return analysis.product_analysis(read_catalog(spark, tables_dir), read_listing_raw(spark, tables_dir),
                                     read_sales(spark, tables_dir))


def frequent_review_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of any length that at least three reviews share."""
    return review_phrases.frequent_review_phrases(read_catalog(spark, tables_dir))
