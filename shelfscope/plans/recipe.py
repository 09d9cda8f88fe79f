"""The recipe cleaner end to end: listing CSV in, cleaned CSV out."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfscope.operators.cleaning import recipe_clean
from shelfscope.sources.files import read_raw_csv, write_csv

CLEAN_CSV_SCHEMA = T.StructType([
    T.StructField(c, t, True) for c, t in [
        ("product_id", T.StringType()), ("product_name", T.StringType()), ("category", T.StringType()),
        ("discounted_price", T.DoubleType()), ("actual_price", T.DoubleType()), ("discount_pct", T.DoubleType()),
        ("rating", T.DoubleType()), ("rating_count", T.LongType()), ("about_product", T.StringType()),
        ("user_id", T.StringType()), ("user_name", T.StringType()), ("review_id", T.StringType()),
        ("review_title", T.StringType()), ("review_content", T.StringType()), ("img_link", T.StringType()),
        ("product_link", T.StringType()),
    ]
])


class RecipeResult(NamedTuple):
    cleaned: DataFrame
    rows_written: int


def clean_listing_recipe(spark: SparkSession, csv_path: str, out_path: str) -> RecipeResult:
    """Read listing CSV with an all-text schema, parse the numbers, write UTF-8 CSV.

    Returns the written rows read back with their numeric types, and how many there are.
    """
    raw = read_raw_csv(spark, csv_path)
    write_csv(recipe_clean(raw), out_path)
    back = read_raw_csv(spark, out_path, CLEAN_CSV_SCHEMA)
    return RecipeResult(back, back.count())
