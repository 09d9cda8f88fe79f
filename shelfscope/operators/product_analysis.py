"""One page of figures per product, from its listings, captured prices and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import explode_words
from shelfscope.operators.history import product_price_history
from shelfscope.operators.sales import revenue, units

TOP_WORDS = 10


def product_analysis(catalog: DataFrame, raw: DataFrame, sales: DataFrame) -> DataFrame:
    """Every product code of the catalog with its newest listing, last and extreme prices, sales and top review words.

    Prices are NULL for a product without captured prices; units and revenue are 0 without sales.
    """
    listed = catalog.where(F.col("product_id").isNotNull())
    newest = listed.groupBy("product_id").agg(
        F.max(F.struct("id", "product_name", "category", "rating", "rating_count")).alias("newest"))
    prices = product_price_history(raw).groupBy("product_id").agg(
        F.max_by("discounted_price", "valid_from").alias("price"), F.min("discounted_price").alias("lowest_price"),
        F.max("discounted_price").alias("highest_price"))
    sold = sales.groupBy("product_id").agg(units().alias("units"), revenue().alias("revenue"))
    most = Window.partitionBy("product_id").orderBy(F.desc("n"), "word")
    top = explode_words(listed, "review_content", ["product_id"]).groupBy("product_id", "word") \
        .agg(F.count(F.lit(1)).alias("n")).withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= TOP_WORDS) \
        .groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("top_words"))
    joined = newest
    for part in (prices, sold, top):
        joined = joined.join(part, "product_id", "left")
    return joined.select(
        "product_id", "newest.product_name", "newest.category", F.col("newest.rating").cast("double").alias("rating"),
        "newest.rating_count", "price", "lowest_price", "highest_price",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("top_words", F.array().cast("array<string>")).alias("top_words"))
