"""Review word counts.

Tokens are extracted with one JVM regular expression per review and exploded;
counting is a partial plus final aggregate on the word, so frequent words are
combined before the shuffle. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import STOP_WORDS, explode_words
from shelfscope.operators.metrics import top_categories
from shelfscope.operators.search import review_sample
from shelfscope.operators.validation import check_range


def review_tokens(df: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """One (id, word) row per word occurrence in non-NULL reviews."""
    return explode_words(df, "review_content", ["id"], stop_words)


def count_words(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def review_words(df: DataFrame, top_n: int = 25, category: str | None = None, max_reviews: int | None = 300,
                 stop_words=STOP_WORDS) -> DataFrame:
    """Top words by occurrences over the review sample, ties by word."""
    check_range("top_n", top_n, 5, 50)
    sample = review_sample(df, category, max_reviews)
    return count_words(review_tokens(sample, stop_words)).orderBy(F.desc("count"), "word").limit(top_n)


def review_words_by_category(df: DataFrame, top_n: int = 10, k: int = 25, stop_words=STOP_WORDS) -> DataFrame:
    """The k most frequent words within each top category, over all of its reviews."""
    check_range("k", k, 1)
    from pyspark.sql import Window

    top = top_categories(df, top_n).select("category")
    rows = df.join(F.broadcast(top), "category", "left_semi")
    counts = (
        explode_words(rows, "review_content", ["category"], stop_words)
        .groupBy("category", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("count"), F.asc("word"))
    return (
        counts.select("category", "word", "count", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "word", "count")
    )


def approx_review_words(df: DataFrame, top_n: int = 25, tracked: int = 10_000, stop_words=STOP_WORDS) -> DataFrame:
    """Approximate top words over all reviews from one frequent-items sketch.

    Counts are exact up to ``tracked`` different words, and close for the most frequent
    words beyond that.
    """
    check_range("top_n", top_n, 5, 50)
    top = review_tokens(df, stop_words).agg(F.expr(f"approx_top_k(word, {int(top_n)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("found")).select(F.col("found.item").alias("word"), "found.count") \
        .orderBy(F.desc("count"), "word")
