"""Phrases that several reviews share, found level by level.

Phrases of two and three words are counted straight from each review's words. A longer phrase
can only be frequent if both of its parts that are one word shorter are. So each further level
looks at the places where two frequent phrases of the level before overlap, and at nothing
else; most places drop out after the first levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import STOP_WORDS, not_stop_word, words
from shelfscope.session import checkpoint_root

MIN_REVIEWS = 3


def phrases_of(kept: str, length: int) -> Column:
    """Array of the phrases of ``length`` words in the array column ``kept``, in order."""
    runs = F.transform(kept, lambda _, at: F.slice(kept, at + 1, length))
    return F.transform(F.filter(runs, lambda run: F.size(run) == length), lambda run: F.array_join(run, " "))


def frequent_review_phrases(df: DataFrame, min_reviews: int = MIN_REVIEWS, stop_words=STOP_WORDS) -> DataFrame:
    """Phrases of two or more words found in at least ``min_reviews`` reviews: phrase, number of words, reviews.

    Words are those of the review word count; stop words are passed over. Listings with the
    same product, review code and text are one review, and a review counts once for a phrase.
    """
    checkpoint_root(df.sparkSession)
    reviews = df.where(F.col("review_content").isNotNull()).select("product_id", "review_id", "review_content").distinct()
    kept = F.filter(words(F.col("review_content")), lambda word: not_stop_word(word, stop_words))
    reviews = reviews.select(F.monotonically_increasing_id().alias("review"), kept.alias("kept")).checkpoint()

    def frequent(found: DataFrame) -> DataFrame:
        """``found`` has a phrase once for each of its reviews, so that counts are combined before the shuffle."""
        return found.groupBy("phrase").agg(F.count(F.lit(1)).alias("reviews")) \
            .where(F.col("reviews") >= min_reviews).checkpoint()

    short = F.array_distinct(F.concat(phrases_of("kept", 2), phrases_of("kept", 3)))
    levels = [frequent(reviews.select(F.explode(short).alias("phrase")))]
    places = reviews.select("review", F.posexplode(phrases_of("kept", 3)).alias("at", "phrase"))
    following = F.lead(F.struct("at", "phrase")).over(Window.partitionBy("review").orderBy("at"))
    earlier = F.row_number().over(Window.partitionBy("review", "phrase").orderBy("at")) - 1
    while not levels[-1].isEmpty():
        places = places.join(levels[-1], "phrase", "left_semi").withColumn("next", following) \
            .where("next.at = at + 1") \
            .select("review", "at", F.concat_ws(" ", "phrase", F.substring_index("next.phrase", " ", -1)).alias("phrase")) \
            .withColumn("earlier", earlier).checkpoint()
        levels.append(frequent(places.where("earlier = 0")))
    return reduce(DataFrame.unionByName, levels) \
        .select("phrase", (F.regexp_count("phrase", F.lit(" ")) + 1).alias("words"), "reviews")
