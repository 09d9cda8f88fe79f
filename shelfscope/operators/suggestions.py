"""Suggestions for category searches that reach no product.

Comparing every search text with every category word would take all pairs. Instead both sides
list what is left of their first characters after deleting up to two: texts within two edits
of each other have at least one of these in common, so an equi-join finds them all, and
only those pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.parsing import strip_outer_space
from shelfscope.operators.api_batch import match_categories

MOST_EDITS = 2
# Deletions are listed for so many characters at the start of a text; more make fewer false pairs.
COMPARED_START = 10


def _shortened(text: Column) -> Column:
    """A text's first characters, and what is left of them without any one or two."""
    start = F.substring(text, 1, COMPARED_START)

    def without(i: Column, j: Column) -> Column:
        return F.concat(F.substr(start, F.lit(1), i - 1), F.substr(start, i + 1, F.greatest(j - i - 1, F.lit(0))),
                        F.substr(start, j + 1))

    places = F.sequence(F.lit(1), F.greatest(F.char_length(start), F.lit(1)))
    pairs = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(places, lambda j: j >= i), lambda j: without(i, j))))
    return F.array_distinct(F.array_append(pairs, start))


def category_words(catalog: DataFrame) -> DataFrame:
    """``candidate``: every level of the catalog's categories and every word of one, lower-cased, with its catalog ``rows``."""
    levels = F.transform(F.split("category", r"\|"), lambda level: strip_outer_space(F.lower(level)))
    words = F.flatten(F.transform(levels, lambda level: F.split(level, r"[ \t\n\r\f\x0B&]+")))
    return catalog.groupBy("category").agg(F.count(F.lit(1)).alias("n")) \
        .select("n", F.explode(F.array_distinct(F.concat(levels, words))).alias("candidate")) \
        .where("candidate != ''").groupBy("candidate").agg(F.sum("n").alias("rows"))


def suggest_search_texts(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every logged category text that no category contains, the nearest category name or word.

    ``suggestion`` takes the fewest ``edits`` (characters inserted, deleted or replaced); of several
    the one with most catalog rows, then the first by code point. Both are NULL if more than two
    edits are needed, or as many as the text has characters.
    """
    asked = requests.where(F.col("category").isNotNull()).groupBy(F.col("category").alias("text")) \
        .agg(F.count(F.lit(1)).alias("requests"))
    dead = asked.join(match_categories(asked.select("text"), catalog), "text", "left_anti") \
        .withColumn("wanted", strip_outer_space(F.lower("text")))
    index = category_words(catalog).withColumn("start", F.explode(_shortened(F.col("candidate"))))
    pairs = dead.select("wanted").distinct().withColumn("start", F.explode(_shortened(F.col("wanted")))) \
        .join(index, "start").select("wanted", "candidate", "rows").distinct()
    edits = F.levenshtein("wanted", "candidate", MOST_EDITS)  # -1 for more
    best = pairs.withColumn("edits", edits).where((F.col("edits") >= 0) & (F.col("edits") < F.char_length("wanted"))) \
        .groupBy("wanted").agg(F.min(F.struct("edits", (-F.col("rows")).alias("rarity"), "candidate")).alias("best"))
    return dead.join(best, "wanted", "left").select(
        F.col("text").alias("search_text"), "requests", F.col("best.candidate").alias("suggestion"),
        F.col("best.edits").alias("edits"))
