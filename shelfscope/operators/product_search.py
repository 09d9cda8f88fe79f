"""Product search by whole words of names, categories and descriptions, through a word index.

The index has one row for each product row and distinct word, so it spreads over tasks by word
and row. A search reads the rows of its rarest word and then asks the index whether these
have its other words, so a frequent word costs little unless it is searched for alone.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.search import search_order

SEARCHED = ("product_name", "category", "about_product")


def _accented_latin() -> tuple[str, str]:
    """All accented Latin letters, and the letters below their accents."""
    split = {chr(n): unicodedata.normalize("NFD", chr(n)) for n in range(128, sys.maxunicode + 1)}
    found = [(c, parts[0]) for c, parts in split.items() if len(parts) > 1 and "LATIN" in unicodedata.name(parts[0], "")]
    return "".join(c for c, _ in found), "".join(base for _, base in found)


def search_words(text: Column) -> Column:
    """The distinct words of a text, sorted: runs of letters, digits and combining marks of any script.

    Letter case is ignored, and so are accents on Latin letters, whether part of the letter or marks behind it.
    """
    plain = F.translate(F.lower(text), *_accented_latin())
    plain = F.regexp_replace(plain, r"(\p{IsLatin})\p{M}+", "$1")
    return F.array_sort(F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}\p{M}]+"), 0)))


def product_word_index(catalog: DataFrame) -> DataFrame:
    """One row for each catalog row and distinct word of its searched columns: word, id, rating. Sorted by word
    when written, so that a search reads only the row groups of its words."""
    text = F.concat_ws("|", *SEARCHED)
    rows = catalog.select(F.explode(search_words(text)).alias("word"), "id", "rating")
    return rows.repartitionByRange("word", "id").sortWithinPartitions("word", "id")


def search_product_words(index: DataFrame, texts: DataFrame, limit: int = 50) -> DataFrame:
    """For every distinct ``search_text``, the first ``limit`` products that have all of its words.

    Best rated first, unrated last, then by id. Texts without words or without products give no rows.
    """
    asked = texts.select("search_text").distinct().withColumn("words", search_words(F.col("search_text"))) \
        .where(F.size("words") > 0)
    wanted = asked.select("words").distinct().select("words", F.explode("words").alias("word"))
    frequency = index.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("word") \
        .agg(F.count(F.lit(1)).alias("rows"))
    answerable = wanted.join(frequency, "word").groupBy("words") \
        .agg(F.min(F.struct("rows", "word")).alias("rarest"), F.count(F.lit(1)).alias("known")) \
        .where(F.col("known") == F.size("words")).select("words", F.col("rarest.word").alias("word"))
    rows = answerable.join(index, "word")
    others = rows.where(F.size("words") > 1).select(
        "words", "id", "rating", F.explode(F.array_remove("words", F.col("word"))).alias("word"))
    complete = others.join(index.select("word", "id"), ["word", "id"], "left_semi").groupBy("words", "id", "rating") \
        .agg(F.count(F.lit(1)).alias("found")).where(F.col("found") == F.size("words") - 1)
    matches = rows.where(F.size("words") == 1).select("words", "id", "rating") \
        .unionByName(complete.select("words", "id", "rating"))
    rank = F.row_number().over(Window.partitionBy("words").orderBy(*search_order()))
    best = matches.withColumn("rank", rank).where(F.col("rank") <= limit)
    return asked.join(best, "words").select("search_text", "rank", "id")
