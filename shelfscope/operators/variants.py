"""Product codes that list variants of one product: colours, sizes and refurbished copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.components import smallest_reachable


# Names of up to 14 words match only if at most two words of each are missing in the other.
SHORT_WORDS = 14
# What is left of a name's words without none, one (from 5 words) or two of them (from 10): the combined
# hashes of the words left out, with the number of words left.
LEFT_OUT = """concat(
    array(struct(0L AS x, 0L AS y, size AS left)),
    if(size < 5, array(), transform(hashes, h -> struct(h.x AS x, h.y AS y, size - 1 AS left))),
    if(size < 10, array(), flatten(transform(hashes, (h, i) -> transform(slice(hashes, i + 2, size),
        g -> struct(h.x ^ g.x AS x, h.y ^ g.y AS y, size - 2 AS left))))))"""


def _matching_short_names(names: DataFrame) -> DataFrame:
    """Links (a, b) that connect the ``code`` of all short names sharing 80 per cent of their words.

    Two such names are equal once the words that only one has are left out. Of all names with
    the same words left, those that match any other there also match the one with the fewest words, so
    they hang on that one and are never compared in pairs. Words left are told apart by 128 bits of hashes.
    """
    hashed = names.where(F.size("words") <= SHORT_WORDS).select(
        "code", F.size("words").alias("size"),
        F.expr("transform(words, w -> struct(xxhash64(w) AS x, xxhash64(w, 1) AS y))").alias("hashes"))
    left = hashed.withColumn("all_x", F.expr("aggregate(hashes, 0L, (sum, h) -> sum ^ h.x)")) \
        .withColumn("all_y", F.expr("aggregate(hashes, 0L, (sum, h) -> sum ^ h.y)")) \
        .select("code", "size", "all_x", "all_y", F.explode(F.expr(LEFT_OUT)).alias("out")) \
        .selectExpr("code", "size", "all_x ^ out.x AS x", "all_y ^ out.y AS y", "out.left AS left")
    fewest = left.groupBy("x", "y", "left").agg(F.min(F.struct("size", "code")).alias("least"), F.count(F.lit(1)).alias("names")) \
        .where("names > 1")
    return left.join(fewest, ["x", "y", "left"]).where("code != least.code AND (size + least.size) * 4 <= left * 9") \
        .selectExpr("code AS a", "least.code AS b").distinct()


# Tasks that compare long names: these are few rows but many pairs.
LONG_NAME_TASKS = 128
LONG_NAME_SLICES = 16


def _word_bits(part: int) -> Column:
    """64 of 256 bits, of which every word flips one: names differ in no more bits than words."""
    return F.expr(f"aggregate(words, 0L, (bits, w) -> if(pmod(w, 4) = {part}, "
                  "bits ^ shiftleft(1L, cast(pmod(w div 4, 64) AS int)), bits))").alias(f"bits{part}")


def _matching_long_names(names: DataFrame) -> DataFrame:
    """Links (a, b) between the ``code`` of names that share 80 per cent of their words, at least one of them long.

    With its rarest words first, every name shares one of its first ``size div 5 + 1`` words
    with each name that matches it, so only names with such a word in common meet. Their words, as
    64-bit hashes, are compared if few enough bits differ, and only where the first of these common words is.
    """
    # a long name's matches have at least 80 per cent as many words
    near_long = names.where(F.size("words") * 5 >= (SHORT_WORDS + 1) * 4) \
        .select("code", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    words = near_long.select("code", "words", F.explode("words").alias("word"))
    uses = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    rarest = F.array_sort(F.collect_list(F.struct("uses", "word")))
    # a name has few words, so its list is short however often a word is used
    ranked = words.join(uses, "word").groupBy("code", "words").agg(rarest.alias("ranked"))
    keyed = ranked.select("code", "words", F.size("words").alias("size"), *[_word_bits(part) for part in range(4)],
                          F.expr("slice(ranked, 1, size(words) div 5 + 1).word").alias("keys"))
    first = keyed.select("*", F.explode("keys").alias("word"))
    other = first.select("word", *[F.col(c).alias(f"other_{c}") for c in keyed.columns],
                         F.explode(F.sequence(F.lit(0), F.lit(LONG_NAME_SLICES - 1))).alias("slice")).where(F.col("other_size") > SHORT_WORDS)
    first = first.withColumn("slice", F.pmod(F.hash("code"), F.lit(LONG_NAME_SLICES)))
    sizes = F.col("size") + F.col("other_size")
    near = (F.col("size") * 5 >= F.col("other_size") * 4) & (F.struct("size", "code") < F.struct("other_size", "other_code"))
    differing = sum(F.bit_count(F.col(f"bits{part}").bitwiseXOR(F.col(f"other_bits{part}"))) for part in range(4))
    once = F.array_min(F.array_intersect("keys", "other_keys")) == F.col("word")
    shared = F.size(F.array_intersect("words", "other_words"))
    pairs = first.repartition(LONG_NAME_TASKS, "word", "slice").join(
        other.repartition(LONG_NAME_TASKS, "word", "slice").hint("merge"), ["word", "slice"])
    return pairs.where((differing * 9 <= sizes) & near & once & (shared * 9 >= sizes * 4)) \
        .select(F.col("code").alias("a"), F.col("other_code").alias("b")).distinct()


def group_product_variants(catalog: DataFrame) -> DataFrame:
    """``group_id`` (the smallest code of the group) and ``products`` (its codes) of every product code.

    Two codes belong together if any of their names have at least 80 per cent of all words
    in common, directly or through other codes. Case, order and repetition of words don't
    count; names without words match none. Codes that share a set of words hang on the
    smallest of them, and only those smallest codes are compared.
    """
    listed = catalog.where(F.col("product_id").isNotNull())
    parts = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("product_name"), "[ \t\r\n,]+"), lambda w: w != "")))
    named = listed.select("product_id", parts.alias("words")).where(F.size("words") > 0).distinct()
    names = named.groupBy("words").agg(F.min("product_id").alias("code"))
    same = named.join(names, "words").select(F.col("product_id").alias("a"), F.col("code").alias("b"))
    roots = smallest_reachable(same.unionByName(_matching_short_names(names)).unionByName(_matching_long_names(names)))
    codes = listed.select("product_id").distinct()
    grouped = codes.join(roots, codes.product_id == roots.node, "left") \
        .select("product_id", F.coalesce("root", "product_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("products"))
    return grouped.join(sizes, "group_id").select("product_id", "group_id", "products")
