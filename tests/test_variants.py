"""Groups of product codes with nearly the same names, and connected components."""

import random
import re

from conftest import as_bag
from shelfscope.operators.components import smallest_reachable
from shelfscope.operators.variants import _matching_short_names, group_product_variants
from shelfscope.plans.catalog_jobs import group_product_variants as variants_job


def _by_comparing_all(rows):
    """Group sizes and smallest codes, from every pair of codes."""
    names = {}
    for code, name in rows:
        if code is not None:
            names.setdefault(code, set()).add(frozenset(w for w in re.split("[ \t\r\n,]+", (name or "").lower()) if w))
    group = {code: code for code in names}

    def top(code):
        while group[code] != code:
            code = group[code]
        return code

    for a in names:
        for b in names:
            if a < b and any(x and y and 5 * len(x & y) >= 4 * len(x | y) for x in names[a] for y in names[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    tops = [top(code) for code in names]
    return [(code, top(code), tops.count(top(code))) for code in names]


def test_small_names(spark):
    rows = [("B5", "Red usb CABLE, long 1m"), ("B2", "cable usb long red 1m"), ("B3", "blue usb cable long 1m"),
            ("B4", "red usb cable long 1m new"), ("B9", "red usb cable 1m new"), ("B1", None), ("B1 ", " ,"), (None, "red"),
            ("b6", "pen"), ("B7", "Pen pen"), ("B7", "a b c d e"), ("B8", "e d c b")]
    found = as_bag(group_product_variants(spark.createDataFrame(rows, "product_id string, product_name string")).collect())
    assert found == as_bag(_by_comparing_all(rows))
    assert ("B5", "B2", 4) in found and ("b6", "B7", 3) in found and ("B3", "B3", 1) in found


def test_names_of_all_lengths(spark):
    # Made-up names of 3 to 24 words: each is another one with some words added, left out or replaced.
    draw, names = random.Random(5), []
    for i in range(260):
        words = list(draw.choice(names)) if i % 4 else [f"w{draw.randrange(60)}" for _ in range(draw.randrange(3, 25))]
        for _ in range(draw.randrange(1, 5) if i % 4 else 0):
            at = draw.randrange(len(words))
            words[at : at + draw.randrange(2)] = [f"w{draw.randrange(60)}"] * draw.randrange(2)
            words = words or ["w0"]
        names.append(words)
    rows = [(f"B{i:03}", " ".join(words)) for i, words in enumerate(names)]
    found = as_bag(group_product_variants(spark.createDataFrame(rows, "product_id string, product_name string")).collect())
    assert found == as_bag(_by_comparing_all(rows))


def test_alike_names_are_not_compared_in_pairs(spark):
    # Made-up names that differ in one word of nine: all match, with one link each for what they share.
    names = spark.range(300).selectExpr("concat('B', id) AS code", "array_sort(split(concat('a b c d e f g h x', id), ' ')) AS words")
    assert _matching_short_names(names).count() == 299


def test_whole_catalog(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/product_catalog.parquet").select("product_id", "product_name").collect()
    assert as_bag(variants_job(spark, folder).collect()) == as_bag(_by_comparing_all([tuple(r) for r in rows]))


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b")
    found = smallest_reachable(links).collect()
    assert {r.root for r in found} == {0} and len(found) == 59
