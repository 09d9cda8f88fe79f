"""Answering every logged API request at once.

Identical requests are answered once: requests are reduced to their distinct
parameter sets first. Search texts are resolved once each against the distinct
category values (both small next to the catalog), so catalog rows are then
matched by plain equality on the category. The rows of a text meet its requests
in groups of bounded size, ranges of the catalog by parts of the requests, where
sorted rows answer each price bound by a binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.search import category_matches_col
from shelfscope.functions.text import STOP_WORDS, explode_words
from shelfscope.operators.requests import BY_CATEGORY, LIST, WORDS, validate_api_requests


def _valid(requests: DataFrame, endpoint: str) -> DataFrame:
    return validate_api_requests(requests).where(F.col("valid") & (F.col("endpoint") == endpoint))


def _short_runs(c: Column) -> Column:
    """Every run of up to three characters of a lower-cased text, the empty one too."""
    low = F.lower(c)
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(low), F.lit(1))),
                       lambda i: F.array(*[F.substring(low, i, F.lit(n)) for n in range(4)]))
    return F.array_distinct(F.flatten(runs))


def _longest_literal(text: Column) -> Column:
    """The longest part of a lower-cased search text between its wildcards."""
    parts = F.split(F.lower(text), "[%_]")
    return F.array_max(F.transform(parts, lambda p: F.struct(F.char_length(p).alias("n"), p.alias("part"))))["part"]


def match_categories(texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """(text, cat) for every distinct search text and every distinct category it matches.

    A text can only match a category that holds the first three characters of its longest
    literal part (ignoring case), so texts meet categories through an equi-join on those
    and are then checked exactly. Texts without a literal part match nearly every category.
    """
    cats = catalog.select(F.col("category").alias("cat")).distinct()
    keyed = texts.withColumn("run", F.substring(_longest_literal(F.col("text")), 1, 3))
    runs = cats.select("cat", F.explode(_short_runs(F.col("cat"))).alias("run"))
    return keyed.join(runs, "run").where(category_matches_col(F.col("text"), F.col("cat"))).select("text", "cat")


# What tells listing pages apart, but for their length. A search's answer is its first page.
PAGE = ["text", "low", "high", "least", "skip"]
# The API's largest search limit.
MAX_SEARCH_LIMIT = 200
# Catalog rows, and pages of one search text, that meet in one group.
RANGE_ROWS = 500_000
GROUP_PAGES = 50_000
GROUP = ["text", "part", "range"]


def _asked(requests: DataFrame) -> DataFrame:
    """Requests with their bounds as numbers that equal each other when they let the same rows pass.

    ``least`` bounds the negative rating. NaN stands above all numbers, for missing prices and
    ratings as for bounds that let these pass.
    """
    nothing, endless = F.lit(float("nan")), F.lit(float("inf"))
    free = F.col("min_price").isNull() & F.col("max_price").isNull()
    return requests.select(
        "request_id", F.btrim(F.lower("text"), F.lit("%")).alias("text"), F.coalesce("min_price", -endless).alias("low"),
        F.when(free, nothing).otherwise(F.coalesce("max_price", endless)).alias("high"),
        F.coalesce(-F.col("min_rating"), nothing).alias("least"), "skip", "lim")


def _in_ranges(catalog: DataFrame, range_rows: int, by_rating: bool) -> tuple[DataFrame, int]:
    """Catalog rows with the number (``range``) of their share of about ``range_rows`` rows, and the number of shares.

    Shares follow each other by id, or from the best rating to the worst and then by id.
    """
    first, last, count = catalog.agg(F.min("id"), F.max("id"), F.count(F.lit(1))).first()
    place = F.col("id").cast("decimal(20,0)")
    if by_rating:
        width = F.lit(str((last or 0) - (first or 0) + 1)).cast("decimal(20,0)")
        place = F.coalesce(-F.col("rating") * 10, F.lit(1_000)).cast("decimal(5,0)") * width + place
    place = F.coalesce(place.cast("double"), F.lit(float("-inf")))
    ranges = -(-count // range_rows) or 1
    shares = [i / ranges for i in range(1, ranges)]
    bounds = catalog.agg(F.percentile_approx(place, shares)).first()[0] if shares else []
    passed = F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<double>"), lambda b: b < place)
    rows = catalog.select(
        F.col("category").alias("cat"), "id", F.size(passed).alias("range"),
        F.coalesce(F.col("discounted_price").cast("double"), F.lit(float("nan"))).alias("price"),
        F.coalesce(-F.col("rating").cast("double"), F.lit(float("nan"))).alias("grade"))
    return rows, ranges


def _in_groups(asked: DataFrame, rows: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pages, and the rows that each search text reaches, both with the ``part`` of the text's pages."""
    pages = asked.groupBy(*PAGE).agg(F.max("lim").alias("lim"))
    texts = pages.groupBy("text").agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).cast("int").alias("parts"))
    matched = match_categories(texts.select("text"), catalog).join(texts, "text") \
        .select("text", "cat", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    parted = pages.join(texts, "text").withColumn("part", F.pmod(F.hash(*PAGE), "parts")).drop("parts")
    # toDF gives columns of their own, as both sides come from the same texts
    reached = rows.join(matched, "cat").select(*GROUP, "id", "price", "grade")
    return parted, reached.toDF(*reached.columns)


def _slices(pages: pa.Table, price: np.ndarray, grade: np.ndarray) -> Iterator[tuple]:
    """Pages whose rating bounds let the same rows pass, those rows from cheap to dear, and each page's slice of them."""
    low, high, least = (pages[c].to_numpy() for c in ("low", "high", "least"))
    by_price = np.argsort(price, kind="stable")
    rated = np.searchsorted(np.sort(grade), least, "right")
    for count in np.unique(rated):
        chosen = np.flatnonzero(rated == count)
        bound = least[chosen[0]]
        passing = by_price[(grade[by_price] <= bound) | np.isnan(bound)]
        start = np.searchsorted(price[passing], low[chosen], "left")
        end = np.searchsorted(price[passing], high[chosen], "right")
        yield chosen, passing, start, np.maximum(start, end)


def _count_matches(pages: pa.Table, rows: pa.Table) -> pa.Table:
    """The pages that rows of this group match, with the number of these rows (``n``)."""
    n = np.zeros(len(pages), np.int64)
    for chosen, _, start, end in _slices(pages, rows["price"].to_numpy(), rows["grade"].to_numpy()):
        n[chosen] = end - start
    return pages.append_column("n", pa.array(n)).filter(pa.array(n > 0))


def _nth_smallest(numbers: np.ndarray, start: np.ndarray, end: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """For each question the ``nth`` smallest (from 0) of ``numbers[start:end]``.

    From the highest bit to the lowest, numbers without the bit move before those with it. Slices
    stay slices, and counting shows on which side of one its answer lies.
    """
    found = np.zeros(len(nth), np.int64)
    for bit in reversed(range(int(numbers.max(initial=0)).bit_length())):
        has = (numbers >> bit & 1).astype(bool)
        without = np.concatenate(([0], np.cumsum(~has)))
        left, right = without[start], without[end]
        above = nth >= right - left
        nth = np.where(above, nth - (right - left), nth)
        start = np.where(above, without[-1] + start - left, left)
        end = np.where(above, without[-1] + end - right, right)
        found |= above.astype(np.int64) << bit
        numbers = np.concatenate((numbers[~has], numbers[has]))
    return found


def _fill_pages(pages: pa.Table, rows: pa.Table, by_rating: bool) -> pa.Table:
    """The part of each page that lies in this group's range: its first position and its ``ids``."""
    ids, grade = rows["id"].fill_null(np.iinfo(np.int64).min).to_numpy(), rows["grade"].to_numpy()
    order = np.lexsort((ids, grade) if by_rating else (ids,))
    ordered = rows["id"].combine_chunks().take(pa.array(order))
    skip = pages["skip"].to_numpy() - pages["before"].to_numpy()
    lim = pages["lim"].to_numpy()
    filled = [pages.select(PAGE).slice(0, 0).append_column("first", pa.array([], pa.int64()))
              .append_column("ids", pa.array([], pa.list_(pa.int64())))]
    for chosen, passing, start, end in _slices(pages, rows["price"].to_numpy()[order], grade[order]):
        first = np.maximum(skip[chosen], 0)
        size = np.maximum(np.minimum(end - start, skip[chosen] + lim[chosen]) - first, 0)
        offsets = np.concatenate(([0], np.cumsum(size)))
        page = np.repeat(np.arange(len(chosen)), size)
        nth = first[page] + np.arange(offsets[-1]) - offsets[page]
        places = _nth_smallest(passing, start[page], end[page], nth)
        filled.append(pages.select(PAGE).take(pa.array(chosen))
                      .append_column("first", pa.array(first - skip[chosen] + 1))
                      .append_column("ids", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ordered.take(pa.array(places)))))
    return pa.concat_tables(filled)


def _matches(pages: DataFrame, rows: DataFrame, ranges: int) -> DataFrame:
    """How many rows (``n``) of each range match each page's filter, where any do."""
    everywhere = pages.withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))
    return everywhere.groupBy(*GROUP).cogroup(rows.groupBy(*GROUP)).applyInArrow(
        _count_matches, everywhere.withColumn("n", F.lit(0).cast("bigint")).schema)


def _answers(asked: DataFrame, catalog: DataFrame, range_rows: int, by_rating: bool) -> DataFrame:
    """(request_id, position, id) of every request's page, in order of ids or best ratings first.

    Each filter's matches are counted by range, which shows the ranges that its pages lie in; only
    there are rows picked. A text's rows are sorted once for all of its pages, so neither counting
    nor picking goes through the rows that a filter matches.
    """
    placed, ranges = _in_ranges(catalog, range_rows, by_rating)
    if by_rating:
        # of rows alike in all that filters look at, only the first can be among a search's answers
        alike = Window.partitionBy("cat", "price", "grade").orderBy("id")
        placed = placed.withColumn("nth", F.row_number().over(alike)).where(F.col("nth") <= MAX_SEARCH_LIMIT).drop("nth")
    pages, rows = _in_groups(asked, placed, catalog)
    earlier = Window.partitionBy(*PAGE).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = _matches(pages, rows, ranges).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # a page lies in a range if it begins before the range's end and ends behind its start
    held = (F.col("skip") - F.col("before") < F.col("n")) & (F.col("before") - F.col("skip") < F.col("lim"))
    filled = counts.where(held).groupBy(*GROUP).cogroup(rows.groupBy(*GROUP)).applyInArrow(
        lambda some, met: _fill_pages(some, met, by_rating),
        "text string, low double, high double, least double, skip bigint, first bigint, ids array<bigint>")
    position = F.col("first") + F.col("pos")
    return asked.join(filled, PAGE).select("request_id", "lim", "first", F.posexplode("ids").alias("pos", "id")) \
        .where(position <= F.col("lim")).select("request_id", position.cast("int").alias("position"), "id")


def _search_requests(requests: DataFrame) -> DataFrame:
    return _asked(_valid(requests, BY_CATEGORY).select(
        "request_id", F.col("category").alias("text"), "min_price", "max_price", "min_rating",
        F.lit(0).cast("bigint").alias("skip"), F.coalesce(F.col("row_limit"), F.lit(50)).cast("bigint").alias("lim")))


def batch_search_products(requests: DataFrame, catalog: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """(request_id, rank, id) of the rows the search API returns for every valid search request."""
    return _answers(_search_requests(requests), catalog, range_rows, True).withColumnRenamed("position", "rank")


def search_match_counts(requests: DataFrame, catalog: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per valid search request: rows matching before the limit, and rows returned."""
    asked = _search_requests(requests)
    placed, ranges = _in_ranges(catalog, range_rows, False)
    counts = _matches(*_in_groups(asked, placed, catalog), ranges).groupBy(*PAGE).agg(F.sum("n").alias("matches"))
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return asked.join(counts, PAGE, "left").select("request_id", matches.alias("matches"),
                                                   F.least(matches, F.col("lim")).alias("returned"))


def _active(c: str) -> Column:
    return F.when(F.col(c) != 0, F.col(c))


def batch_list_products(requests: DataFrame, catalog: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """(request_id, position, id) of the page every valid listing request returns, at any depth."""
    asked = _asked(_valid(requests, LIST).select(
        "request_id",
        F.coalesce(F.col("category"), F.lit("")).alias("text"),
        _active("min_rating").alias("min_rating"), _active("min_price").alias("min_price"),
        _active("max_price").alias("max_price"),
        F.coalesce(F.col("skip"), F.lit(0)).cast("bigint").alias("skip"),
        F.coalesce(F.col("row_limit"), F.lit(20)).cast("bigint").alias("lim"),
    ))
    return _answers(asked, catalog, range_rows, False)


def batch_review_words(requests: DataFrame, catalog: DataFrame, max_reviews: int = 300,
                       stop_words=STOP_WORDS) -> DataFrame:
    """(request_id, rank, word, count) for every valid review-word request.

    A text's first reviews are among the first of each category it matches, so no more of
    a category's reviews than that meet the requests.
    """
    v = _valid(requests, WORDS).select(
        "request_id", F.coalesce(F.col("category"), F.lit("")).alias("text"),
        F.coalesce(F.col("top_n"), F.lit(25)).alias("top_n"),
    )
    texts = v.select("text").distinct()
    matched = match_categories(texts, catalog)
    rows = catalog.where(F.col("review_content").isNotNull()).select(
        "id", F.col("category").alias("cat"), "review_content")
    of_category = F.row_number().over(Window.partitionBy("cat").orderBy("id"))
    cand = rows.withColumn("place", of_category).where(F.col("place") <= max_reviews).join(matched, "cat")
    first = Window.partitionBy("text").orderBy("id")
    sample = cand.select("text", "review_content", F.row_number().over(first).alias("n")) \
        .where(F.col("n") <= max_reviews)
    counts = explode_words(sample, "review_content", ["text"], stop_words) \
        .groupBy("text", "word").agg(F.count(F.lit(1)).alias("count"))
    top = Window.partitionBy("text").orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.select("text", "word", "count", F.row_number().over(top).alias("rank")) \
        .where(F.col("rank") <= 50)
    return v.join(ranked, "text").where(F.col("rank") <= F.col("top_n")).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "word", "count")


def search_text_matches(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct search text of valid category searches: how often it was asked, how many
    category values and catalog rows it reaches (before price and rating bounds).

    Texts reaching no row are searches the API answers with 'not found'.
    """
    v = _valid(requests, BY_CATEGORY).select(F.col("category").alias("text"))
    asked = v.groupBy("text").agg(F.count(F.lit(1)).alias("requests"))
    per_cat = catalog.groupBy(F.col("category").alias("cat")).agg(F.count(F.lit(1)).alias("n"))
    matched = match_categories(asked.select("text"), catalog).join(per_cat, "cat")
    reach = matched.groupBy("text").agg(F.count(F.lit(1)).alias("categories"), F.sum("n").alias("rows"))
    return asked.join(reach, "text", "left").select(
        F.col("text").alias("search_text"), "requests",
        F.coalesce(F.col("categories"), F.lit(0)).cast("bigint").alias("categories"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
