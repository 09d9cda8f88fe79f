"""The listings worth comparing: those that no other of their category beats on price, rating and rating count."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIGURES = ["discounted_price", "rating", "rating_count"]


def _unbeaten(rows: list[tuple]) -> Iterator[tuple]:
    """Rows of (category, price, rating, count) that no other row of the category beats, each once."""
    category, ratings, counts = None, [], []
    # From cheap to dear, so that only rating and count are left to compare. Of the rows before
    # this one, ``counts`` has the highest count for each rating or better; it falls as ratings rise.
    for row in sorted(set(rows), key=lambda r: (r[0], r[1], -r[2], -r[3])):
        if row[0] != category:
            category, ratings, counts = row[0], [], []
        _, _, rating, count = row
        at = bisect_left(ratings, rating)
        if at < len(ratings) and counts[at] >= count:
            continue
        upto = at + (at < len(ratings) and ratings[at] == rating)
        start = upto
        while start and counts[start - 1] <= count:
            start -= 1
        ratings[start:upto], counts[start:upto] = [rating], [count]
        yield row


def _unbeaten_of(batch: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    found = list(_unbeaten(list(zip(*(column.to_pylist() for column in batch.columns)))))
    columns = list(zip(*found)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, batch.schema)],
                                      batch.schema.names)


def best_value_products(df: DataFrame) -> DataFrame:
    """Catalog rows that no other row of their category beats.

    One row beats another if it is no worse in price, rating and number of ratings and better
    in at least one. Rows without a positive price, a rating or a count don't take part. Every
    task first drops what its own rows beat, so that few rows meet in the group of a category.
    """
    rated = df.where("discounted_price > 0 AND rating IS NOT NULL AND rating_count IS NOT NULL").select(
        "id", "category", "product_id", "product_name", F.col("discounted_price").cast("double").alias("discounted_price"),
        F.col("rating").cast("double").alias("rating"), "rating_count")
    points = rated.select("category", *FIGURES)
    best = points.mapInArrow(lambda batches: map(_unbeaten_of, batches), points.schema) \
        .groupBy("category").applyInArrow(lambda rows: pa.Table.from_batches([_unbeaten_of(rows)]), points.schema)
    return rated.join(best, ["category", *FIGURES], "left_semi").select(rated.columns)
