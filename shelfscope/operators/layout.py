"""A row order for tables that are searched by bounds on several columns at once.

Sorted by one column after another, a table keeps only the first one's values together. Here every
column is cut into ranges of about equally many rows, and rows are sorted by the interleaved bits of their
range numbers (Z-order). Rows close in all columns then share row groups, whose statistics let a scan
skip most of the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 6


def _range_number(column: str, bounds: list | None) -> Column:
    """How many of the bounds a value reaches; 0 for NULL."""
    values = F.array(*[F.lit(b) for b in bounds or []])
    return F.when(F.col(column).isNull() | F.lit(not bounds), 0).otherwise(
        F.size(F.filter(values, lambda b: b <= F.col(column)))).cast("bigint")


def cluster_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``df``, unchanged, in an order that serves bounds on any of the numeric ``columns``.

    Up to ten columns. Values held by very many rows are spread over several partitions.
    """
    count = 2 ** RANGE_BITS
    shares = [n / count for n in range(1, count)]
    # One row with 63 values for each column, however large the table.
    found = df.agg(*[F.percentile_approx(c, shares).alias(str(i)) for i, c in enumerate(columns)]).first()
    numbers = [_range_number(c, found[i] and sorted(set(found[i]))) for i, c in enumerate(columns)]
    bits = [F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
            for bit in range(RANGE_BITS) for i, number in enumerate(numbers)]
    placed = df.withColumn("_place", reduce(Column.bitwiseOR, bits)).withColumn("_row", F.monotonically_increasing_id())
    return placed.repartitionByRange("_place", "_row").sortWithinPartitions("_place", "_row").select(*df.columns)
