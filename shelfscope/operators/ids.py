"""Dense, repeatable row ids at any scale.

A global ``row_number()`` would move every row into one task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are
range-partitioned on the order key, sorted within each partition and written
to the shared checkpoint folder, so that partition bounds are fixed even if an
executor is lost. Each row's id is then its position inside its partition plus
the number of rows in all earlier partitions; those offsets come from a table
with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import checkpoint_root


def dense_ids(df: DataFrame, order: list[Column], id_col: str = "id", start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` running densely from ``start`` in ``order``, as the first column.

    Rows tied on ``order`` are further ordered by a hash of all their columns, so
    the ids do not depend on how the input was partitioned; rows equal in every
    column are interchangeable. A last per-row salt spreads large groups of equal
    rows over several partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in cols])).withColumn(
        "_salt", F.monotonically_increasing_id()
    )
    sort = [*order, F.asc("_tie"), F.asc("_salt")]
    ranged = keyed.repartitionByRange(n, *sort).sortWithinPartitions(*sort).checkpoint(eager=True)
    return _numbered(ranged, id_col, start).select(id_col, *cols)


def ids_in_place(df: DataFrame, id_col: str = "id", start: int = 1) -> DataFrame:
    """Add ``id_col`` running densely from ``start``, as the first column, without moving any row.

    The order is that in which the rows happen to lie; it is fixed by a checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return _numbered(df.checkpoint(), id_col, start).select(id_col, *df.columns)


def _numbered(fixed: DataFrame, id_col: str, start: int) -> DataFrame:
    """Ids by partition and position, for rows whose partitions no longer change."""
    pid = F.spark_partition_id()
    local = fixed.withColumn("_pid", pid).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    )
    # One row per partition: bounded by the partition count, not by the data.
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + F.lit(start)
    )


def listing_order():
    """Landing order of raw rows: file, line, capture time, review id (NULL first)."""
    return [F.asc("file_name"), F.asc("line_no"), F.asc("scraped_at"), F.asc_nulls_first("review_id")]


def assign_row_ids(raw: DataFrame, order: list[Column] | None = None, start: int = 1) -> DataFrame:
    """Dense ids from ``start`` in order of file_name, line_no, scraped_at, review_id (NULL first)."""
    return dense_ids(raw, order or listing_order(), start=start)
