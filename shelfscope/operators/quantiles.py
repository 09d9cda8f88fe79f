"""Exact quantiles of prices, also for a group that holds a large share of all rows.

``median`` and ``percentile`` keep every distinct value of a group in one buffer. Here equal
values are counted first and the counts summed over bands of prices. The sums show which
bands hold the wanted positions, and only the values of those bands are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a band: 100,000 different prices with two decimal places at most.
BAND = 1000


def price_quantiles(rows: DataFrame, group: list[str], price: str, shares: list[float]) -> DataFrame:
    """One row per group: ``rows``, ``points`` (rows with a price), ``least``, ``most`` and ``quantiles``.

    ``quantiles`` has one value for each of ``shares``: that at position share * (points - 1)
    of the sorted prices, interpolated between its neighbours. Without a price it holds NULLs.
    NULLs in the group's columns are a group of their own.
    """
    # One count serves the bands and the values below: with the same columns, Spark reads and counts the rows once for both.
    counts = rows.select(F.struct(*group).alias("key"), F.col(price).cast("double").alias("v")).groupBy("key", "v") \
        .agg(F.count(F.lit(1)).alias("all")) \
        .withColumn("n", F.when(F.col("v").isNotNull(), F.col("all")).otherwise(0)) \
        .withColumn("band", F.coalesce(F.floor(F.col("v") / BAND), F.lit(0)))
    whole = Window.partitionBy("key")
    upto_here = Window.unboundedPreceding, Window.currentRow
    bands = counts.groupBy("key", "band").agg(
        F.sum("all").alias("all"), F.sum("n").alias("n"), F.min("v").alias("least"), F.max("v").alias("most")
    ).select(
        "key", "band", F.col("n").alias("band_n"),
        F.sum("n").over(whole.orderBy("band").rowsBetween(*upto_here)).alias("band_upto"),
        F.sum("all").over(whole).alias("rows"), F.sum("n").over(whole).alias("points"),
        F.min("least").over(whole).alias("least"), F.max("most").over(whole).alias("most"))
    places = [F.lit(share) * (F.col("points") - 1) for share in shares]
    needed = F.col("points") == 0
    for place in places:
        for at in (F.floor(place), F.ceil(place)):
            needed |= (at < F.col("band_upto")) & (at >= F.col("band_upto") - F.col("band_n"))
    in_band = Window.partitionBy("key", "band").orderBy("v").rowsBetween(*upto_here)
    ordered = counts.select("key", "band", "v", "n").join(bands.where(needed), ["key", "band"]) \
        .withColumn("upto", F.col("band_upto") - F.col("band_n") + F.sum("n").over(in_band))

    def value_at(at):
        return F.min(F.when(F.col("upto") > at, F.col("v")))

    found = ordered.groupBy("key", "rows", "points", "least", "most").agg(
        *[value_at(F.floor(place)).alias(f"low{i}") for i, place in enumerate(places)],
        *[value_at(F.ceil(place)).alias(f"high{i}") for i, place in enumerate(places)])
    between = [place - F.floor(place) for place in places]
    return found.select("key.*", "rows", "points", "least", "most", F.array(*[
        F.col(f"low{i}") * (1 - part) + F.col(f"high{i}") * part for i, part in enumerate(between)]).alias("quantiles"))
