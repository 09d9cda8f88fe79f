"""Small mergeable summaries of captured prices, from which the spread over any range of days can be told."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.parsing import with_readings
from shelfscope.operators.requests import utc_day

# Size of a sketch: ranks are off by about 0.3 per cent of the prices it stands for.
SKETCH_SIZE = 1_000


def daily_price_summaries(raw: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per category and UTC capture day: priced captures, their lowest and highest price, and a sketch of all.

    Every task sends one sketch for each category and day, however many prices it has read.
    """
    rows = with_readings(raw, ["discounted_price"]).select(
        F.coalesce("category", F.lit("")).alias("category"), utc_day("scraped_at").alias("day"),
        F.col("_mig_discounted_price").cast("double").alias("price"))
    return rows.where(F.col("price").isNotNull()).groupBy("category", "day").agg(
        F.count("price").alias("captures"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.kll_sketch_agg_double("price", sketch_size).alias("prices"))


def price_spread(summaries: DataFrame, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Captures, extremes and approximate quartiles of every category over a range of days, from summaries alone.

    Both days are included; without them the range is open on that side. Categories without a
    price in the range have no row.
    """
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day))
    merged = summaries.groupBy("category").agg(
        F.sum("captures").alias("captures"), F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"), F.kll_merge_agg_double("prices").alias("prices"))
    quartile = {name: F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name)
                for name, share in (("q1", 0.25), ("median_price", 0.5), ("q3", 0.75))}
    return merged.select("category", "captures", "min_price", *quartile.values(), "max_price")
