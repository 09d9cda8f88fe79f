"""Repeated deliveries and re-captured reviews in the raw listing drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_raw_listings(raw: DataFrame) -> DataFrame:
    """One row per group of identical rows, with the group's size as ``copies``.

    Few rows are delivered twice. Those whose hash occurs more than once are grouped over
    every column; all others stay where they are. A hugely repeated row is combined
    before the shuffle and crosses the network at most once per task.
    """
    keyed = raw.withColumn("_h", F.xxhash64(*raw.columns))
    repeated = keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    alone = keyed.join(repeated, "_h", "left_anti").select(*raw.columns, F.lit(1).cast("bigint").alias("copies"))
    grouped = keyed.join(repeated, "_h", "left_semi").groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return alone.unionByName(grouped)


CAPTURE_ORDER = ["scraped_at", "file_name", "line_no"]


def latest_capture(raw: DataFrame, keys=("product_id", "review_id"), whole_row: bool = True) -> DataFrame:
    """Per key, the struct of the latest capture by event time (ties: larger file, larger line).

    A struct maximum is an ordinary partial aggregate, so a product captured very
    often is combined map-side. With ``whole_row`` the capture's full row rides
    along as ``latest.row``; without it only the capture stamp is carried.
    """
    stamp = [F.col(c) for c in CAPTURE_ORDER]
    if whole_row:
        stamp.append(F.struct(*[F.col(c) for c in raw.columns]).alias("row"))
    latest = F.max(F.struct(*stamp))
    return (
        raw.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
        .groupBy(*keys)
        .agg(latest.alias("latest"), F.count(F.lit(1)).alias("captures"))
    )


def latest_listing_per_review(raw: DataFrame) -> DataFrame:
    """For each (product_id, review_id), the capture with the latest scraped_at, and how many there were."""
    return latest_capture(raw, whole_row=False).select(
        "product_id", "review_id",
        F.col("latest.file_name").alias("file_name"),
        F.col("latest.line_no").alias("line_no"),
        F.col("latest.scraped_at").alias("scraped_at"),
        "captures",
    )
