"""Splitting raw listing rows and logged requests into loadable and quarantined sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfscope.operators.cleaning import with_quarantine_reason
from shelfscope.operators.requests import PARAM_ORDER, validate_api_requests


def split_raw_listings(raw: DataFrame, out: str) -> dict[str, int]:
    """One pass over the raw rows writing ``out/quarantined=false`` (staging) and
    ``out/quarantined=true`` (whole rows with their reason).

    Returns numbers of rows, counted while they are written: all that ``landed``, those ``quarantined``,
    and the ``unkeyed`` others, which lack product_id or review_id.
    """
    counted = Observation()
    unkeyed = F.col("product_id").isNull() | F.col("review_id").isNull()
    flagged = with_quarantine_reason(raw).withColumn("quarantined", F.col("reason").isNotNull()).observe(
        counted, F.count(F.lit(1)).alias("landed"), F.count_if("quarantined").alias("quarantined"),
        F.count_if(~F.col("quarantined") & unkeyed).alias("unkeyed"))
    flagged.write.mode("errorifexists").partitionBy("quarantined").parquet(out)
    return counted.get


def split_requests(requests: DataFrame, out: str) -> None:
    """One pass writing ``out/valid=true`` (typed parameters) and ``out/valid=false``
    (whole raw requests with their reason)."""
    keep = tuple(c for c in requests.columns if c not in ("request_id", "endpoint"))
    checked = validate_api_requests(requests, keep=keep)
    raw_params = [f"raw_{p}" for p in PARAM_ORDER if p in keep]
    typed = [F.when(F.col("valid"), F.col(p)).alias(p) for p in PARAM_ORDER]
    raw_cols = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in raw_params]
    other = [c for c in keep if c not in PARAM_ORDER]
    checked.select("request_id", "endpoint", "valid", "reason", *typed, *raw_cols, *other) \
        .write.mode("errorifexists").partitionBy("valid").parquet(out)
