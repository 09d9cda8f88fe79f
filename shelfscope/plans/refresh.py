"""The scheduled refresh of the stored catalog and its dashboard from newly landed drops."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.plans.dashboard import dashboard_snapshot
from shelfscope.plans.migration import upsert_catalog_by_review
from shelfscope.plans.quarantine import split_raw_listings


def refresh_catalog(raw: DataFrame, table: str, out: str) -> DataFrame:
    """Merge the readable raw rows into the stored catalog ``table``, store all panels, and report what happened.

    Each run writes below a new folder of ``out``: the rows set aside, whole and with their reason
    (``listings``), and the panels (``panels``). The report has one row for each figure. Running
    the same drops again inserts nothing and gives the same catalog and panels.
    """
    spark = raw.sparkSession
    run = f"{out.rstrip('/')}/run={uuid.uuid4().hex}"
    rows = split_raw_listings(raw, f"{run}/listings")
    schema = T.StructType([*raw.schema.fields, T.StructField("quarantined", T.BooleanType())])
    loadable = spark.read.schema(schema).parquet(f"{run}/listings").where(~F.col("quarantined")).select(*raw.columns)
    merged = upsert_catalog_by_review(loadable, table, counted=rows)
    dashboard_snapshot(merged, f"{run}/panels")
    rows["catalog"] = merged.count()
    figures = ["landed", "quarantined", "unkeyed", "updated", "inserted", "catalog"]
    return spark.createDataFrame([(figure, rows[figure]) for figure in figures], "figure string, rows bigint")
