"""Scanning the catalog from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.schema import CATALOG_COLUMNS, CATALOG_SCHEMA


def read_catalog_jdbc(spark: SparkSession, url: str, table: str, partitions: int,
                      properties: dict | None = None) -> DataFrame:
    """Scan a catalog table over JDBC in ``partitions`` parallel ranges of ``id``.

    The id bounds come from one ``min``/``max`` query; the ranges only split the
    work, so gaps in id or rows outside the bounds are still read exactly once.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        lo, hi = 0, 0
    else:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
    df = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, partitions), properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields
                       if f.name in CATALOG_COLUMNS])
