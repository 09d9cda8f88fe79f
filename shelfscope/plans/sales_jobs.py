"""Jobs over the shop's sales (``order_lines``); results are stored below the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.operators import sales
from shelfscope.session import scratch_dir
from shelfscope.sources.partitions import create_table, replace_partitions, scratch_table
from shelfscope.sources.tables import read_sales


REPORT = "category string, sales bigint, units bigint, revenue double, previous_revenue double, month date"


def export_months(order_lines: DataFrame, table: str, location: str | None = None,
                  months: Iterable[date] | None = None) -> None:
    """Write the report of each month (default: all with sales) to a partition of its own.

    Running a month again replaces its report; the other months' reports aren't touched, and a run
    that stops half-way leaves the older report in force.
    """
    report = sales.monthly_sales(order_lines)
    chosen = [] if months is None else list(months)
    if months is not None:
        report = report.where(F.col("month").isin(chosen))
    create_table(order_lines.sparkSession, table, T.StructType.fromDDL(REPORT), "month", location)
    replace_partitions(report, table, "month", replaced=chosen)


def read_months(spark: SparkSession, table: str) -> DataFrame:
    """The reports of all exported months."""
    return spark.table(table).select("month", "category", "sales", "units", "revenue", "previous_revenue")


def monthly_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every month's sales per category, and read the reports back."""
    table, location = scratch_table(spark, "monthly-sales")
    export_months(read_sales(spark, tables_dir), table, location)
    return read_months(spark, table)


def sales_forecast(spark: SparkSession, tables_dir: str, by: str = "category", days: int = 28) -> DataFrame:
    """Learn demand from the sales history, store the forecasts for the API, and return what was stored."""
    path = scratch_dir(spark, "sales-forecast")
    sales.forecast_sales(read_sales(spark, tables_dir), by, days).write.parquet(path)
    return spark.read.parquet(path)
