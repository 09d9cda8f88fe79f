"""Stored tables that change by whole partitions.

A stored table is a partitioned Parquet table of Spark's catalog. Changed rows are written by
Spark to a new folder of the table, and the catalog is then told to read their partitions from
there. A job that stops half-way leaves the table as it was, writing the same partitions again
replaces them, and all other partitions keep their files.

No file is removed: folders that no partition points to any more are left to your own
retention. Use a session with a persistent metastore to keep tables beyond the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfscope.session import scratch_dir


def create_table(spark: SparkSession, table: str, schema: T.StructType, column: str, location: str | None = None) -> None:
    """Create an empty table partitioned by ``column``, unless it exists; by default below the session's warehouse."""
    location = location or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet "
              f"PARTITIONED BY ({column}) LOCATION '{location}'")


def scratch_table(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Name and location of a new table below the shared checkpoint folder, for one job run."""
    location = scratch_dir(spark, purpose)
    return location.rsplit("/", 1)[1].replace("-", "_"), location


def table_location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return described.first()["data_type"]


def stored_partitions(spark: SparkSession, table: str) -> set[str]:
    """The partition values that the table holds, as text."""
    return {row.partition.split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def replace_partitions(rows: DataFrame, table: str, column: str, replaced: Iterable = ()) -> None:
    """Store ``rows`` in place of the partitions that they belong to.

    Partitions named in ``replaced`` that get no rows leave the table. ``column`` is a number or
    a date and never NULL. Which partitions were written is told by the names of their files.
    """
    spark = rows.sparkSession
    folder = f"{table_location(spark, table)}/{uuid.uuid4().hex}"
    rows.write.partitionBy(column).parquet(folder)
    files = spark.read.schema(rows.schema).parquet(folder).inputFiles()
    written = {file.rsplit("/", 2)[1].removeprefix(f"{column}=") for file in files}
    stored = stored_partitions(spark, table)

    def named(value, place=""):
        return f"PARTITION ({column} = '{value}'){place}"

    for value in sorted(written & stored):
        spark.sql(f"ALTER TABLE {table} {named(value)} SET LOCATION '{folder}/{column}={value}'")
    if added := sorted(written - stored):
        places = [named(value, f" LOCATION '{folder}/{column}={value}'") for value in added]
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(places)}")
    if emptied := sorted({str(value) for value in replaced} & stored - written):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(named(value) for value in emptied)}")
