"""CSV and JSON sources and sinks for listing files and results.

Multi-line CSV cannot be split inside a file, so each landed file is read by one
task; parallelism comes from the number of files. Convert drops to Parquet once
and run every later job on the Parquet copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfscope.schema import RAW_CSV_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_CSV_SCHEMA) -> DataFrame:
    """Read listing CSV files with an explicit all-text schema.

    Quoted commas, doubled quotes and embedded line breaks are kept; an empty
    field reads as NULL; text such as ``NA`` stays text. The header must name the
    schema's columns.
    """
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV part files with a header and no index column.

    NULL and empty text are both written as an empty field; fields holding a
    comma, quote or line break are quoted; outer white space is kept.
    """
    df.write.mode(mode).options(**_CSV_OPTIONS).option("nullValue", "").option("emptyValue", "").csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by ``write_csv`` back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return read_raw_csv(spark, path, schema)


def write_result_json(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result as JSON lines, one object per row, NULL fields written as null."""
    result.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_result_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
