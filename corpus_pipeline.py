"""Turn raw documents into clean, tokenised training data, stage by stage.

Each stage is a function of (spark, docs, tables_dir). Its result is written as Parquet and
read again as the next stage's documents, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.decontamination import remove_passages
from shelfscope.llm.language_id import keep_recognised, learn_languages
from shelfscope.llm.near_duplicates import drop_near_duplicates
from shelfscope.llm.private_data import mask_private_data
from shelfscope.llm.token_codec import encode_texts
from shelfscope.session import scratch_dir
from shelfscope.sources.tables import read_table


def recognise_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text shows no language; ``lang`` becomes the recognised one."""
    return keep_recognised(docs, learn_languages(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents that are mostly such passages go."""
    return _counted(remove_passages(docs, read_table(spark, tables_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _counted(mask_private_data(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_texts(docs)


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("languages", recognise_languages),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; results lie below the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
