"""The operators over the tables ``documents``, ``pages``, ``benchmark`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.decontamination import find_passages
from shelfscope.llm.language_id import learn_languages, predict_languages
from shelfscope.llm.license_scan import scan_licenses
from shelfscope.llm.main_text import extract_pages
from shelfscope.llm.near_duplicates import near_duplicate_groups
from shelfscope.llm.packing import pack_documents
from shelfscope.llm.phrases import mine_phrases
from shelfscope.llm.private_data import find_private_data
from shelfscope.llm.token_codec import encode_texts
from shelfscope.llm.token_counts import count_tokens
from shelfscope.llm.url_rules import judge_urls
from shelfscope.llm.whitening import whiten_embeddings
from shelfscope.sources.tables import read_table

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

# Kinds of personal data found by pattern and checksum alone.
BASE_KINDS = ("email", "ip", "card", "phone")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the url of every page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(documents.where(~held_out))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and a digest of those items."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return encode_texts(read_table(spark, tables_dir, "documents"))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, the spans, and a digest of those of the base kinds."""
    found = find_private_data(read_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(*kinds):
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    return found.select("doc_id",
                        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
                          for kind in BASE_KINDS],
                        F.sha2(joined(of_kind(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words stand together far more often than by chance."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened coordinates of every embedding."""
    return whiten_embeddings(read_table(spark, tables_dir, "embeddings"))
