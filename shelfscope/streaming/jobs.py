"""Streaming versions of the load and the running dashboard figures.

Sources are landed files read with an explicit schema; every query keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off.
Each micro-batch is stored as a partition of the output table (``sources.partitions``), so a batch
that is replayed after a stop replaces itself. Running aggregates run in update mode: Spark's state
store keeps the running value per key and each micro-batch emits only the keys it changed; the
current result is each key's newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions import parsing as P
from shelfscope.functions.rounding import mean_half_up_2, round2_double
from shelfscope.functions.text import explode_words
from shelfscope.operators.cleaning import migrate_listing
from shelfscope.operators.ids import ids_in_place
from shelfscope.operators.page_runs import PAUSE_SECONDS, asked_question
from shelfscope.plans.migration import upsert_catalog_by_review
from shelfscope.schema import CATALOG_SCHEMA, LISTING_RAW_SCHEMA, REQUEST_SCHEMA
from shelfscope.sources.partitions import create_table, replace_partitions, stored_partitions

# Ids of streamed rows: the micro-batch number in the high bits, a dense
# position inside the batch (from 1) in the low 40 bits.
BATCH_ID_SHIFT = 40


def listing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw listing files (a folder or glob) as a stream, with the fixed raw schema."""
    reader = spark.readStream.schema(LISTING_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything landed so far, then stop (rerun to pick up new drops)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


BATCH = T.StructField("batch_id", T.LongType())

FOLD_EVERY = 50


def write_batch(df: DataFrame, batch_id: int, table: str) -> None:
    """Store a micro-batch's rows as its partition of ``table``."""
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table, "batch_id")


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """From the rows of running figures, each key's row of the newest batch."""
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


def write_figures(df: DataFrame, batch_id: int, table: str, keys: list[str], fold_every: int = FOLD_EVERY) -> None:
    """Store the running figures that a micro-batch changed.

    Every ``fold_every`` batches, the newest row of every key moves to the partition of the batch before, in
    place of all earlier ones, so reading the figures doesn't take longer the longer a stream has run.
    """
    spark = df.sparkSession
    if batch_id and batch_id % fold_every == 0:
        earlier = [int(n) for n in stored_partitions(spark, table) if int(n) < batch_id]
        newest = latest_per_key(spark.table(table).where(F.col("batch_id") < batch_id), keys)
        replace_partitions(newest.withColumn("batch_id", F.lit(batch_id - 1).cast("bigint")), table, "batch_id", earlier)
    write_batch(df, batch_id, table)


# ------------------------------------------------------------------ migrate
MIGRATED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("file_name", T.StringType(), False),
     T.StructField("line_no", T.LongType(), False)] + CATALOG_SCHEMA.fields[1:]
)


def _migrate_batch(df: DataFrame, batch_id: int) -> DataFrame:
    start = (batch_id << BATCH_ID_SHIFT) + 1
    numbered = ids_in_place(df, start=start)
    return migrate_listing(numbered, lead=["id", "file_name", "line_no"])


def stream_migrate_listings(stream: DataFrame, table: str, checkpoint: str, location: str | None = None) -> None:
    """Append migrated rows (numbers cast, zero as NULL, NULL category as '') per micro-batch."""
    create_table(stream.sparkSession, table, T.StructType([*MIGRATED_SCHEMA.fields, BATCH]), "batch_id", location)
    writer = stream.writeStream.foreachBatch(lambda df, n: write_batch(_migrate_batch(df, n), n, table))
    run_until_caught_up(writer, checkpoint)


def read_migrated_listings(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).drop("batch_id")


# ------------------------------------------------------------------- dedupe
DEDUPED_COLUMNS = ["file_name", "line_no", "scraped_at", "product_id", "review_id", "review_content"]


def stream_dedupe_listings(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Emit each (file_name, line_no) once; seen pairs live in the query's state store.

    Written with Spark's file sink, whose log makes the output exactly-once.
    """
    deduped = stream.dropDuplicates(["file_name", "line_no"]).select(*DEDUPED_COLUMNS)
    run_until_caught_up(deduped.writeStream.format("parquet").option("path", out).outputMode("append"),
                        checkpoint)


def read_deduped_listings(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*DEDUPED_COLUMNS)


# ------------------------------------------------------- running aggregates
def _run_figures(figures: DataFrame, table: str, keys: list[str], checkpoint: str, location: str | None) -> None:
    create_table(figures.sparkSession, table, T.StructType([*figures.schema.fields, BATCH]), "batch_id", location)
    writer = figures.writeStream.outputMode("update").foreachBatch(lambda df, n: write_figures(df, n, table, keys))
    run_until_caught_up(writer, checkpoint)


def stream_category_counts(stream: DataFrame, table: str, checkpoint: str, location: str | None = None) -> None:
    counts = stream.select(F.coalesce(F.col("category"), F.lit("")).alias("category")) \
        .groupBy("category").agg(F.count(F.lit(1)).alias("count"))
    _run_figures(counts, table, ["category"], checkpoint, location)


def read_category_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(spark.table(table), ["category"])


def stream_review_words(stream: DataFrame, table: str, checkpoint: str, location: str | None = None) -> None:
    tokens = explode_words(stream, "review_content", [])
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    _run_figures(counts, table, ["word"], checkpoint, location)


def read_review_words(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(spark.table(table), ["word"])


def stream_price_kpis(stream: DataFrame, table: str, checkpoint: str, location: str | None = None) -> None:
    read = P.with_readings(stream, ["discounted_price", "discount_percentage"])
    priced = read.select(F.col("_mig_discounted_price").alias("p"), F.col("_mig_discount_percentage").alias("d")) \
        .where(F.col("p").isNotNull())
    state = priced.groupBy().agg(
        F.count(F.lit(1)).alias("priced_rows"), F.sum("p").alias("s"),
        F.sum("d").alias("ds"), F.count("d").alias("dn"),
    )
    _run_figures(state, table, [], checkpoint, location)


def read_price_kpis(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(spark.table(table), []).select(
        F.coalesce(F.col("priced_rows"), F.lit(0)).cast("bigint").alias("priced_rows"),
        F.coalesce(round2_double(F.col("s")), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(mean_half_up_2(F.col("s"), F.col("priced_rows")), F.lit(0.0)).alias("average_ticket"),
        F.coalesce(mean_half_up_2(F.col("ds"), F.col("dn")), F.lit(0.0)).alias("average_discount"),
    )


def stream_request_counts(stream: DataFrame, table: str, checkpoint: str, location: str | None = None,
                          window: str = "10 minutes", lateness: str = "1 hour") -> None:
    """Requests per endpoint in event-time windows over the request log as it lands.

    The watermark trails the newest request time by ``lateness``. A request older
    than the watermark reached by the previous micro-batch is dropped, and windows
    ending before the watermark leave the state store, so state stays bounded.
    """
    counts = (
        stream.withWatermark("requested_at", lateness)
        .groupBy(F.window("requested_at", window), "endpoint")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "endpoint", "requests")
    )
    _run_figures(counts, table, ["window_start", "window_end", "endpoint"], checkpoint, location)


def read_request_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(spark.table(table), ["window_start", "window_end", "endpoint"])


# ---------------------------------------------------------------- page runs
def stream_page_runs(stream: DataFrame, table: str, checkpoint: str, location: str | None = None,
                     pause_seconds: int = PAUSE_SECONDS) -> None:
    """Page runs over the request log as it lands; each micro-batch writes all of them anew.

    A request may come late by any time and join two runs into one, so all runs stay in the state store.
    """
    # Sessions that only touch are one to Spark, but a request after the full pause begins a new run.
    pause = f"{pause_seconds * 1_000_000 - 1} microseconds"
    runs = stream.groupBy("client", F.session_window("requested_at", pause)).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"),
        F.count(F.lit(1)).alias("requests"), F.size(F.collect_set(asked_question())).alias("questions"))
    rows = runs.select("client", "started_at", "ended_at", "requests",
                       (F.col("requests") - F.col("questions")).alias("repeated"))
    create_table(stream.sparkSession, table, T.StructType([*rows.schema.fields, BATCH]), "batch_id", location)
    # All batches share one partition: the newest replaces the one before.
    writer = rows.writeStream.outputMode("complete").foreachBatch(lambda df, _: write_batch(df, 0, table))
    run_until_caught_up(writer, checkpoint)


def read_page_runs(spark: SparkSession, table: str) -> DataFrame:
    """The runs as of the newest micro-batch."""
    return spark.table(table).drop("batch_id")


# ------------------------------------------------------------------- upsert
def stream_upsert_catalog(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge landed drops into the stored catalog ``table`` batch by batch.

    The catalog keeps the capture that each row was taken from, so an older capture arriving later never
    overwrites a newer one, and a replayed batch changes nothing.
    """
    writer = stream.writeStream.foreachBatch(lambda df, _: upsert_catalog_by_review(df, table))
    run_until_caught_up(writer, checkpoint)
