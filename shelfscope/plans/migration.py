"""Loading raw listing drops into the stored catalog: full migration, appends and merges.

The stored catalog is a table partitioned by ``part``: a hash of the product for the rows it
began with, and a partition of its own for the new rows of every later append or merge. Beside
the catalog's columns it keeps where a row came from: ``captured``, the capture that a merge took
the row's values from, and ``appended_from``, the file that an append read it from. Every write
replaces or adds whole partitions, so a rerun after a stop gives the same table.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.operators.cleaning import catalog_violations, load_summary, migrate_listing
from shelfscope.operators.dedupe import CAPTURE_ORDER, latest_capture
from shelfscope.operators.ids import dense_ids, listing_order
from shelfscope.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from shelfscope.session import checkpoint_root
from shelfscope.sources.partitions import create_table, replace_partitions, stored_partitions, table_location

CAPTURE = T.StructType().add("scraped_at", T.TimestampType()).add("file_name", T.StringType()).add("line_no", T.LongType())
ORIGIN = T.StructType().add("captured", CAPTURE).add("appended_from", T.StringType()).add("part", T.LongType())
PARTS = 16


def with_catalog_constraints(df: DataFrame, *others: Column) -> DataFrame:
    """Enforce the table definition: id and category never NULL (the job fails otherwise); keep ``others`` as they are.

    The last value of each is never reached; it lets the stored columns be declared required.
    """
    checks = {
        "id": F.when(F.col("id").isNull(), F.raise_error(F.lit("catalog id must not be NULL"))),
        "category": F.when(F.col("category").isNull(), F.raise_error(F.lit("catalog category must not be NULL"))),
    }
    spare = {"id": 0, "category": ""}
    return df.select(*[
        F.coalesce(checks[f.name], F.col(f.name).cast(f.dataType), F.lit(spare[f.name]).cast(f.dataType)).alias(f.name)
        if f.name in checks
        else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in CATALOG_SCHEMA.fields
    ], *others)


def migrate_catalog(raw: DataFrame, order=None, start: int = 1) -> DataFrame:
    """The whole migration as one job: dense ids from ``start`` (in ``order``, landing order
    by default), the five numeric columns stripped and cast with zero as NULL, and a NULL
    category made ''. Other text columns are unchanged."""
    numbered = dense_ids(raw, order or listing_order(), start=start)
    return migrate_listing(numbered, lead=["id"])


def migrated_listing(raw: DataFrame, start: int = 1) -> DataFrame:
    """Raw rows numbered densely from ``start`` in landing order and migrated to catalog types."""
    return migrate_catalog(raw, start=start)


def for_storage(df: DataFrame, part: Column) -> DataFrame:
    """Catalog rows checked against the table definition, with their origin (NULL where ``df`` has none) and partition.

    Large partitions are written by several tasks. Rows are sorted within each by category and
    price, so Parquet row-group statistics let later scans skip groups.
    """
    origin = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
              for f in ORIGIN.fields if f.name != "part"]
    rows = with_catalog_constraints(df, *origin, part.cast("bigint").alias("part"))
    return rows.hint("rebalance", F.col("part")).sortWithinPartitions("part", "category", "discounted_price")


def read_stored_catalog(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the stored catalog, with the catalog's columns."""
    return spark.table(table).select(*CATALOG_COLUMNS)


def _next_part(spark: SparkSession, table: str) -> int:
    return max([PARTS - 1, *map(int, stored_partitions(spark, table))]) + 1


class LoadResult(NamedTuple):
    table: DataFrame
    summary: DataFrame
    violations: DataFrame
    report: str  # the folder that holds summary and violations


def catalog_table(df: DataFrame, table: str, location: str | None = None, reload: bool = False) -> DataFrame:
    """Store the typed catalog as ``table`` only when absent (or when ``reload``), then scan it back.

    A table without rows counts as absent. A reload forgets which drops were appended before, as
    their rows leave the table.
    """
    spark = df.sparkSession
    create_table(spark, table, T.StructType(CATALOG_SCHEMA.fields + ORIGIN.fields), "part", location)
    stored = stored_partitions(spark, table)
    if reload or not stored:
        product = F.coalesce(F.col("product_id"), F.col("id").cast("string"))
        replace_partitions(for_storage(df, F.pmod(F.xxhash64(product), F.lit(PARTS))), table, "part", replaced=stored)
    return read_stored_catalog(spark, table)


def migrate_listing_table(raw: DataFrame, table: str, location: str | None = None) -> LoadResult:
    """The full migration into a new table; a rerun after a stop keeps one copy.

    Returns the stored table with its load report (row count, column names and
    types) and its constraint violations, both also written beside the table, in a
    new folder for each run; no row is dropped.
    """
    spark = raw.sparkSession
    if not spark.catalog.tableExists(table) or not stored_partitions(spark, table):
        catalog_table(migrated_listing(raw), table, location)
    found = read_stored_catalog(spark, table)
    report = f"{table_location(spark, table)}/report-{uuid.uuid4().hex}"
    load_summary(found).write.parquet(f"{report}/summary")
    catalog_violations(found).write.parquet(f"{report}/violations")
    return LoadResult(found, *(spark.read.parquet(f"{report}/{part}") for part in ("summary", "violations")), report)


def _next_id(table: DataFrame) -> int:
    top = table.agg(F.max("id").alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def append_listing_drops(raw: DataFrame, table: str) -> DataFrame:
    """Migrate drops (files) not yet appended and append them with ids after the current maximum.

    Each appended row names its file and all become visible at once, so a rerun after a
    stop adds each drop exactly once. Stored rows aren't touched.
    """
    spark = raw.sparkSession
    stored = spark.table(table)
    appended = stored.where((F.col("part") >= PARTS) & F.col("appended_from").isNotNull())
    new = raw.join(appended.select(F.col("appended_from").alias("file_name")).distinct(), "file_name", "left_anti")
    if not new.isEmpty():
        numbered = dense_ids(new, listing_order(), start=_next_id(stored))
        rows = migrate_listing(numbered, lead=["id"], tail=[F.col("file_name").alias("appended_from")])
        replace_partitions(for_storage(rows, F.lit(_next_part(spark, table))), table, "part")
    return read_stored_catalog(spark, table)


KEY = ["product_id", "review_id"]


def latest_migrated_reviews(raw: DataFrame) -> DataFrame:
    """Per (product_id, review_id), the latest capture migrated to catalog columns (no id), with its
    moment and place as ``captured``."""
    latest = latest_capture(raw).select("latest.row.*")
    return migrate_listing(latest, tail=[F.struct(*CAPTURE_ORDER).alias("captured")])


def known_reviews(stored: DataFrame, captures: DataFrame) -> DataFrame:
    """Keys and partition of the stored rows that have a capture in ``captures``, with its moment as ``newest``."""
    newest = captures.select(*KEY, F.col("captured").alias("newest"))
    return stored.select(*KEY, "part", "captured").join(newest, KEY)


def outdated_reviews(known: DataFrame) -> DataFrame:
    """Known reviews with a newer capture than the one that their stored row was taken from."""
    return known.where(F.col("captured").isNull() | (F.col("newest") > F.col("captured")))


def update_reviews(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """All ``stored`` rows; outdated ones keep their id and take every other column from the newest capture."""
    values = [c for c in [*CATALOG_COLUMNS, "captured"] if c not in ("id", *KEY)]
    newest = latest.select(*[F.col(c).alias(f"new_{c}") for c in [*KEY, *values]])
    # Rows lacking a key match nothing. They are spread by id instead of all hashing to one
    # partition as NULL keys would.
    has_key = F.col("product_id").isNotNull() & F.col("review_id").isNotNull()
    same_key = (F.when(has_key, F.col("product_id")) == F.col("new_product_id")) & (
        F.when(has_key, F.col("review_id")).otherwise(F.col("id").cast("string")) == F.col("new_review_id"))
    newer = F.col("new_captured").isNotNull() & (
        F.col("captured").isNull() | (F.col("new_captured") > F.col("captured")))
    return stored.join(newest, same_key, "left").select(*[
        F.when(newer, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in stored.columns
    ])


def new_reviews(known: DataFrame, captures: DataFrame, start_id: int) -> DataFrame:
    """Keys of ``captures`` that no stored row has, with dense ids from ``start_id`` in order of
    file_name, line_no, product_id, review_id."""
    fresh = captures.join(known.select(*KEY).distinct(), KEY, "left_anti")
    order = [F.asc("captured.file_name"), F.asc("captured.line_no"), F.asc("product_id"), F.asc("review_id")]
    return dense_ids(fresh, order, start=start_id).select("id", *KEY)


def upsert_catalog_by_review(raw: DataFrame, table: str, counted: dict[str, int] | None = None) -> DataFrame:
    """Merge raw drops into the stored catalog: update reviews with a newer capture, insert new ones.

    Only partitions that hold an outdated row are written anew; inserted rows get a partition of
    their own. An older capture never replaces a newer one, however late it is merged, and
    merging the same drops again changes nothing. Rows without both keys are left alone.

    What changes is worked out from keys and capture times alone. New reviews then join the outdated
    rows as rows that have only an id and a key, so that whole rows are read and joined once.
    ``counted``, if given, gets how many stored rows have a capture in the drops (``updated``, changed or
    not) and how many rows are new (``inserted``).
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    stored = spark.table(table)
    captures = latest_capture(raw, whole_row=False).select(*KEY, F.col("latest").alias("captured")).checkpoint()
    known = known_reviews(stored, captures).checkpoint()
    # One value for each changed partition.
    changed = [row.part for row in outdated_reviews(known).select("part").distinct().collect()]
    inserted = new_reviews(known, captures, _next_id(stored)).withColumn("part", F.lit(_next_part(spark, table)))
    if counted is not None:
        counted.update(updated=known.count(), inserted=inserted.count())
    outdated = stored.where(F.col("part").isin(changed)).unionByName(inserted, allowMissingColumns=True)
    replace_partitions(for_storage(update_reviews(outdated, latest_migrated_reviews(raw)), F.col("part")), table, "part")
    return read_stored_catalog(spark, table)
