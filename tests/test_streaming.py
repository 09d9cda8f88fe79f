"""Streaming jobs: results after all drops have landed, in any batching, across restarts."""

import os
import tempfile
import time
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from shelfscope.operators import cleaning, metrics, text
from shelfscope.plans import migration
from shelfscope.schema import CATALOG_COLUMNS
from shelfscope.sources.tables import read_catalog, read_listing_raw
from shelfscope.streaming import jobs


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    """The raw table split into five drop files, written in reverse file order."""
    raw = read_listing_raw(spark, os.path.join(data_dir, "sf0.001"))
    folder = tempfile.mkdtemp(prefix="shelfscope-landing-", dir="/tmp")
    parts = raw.withColumn("_k", F.abs(F.xxhash64("file_name", "line_no", "review_id")) % 5)
    for k in reversed(range(5)):
        parts.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{folder}/drop-{k}")
    return raw, folder


def _table():
    return f"streamed_{uuid.uuid4().hex}"


def _run(spark, folder, start, read, out=None):
    base = tempfile.mkdtemp(prefix="shelfscope-stream-", dir="/tmp")
    out, ck = out or _table(), f"{base}/ck"
    src = f"{folder}/*"
    start(jobs.listing_stream(spark, src, max_files_per_trigger=2), out, ck)
    return read(spark, out), out, ck


def test_category_counts_and_words(spark, landed):
    raw, folder = landed
    got, _, _ = _run(spark, folder, jobs.stream_category_counts, jobs.read_category_counts)
    want = metrics.category_counts(raw.withColumn("category", F.coalesce("category", F.lit(""))))
    assert as_bag(got.collect()) == as_bag(want.collect())
    words, _, _ = _run(spark, folder, jobs.stream_review_words, jobs.read_review_words)
    tokens = text.review_tokens(raw.withColumn("id", F.lit(0)))
    assert as_bag(words.collect()) == as_bag(text.count_words(tokens).collect())


def test_price_kpis(spark, landed):
    raw, folder = landed
    got, _, _ = _run(spark, folder, jobs.stream_price_kpis, jobs.read_price_kpis)
    mig = cleaning.migrate_numerics(raw)
    kpis = metrics.price_kpis(mig).first()
    row = got.first()
    assert row.priced_rows == mig.where("discounted_price is not null").count()
    assert (row.total_revenue, row.average_ticket, row.average_discount) == tuple(kpis)


def test_migrate_restart_neither_loses_nor_repeats(spark, landed):
    raw, folder = landed
    base = tempfile.mkdtemp(prefix="shelfscope-stream-", dir="/tmp")
    out, ck = _table(), f"{base}/ck"
    first = tempfile.mkdtemp(prefix="shelfscope-landing-", dir="/tmp")
    # Land two drops, run, stop; then the rest lands and the job resumes.
    for name in sorted(os.listdir(folder))[:2]:
        os.symlink(f"{folder}/{name}", f"{first}/{name}")
    jobs.stream_migrate_listings(jobs.listing_stream(spark, f"{first}/*", 1), out, ck)
    for name in sorted(os.listdir(folder))[2:]:
        os.symlink(f"{folder}/{name}", f"{first}/{name}")
    jobs.stream_migrate_listings(jobs.listing_stream(spark, f"{first}/*", 1), out, ck)
    jobs.stream_migrate_listings(jobs.listing_stream(spark, f"{first}/*", 1), out, ck)
    got = jobs.read_migrated_listings(spark, out)
    assert got.count() == raw.count()
    assert got.select("id").distinct().count() == raw.count()
    want = cleaning.migrate_listing(raw, lead=["file_name", "line_no"])
    assert as_bag(got.drop("id").collect()) == as_bag(want.collect())


def test_dedupe_keeps_one_row_per_pair(spark, landed):
    raw, folder = landed
    doubled = tempfile.mkdtemp(prefix="shelfscope-landing-", dir="/tmp")
    for name in os.listdir(folder):
        os.symlink(f"{folder}/{name}", f"{doubled}/{name}")
    # The same drop delivered twice under another file.
    raw.limit(20).coalesce(1).write.parquet(f"{doubled}/again")
    got, _, _ = _run(spark, doubled, jobs.stream_dedupe_listings, jobs.read_deduped_listings, f"{doubled}-out")
    pairs = raw.select("file_name", "line_no").distinct()
    assert got.count() == pairs.count()
    assert as_bag(got.select("file_name", "line_no").collect()) == as_bag(pairs.collect())


def test_stream_upsert_matches_batch_merge(spark, data_dir, landed):
    raw, folder = landed
    base = tempfile.mkdtemp(prefix="shelfscope-stream-", dir="/tmp")
    cat = read_catalog(spark, os.path.join(data_dir, "sf0.001"))
    stored, merged = _table(), _table()
    migration.catalog_table(cat, stored)
    jobs.stream_upsert_catalog(jobs.listing_stream(spark, f"{folder}/*", 1), stored, f"{base}/ck")
    streamed = migration.read_stored_catalog(spark, stored)
    migration.catalog_table(cat, merged)
    batch = migration.upsert_catalog_by_review(raw, merged)
    top = cat.agg(F.max("id")).first()[0]
    old = [c for c in CATALOG_COLUMNS]
    assert as_bag(streamed.where(F.col("id") <= top).select(*old).collect()) == \
        as_bag(batch.where(F.col("id") <= top).select(*old).collect())
    rest = [c for c in CATALOG_COLUMNS if c != "id"]
    assert as_bag(streamed.where(F.col("id") > top).select(*rest).collect()) == \
        as_bag(batch.where(F.col("id") > top).select(*rest).collect())
    assert streamed.select("id").distinct().count() == streamed.count()


def _requests(spark, rows):
    from shelfscope.schema import REQUEST_SCHEMA

    full = [(i, t, e, None, None, None, None, None, None, None, "api") for i, (t, e) in enumerate(rows)]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def test_request_windows_drop_late_rows(spark, data_dir):
    from datetime import datetime

    from shelfscope.operators.requests import BY_CATEGORY, STATS
    from shelfscope.sources.tables import read_requests

    # Made-up request times in three drops, one micro-batch each. A row is late when it
    # is older than the watermark reached by the previous batch (newest time - 1 hour).
    folder = tempfile.mkdtemp(prefix="shelfscope-requests-", dir="/tmp")
    drops = [
        [(datetime(2026, 3, 1, 12, 1), BY_CATEGORY), (datetime(2026, 3, 1, 12, 9), BY_CATEGORY),
         (datetime(2026, 3, 1, 12, 12), STATS), (datetime(2026, 3, 1, 14, 0), STATS)],
        [(datetime(2026, 3, 1, 13, 30), BY_CATEGORY)],
        [(datetime(2026, 3, 1, 12, 5), BY_CATEGORY)],
    ]
    for i, rows in enumerate(drops):
        _requests(spark, rows).coalesce(1).write.parquet(f"{folder}/drop-{i}")
        time.sleep(1.1)
    base = tempfile.mkdtemp(prefix="shelfscope-stream-", dir="/tmp")
    out, whole = _table(), _table()
    jobs.stream_request_counts(jobs.request_stream(spark, f"{folder}/*", 1), out, f"{base}/ck")
    got = {(r.window_start.hour, r.window_start.minute, r.endpoint): r.requests
           for r in jobs.read_request_counts(spark, out).collect()}
    assert got == {(12, 0, BY_CATEGORY): 2, (12, 10, STATS): 1, (14, 0, STATS): 1, (13, 30, BY_CATEGORY): 1}

    # In one batch nothing is late: the counts equal plain windowed counts of the table.
    tables = os.path.join(data_dir, "sf0.001")
    base2 = tempfile.mkdtemp(prefix="shelfscope-stream-", dir="/tmp")
    src = os.path.join(tables, "api_requests.parque[t]")
    jobs.stream_request_counts(jobs.request_stream(spark, src), whole, f"{base2}/ck")
    streamed = jobs.read_request_counts(spark, whole)
    req = read_requests(spark, tables)
    want = req.groupBy(F.window("requested_at", "10 minutes"), "endpoint").count().select(
        F.col("window.start"), F.col("window.end"), "endpoint", "count")
    assert as_bag(streamed.collect()) == as_bag(want.collect())
