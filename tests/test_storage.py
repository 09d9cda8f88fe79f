"""Stored tables: create-once, reload, restart safety, merges and file round trips."""

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from conftest import as_bag
from fixtures import raw_listing, small_catalog
from shelfscope.plans import migration
from shelfscope.schema import CATALOG_COLUMNS
from shelfscope.sources import files
from shelfscope.sources.partitions import create_table, replace_partitions, stored_partitions, table_location
from test_plans import plan_of


def _loc():
    return f"catalog_{uuid.uuid4().hex}"


def test_catalog_table_created_once_and_reloaded(spark):
    cat = small_catalog(spark)
    loc = _loc()
    first = as_bag(migration.catalog_table(cat, loc).collect())
    assert first == as_bag(cat.collect())
    other = cat.where("id <= 2")
    assert as_bag(migration.catalog_table(other, loc).collect()) == first
    assert as_bag(migration.catalog_table(other, loc, reload=True).collect()) == as_bag(other.collect())


def files_of(spark, table):
    return {row[0] for row in spark.table(table).select("_metadata.file_path").distinct().collect()}


def test_unfinished_write_is_invisible(spark, monkeypatch):
    cat, loc = small_catalog(spark), _loc()
    # The job stops once its rows are written, before the table's partitions are set.
    with monkeypatch.context() as stopped:
        stopped.setattr("shelfscope.sources.partitions.stored_partitions", lambda *_: 1 / 0)
        try:
            migration.catalog_table(cat, loc)
        except ZeroDivisionError:
            pass
    assert migration.read_stored_catalog(spark, loc).count() == 0 and len(os.listdir(table_location(spark, loc)[5:])) == 1
    assert as_bag(migration.catalog_table(cat, loc).collect()) == as_bag(cat.collect())


def test_only_named_partitions_are_replaced(spark):
    table = _loc()
    rows = spark.createDataFrame([(n, n * 1.5, n % 12) for n in range(60)], "id long, value double, part long")
    create_table(spark, table, rows.schema, "part")
    replace_partitions(rows, table, "part")
    before = files_of(spark, table)
    for _ in range(2):  # as after a restart
        replace_partitions(rows.where("part = 10").limit(2), table, "part", replaced=[2, 10, 99])
        assert spark.table(table).count() == 60 - 5 - 3
    assert stored_partitions(spark, table) == {str(n) for n in range(12) if n != 2}
    kept = {f for f in before if "/part=10/" not in f and "/part=2/" not in f}
    assert kept == files_of(spark, table) & before
    replace_partitions(rows.limit(0), table, "part")
    assert spark.table(table).count() == 52
    assert all(os.path.exists(f.removeprefix("file:").replace("///", "/")) for f in before)  # nothing is removed


def test_merge_rewrites_only_what_changed(spark):
    loc = _loc()
    cat = small_catalog(spark).withColumn("review_id", F.concat(F.lit("R"), "id")).withColumn(
        "product_id", F.concat(F.lit("B"), "id"))
    migration.catalog_table(cat, loc)
    before = files_of(spark, loc)
    raw = raw_listing(spark, [{"product_id": "B3", "review_id": "R3", "rating": "1.5"}])
    assert migration.upsert_catalog_by_review(raw, loc).where("rating = 1.5").select("id").collect() == [(3,)]
    after = files_of(spark, loc)
    [part] = {row.part for row in spark.table(loc).where("id = 3").select("part").collect()}
    assert {f for f in before if f"/part={part}/" not in f} == before & after and before != after
    migration.upsert_catalog_by_review(raw, loc)
    assert files_of(spark, loc) == after


def test_merge_reads_whole_rows_once(spark, monkeypatch):
    loc, plans, write = _loc(), [], replace_partitions
    cat = small_catalog(spark).withColumn("review_id", F.when(F.col("id") <= 2, F.lit("R1")))
    migration.catalog_table(cat, loc)
    monkeypatch.setattr(migration, "replace_partitions", lambda rows, *a: plans.append(plan_of(rows)) or write(rows, *a))
    again = {"product_id": "B1", "review_id": "R1", "rating": "3.0", "line_no": 2}
    raw = raw_listing(spark, [again, again, {"product_id": "B4", "review_id": "4", "rating": "3.0"}, {"review_id": "5"}])
    merged = migration.upsert_catalog_by_review(raw, loc)
    # Ids 4 and 5 lack a review code, so they aren't the reviews named "4" and "5".
    assert {(r.id, r.review_id) for r in merged.where("rating = 3.0").collect()} == {(1, "R1"), (2, "R1"), (5, None), (9, "4")}
    assert merged.count() == 9
    assert [plan.count("FileScan parquet") for plan in plans] == [1]


def test_merge_tells_how_many_rows_it_updated_and_inserted(spark):
    loc = _loc()
    migration.catalog_table(small_catalog(spark).withColumn("review_id", F.when(F.col("id") <= 2, F.lit("R1"))), loc)
    raw = raw_listing(spark, [{"product_id": "B1", "review_id": "R1"}, {"product_id": "B1", "review_id": "R2"}, {}])
    for drops, counts in ((raw, (2, 1)), (raw, (3, 0)), (raw.limit(0), (0, 0))):
        counted = {}
        assert migration.upsert_catalog_by_review(drops, loc, counted).count() == 9
        assert (counted["updated"], counted["inserted"]) == counts


def test_an_older_capture_merged_later_does_not_win(spark):
    from datetime import datetime

    loc = _loc()
    migration.catalog_table(small_catalog(spark), loc)
    for day, rating in ((5, "4.5"), (3, "1.0"), (5, "4.5")):
        raw = raw_listing(spark, [{"product_id": "N1", "review_id": "R1", "rating": rating, "scraped_at": datetime(2026, 1, day)}])
        found = migration.upsert_catalog_by_review(raw, loc).where("product_id = 'N1'").collect()
        assert [float(r.rating) for r in found] == [4.5]


def test_stored_keys_are_required_columns(spark):
    import pyarrow.parquet as pq

    loc = _loc()
    migration.catalog_table(small_catalog(spark), loc)
    schema = pq.read_schema(files_of(spark, loc).pop().removeprefix("file:").replace("///", "/"))
    assert [f.name for f in schema if not f.nullable] == ["id", "category"]


def test_appended_drops_stay_known_after_a_merge(spark):
    loc, raw = _loc(), _drops(spark)
    migration.catalog_table(small_catalog(spark), loc)
    assert migration.append_listing_drops(raw, loc).count() == 11
    for _ in range(2):
        assert migration.upsert_catalog_by_review(raw, loc).count() == 11
        assert migration.append_listing_drops(raw, loc).count() == 11
    migration.catalog_table(small_catalog(spark), loc, reload=True)
    assert migration.append_listing_drops(raw, loc).count() == 11


def _drops(spark):
    # Made-up raw listing rows from two landed files.
    return raw_listing(spark, [
        {"file_name": "f1", "line_no": 2, "product_id": "P1", "review_id": "R1", "discounted_price": "₹10",
         "category": None},
        {"file_name": "f1", "line_no": 3, "product_id": "P1", "review_id": "R2", "discounted_price": "₹0"},
        {"file_name": "f2", "line_no": 2, "product_id": "B1", "review_id": "R9", "rating": "3.3"},
    ])


def test_migration_rerun_keeps_one_copy(spark):
    raw = _drops(spark)
    loc = _loc()
    t1 = migration.migrate_listing_table(raw, loc)
    rows = sorted(t1.table.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2, 3]
    assert rows[0].category == "" and rows[1].discounted_price is None
    stored = spark.read.parquet(f"{t1.report}/summary").collect()
    assert {r.column_name for r in stored} == {*CATALOG_COLUMNS}
    assert spark.read.parquet(f"{t1.report}/violations").count() == t1.violations.count() > 0
    t2 = migration.migrate_listing_table(raw, loc)
    assert t2.table.count() == 3
    assert {r.rule: r.violations for r in t1.violations.collect()}["category_null"] == 0
    assert {r.column_name for r in t1.summary.collect()} == {*CATALOG_COLUMNS}


def test_append_adds_each_drop_once(spark):
    loc = _loc()
    migration.catalog_table(small_catalog(spark), loc)
    raw = _drops(spark)
    once = migration.append_listing_drops(raw, loc)
    assert once.count() == 11
    assert sorted(r.id for r in once.where("id > 8").collect()) == [9, 10, 11]
    twice = migration.append_listing_drops(raw, loc)
    assert twice.count() == 11
    more = raw_listing(spark, [{"file_name": "f3", "line_no": 2}])
    assert migration.append_listing_drops(raw.unionByName(more), loc).agg(F.max("id")).first()[0] == 12


def test_upsert_updates_inserts_and_is_idempotent(spark):
    from datetime import datetime

    loc = _loc()
    cat = small_catalog(spark).withColumn("review_id", F.when(F.col("id") == 1, F.lit("R9")))
    migration.catalog_table(cat, loc)
    raw = _drops(spark).unionByName(raw_listing(spark, [
        # an older capture of the same review arriving later must not win
        {"file_name": "f9", "line_no": 2, "product_id": "B1", "review_id": "R9", "rating": "1.0",
         "scraped_at": datetime(2025, 1, 1)},
    ]))
    merged = migration.upsert_catalog_by_review(raw, loc)
    rows = {r.id: r for r in merged.collect()}
    assert float(rows[1].rating) == 3.3 and rows[1].product_name is None
    assert sorted(i for i in rows if i > 8) == [9, 10]
    again = migration.upsert_catalog_by_review(raw, loc)
    assert as_bag(again.collect()) == as_bag(merged.collect())


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up text with quotes, commas, line breaks, outer spaces and a rupee sign.
    odd = ['He said "fine", then\nleft', "  padded\t", "₹1,299", "", None, "NA"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(odd)], "id bigint, t string")
    path = tempfile.mkdtemp(prefix="shelfscope-csv-", dir="/tmp") + "/out"
    files.write_csv(df, path)
    back = {int(r.id): r.t for r in files.read_text_csv(spark, path, ["id", "t"]).collect()}
    assert back == {0: odd[0], 1: odd[1], 2: odd[2], 3: None, 4: None, 5: "NA"}


def test_json_keeps_null_fields(spark):
    df = spark.createDataFrame([(1, None, "₹ café\nx")], "id bigint, a string, b string")
    path = tempfile.mkdtemp(prefix="shelfscope-json-", dir="/tmp") + "/out"
    files.write_result_json(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"a":null' in text
    assert files.read_result_json(spark, path, df.schema).collect() == df.collect()


def test_dashboard_snapshot_panels(spark):
    from shelfscope.plans.dashboard import dashboard_snapshot

    cat = small_catalog(spark)
    out = tempfile.mkdtemp(prefix="shelfscope-dash-", dir="/tmp") + "/d"
    all_rows = {r.panel: r.rows for r in dashboard_snapshot(cat, out, None, boxes=3).collect()}
    assert set(all_rows) == {"kpis", "categories", "category_revenue", "top_reviewed", "price_boxes", "review_words"}
    assert all_rows["kpis"] == 1 and all_rows["categories"] == 4
    out2 = tempfile.mkdtemp(prefix="shelfscope-dash-", dir="/tmp") + "/d"
    chosen = {r.panel: r.rows for r in dashboard_snapshot(cat, out2, "usb", boxes=3).collect()}
    assert chosen["discount_points"] == 4 and chosen["product_cards"] == 5


def test_split_raw_listings_writes_staging_and_quarantine(spark):
    from shelfscope.plans.quarantine import split_raw_listings

    raw = raw_listing(spark, [{"discounted_price": "₹10"}, {"discounted_price": "free", "rating": "1.2.3"},
                              {"rating_count": "0"}])
    out = tempfile.mkdtemp(prefix="shelfscope-q-", dir="/tmp") + "/split"
    # Counted while they are written, so that no job has to read them again for it.
    assert split_raw_listings(raw, out) == {"landed": 3, "quarantined": 1, "unkeyed": 2}
    assert split_raw_listings(raw.limit(0), f"{out}-none") == {"landed": 0, "quarantined": 0, "unkeyed": 0}
    staged = spark.read.parquet(f"{out}/quarantined=false")
    held = spark.read.parquet(f"{out}/quarantined=true")
    assert sorted(r.line_no for r in staged.collect()) == [2, 4]
    row = held.first()
    assert row.line_no == 3 and row.reason == "discounted_price,rating" and row.discounted_price == "free"


def test_split_requests_types_valid_and_keeps_invalid_whole(spark):
    from datetime import datetime

    from shelfscope.plans.quarantine import split_requests
    from shelfscope.schema import REQUEST_SCHEMA

    # Made-up request log rows.
    rows = [
        (1, datetime(2026, 5, 1), "/products/by-category", "usb", "10", None, "4,5", None, None, "20", "api"),
        (2, datetime(2026, 5, 1), "/products/by-category", "usb", "1e3", None, None, None, None, "20", "api"),
        (3, datetime(2026, 5, 1), "/products/category-stats", None, None, None, None, "500", None, None, "dashboard"),
    ]
    out = tempfile.mkdtemp(prefix="shelfscope-q-", dir="/tmp") + "/split"
    split_requests(spark.createDataFrame(rows, REQUEST_SCHEMA), out)
    valid = spark.read.parquet(f"{out}/valid=true").collect()
    invalid = {r.request_id: r for r in spark.read.parquet(f"{out}/valid=false").collect()}
    assert [(r.request_id, r.min_price, r.row_limit) for r in valid] == [(2, 1000.0, 20)]
    assert invalid[1].reason == "min_rating" and invalid[1].raw_min_rating == "4,5"
    assert invalid[3].reason == "top_n" and invalid[3].raw_top_n == "500" and invalid[3].top_n is None
