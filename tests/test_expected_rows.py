"""Expected rows, written by hand, for jobs over the small made-up catalog and request log."""

import uuid
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from conftest import as_bag
from fixtures import raw_listing, small_catalog
from shelfscope.operators import api_batch, cleaning, dedupe, history, metrics, requests, search, text

USB, LAMPS, PENS = "Tech|Cables|USB", "Home|Lights| USB", "Office|Pens"


@pytest.fixture(scope="module")
def cat(spark):
    return small_catalog(spark).cache()


@pytest.fixture(scope="module")
def log(spark):
    at = datetime(2026, 3, 1, 23, 59, tzinfo=timezone.utc)
    rows = [(1, at, "/products/by-category", " USB ", None, None, "1", "dashboard"),
            (2, at, "/products/by-category", "usb", "50", None, "1", "api"),
            (3, at, "/products/by-category", "usb", "x", None, None, "dashboard"),
            (4, at, "/products/by-category", "toys", None, None, None, "api"),
            (5, at, "/products/review-words", "cables", None, "5", None, "api"),
            (6, at.replace(day=2), "/products/review-words", None, None, "4", None, "api")]
    return spark.createDataFrame(rows, "request_id long, requested_at timestamp, endpoint string, category string, "
                                       "min_price string, top_n string, row_limit string, client string") \
        .selectExpr("*", "CAST(NULL AS string) AS max_price", "CAST(NULL AS string) AS min_rating",
                    "CAST(NULL AS string) AS skip")


def test_categories(cat):
    assert as_bag(metrics.top_categories(cat, 3).collect()) == as_bag([(USB, 3), (LAMPS, 2), (PENS, 2)])
    assert as_bag(metrics.category_median_prices(cat).collect()) == as_bag([(USB, 100.0), (LAMPS, 1000.0)])
    assert as_bag(metrics.category_leaf_stats(cat).collect()) == as_bag([("USB", 1600.0, 4, 2), ("Pens", 0.0, 1, 1)])


def test_best_rows(cat):
    assert [r.product_name for r in search.best_rated(cat).collect()] == ["Cable A"]
    assert as_bag(metrics.top_reviewed_by_category(cat, 2).collect()) == as_bag(
        [(USB, 1, 1, "B1", 900), (USB, 2, 2, "B1", 900), (LAMPS, 1, 5, "B5", 7), (PENS, 1, 7, "B7", 1)])


def test_price_outliers(spark):
    prices = [10, 11, 12, 13, 14, 100, 1]
    rows = spark.createDataFrame([("Tech", Decimal(p)) for p in prices], "category string, discounted_price decimal(12,2)")
    assert as_bag(metrics.category_price_outliers(rows).collect()) == as_bag([("Tech", 100.0, "high"), ("Tech", 1.0, "low")])


def test_correlation(spark):
    pairs = [("up", 10, 1), ("up", 20, 2), ("up", 30, 3), ("down", 10, 3), ("down", 20, 1), ("flat", 5, 1), ("flat", 5, 2),
             ("one", 1, 1)]
    rows = spark.createDataFrame(pairs, "category string, discount_pct int, rating int")
    assert as_bag(metrics.discount_rating_correlation(rows).collect()) == as_bag(
        [("up", 3, 1.0), ("down", 2, -1.0), ("flat", 2, None)])


def test_product_rollup(cat):
    found = {r.product_id: tuple(r)[1:] for r in metrics.product_rollup(cat).collect()}
    assert len(found) == 7
    assert found["B1"] == (2, 0, 1, 100.0, 100.0, 4.5, 900)
    assert found["B8"] == (1, 0, 1, None, None, None, None)


def test_words_by_category(cat):
    assert as_bag(text.review_words_by_category(cat, k=2).collect()) == as_bag(
        [(USB, 1, "cable", 2), (USB, 2, "fast", 2), (LAMPS, 1, "doesn", 1), (LAMPS, 2, "flicker", 1)])


def test_violations(spark):
    rows = [(1, "B1", "a", "x" * 256), (1, None, "a", None), (None, "B" * 21, None, ""), (None, "B2", None, "x" * 255)]
    found = cleaning.catalog_violations(
        spark.createDataFrame(rows, "id long, product_id string, product_name string, category string")).collect()
    assert {r.rule: r.violations for r in found} == {
        "id_null": 2, "id_repeated": 1, "product_id_null": 1, "product_name_null": 2, "category_null": 1,
        "product_id_too_long": 1, "category_too_long": 1}


def test_discount_mismatches(spark):
    rows = [(1, "x", 50, 100, 50), (2, "x", 50, 100, 51), (3, "x", 50, 100, 52), (4, "x", 50, 0, 10), (5, "x", None, 100, 1)]
    frame = spark.createDataFrame(rows, "id int, category string, d int, a int, p int").selectExpr(
        "id", "category", "CAST(d AS DECIMAL(12,2)) AS discounted_price", "CAST(a AS DECIMAL(12,2)) AS actual_price",
        "CAST(p AS DECIMAL(6,2)) AS discount_pct")
    assert as_bag(metrics.discount_mismatches(frame).collect()) == as_bag([(3, "x", 50.0, 100.0, 52.0, 50.0)])


def test_repeated_deliveries(spark):
    raw = raw_listing(spark, [{"line_no": 2, "product_id": "B1"}] * 3 + [{"line_no": 3}, {"line_no": 4, "product_id": "B1"}])
    found = dedupe.dedupe_raw_listings(raw).collect()
    assert sorted((r.line_no, r.product_id, r.copies) for r in found if r.product_id) == [(2, "B1", 3), (4, "B1", 1)]
    assert [(r.line_no, r.copies) for r in found if not r.product_id] == [(3, 1)]


def test_daily_prices_and_periods(spark):
    noon = datetime(2026, 1, 1, 12)
    rows = [(noon, "₹10"), (noon.replace(hour=13), "₹10"), (noon.replace(hour=14), "₹20"), (noon.replace(day=3), "free"),
            (noon.replace(day=4), "₹20"), (noon.replace(day=5), "₹10"), (noon.replace(day=5), "₹30")]
    raw = raw_listing(spark, [{"scraped_at": at, "product_id": "B1", "discounted_price": price} for at, price in rows])
    assert as_bag(history.category_daily_prices(raw).collect()) == as_bag(
        [("", date(2026, 1, 1), 3, 3, 10.0, 10.0, 20.0), ("", date(2026, 1, 3), 1, 0, None, None, None),
         ("", date(2026, 1, 4), 1, 1, 20.0, 20.0, 20.0), ("", date(2026, 1, 5), 2, 2, 10.0, 20.0, 30.0)])
    # of the two captures at one moment, that of the later line counts
    at = [noon, noon.replace(hour=14), noon.replace(day=5)]
    assert as_bag(history.product_price_history(raw).collect()) == as_bag(
        [("B1", at[0], at[1], 10.0), ("B1", at[1], at[2], 20.0), ("B1", at[2], None, 30.0)])


def test_request_counts(log):
    at = datetime(2026, 3, 1, 23, 59)
    assert as_bag(requests.requested_category_counts(log).collect()) == as_bag(
        [("/products/by-category", "usb", 3, at, at), ("/products/by-category", "toys", 1, at, at),
         ("/products/review-words", "cables", 1, at, at)])
    assert as_bag(requests.daily_request_counts(log).collect()) == as_bag(
        [(date(2026, 3, 1), "/products/by-category", 4, 3, 2), (date(2026, 3, 1), "/products/review-words", 1, 1, 0),
         (date(2026, 3, 2), "/products/review-words", 1, 0, 0)])


def test_bulk_answers(log, cat):
    assert as_bag(api_batch.search_match_counts(log, cat).collect()) == as_bag([(1, 0, 0), (2, 4, 1), (4, 0, 0)])
    assert as_bag(api_batch.batch_review_words(log, cat).collect()) == as_bag(
        [(5, 1, "cable", 2), (5, 2, "fast", 2), (5, 3, "charging", 1)])
    assert as_bag(api_batch.search_text_matches(log, cat).collect()) == as_bag(
        [(" USB ", 1, 0, 0), ("usb", 1, 2, 5), ("toys", 1, 0, 0)])


def test_running_figures_are_folded(spark):
    from shelfscope.sources.partitions import create_table
    from shelfscope.streaming import jobs

    table, schema = f"figures_{uuid.uuid4().hex}", "word string, count long"
    create_table(spark, table, StructType.fromDDL(f"{schema}, batch_id long"), "batch_id")
    for batch in range(8):
        rows = spark.createDataFrame([("all", batch), (f"only {batch}", 1)], schema)
        jobs.write_figures(rows, batch, table, ["word"], fold_every=3)
        jobs.write_figures(rows, batch, table, ["word"], fold_every=3)  # as after a restart
    kept = spark.table(table)
    assert {r.batch_id for r in kept.select("batch_id").distinct().collect()} == {5, 6, 7}
    found = jobs.latest_per_key(kept, ["word"]).collect()
    assert as_bag(found) == as_bag([("all", 7), *((f"only {batch}", 1) for batch in range(8))])
