"""Approximate summaries stay within their stated error bounds of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import metrics, text
from shelfscope.sources.tables import read_catalog


@pytest.fixture(scope="module")
def cat(spark, data_dir):
    return read_catalog(spark, os.path.join(data_dir, "sf0.1")).cache()


def _rank_ok(sorted_prices, value, p):
    n = len(sorted_prices)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_prices) if v == value]
    return any(abs(r - p * n) <= tol for r in ranks)


def test_approx_boxes_and_medians(cat):
    points = {}
    for r in metrics.price_points(cat, 8).collect():
        points.setdefault(r.category, []).append(r.discounted_price)
    boxes = metrics.approx_category_price_boxes(cat, 8).collect()
    assert {b.category for b in boxes} == set(points)
    for b in boxes:
        v = sorted(points[b.category])
        assert (b.min_price, b.max_price, b.points) == (v[0], v[-1], len(v))
        assert b.min_price <= b.q1 <= b.median_price <= b.q3 <= b.max_price
        for q, p in ((b.q1, 0.25), (b.median_price, 0.5), (b.q3, 0.75)):
            assert _rank_ok(v, q, p)
    meds = metrics.approx_category_median_prices(cat, 8).collect()
    assert [m.median_price for m in meds] == sorted((m.median_price for m in meds), reverse=True)
    for m in meds:
        assert _rank_ok(sorted(points[m.category]), m.median_price, 0.5)


def test_approx_distinct_products(cat):
    exact = {r.category: (r.n, r.d) for r in cat.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("d")).collect()}
    got = metrics.approx_distinct_products_per_category(cat).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.category]
        assert r.rows == n and r.products <= r.rows
        if d < 100:
            assert r.products == d
        else:
            assert abs(r.products - d) <= 0.05 * d


def test_approx_distinct_products_never_exceed_rows(spark):
    codes = spark.range(201_000).selectExpr("'a' AS category", "'B' || id AS product_id")
    few = spark.createDataFrame([("b", ""), ("b", "x"), ("b", "y"), ("b", None), ("b", "x")], "category string, product_id string")
    found = {r.category: (r.rows, r.products) for r in
             metrics.approx_distinct_products_per_category(codes.unionByName(few)).collect()}
    assert found["a"][0] == 201_000 and 198_000 < found["a"][1] <= 201_000 and found["b"] == (5, 3)


def test_approx_review_words_bound(cat, spark):
    tokens = text.review_tokens(cat)
    exact = {r.word: r["count"] for r in text.count_words(tokens).collect()}
    total = sum(exact.values())
    e = total / 1000
    top_n = 25
    got = text.approx_review_words(cat, top_n, tracked=10_000).collect()
    assert len(got) <= top_n
    nth = sorted(exact.values(), reverse=True)[top_n - 1]
    reported = {r.word for r in got}
    for r in got:
        assert abs(r["count"] - exact[r.word]) <= e
        assert exact[r.word] >= nth - 2 * e
    for w, c in exact.items():
        if c >= nth + 2 * e:
            assert w in reported


def test_price_drift_between_first_and_last_day(spark):
    from datetime import date, datetime

    from fixtures import raw_listing
    from shelfscope.operators.history import category_price_drift

    def row(category, day, price):
        return {"category": category, "scraped_at": datetime(2026, 1, day, 12), "discounted_price": price}

    # made-up captures, out of order; the last day of A and the only price of C can't be read
    raw = raw_listing(spark, [row("A", 5, "30"), row("A", 2, "₹10"), row("A", 2, "20"), row("A", 9, "free"),
                              row(None, 3, "7"), row("C", 1, None)])
    found = {r.category: tuple(r)[1:] for r in category_price_drift(raw).collect()}
    assert found == {"A": (date(2026, 1, 2), date(2026, 1, 5), 15.0, 30.0, 15.0),
                     "": (date(2026, 1, 3), date(2026, 1, 3), 7.0, 7.0, 0.0)}
