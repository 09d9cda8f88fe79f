"""Bulk answers equal those of single requests, at any page depth."""

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from fixtures import small_catalog
from shelfscope.operators import api_batch
from shelfscope.sources.tables import read_catalog, read_requests


def _requests(spark, rows):
    """Made-up log rows from dicts of column -> text."""
    columns = ["request_id", "requested_at", "endpoint", "category", "min_price", "max_price", "min_rating", "top_n",
               "skip", "row_limit", "client"]
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows],
                                 "request_id long, requested_at timestamp, " + ", ".join(f"{c} string" for c in columns[2:]))


def test_pages_at_any_depth(spark):
    log = _requests(spark, [{"request_id": i, "endpoint": "/products/", "skip": skip, "row_limit": limit}
                            for i, (skip, limit) in enumerate([(None, "3"), ("6", None), ("9223372036854775807", "100"),
                                                               ("7", "1"), ("8", "5")])])
    found = api_batch.batch_list_products(log, small_catalog(spark)).collect()
    assert as_bag(found) == as_bag([(0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 1, 7), (1, 2, 8), (3, 1, 8)])


def test_numbers_with_line_breaks_are_invalid(spark):
    from shelfscope.operators.requests import validate_api_requests

    rows = [("/products/", "row_limit", "20\n", False), ("/products/", "row_limit", "20", True),
            ("/products/", "row_limit", "100", True), ("/products/", "row_limit", "101", False),
            ("/products/", "row_limit", "0", False), ("/products/", "min_rating", "4\n", False),
            ("/products/", "min_rating", "+4.5e0", True), ("/products/top10", "category", None, True),
            ("/products/kpis", "category", None, True), ("/products/categories", "category", None, True),
            ("/products/by-category", "category", None, False), ("/products/by-category", "category", "x", True),
            ("/products/category-stats", "top_n", "5\r\n", False), ("/products/category-stats", "top_n", "5", True),
            ("/products/price-distribution", "top_n", "x", False), ("/products/review-words", "top_n", "51", False),
            ("/products/review-words", "top_n", "50", True)]
    log = _requests(spark, [{"request_id": i, "endpoint": r[0], r[1]: r[2]} for i, r in enumerate(rows)])
    valid = {r.request_id: r.valid for r in validate_api_requests(log).collect()}
    assert [valid[i] for i in range(len(rows))] == [r[3] for r in rows]


def test_trigram_blocking_matches_every_pair(spark, data_dir):
    from shelfscope.functions.search import category_matches_col

    folder = os.path.join(data_dir, "sf0.01")
    cat = read_catalog(spark, folder)
    # Made-up search texts: plain, short, wildcard, backslash, accents, outer spaces.
    texts = spark.createDataFrame([(t,) for t in ["cables", "Au", "%ess%", "_x", "a\\b", "Café", " Hubs",
                                                   "HOME", "", "tools|h"]], "text string")
    got = as_bag(api_batch.match_categories(texts, cat).collect())
    cats = cat.select(F.col("category").alias("cat")).distinct()
    want = as_bag(texts.crossJoin(cats).where(category_matches_col(F.col("text"), F.col("cat"))).collect())
    assert got == want


def test_shallow_pages_match_single_requests(spark, data_dir):
    from shelfscope.operators import requests as R
    from shelfscope.operators import search

    folder = os.path.join(data_dir, "sf0.01")
    cat = read_catalog(spark, folder)
    req = read_requests(spark, folder)
    shallow = req.where(F.coalesce(F.col("skip").try_cast("bigint"), F.lit(0)) <= 200)
    pages = {}
    for r in api_batch.batch_list_products(shallow, cat).collect():
        pages.setdefault(r.request_id, []).append((r.position, r.id))
    checked = R.validate_api_requests(shallow).where("valid AND endpoint = '/products/'").orderBy("request_id")
    for q in checked.limit(12).collect():
        want = [r.id for r in search.list_products(cat, q.category, q.min_rating, q.min_price, q.max_price,
                                                   q.skip or 0, q.row_limit or 20).collect()]
        assert [i for _, i in sorted(pages.get(q.request_id, []))] == want, q.request_id


def test_match_counts_of_equal_rows(spark):
    # Made-up requests over a catalog in which every row stands three times.
    log = _requests(spark, [{"request_id": 1, "endpoint": "/products/by-category", "category": "%", "row_limit": "5"},
                            {"request_id": 2, "endpoint": "/products/by-category", "category": "no such thing"}])
    once = small_catalog(spark)
    found = api_batch.search_match_counts(log, once.unionByName(once).unionByName(once)).collect()
    assert as_bag(found) == as_bag([(1, 3 * once.count(), 5), (2, 0, 0)])


def test_searches_match_single_requests(spark, data_dir):
    from shelfscope.operators import requests as R
    from shelfscope.operators import search

    folder = os.path.join(data_dir, "sf0.01")
    cat, req = read_catalog(spark, folder), read_requests(spark, folder)
    answers = {}
    for r in api_batch.batch_search_products(req, cat).collect():
        answers.setdefault(r.request_id, []).append((r.rank, r.id))
    checked = R.validate_api_requests(req).where("valid AND endpoint = '/products/by-category'")
    for q in checked.orderBy("request_id").limit(12).collect():
        want = [r.id for r in search.search_products(cat, q.category, q.min_price, q.max_price, q.min_rating,
                                                     q.row_limit or 50).collect()]
        assert [i for _, i in sorted(answers.get(q.request_id, []))] == want, q.request_id


def test_best_rows_among_many_equal_ones(spark):
    # A made-up catalog with far more equal rows than a request may return, some without price or rating.
    rows = spark.range(3_000).selectExpr(
        "id", "'Tech' AS category", "CAST(IF(id % 3 = 0, NULL, id % 3 * 10) AS DECIMAL(12,2)) AS discounted_price",
        "CAST(IF(id % 2 = 0, 4.5, IF(id % 5 = 0, NULL, 3)) AS DECIMAL(3,1)) AS rating")
    log = _requests(spark, [{"request_id": 1, "endpoint": "/products/by-category", "category": "t_c", "row_limit": "200"},
                            {"request_id": 2, "endpoint": "/products/by-category", "category": "", "max_price": "10",
                             "row_limit": "3"},
                            {"request_id": 3, "endpoint": "/products/by-category", "category": "%", "min_rating": "5"}])
    found = {}
    for r in sorted(api_batch.batch_search_products(log, rows).collect()):
        found.setdefault(r.request_id, []).append(r.id)
    assert found == {1: list(range(0, 400, 2)), 2: [4, 10, 16]}


def test_pages_over_many_ranges(spark):
    rows = spark.range(0, 5_000, 7).selectExpr("id", "IF(id % 2 = 0, 'Tech', 'Home') AS category",
                                               "CAST(1 AS DECIMAL(12,2)) AS discounted_price",
                                               "CAST(4 AS DECIMAL(3,1)) AS rating")
    log = _requests(spark, [{"request_id": skip, "endpoint": "/products/", "category": "home", "skip": str(skip),
                             "row_limit": "100"} for skip in (0, 95, 340, 400)])
    home = [i for i in range(0, 5_000, 7) if i % 2]
    found = {(r.request_id, r.position): r.id for r in api_batch.batch_list_products(log, rows, range_rows=10).collect()}
    assert found == {(skip, n): i for skip in (0, 95, 340, 400) for n, i in enumerate(home[skip : skip + 100], 1)}


@pytest.mark.parametrize("answer", [api_batch.batch_list_products, api_batch.batch_search_products,
                                    api_batch.search_match_counts])
def test_bounds_are_not_tried_on_every_row(spark, answer):
    log = _requests(spark, [{"request_id": 1, "endpoint": "/products/", "category": "a", "min_price": "3"}])
    plan = answer(log, small_catalog(spark))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and not [line for line in joins if "discounted_price" in line or "rating" in line]


def test_answers_equal_a_plain_loop(spark):
    # A made-up catalog and log: few values, so that bounds meet prices and ratings exactly, some missing.
    draw = random.Random(3)
    rows = [(i, draw.choice(["Tech|Usb", "Home", ""]), draw.choice([None, 0.07, 1.1, 5.0, 7.35]), draw.choice([None, 3.0, 4.1, 4.5]))
            for i in draw.sample(range(10_000), 400)]
    catalog = spark.createDataFrame(rows, "id long, category string, price double, stars double").selectExpr(
        "id", "category", "CAST(price AS DECIMAL(12,2)) AS discounted_price", "CAST(stars AS DECIMAL(3,1)) AS rating")
    asked = [{"request_id": i, "endpoint": draw.choice(["/products/", "/products/by-category"]),
              "category": draw.choice(["%", "USB", "%usb%", "o", "_", ""]), "min_price": draw.choice([None, "0.07", "1.1", "-1e999"]),
              "max_price": draw.choice([None, "5", "7.35", "1e999", "0.5"]), "min_rating": draw.choice([None, "4.1", "4.2", "-1e999"]),
              "skip": draw.choice([None, "7", "90"]), "row_limit": draw.choice([None, "1", "100"])} for i in range(150)]
    want, counts = {}, {}
    for r in asked:
        paged = r["endpoint"] == "/products/"
        low, high, least = (float(r[c]) if r[c] else None for c in ("min_price", "max_price", "min_rating"))
        text = r["category"].strip("%").lower()
        met = [(i, s) for i, c, p, s in rows if (bool(c) if text == "_" else text in c.lower())
               and (low is None or p is not None and p >= low) and (high is None or p is not None and p <= high)
               and (least is None or s is not None and s >= least)]
        met.sort(key=lambda m: m[0] if paged else (-(m[1] or 0), m[0]))
        skip, limit = int(r["skip"] or 0) if paged else 0, int(r["row_limit"] or (20 if paged else 50))
        want |= {(r["request_id"], n): i for n, (i, _) in enumerate(met[skip : skip + limit], 1)}
        if not paged:
            counts[r["request_id"]] = (len(met), min(len(met), limit))
    log = _requests(spark, asked)
    found = api_batch.batch_list_products(log, catalog, range_rows=90).union(
        api_batch.batch_search_products(log, catalog, range_rows=90)).collect()
    assert {(r[0], r[1]): r[2] for r in found} == want and len(found) == len(want)
    assert {r[0]: (r[1], r[2]) for r in api_batch.search_match_counts(log, catalog, range_rows=90).collect()} == counts
