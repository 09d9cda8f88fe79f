"""Prices at sales, merged price summaries and best-value listings. Rows other than the tables' are made up."""

import os
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from math import ceil

import duckdb
import pytest

from conftest import as_bag
from fixtures import raw_listing, small_catalog
from shelfscope.operators.best_value import _unbeaten, best_value_products
from shelfscope.operators.history import category_daily_prices, price_at_sale
from shelfscope.operators.price_summaries import daily_price_summaries, price_spread
from shelfscope.plans import price_jobs, price_sql
from shelfscope.sources.tables import read_listing_raw


def folders(data_dir):
    odd = [os.path.join(parent, "odd") for parent in (data_dir, os.path.dirname(data_dir.rstrip("/")))]
    return [os.path.join(data_dir, "sf0.01"), *[path for path in odd if os.path.isdir(path)][:1]]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("product_catalog", "listing_raw", "order_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("job, sql", [(price_jobs.price_at_sale, price_sql.PRICE_AT_SALE),
                                      (price_jobs.best_value_products, price_sql.BEST_VALUE_PRODUCTS)])
def test_jobs_match_sql(spark, data_dir, job, sql):
    for folder in folders(data_dir):
        found = job(spark, folder).collect()
        assert len(found) > 50 and as_bag(found) == as_bag(duck(folder).execute(sql).fetchall())


def test_price_at_the_moment_of_a_change(spark):
    start = datetime(2026, 1, 1, 12)
    raw = raw_listing(spark, [{"product_id": "B1", "discounted_price": price, "scraped_at": start + timedelta(days=day)}
                              for day, price in ((0, "₹10"), (5, "₹12"))])
    moments = [(start - timedelta(seconds=1), None), (start, 10), (start + timedelta(days=4), 10),
               (start + timedelta(days=5), 12), (start + timedelta(days=90), 12)]
    sales = spark.createDataFrame([(i, at, "B1", None) for i, (at, _) in enumerate(moments)] + [(9, start, None, None),
                                                                                              (10, start, "b1", None)],
                                  "sale_id long, sold_at timestamp, product_id string, unit_price decimal(12,2)")
    found = {r.sale_id: r.listed_price for r in price_at_sale(sales, raw).collect()}
    assert found == {**{i: price for i, (_, price) in enumerate(moments)}, 9: None, 10: None}


def check_quartiles(row, prices):
    prices.sort()
    n = len(prices)
    assert (row.captures, row.min_price, row.max_price) == (n, prices[0], prices[-1])
    assert row.min_price <= row.q1 <= row.median_price <= row.q3 <= row.max_price
    for share, value in ((0.25, row.q1), (0.5, row.median_price), (0.75, row.q3)):
        first, last = bisect_left(prices, value) + 1, bisect_right(prices, value)
        assert first <= last, "not one of the prices"
        assert first - ceil(0.01 * n) <= share * n <= last + ceil(0.01 * n)


def test_spread_of_any_range_comes_from_stored_summaries(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = read_listing_raw(spark, folder)
    from shelfscope.functions.parsing import with_readings

    rows = with_readings(raw, ["discounted_price"]).selectExpr(
        "coalesce(category, '') AS category", "date(scraped_at) AS day", "double(_mig_discounted_price) AS price") \
        .where("price IS NOT NULL").collect()
    for first, last in ((None, None), (date(2026, 3, 1), date(2026, 3, 20)), (date(2026, 6, 1), None)):
        want = defaultdict(list)
        for row in rows:
            if (first is None or row.day >= first) and (last is None or row.day <= last):
                want[row.category].append(row.price)
        found = price_jobs.merged_price_summaries(spark, folder, first, last).collect()
        assert {r.category for r in found} == set(want) and len(found) == len(want)
        for row in found:
            check_quartiles(row, want[row.category])


def test_large_groups_keep_the_rank_bound(spark):
    draw = random.Random(4)
    prices = [round(draw.lognormvariate(6, 1), 2) for _ in range(60_000)]
    rows = spark.createDataFrame([("Tech", datetime(2026, 1, 1 + i % 20), f"{p}") for i, p in enumerate(prices)],
                                 "category string, scraped_at timestamp, discounted_price string")
    [row] = price_spread(daily_price_summaries(rows)).collect()
    check_quartiles(row, prices)
    assert price_spread(daily_price_summaries(rows.limit(0))).collect() == []
    assert category_daily_prices(rows).count() == daily_price_summaries(rows).count()


def test_unbeaten_rows_equal_all_comparisons():
    draw = random.Random(5)
    for _ in range(200):
        rows = [(draw.choice("ab"), draw.randint(1, 6), draw.randint(1, 6), draw.randint(1, 6))
                for _ in range(draw.randint(0, 30))]
        want = {r for r in rows if not any(
            b != r and b[0] == r[0] and b[1] <= r[1] and b[2] >= r[2] and b[3] >= r[3] for b in rows)}
        found = list(_unbeaten(rows))
        assert len(found) == len(want) and set(found) == want


def test_best_value_keeps_equal_rows(spark):
    assert {r.id for r in best_value_products(small_catalog(spark)).collect()} == {1, 2}
    assert best_value_products(small_catalog(spark).limit(0)).collect() == []
