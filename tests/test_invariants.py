"""Laws that hold on any input: row counts kept, sums complete, pages disjoint and complete."""

import os

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import cleaning, metrics, search, text
from shelfscope.sources.tables import read_catalog, read_listing_raw


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    return read_catalog(spark, d), read_listing_raw(spark, d)


def test_cleaners_keep_every_row(tables):
    _, raw = tables
    n = raw.count()
    assert cleaning.clean_catalog(raw).count() == n
    assert cleaning.migrate_numerics(raw).count() == n
    assert cleaning.quarantine_raw_listings(raw).count() == n
    prof = cleaning.raw_numeric_profile(raw).collect()
    assert all(sum(tuple(r)[1:]) == n for r in prof)


def test_counts_sum_to_the_table(tables):
    cat, _ = tables
    assert metrics.category_counts(cat).agg(F.sum("count")).first()[0] == cat.count()
    depth1 = metrics.category_level_rollup(cat).where("depth = 1").agg(F.sum("rows")).first()[0]
    assert depth1 == cat.where("category <> ''").count()


def test_pages_are_disjoint_and_complete(tables):
    cat, _ = tables
    matching = search.list_filtered(cat, "a", None, 100, None).select("id")
    total = matching.count()
    seen = []
    for skip in range(0, total + 20, 20):
        seen += [r.id for r in search.list_products(cat, "a", None, 100, None, skip, 20).collect()]
    assert len(seen) == len(set(seen)) == total
    assert seen == sorted(seen)


def test_uncapped_review_words_equal_token_counts(tables):
    cat, _ = tables
    words = dict(text.review_words(cat, 50, max_reviews=None).collect())
    tokens = dict(text.count_words(text.review_tokens(cat)).collect())
    top = sorted(tokens.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    assert words == dict(top)


def test_results_survive_repartitioning(tables):
    cat, raw = tables
    for f in (lambda d: metrics.category_stats(d), lambda d: metrics.kpi_summary(d),
              lambda d: metrics.category_price_boxes(d), lambda d: search.search_products(d, "e")):
        assert f(cat).collect() == f(cat.repartition(13)).collect()
    a = cleaning.cleaner_disagreements(raw).orderBy("column_name", "raw_value").collect()
    b = cleaning.cleaner_disagreements(raw.repartition(11)).orderBy("column_name", "raw_value").collect()
    assert a == b
