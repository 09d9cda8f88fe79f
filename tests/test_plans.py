"""Physical plans: pushdown, pruning, no Python in the hot path, no whole-table single task."""

import inspect
import os
import re

import pytest

from shelfscope.plans import catalog_jobs, listing_jobs, request_jobs

JOBS = [
    (name, fn) for mod in (catalog_jobs, listing_jobs, request_jobs)
    for name, fn in inspect.getmembers(mod, inspect.isfunction) if fn.__module__ == mod.__name__
]
# Jobs whose one-partition window runs over a few rows: ten or twenty after a limit,
# or the per-partition row counts that dense ids add up (one row per partition).
SMALL_WINDOWS = {"top_reviewed_panel", "product_cards", "assign_row_ids"}
GLOBAL_WINDOW = re.compile(r"windowspecdefinition\([^,()]*(ASC|DESC) NULLS")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_rows_and_no_global_window(spark, folder, name, job):
    plan = plan_of(job(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan, name
    if name not in SMALL_WINDOWS:
        # A window whose specification starts with a sort key has no partition keys.
        assert not GLOBAL_WINDOW.search(plan), f"{name}: window over the whole table in one task"


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = plan_of(catalog_jobs.top_reviewed(spark, folder))
    assert "PushedFilters: [IsNotNull(rating_count)]" in plan
    stats = plan_of(catalog_jobs.category_stats(spark, folder))
    assert "review_content" not in stats and "about_product" not in stats
    assert "partial_sum" in stats


def test_per_group_top_k_limits_before_the_shuffle(spark, folder):
    plan = plan_of(catalog_jobs.top_reviewed_by_category(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    search = plan_of(request_jobs.batch_search_products(spark, folder))
    assert "WindowGroupLimit" in search


def test_price_quantiles_count_the_rows_once(spark, folder):
    boxes = catalog_jobs.category_price_boxes(spark, folder)
    assert len(boxes.collect()) == 8
    final = plan_of(boxes).split("== Initial Plan ==")[0]
    # The top categories, and their prices.
    assert final.count("FileScan parquet") == 2


def test_global_window_is_detected(spark, folder):
    assert GLOBAL_WINDOW.search(plan_of(catalog_jobs.top_reviewed_panel(spark, folder)))


def test_top_n_is_take_ordered(spark, folder):
    assert "TakeOrderedAndProject" in plan_of(catalog_jobs.search_products(spark, folder))
    assert "TakeOrderedAndProject" in plan_of(catalog_jobs.category_stats(spark, folder))
