"""Jobs without DuckDB SQL, checked against plain-Python versions of the same rules."""

import os
import re
import tempfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from shelfscope.operators import cleaning
from shelfscope.sources.tables import read_catalog, read_listing_raw

_NUM = re.compile(r"[0-9]+\.?[0-9]*|\.[0-9]+")
_PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SCALES = {"discounted_price": (12, 2), "actual_price": (12, 2), "discount_percentage": (6, 2), "rating": (3, 1)}


def recipe(col, raw):
    if raw is None:
        return None
    if col == "rating_count":
        digits = re.sub(r"[^0-9]", "", raw)
        return int(digits) if digits and int(digits) < 2 ** 63 else None
    if col == "rating":
        s = raw.strip(" \t\n\r\f\v")
        return float(s) if _PLAIN.fullmatch(s) else None
    s = re.sub(r"[^0-9.]", "", raw)
    return float(s) if _NUM.fullmatch(s) else None


def migration(col, raw):
    if raw is None:
        return None
    if col == "rating_count":
        v = recipe(col, raw)
        return v or None
    s = re.sub(r"[^0-9.]", "", raw)
    if not _NUM.fullmatch(s):
        return None
    p, sc = SCALES[col]
    try:
        v = Decimal(s).quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if v == 0 or v >= Decimal(10) ** (p - sc):
        return None
    return float(v)


def agree(col, r, m):
    if r is None or m is None:
        return r is None and m is None
    sc = 0 if col == "rating_count" else SCALES[col][1]
    return float(Decimal(repr(float(r))).quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)) == m


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def raw(spark, data_dir, request):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return read_listing_raw(spark, folder)


def test_cleaner_disagreements_match_python(raw):
    cols = ["discounted_price", "actual_price", "discount_percentage", "rating", "rating_count"]
    rows = raw.select(*cols).collect()
    want = {}
    for col in cols:
        for value, n in Counter(r[col] for r in rows).items():
            r, m = recipe(col, value), migration(col, value)
            if not agree(col, r, m):
                want[(col, value)] = (None if r is None else float(r), m, n)
    got = {(r.column_name, r.raw_value): (r.recipe_value, r.migration_value, r.rows)
           for r in cleaning.cleaner_disagreements(raw).collect()}
    assert got == want


def test_load_summary_matches_schema(spark, data_dir):
    cat = read_catalog(spark, os.path.join(data_dir, "sf0.01"))
    got = [tuple(r) for r in cleaning.load_summary(cat).orderBy("position").collect()]
    n = cat.count()
    assert got == [(i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(cat.schema.fields)]


def test_dashboard_panels_equal_their_jobs(spark, data_dir):
    from shelfscope.operators import metrics, panels, text
    from shelfscope.plans.dashboard import dashboard_snapshot

    cat = read_catalog(spark, os.path.join(data_dir, "sf0.01"))
    out = tempfile.mkdtemp(prefix="shelfscope-dash-", dir="/tmp") + "/d"
    counts = {r.panel: r.rows for r in dashboard_snapshot(cat, out, "cables", 100, 50000, 3.5).collect()}
    expect = {
        "kpis": metrics.kpi_summary(cat), "categories": metrics.category_counts(cat),
        "category_revenue": panels.category_revenue_panel(cat), "top_reviewed": panels.top_reviewed_panel(cat),
        "price_boxes": metrics.category_price_boxes(cat), "review_words": text.review_words(cat, 25, "cables"),
        "discount_points": panels.discount_rating_points(cat, "cables", 100, 50000, 3.5),
        "product_cards": panels.product_cards(cat, "cables", 100, 50000, 3.5),
    }
    assert counts == {k: v.count() for k, v in expect.items()}
    written = spark.read.schema(expect["product_cards"].schema).json(f"{out}/product_cards")
    assert sorted(written.collect()) == sorted(expect["product_cards"].collect())
