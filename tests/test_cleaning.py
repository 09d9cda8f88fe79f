"""The two cleaners on hand-made raw values (made-up listing text)."""

from conftest import as_list
from fixtures import raw_listing
from shelfscope.operators import cleaning

CASES = [
    # raw price, recipe, migration
    ("₹1,299", 1299.0, 1299.0),
    ("₹1,39,900.50", 139900.5, 139900.5),
    ("₹0", 0.0, None),
    ("-50", 50.0, 50.0),
    ("Rs. 1,299", 0.1299, 0.13),
    ("1.2.3", None, None),
    ("free", None, None),
    (None, None, None),
    ("", None, None),
]


def test_price_cleaners(spark):
    raw = raw_listing(spark, [{"discounted_price": c[0]} for c in CASES])
    recipe = [r.discounted_price for r in cleaning.clean_prices(raw).orderBy("line_no").collect()]
    migrated = [None if r.discounted_price is None else float(r.discounted_price)
                for r in cleaning.migrate_numerics(raw).orderBy("line_no").collect()]
    assert recipe == [c[1] for c in CASES]
    assert migrated == [c[2] for c in CASES]


def test_discount_rating_count(spark):
    raw = raw_listing(spark, [
        {"discount_percentage": "64%", "rating": "4.25", "rating_count": "24,269"},
        {"discount_percentage": "0%", "rating": "4.2 stars", "rating_count": "12.0"},
        {"discount_percentage": "N/A", "rating": "4f", "rating_count": "0"},
        {"discount_percentage": "64 %", "rating": "100", "rating_count": "99999999999999999999"},
        {"discount_percentage": "64.5%", "rating": " 3.9 ", "rating_count": None},
    ])
    rec = as_list(cleaning.clean_catalog(raw).orderBy("line_no").select("discount_pct", "rating", "rating_count").collect())
    assert rec == [(64.0, 4.25, 24269), (0.0, None, 120), (None, None, 0), (64.0, 100.0, None), (64.5, 3.9, None)]
    mig = as_list(cleaning.migrate_numerics(raw).orderBy("line_no").select("discount_pct", "rating", "rating_count").collect())
    assert mig == [(64.0, 4.3, 24269), (None, 4.2, 120), (None, 4.0, None), (64.0, None, None), (64.5, 3.9, None)]


def test_profile_and_quarantine(spark):
    raw = raw_listing(spark, [
        {"discounted_price": "₹0", "rating": "4.2"},
        {"discounted_price": "  ", "rating": "100"},
        {"discounted_price": "free", "rating": None},
        {"discounted_price": "₹12", "rating": "1.2.3"},
    ])
    prof = {r.column_name: tuple(r)[1:] for r in cleaning.raw_numeric_profile(raw).collect()}
    assert prof["discounted_price"] == (0, 1, 1, 1, 1)
    assert prof["rating"] == (1, 0, 0, 1, 2)
    assert all(sum(v) == 4 for v in prof.values())
    q = [(r.quarantined, r.reason) for r in cleaning.quarantine_raw_listings(raw).orderBy("line_no").collect()]
    assert q == [(False, None), (True, "rating"), (True, "discounted_price"), (True, "rating")]


def test_disagreements(spark):
    raw = raw_listing(spark, [{"discounted_price": "₹0", "rating": "4.2 stars"}, {"discounted_price": "₹0"},
                              {"discounted_price": "₹5", "rating": "4.2"}])
    got = {(r.column_name, r.raw_value): (r.recipe_value, r.migration_value, r.rows)
           for r in cleaning.cleaner_disagreements(raw).collect()}
    assert got == {("discounted_price", "₹0"): (0.0, None, 2), ("rating", "4.2 stars"): (None, 4.2, 1)}


def test_normalize_category_keeps_long_values(spark):
    raw = raw_listing(spark, [{"category": None}, {"category": "x" * 300}, {"category": " A|b\t"}])
    got = [(len(r.category), r.too_long) for r in cleaning.normalize_category(raw).orderBy("line_no").collect()]
    assert got == [(0, False), (300, True), (5, False)]
