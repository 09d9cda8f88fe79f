"""Edge cases on a small hand-made catalog (ties, NULLs, blanks, zero prices, accents)."""

import pytest

from conftest import as_bag, as_list
from fixtures import small_catalog
from shelfscope.operators import metrics, panels, search, text


@pytest.fixture(scope="module")
def cat(spark):
    return small_catalog(spark).cache()


def test_top_reviewed_order(cat):
    rows = search.top_reviewed(cat, 10).collect()
    names = [r.product_name for r in rows]
    assert [r.rating_count for r in rows] == [3000, 900, 900, 50, 7, 1]
    assert names == ["Mystery", "Cable A", "Cable A", "Cable B", "Bulb", "Pen"]


def test_category_counts(cat):
    got = as_list(metrics.category_counts(cat).collect())
    assert got == [("Tech|Cables|USB", 3), ("Home|Lights| USB", 2), ("Office|Pens", 2), ("", 1)]
    assert sum(r[1] for r in got) == cat.count()


def test_kpi_summary(cat, spark):
    assert as_list(metrics.kpi_summary(cat).collect()) == [(1650.0, 275.0, 32.5, "Cable A")]
    empty = cat.limit(0)
    assert as_list(metrics.kpi_summary(empty).collect()) == [(0.0, 0.0, 0.0, "N/A")]


def test_category_stats(cat):
    got = as_list(metrics.category_stats(cat, 5).collect())
    assert got == [("Home|Lights| USB", 1000.0, 10.0, 1), ("Tech|Cables|USB", 600.0, 50.0, 3),
                   ("Office|Pens", 0.0, 0.0, 1)]


def test_category_stats_bounds(cat):
    with pytest.raises(ValueError):
        metrics.category_stats(cat, 4)
    with pytest.raises(ValueError):
        metrics.category_stats(cat, 51)


def test_price_points_and_boxes(cat):
    got = as_bag(metrics.price_points(cat, 3).collect())
    assert got == as_bag([("Tech|Cables|USB", 100.0), ("Tech|Cables|USB", 100.0), ("Tech|Cables|USB", 400.0),
                          ("Home|Lights| USB", 1000.0)])
    boxes = as_list(metrics.category_price_boxes(cat, 3).collect())
    assert boxes == [("Home|Lights| USB", 1000.0, 1000.0, 1000.0, 1000.0, 1000.0, 1),
                     ("Tech|Cables|USB", 100.0, 100.0, 100.0, 250.0, 400.0, 3)]


def test_search_bound_zero_applies(cat):
    ids = [r.id for r in search.search_products(cat, "usb", min_price=0).collect()]
    assert ids == [1, 2, 4, 3]


def test_list_bound_zero_ignored(cat):
    ids = [r.id for r in search.list_products(cat, "usb", min_price=0).collect()]
    assert ids == [1, 2, 3, 4, 5]


def test_rating_bound_is_exact_decimal(cat):
    ids = [r.id for r in search.search_products(cat, "usb", min_rating=4.1).collect()]
    assert ids == [1, 2, 4, 3]


def test_search_wildcards_and_backslash(cat):
    assert [r.id for r in search.filter_category(cat, "t_ch").select("id").collect()] == [1, 2, 3]
    assert [r.id for r in search.filter_category(cat, "home%usb").select("id").collect()] == [4, 5]
    assert search.filter_category(cat, "a\\b").count() == 0
    assert search.filter_category(cat, "").count() == 8


def test_review_words(cat):
    got = as_list(text.review_words(cat, 25).collect())
    assert got == [("cable", 3), ("fast", 2), ("charging", 1), ("doesn", 1), ("flicker", 1), ("lamp", 1),
                   ("usb", 1)]


def test_review_words_cap_counts_empty_review(cat):
    got = as_list(text.review_words(cat, 25, max_reviews=3).collect())
    assert got == [("cable", 2), ("fast", 2), ("charging", 1)]


def test_tokens_rule(spark):
    from pyspark.sql import functions as F

    from shelfscope.functions.text import words

    df = spark.createDataFrame([("Don't usb-c café usb3 cable² snake_case ÀBCabc abc",)], "t string")
    assert df.select(words(F.col("t")).alias("w")).first().w == ["don", "usb", "abc"]


def test_category_revenue_panel_leaves(cat):
    rows = panels.category_revenue_panel(cat, 5).collect()
    assert [r.cat_short for r in rows] == ["Pens", "USB", "USB"]
    assert [r.label for r in rows] == ["₹0k", "₹1k", "₹1k"]


def test_discount_rating_points(cat):
    rows = panels.discount_rating_points(cat, "usb").collect()
    assert [r.id for r in rows] == [1, 2, 4, 5]
    assert {r.id: r.rating_count for r in rows}[4] == 1


def test_product_cards_defaults(cat):
    rows = panels.product_cards(cat, "office").collect()
    assert [(r.position, r.id) for r in rows] == [(1, 7), (2, 8)]
    assert rows[0].price_text == "—" and rows[0].rating_text == "⭐ 2.0"
    assert rows[1].name == "Produto sem nome" and rows[1].link == "#"
    assert rows[1].img.startswith("https://via.placeholder.com")


def test_top_reviewed_panel(cat):
    rows = panels.top_reviewed_panel(cat).collect()
    assert [r["rank"] for r in rows] == [6, 5, 4, 2, 3, 1]
    assert rows[3].label_total == 1800 and rows[3].short_name == "Cable A…"


def test_best_rated_by_category_and_rollup(cat):
    best = {r.category: r.id for r in metrics.best_rated_by_category(cat).collect()}
    assert best == {"Tech|Cables|USB": 1, "Home|Lights| USB": 4, "Office|Pens": 7}
    roll = {r.prefix: (r.depth, r.rows) for r in metrics.category_level_rollup(cat).collect()}
    assert roll["Tech"] == (1, 3) and roll["Home|Lights| USB"] == (3, 2)
    assert sum(v[1] for k, v in roll.items() if v[0] == 1) == 7


def test_duplicates(cat):
    from pyspark.sql import functions as F

    assert metrics.duplicate_catalog_listings(cat).count() == 0
    copy = cat.where("id in (1, 8)").withColumn("id", F.col("id") + 100)
    got = as_bag(metrics.duplicate_catalog_listings(cat.unionByName(copy)).collect())
    assert sorted(got) == [(1, 1, 2), (8, 8, 2), (101, 1, 2), (108, 8, 2)]


def test_correlation_constant_is_null(cat):
    rows = {r.category: r for r in metrics.discount_rating_correlation(cat).collect()}
    assert rows["Tech|Cables|USB"].pairs == 2 and rows["Tech|Cables|USB"].correlation is None


def test_results_do_not_depend_on_partitioning(cat):
    a = as_list(metrics.category_stats(cat, 5).collect())
    b = as_list(metrics.category_stats(cat.repartition(7), 5).collect())
    assert a == b


def test_accent_insensitive_search(cat, spark):
    # Made-up category paths with accents.
    df = spark.createDataFrame([(1, "Café&Küche|Remotes"), (2, "cafe|x"), (3, "Tea")], "id bigint, category string")
    assert [r.id for r in search.filter_category(df, "cafe").collect()] == [2]
    assert [r.id for r in search.filter_category(df, "CAFE", accent_insensitive=True).collect()] == [1, 2]
    assert [r.id for r in search.filter_category(df, "kuche", accent_insensitive=True).collect()] == [1]
