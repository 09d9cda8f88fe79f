"""Small literal tables for edge-case tests. All rows are made up for the tests."""

from decimal import Decimal as D

from shelfscope.schema import CATALOG_SCHEMA

# id, product_id, product_name, category, discounted_price, discount_pct, rating, rating_count, review_content
_SMALL = [
    (1, "B1", "Cable A", "Tech|Cables|USB", D("100"), D("50"), D("4.5"), 900, "Fast cable, FAST charging"),
    (2, "B1", "Cable A", "Tech|Cables|USB", D("100"), D("50"), D("4.5"), 900, "good cable"),
    (3, "B3", "Cable B", "Tech|Cables|USB", D("400"), None, D("4.1"), 50, ""),
    (4, "B4", "Lamp", "Home|Lights| USB", D("1000"), D("10"), D("4.5"), None, "Café lamp doesn't flicker"),
    (5, "B5", "Bulb", "Home|Lights| USB", None, D("90"), D("3.0"), 7, None),
    (6, "B6", "Mystery", "", D("50"), D("20"), None, 3000, "usb3 usb-c cable"),
    (7, "B7", "Pen", "Office|Pens", D("0"), None, D("2.0"), 1, "the price"),
    (8, "B8", None, "Office|Pens", None, None, None, None, None),
]


def small_catalog(spark):
    rows = []
    for i, pid, name, cat, price, disc, rating, count, review in _SMALL:
        rows.append((i, pid, name, cat, price, None, disc, rating, count, None, None, None, None, None, review,
                     None, None))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


RAW_COLUMNS = ["file_name", "line_no", "scraped_at", "product_id", "product_name", "category", "discounted_price",
               "actual_price", "discount_percentage", "rating", "rating_count", "about_product", "user_id",
               "user_name", "review_id", "review_title", "review_content", "img_link", "product_link"]


def raw_listing(spark, values):
    """Raw rows from dicts of column -> text; missing columns are NULL."""
    from datetime import datetime

    from shelfscope.schema import LISTING_RAW_SCHEMA

    rows = []
    for i, v in enumerate(values):
        row = {c: None for c in RAW_COLUMNS}
        row.update({"file_name": "landing/listings/dt=2026-001/drop-a.csv", "line_no": i + 2,
                    "scraped_at": datetime(2026, 1, 1, 12, 0, 0)})
        row.update(v)
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, LISTING_RAW_SCHEMA)
