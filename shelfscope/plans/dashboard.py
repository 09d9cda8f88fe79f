"""Computing and storing every dashboard panel from one version of the catalog."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfscope.operators import metrics, panels, text
from shelfscope.operators.validation import check_range
from shelfscope.sources.files import write_result_json

# Columns any panel reads.
PANEL_COLUMNS = ["id", "product_id", "product_name", "category", "discounted_price", "discount_pct", "rating",
                 "rating_count", "review_content", "img_link", "product_link"]


def dashboard_panels(df: DataFrame, category: str | None = None, min_price=0, max_price=100000, min_rating=0,
                     revenue_top: int = 20, boxes: int = 8, words: int = 25) -> dict[str, DataFrame]:
    """The panel datasets for one choice of filters, keyed by panel name."""
    check_range("revenue categories", revenue_top, 5, 50)
    check_range("boxes", boxes, 3, 30)
    check_range("words", words, 5, 50)
    out = {
        "kpis": metrics.kpi_summary(df),
        "categories": metrics.category_counts(df),
        "category_revenue": panels.category_revenue_panel(df, revenue_top),
        "top_reviewed": panels.top_reviewed_panel(df),
        "price_boxes": metrics.category_price_boxes(df, boxes),
        "review_words": text.review_words(df, words, category or None, 300),
    }
    if category:
        out["discount_points"] = panels.discount_rating_points(df, category, min_price, max_price, min_rating)
        out["product_cards"] = panels.product_cards(df, category, min_price, max_price, min_rating)
    return out


def dashboard_snapshot(df: DataFrame, out: str, category: str | None = None, min_price=0, max_price=100000,
                       min_rating=0, revenue_top: int = 20, boxes: int = 8, words: int = 25) -> DataFrame:
    """Write every panel as JSON records under ``out`` and return (panel, rows) per panel.

    All panels are derived from the one ``df`` object, whose file listing Spark
    takes once when the DataFrame is created, so every panel reads the same
    catalog files (one version) even if new files land meanwhile. Panels are written
    side by side, each from the columns it needs, and counted while they are written.
    """
    spark = df.sparkSession
    datasets = dashboard_panels(df.select(*PANEL_COLUMNS), category, min_price, max_price, min_rating, revenue_top, boxes,
                               words)

    def write(name: str) -> tuple[str, int]:
        counted = Observation()
        write_result_json(datasets[name].observe(counted, F.count(F.lit(1)).alias("rows")), f"{out.rstrip('/')}/{name}")
        return name, counted.get["rows"]

    with ThreadPoolExecutor(len(datasets)) as threads:
        counts = list(threads.map(write, datasets))
    return spark.createDataFrame(counts, "panel string, rows bigint")
