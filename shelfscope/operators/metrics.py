"""Aggregates over the catalog: counts, revenue, KPIs, category rankings and prices.

Every grouping here is a partial plus final hash aggregate, so a hot category is
combined on the map side before the shuffle. Top-N selections over aggregated
rows are ``TakeOrderedAndProject``; the chosen categories (at most 30 rows) are
the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.rounding import mean_half_up_2, round2_double
from shelfscope.operators.quantiles import price_quantiles
from shelfscope.operators.validation import check_range

PRICE = "discounted_price"


def category_counts(df: DataFrame) -> DataFrame:
    """Rows per exact category value, blank included, largest first."""
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "category")


def _kpi_aggregates():
    price = F.col(PRICE)
    disc = F.when(price.isNotNull(), F.col("discount_pct"))
    return [
        F.sum(price).alias("s"),
        F.count(price).alias("n"),
        F.sum(disc).alias("ds"),
        F.count(disc).alias("dn"),
    ]


def _kpi_figures():
    return [
        F.coalesce(round2_double(F.col("s")), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(mean_half_up_2(F.col("s"), F.col("n")), F.lit(0.0)).alias("average_ticket"),
        F.coalesce(mean_half_up_2(F.col("ds"), F.col("dn")), F.lit(0.0)).alias("average_discount"),
    ]


def price_kpis(df: DataFrame) -> DataFrame:
    """Revenue, average ticket and average discount over rows with a price; always one row.

    Each mean is rounded half up once, from its exact value.
    """
    return df.agg(*_kpi_aggregates()).select(*_kpi_figures())


def best_rated_key():
    """Struct whose maximum is the best-rated row: rating, then count (NULL lowest), then lowest id."""
    return F.struct(
        F.col("rating"), F.col("rating_count"), (-F.col("id")).alias("neg_id"),
        F.col("id"), F.col("product_name"),
    )


def kpi_summary(df: DataFrame) -> DataFrame:
    """price_kpis plus the best-rated product's name ('N/A' if none); always one row.

    One scan and one aggregate: the best-rated row is a struct maximum over rated rows.
    """
    best = F.max(F.when(F.col("rating").isNotNull(), best_rated_key())).alias("best")
    return df.agg(*_kpi_aggregates(), best).select(
        *_kpi_figures(), F.coalesce(F.col("best.product_name"), F.lit("N/A")).alias("best_rated_product")
    )


def category_stats(df: DataFrame, top_n: int = 20) -> DataFrame:
    """Top categories by revenue over priced rows with a non-blank category."""
    check_range("top_n", top_n, 5, 50)
    agg = (
        df.where(F.col(PRICE).isNotNull() & (F.col("category") != ""))
        .groupBy("category")
        .agg(
            F.sum(F.col(PRICE)).alias("s"),
            F.count(F.lit(1)).alias("product_count"),
            F.sum("discount_pct").alias("ds"),
            F.count("discount_pct").alias("dn"),
        )
    )
    return (
        agg.select(
            "category",
            round2_double(F.col("s")).alias("total_revenue"),
            F.coalesce(mean_half_up_2(F.col("ds"), F.col("dn")), F.lit(0.0)).alias("avg_discount"),
            "product_count",
        )
        .orderBy(F.desc("total_revenue"), "category")
        .limit(top_n)
    )


def top_categories(df: DataFrame, top_n: int = 10, low: int = 3, high: int = 30) -> DataFrame:
    """The non-blank categories with the most rows, priced or not."""
    check_range("top_n", top_n, low, high)
    return (
        df.where(F.col("category") != "")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "category")
        .limit(top_n)
    )


def price_points(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Every positive price of the top categories by row count, as (category, price) pairs.

    The chosen categories (at most 30 rows) are broadcast into a semi join, so the
    catalog is filtered in place without a shuffle.
    """
    top = top_categories(df, top_n).select("category")
    return (
        df.where(F.col(PRICE) > 0)
        .join(F.broadcast(top), "category", "left_semi")
        .select("category", F.col(PRICE).cast(T.DoubleType()).alias("discounted_price"))
    )



def category_median_prices(df: DataFrame, top_n: int = 8) -> DataFrame:
    """Exact median positive price per top category, highest first."""
    return (
        price_quantiles(price_points(df, top_n), ["category"], "discounted_price", [0.5])
        .select("category", F.col("quantiles")[0].alias("median_price"))
        .orderBy(F.desc("median_price"), "category")
    )


def category_price_boxes(df: DataFrame, top_n: int = 8) -> DataFrame:
    """Min, quartiles (linear interpolation at p*(n-1)), median and max per top category."""
    q = F.col("quantiles")
    return (
        price_quantiles(price_points(df, top_n), ["category"], "discounted_price", [0.25, 0.5, 0.75])
        .select(
            "category", F.col("least").alias("min_price"), q[0].alias("q1"), q[1].alias("median_price"),
            q[2].alias("q3"), F.col("most").alias("max_price"), "points",
        )
        .orderBy(F.desc("median_price"), "category")
    )


def category_price_outliers(df: DataFrame, top_n: int = 8) -> DataFrame:
    """Prices outside the 1.5 IQR fences of their top category."""
    points = price_points(df, top_n)
    boxes = category_price_boxes(df, top_n).select("category", "q1", "q3")
    # At most 30 box rows.
    j = points.join(F.broadcast(boxes), "category")
    iqr = F.col("q3") - F.col("q1")
    side = (
        F.when(F.col("discounted_price") < F.col("q1") - iqr * 1.5, F.lit("low"))
        .when(F.col("discounted_price") > F.col("q3") + iqr * 1.5, F.lit("high"))
    )
    return j.select("category", "discounted_price", side.alias("side")).where(F.col("side").isNotNull())


def approx_category_median_prices(df: DataFrame, top_n: int = 8, accuracy: int = 10000) -> DataFrame:
    """Approximate median per top category (rank error about n/accuracy), with exact counts."""
    return (
        price_points(df, top_n)
        .groupBy("category")
        .agg(
            F.percentile_approx("discounted_price", 0.5, accuracy).alias("median_price"),
            F.count(F.lit(1)).alias("points"),
        )
        .orderBy(F.desc("median_price"), "category")
    )


def approx_category_price_boxes(df: DataFrame, top_n: int = 8, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles with exact extremes and counts per top category."""
    q = F.percentile_approx("discounted_price", [0.25, 0.5, 0.75], accuracy)
    return (
        price_points(df, top_n)
        .groupBy("category")
        .agg(
            F.min("discounted_price").alias("min_price"),
            q.alias("q"),
            F.max("discounted_price").alias("max_price"),
            F.count(F.lit(1)).alias("points"),
        )
        .select(
            "category", "min_price", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median_price"),
            F.col("q")[2].alias("q3"), "max_price", "points",
        )
        .orderBy(F.desc("median_price"), "category")
    )


def discount_rating_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of discount and rating per non-blank category with two or more pairs.

    NULL when either column is constant within the category.
    """
    rows = df.where(F.col("discount_pct").isNotNull() & F.col("rating").isNotNull() & (F.col("category") != ""))
    x = F.col("discount_pct").cast("double")
    y = F.col("rating").cast("double")
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"),
        F.stddev_samp(y).alias("sy"),
        (F.min("discount_pct") == F.max("discount_pct")).alias("x_const"),
        (F.min("rating") == F.max("rating")).alias("y_const"),
    )
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    corr = F.when(F.col("x_const") | F.col("y_const"), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    )
    return agg.where(F.col("pairs") >= 2).select("category", "pairs", corr.alias("correlation"))


def _segments():
    return F.split(F.col("category"), r"\|", -1)


def category_level_rollup(df: DataFrame) -> DataFrame:
    """Rows, priced rows and revenue for every prefix of the category hierarchy.

    Aggregates per full path first, so the prefix explosion runs over distinct
    paths rather than over catalog rows.
    """
    per_path = df.where(F.col("category") != "").groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(PRICE)).alias("priced_rows"),
        F.sum(F.col(PRICE)).alias("s"),
    )
    prefixes = per_path.select(
        "rows", "priced_rows", "s",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(_segments())),
                lambda d: F.struct(d.alias("depth"), F.array_join(F.slice(_segments(), 1, d), "|").alias("prefix")),
            )
        ).alias("p"),
    )
    return prefixes.groupBy(F.col("p.prefix").alias("prefix")).agg(
        F.first(F.col("p.depth")).cast("int").alias("depth"),
        F.sum("rows").alias("rows"),
        F.sum("priced_rows").alias("priced_rows"),
        F.coalesce(round2_double(F.sum("s")), F.lit(0.0)).alias("total_revenue"),
    )


LEAF_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def leaf_name(c="category"):
    """Text after the last '|' (whole value if none), outer white space removed."""
    return F.regexp_replace(F.substring_index(F.col(c), "|", -1), LEAF_SPACE, "")


def category_leaf_stats(df: DataFrame) -> DataFrame:
    """Revenue, rows and merged paths per last category level, over priced rows."""
    per_path = df.where(F.col(PRICE).isNotNull() & (F.col("category") != "")).groupBy("category").agg(
        F.sum(F.col(PRICE)).alias("s"), F.count(F.lit(1)).alias("n")
    )
    return per_path.groupBy(leaf_name().alias("leaf")).agg(
        round2_double(F.sum("s")).alias("total_revenue"),
        F.sum("n").alias("product_count"),
        F.count(F.lit(1)).alias("paths"),
    )


def top_reviewed_by_category(df: DataFrame, n: int = 3) -> DataFrame:
    """The n most-rated rows of each non-blank category.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a hot category sends at most n rows per task.
    """
    check_range("n", n, 1)
    w = Window.partitionBy("category").orderBy(F.desc("rating_count"), F.asc("id"))
    return (
        df.where((F.col("category") != "") & F.col("rating_count").isNotNull())
        .select("category", "id", "product_id", "rating_count", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select("category", F.col("rank").cast("int"), "id", "product_id", "rating_count")
    )


def best_rated_by_category(df: DataFrame) -> DataFrame:
    """Per category, the best-rated row by the headline rule, via a max over a struct key.

    A struct max is an ordinary partial aggregate, so hot categories combine map-side.
    """
    key = best_rated_key()
    best = df.where(F.col("rating").isNotNull()).groupBy("category").agg(F.max(key).alias("b"))
    return best.select(
        "category", F.col("b.id").alias("id"), F.col("b.product_name").alias("product_name"),
        F.col("b.rating").cast("double").alias("rating"), F.col("b.rating_count").alias("rating_count"),
    )


def product_rollup(df: DataFrame) -> DataFrame:
    """One row per product code folding its repeated listings."""
    return df.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("review_id").alias("reviews"),
        F.count_distinct("category").alias("categories"),
        F.min(F.col(PRICE)).cast("double").alias("min_price"),
        F.max(F.col(PRICE)).cast("double").alias("max_price"),
        (F.sum("rating") / F.count("rating")).cast("double").alias("mean_rating"),
        F.max("rating_count").alias("max_rating_count"),
    )


def approx_distinct_products_per_category(df: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct product codes per category by theta sketches of 2 ** ``log_size`` entries, in one pass.

    Counts below the number of entries are exact; larger ones are off by about 1 %, but never above the
    number of rows. The sketch skips empty texts, so every code gets a letter before it.
    """
    products = F.expr(f"theta_sketch_estimate(theta_sketch_agg('p' || product_id, {log_size}))")
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), products.alias("products")) \
        .withColumn("products", F.least("products", "rows"))


def duplicate_catalog_listings(df: DataFrame) -> DataFrame:
    """Rows equal to another row in every column but id, with the group's first id and size.

    Copies are rare, so rows are first narrowed to those whose 64-bit hash of the
    16 columns occurs more than once (a shuffle of 8-byte keys). Only those
    candidates are grouped exactly on all 16 columns (NULLs group together); a
    hash collision between different rows is separated there. The groups are
    matched back on the hash and checked with null-safe equality of the whole row;
    adaptive skew-join splitting keeps a very large group of copies from landing
    in one task.
    """
    cols = [c for c in df.columns if c != "id"]
    keyed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    repeated = keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    cand = keyed.join(repeated, "_h", "left_semi")
    groups = (
        cand.groupBy("_h", *cols)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    g = groups.select(F.col("_h").alias("g_h"), F.struct(*cols).alias("g_row"), "first_id", "copies")
    # Join on the hash; the exact whole-row comparison runs as a filter on the matched
    # pairs (written as CASE so it is not turned into 32 extra join keys).
    same = F.when(F.struct(*[cand[c] for c in cols]).eqNullSafe(F.col("g_row")), F.lit(True)).otherwise(F.lit(False))
    return cand.join(g, (cand["_h"] == g["g_h"]) & same, "inner").select("id", "first_id", "copies")


def discount_mismatches(df: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Rows whose stated discount differs from the one their prices imply by more than ``tolerance`` points.

    The implied discount is ``(actual - discounted) / actual * 100``. The test
    multiplies instead of dividing, so it is exact on the stored decimals. Rows
    lacking a price or the discount, or with a list price of 0, are not checked.
    """
    a, d, p = F.col("actual_price"), F.col(PRICE), F.col("discount_pct")
    checked = df.where(a.isNotNull() & d.isNotNull() & p.isNotNull() & (a > 0))
    gap = F.abs(p * a - (a - d) * F.lit(100))
    tol = F.lit(tolerance).cast("decimal(10,4)")
    return checked.where(gap > tol * a).select(
        "id", "category", d.cast("double").alias("discounted_price"), a.cast("double").alias("actual_price"),
        p.cast("double").alias("discount_pct"),
        ((a - d) * F.lit(100) / a).cast("double").alias("implied_pct"),
    )
