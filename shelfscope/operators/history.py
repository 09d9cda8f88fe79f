"""Price history from the raw drops' capture times (the only time column there is)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.parsing import with_readings
from shelfscope.operators.quantiles import price_quantiles
from shelfscope.operators.requests import utc_day


def category_daily_prices(raw: DataFrame) -> DataFrame:
    """Per category (as the migration stores it) and UTC capture day: captures, priced
    captures, and the exact minimum, median and maximum of the migrated selling price.

    Rows are grouped by event time, so late-arriving captures land on their own day.
    """
    rows = with_readings(raw, ["discounted_price"]).select(
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        utc_day("scraped_at").alias("day"),
        F.col("_mig_discounted_price").cast("double").alias("p"),
    )
    return price_quantiles(rows, ["category", "day"], "p", [0.5]).select(
        "category", "day",
        F.col("rows").alias("captures"),
        F.col("points").alias("priced"),
        F.col("least").alias("min_price"),
        F.col("quantiles")[0].alias("median_price"),
        F.col("most").alias("max_price"),
    )


def category_price_drift(raw: DataFrame) -> DataFrame:
    """Per category, the exact median prices of its first and last day with prices, and their difference."""
    days = category_daily_prices(raw).where("priced > 0").groupBy("category").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min_by("median_price", "day").alias("first_median"),
        F.max_by("median_price", "day").alias("last_median"),
    )
    return days.withColumn("change", F.col("last_median") - F.col("first_median"))


def product_price_history(raw: DataFrame) -> DataFrame:
    """The periods in which each product's price held: ``valid_from``, ``valid_to`` (NULL for the last), the price.

    Of several captures at one moment the one with the largest file name, line number and
    then the lowest price counts. Captures are compared day by day, so that a product with
    very many of them is spread over many tasks; the days themselves are joined by one row
    for each product and day.
    """
    price = F.col("_mig_discounted_price")
    captures = with_readings(raw.where(F.col("product_id").isNotNull()), ["discounted_price"]).where(price.isNotNull()) \
        .groupBy("product_id", F.col("scraped_at").alias("valid_from")) \
        .agg(F.max(F.struct("file_name", "line_no", (-price).alias("minus"))).alias("last")) \
        .select("product_id", utc_day("valid_from").alias("day"), "valid_from",
                (-F.col("last.minus")).cast("decimal(12,2)").alias("discounted_price"))
    within = Window.partitionBy("product_id", "day").orderBy("valid_from")
    days = Window.partitionBy("product_id").orderBy("day")

    closing = captures.groupBy("product_id", "day").agg(F.max_by("discounted_price", "valid_from").alias("closing")) \
        .select("product_id", "day", F.lag("closing").over(days).alias("opening"))
    before = F.coalesce(F.lag("discounted_price").over(within), "opening")
    begun = captures.join(closing, ["product_id", "day"]).withColumn("before", before) \
        .where(F.col("before").isNull() | (F.col("before") != F.col("discounted_price")))
    later = begun.groupBy("product_id", "day").agg(F.min("valid_from").alias("first")) \
        .select("product_id", "day", F.lead("first").over(days).alias("later"))
    return begun.join(later, ["product_id", "day"]).select(
        "product_id", "valid_from", F.coalesce(F.lead("valid_from").over(within), "later").alias("valid_to"),
        "discounted_price")


def price_at_sale(sales: DataFrame, raw: DataFrame) -> DataFrame:
    """For every sale the listed price that held at that moment, and since when (``listed_since``).

    Both are NULL for sales without a product code and for those before the product's first
    price. Sales and price changes meet day by day, so that a product with a large share of all
    sales is spread over many tasks; one row for each product and day carries the price over.
    """
    periods = product_price_history(raw).select(
        "product_id", utc_day("valid_from").alias("day"), F.col("valid_from").alias("at"),
        F.struct("discounted_price", "valid_from").alias("listed"))
    sold = sales.select("product_id", utc_day("sold_at").alias("day"), F.col("sold_at").alias("at"),
                        F.struct("sale_id", "sold_at", "unit_price").alias("sale"))
    known = F.col("product_id").isNotNull()
    events = sold.where(known).unionByName(periods, allowMissingColumns=True)
    overnight = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = events.groupBy("product_id", "day").agg(F.max_by("listed", F.when(F.col("listed").isNotNull(), F.col("at")))
                                                      .alias("closing")) \
        .select("product_id", "day", F.last("closing", ignorenulls=True).over(overnight).alias("opening"))
    # At one moment, the new price comes before the sale.
    so_far = Window.partitionBy("product_id", "day").orderBy("at", F.col("sale").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    priced = events.join(opening, ["product_id", "day"]) \
        .withColumn("listed", F.coalesce(F.last("listed", ignorenulls=True).over(so_far), "opening"))
    return priced.where(F.col("sale").isNotNull()).unionByName(sold.where(~known), allowMissingColumns=True).select(
        "sale.sale_id", "sale.sold_at", "product_id", "sale.unit_price",
        F.col("listed.discounted_price").alias("listed_price"), F.col("listed.valid_from").alias("listed_since"))
