"""The shop's sales: monthly figures per category and demand forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.requests import utc_day
from shelfscope.session import checkpoint_root

# The forecast's candidates for how fast old weeks lose weight: after so many weeks, half is left.
HALF_LIVES = (1.0, 2.0, 4.0, 8.0, 16.0, 64.0)

ITEMS = {"category": "category", "product": "product_id"}


def units() -> Column:
    """Units sold: a missing quantity counts as 0, returns are subtracted."""
    return F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint")


def revenue() -> Column:
    """Exact revenue of the rows with both quantity and price, 0 without any."""
    return F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast("double")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales, units and revenue of every UTC calendar month and category, with the revenue of the month before.

    A missing quantity counts as 0 units, returns are subtracted, and revenue covers the rows
    with both quantity and price. Late bookings count in the month of their sale.
    """
    months = sales.groupBy(F.trunc(utc_day("sold_at"), "month").alias("month"),
                           F.coalesce("category", F.lit("")).alias("category")).agg(
        F.count(F.lit(1)).alias("sales"), units().alias("units"), revenue().alias("revenue"))
    earlier = Window.partitionBy("category").orderBy("month")  # one row for each month
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return months.withColumn("previous_revenue", F.when(follows, F.lag("revenue").over(earlier)))


def _age(day: Column | str, last: date) -> Column:
    """Days from ``day`` to ``last``, the last day learned from."""
    return F.date_diff(F.lit(last), day)


def learn_demand(demand: DataFrame, first: date, last: date) -> DataFrame:
    """Expected demand (``expected``: one value for each of HALF_LIVES) per item and weekday, from days up to ``last``.

    A weekday's expected demand is the mean over its days since ``first``, in which recent
    weeks weigh more. ``weekday`` counts days back from ``last``; weekdays without sales have no row.
    """
    age = _age("day", last)
    days = (last - first).days + 1

    def mean(half_life: float) -> Column:
        kept = 0.5 ** (1.0 / half_life)
        weeks = [sum(kept ** week for week in range((days - weekday + 6) // 7)) for weekday in range(7)]
        total = F.sum(F.col("quantity") * F.pow(F.lit(kept), F.floor(age / 7)))
        return F.greatest(total / F.array(*map(F.lit, weeks))[F.col("weekday")], F.lit(0.0))

    return demand.where(F.col("day") <= F.lit(last)).withColumn("weekday", F.pmod(age, F.lit(7))) \
        .groupBy("item", "weekday").agg(F.array(*map(mean, HALF_LIVES)).alias("expected"))


def _with_forecasts(demand: DataFrame, first: date, last: date, days: int) -> DataFrame:
    """Every item on each of the ``days`` days after ``last``: its demand there, and what was expected up to ``last``."""
    ahead = F.sequence(F.lit(last + timedelta(1)), F.lit(last + timedelta(days)))
    grid = demand.select("item").distinct().select("item", F.explode(ahead).alias("day"))
    nothing = F.array(*[F.lit(0.0)] * len(HALF_LIVES))
    return grid.withColumn("weekday", F.pmod(_age("day", last), F.lit(7))) \
        .join(learn_demand(demand, first, last), ["item", "weekday"], "left").join(demand, ["item", "day"], "left") \
        .select("item", "day", F.coalesce("quantity", F.lit(0)).alias("actual"),
                F.coalesce("expected", nothing).alias("expected"))


def _best_half_life(tried: DataFrame) -> int:
    """Which of HALF_LIVES had the least squared error over all rows."""
    errors = tried.agg(*[F.sum(F.pow(F.col("expected")[i] - F.col("actual"), F.lit(2))) for i in range(len(HALF_LIVES))])
    found = errors.first()
    return min(range(len(HALF_LIVES)), key=lambda i: found[i] or 0.0)


def forecast_sales(sales: DataFrame, by: str = "category", days: int = 28) -> DataFrame:
    """Expected demand of every item for the ``days`` days after the last sale, and for the last ``days`` days as a test.

    ``by`` is ``category`` or ``product``. Demand is an item's summed quantity on a UTC day;
    missing quantities count as 0 and returns are subtracted. How fast old weeks lose weight is
    chosen by the error on the days before those forecast, so the test (kind ``backtest``)
    learns nothing from its own days.
    """
    checkpoint_root(sales.sparkSession)
    demand = sales.groupBy(F.coalesce(ITEMS[by], F.lit("")).alias("item"), utc_day("sold_at").alias("day")) \
        .agg(units().alias("quantity")).checkpoint()
    first, last = demand.agg(F.min("day"), F.max("day")).first()
    first, last = first or date(1970, 1, 1), last or date(1970, 1, 1)
    tested = last - timedelta(days)

    chosen = _best_half_life(_with_forecasts(demand, first, tested - timedelta(days), days))
    backtest = _with_forecasts(demand, first, tested, days)
    future = _with_forecasts(demand, first, last, days)
    return backtest.select("item", "day", F.lit("backtest").alias("kind"), "actual",
                           F.col("expected")[chosen].alias("forecast")) \
        .unionByName(future.select("item", "day", F.lit("future").alias("kind"), F.lit(None).cast("bigint").alias("actual"),
                                   F.col("expected")[_best_half_life(backtest)].alias("forecast")))
