"""Monthly reports and forecasts over small sales tables made up for the tests."""

import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import duckdb

from conftest import as_bag
from shelfscope.operators import sales
from shelfscope.plans import sales_jobs, sales_sql

SCHEMA = "sale_id bigint, sold_at timestamp, product_id string, category string, quantity bigint, unit_price decimal(12,2)"


def _sales(spark, rows):
    return spark.createDataFrame([(i, at.replace(tzinfo=timezone.utc), product, category, n, price and Decimal(price))
                                  for i, (at, product, category, n, price) in enumerate(rows)], SCHEMA)


def test_monthly_figures(spark):
    rows = _sales(spark, [
        (datetime(2026, 1, 31, 23, 59), "B1", "Tech", 2, "10.50"),
        (datetime(2026, 1, 1), "B1", "Tech", -1, "10.50"),
        (datetime(2026, 2, 1), "B1", "Tech", None, "3"),
        (datetime(2026, 2, 2), "B2", None, 4, None),
        (datetime(2026, 4, 2), "B1", "Tech", 1, "0.01"),
    ])
    assert as_bag(sales.monthly_sales(rows).collect()) == as_bag([
        (date(2026, 1, 1), "Tech", 2, 1, 10.5, None), (date(2026, 2, 1), "Tech", 1, 0, 0.0, 10.5),
        (date(2026, 2, 1), "", 1, 4, 0.0, None), (date(2026, 4, 1), "Tech", 1, 1, 0.01, None)])


def test_a_month_runs_again_by_itself(spark):
    january, february = date(2026, 1, 1), date(2026, 2, 1)
    rows = [(datetime(2026, 1, 5), "B1", "Tech", 1, "5"), (datetime(2026, 2, 5), "B1", "Tech", 1, "7")]
    table = f"sales_{uuid.uuid4().hex}"
    sales_jobs.export_months(_sales(spark, rows), table)
    assert {r.month for r in sales_jobs.read_months(spark, table).collect()} == {january, february}
    late = [*rows, (datetime(2026, 1, 6), "B1", "Tech", 1, "1"), (datetime(2026, 2, 6), "B1", "Tech", 1, "1")]
    sales_jobs.export_months(_sales(spark, late), table, months=[january])
    found = {r.month: r.revenue for r in sales_jobs.read_months(spark, table).collect()}
    assert found == {january: 6.0, february: 7.0}
    sales_jobs.export_months(_sales(spark, late[1:2]), table, months=[january])  # its sales were cancelled
    assert [r.month for r in sales_jobs.read_months(spark, table).collect()] == [february]


def test_report_matches_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{folder}/order_lines.parquet')")
    found = sales_jobs.monthly_sales_report(spark, folder).collect()
    assert as_bag(found) == as_bag(con.execute(sales_sql.MONTHLY_SALES_REPORT).fetchall())
    assert sum(r.sales for r in found) == con.execute("SELECT count(*) FROM order_lines").fetchone()[0]


def test_forecast_repeats_a_steady_week(spark):
    start = datetime(2026, 1, 1, 12)
    rows = [(start + timedelta(d), "B1", "Tech", 1 + d % 7, "1") for d in range(100)]
    rows += [(start + timedelta(99), "B2", None, -3, "1")]  # returned only: nothing is expected
    found = sales.forecast_sales(_sales(spark, rows), days=10).collect()
    assert len(found) == 2 * 20
    for r in found:
        day = (r.day - date(2026, 1, 1)).days
        assert r.kind == ("future" if day > 99 else "backtest")
        assert abs(r.forecast - (1 + day % 7 if r.item == "Tech" else 0)) < 1e-9
        assert r.actual == (None if day > 99 else 1 + day % 7 if r.item == "Tech" else -3 if day == 99 else 0)
    assert sales.forecast_sales(_sales(spark, rows).limit(0)).count() == 0


def test_forecast_beats_repeating_the_last_week(spark, data_dir):
    for by, column in sales.ITEMS.items():
        table = spark.read.parquet(f"{data_dir}/sf0.01/order_lines.parquet")
        found = [r for r in sales.forecast_sales(table, by).collect() if r.kind == "backtest"]
        first = min(r.day for r in found)
        sold = {}
        for r in table.selectExpr(f"coalesce({column}, '')", "date(sold_at)", "coalesce(quantity, 0)").collect():
            sold[r[0], r[1]] = sold.get((r[0], r[1]), 0) + r[2]
        error = repeated = 0.0
        for r in found:
            assert r.actual == sold.get((r.item, r.day), 0) and r.forecast >= 0
            week_before = first - timedelta(7 - (r.day - first).days % 7)
            error += (r.forecast - r.actual) ** 2
            repeated += (sold.get((r.item, week_before), 0) - r.actual) ** 2
        assert error < repeated
