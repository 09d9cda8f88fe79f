"""Hot keys: one group holding most rows still gives exact answers."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fixtures import small_catalog
from shelfscope.operators import dedupe, metrics
from shelfscope.operators.quantiles import price_quantiles
from shelfscope.schema import LISTING_RAW_SCHEMA


def test_large_group_of_copies(spark):
    cat = small_catalog(spark)
    one = cat.where("id = 1")
    copies = spark.range(1000, 21000).select(F.col("id")).crossJoin(one.drop("id"))
    df = cat.unionByName(copies.select(*cat.columns))
    got = metrics.duplicate_catalog_listings(df)
    assert got.count() == 20001
    assert got.where("first_id = 1 AND copies = 20001").count() == 20001


def test_review_captured_many_times(spark):
    # Made-up captures: one review scraped 5,000 times, the newest in the middle of the file.
    base = datetime(2026, 2, 1)
    newest = 2345
    rows = [("f", i + 2, base + timedelta(minutes=(10_000 if i == newest else i)), "P1", None, None, None, None,
             None, None, None, None, None, None, "R1", None, None, None, None) for i in range(5000)]
    raw = spark.createDataFrame(rows, LISTING_RAW_SCHEMA).repartition(8)
    got = dedupe.latest_listing_per_review(raw).collect()
    assert len(got) == 1 and got[0].captures == 5000 and got[0].line_no == newest + 2


def test_quantiles_with_one_dominant_group(spark):
    # Made-up prices: 0.01 to 3,000.00 once each in one group, few in the others, none in the last.
    hot = spark.range(1, 300_001).selectExpr("'hot' AS g", "id / 100D AS p")
    few = spark.createDataFrame([("few", 1.0), ("few", 2.0), ("few", 3.0), ("few", 9000.0), ("few", None),
                                 (None, 7.0), (None, 7.0), ("none", None)], "g string, p double")
    found = {r.g: r for r in price_quantiles(hot.unionByName(few), ["g"], "p", [0.25, 0.5, 0.75]).collect()}
    assert [round(q, 6) for q in found["hot"].quantiles] == [750.0075, 1500.005, 2250.0025]
    assert (found["hot"].least, found["hot"].most, found["hot"].points) == (0.01, 3000.0, 300_000)
    assert (found["few"].quantiles, found["few"].rows, found["few"].points) == ([1.75, 2.5, 2252.25], 5, 4)
    assert found[None].quantiles == [7.0, 7.0, 7.0]
    assert (found["none"].quantiles, found["none"].rows, found["none"].points) == ([None] * 3, 1, 0)
