"""Row order for searches by several bounds, over made-up prices and ratings."""

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from fixtures import small_catalog
from shelfscope.operators.layout import cluster_rows


def files_read(spark, rows, path, searches):
    """How many files a scan has to open for the searches, going by each file's smallest and largest values."""
    rows.write.option("maxRecordsPerFile", 250).parquet(path)
    spans = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(
        F.min("price").alias("p0"), F.max("price").alias("p1"), F.min("rating").alias("r0"), F.max("rating").alias("r1")).collect()
    return sum(s.p0 <= high and s.p1 >= low and s.r1 >= rating for s in spans for low, high, rating in searches)


def test_fewer_files_are_read_than_when_sorted_by_category_and_price(spark, tmp_path):
    rows = spark.range(20_000).select(
        "id", F.concat(F.lit("c"), F.col("id") % 7).alias("category"),
        F.exp(F.abs(F.xxhash64("id")) % 1000 / 100).cast("decimal(12,2)").alias("price"),
        (F.abs(F.xxhash64("id", F.lit(1))) % 41 / 10 + 1).cast("decimal(3,1)").alias("rating"))
    searches = [(10, 20, 4.5), (100, 300, 4), (0, 5, 4.8), (1_000, 1_500, 3)]
    by_category = rows.repartitionByRange("category", "price").sortWithinPartitions("category", "price")
    clustered = cluster_rows(rows, ["price", "rating"])
    assert as_bag(clustered.collect()) == as_bag(rows.collect())
    found = files_read(spark, clustered, f"{tmp_path}/a", searches)
    assert 0 < 2 * found < files_read(spark, by_category, f"{tmp_path}/b", searches)


@pytest.mark.parametrize("columns", [["rating"], ["discounted_price", "rating", "rating_count"]])
def test_rows_stay_as_they_are(spark, columns):
    catalog = small_catalog(spark)
    unpriced = catalog.selectExpr("* EXCEPT (rating)", "CAST(NULL AS decimal(3,1)) AS rating").select(*catalog.columns)
    for rows in (catalog.unionByName(catalog), catalog.limit(0), unpriced):
        assert as_bag(cluster_rows(rows, columns).collect()) == as_bag(rows.collect())


def test_a_value_of_most_rows_is_spread(spark):
    rows = spark.range(8_000).select("id", F.when(F.col("id") % 10 > 0, 5.0).otherwise(F.col("id").cast("double")).alias("price"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = cluster_rows(rows, ["price"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(r["count"] for r in sizes) < 3_000
