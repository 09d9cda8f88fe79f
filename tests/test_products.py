"""Product pages, shared review phrases and the scheduled refresh. Rows other than the tables' are made up."""

import os
import uuid
from collections import Counter

import regex

from conftest import as_bag
from fixtures import raw_listing, small_catalog
from shelfscope.functions.text import STOP_WORDS
from shelfscope.operators.review_phrases import frequent_review_phrases
from shelfscope.plans import migration, product_jobs, product_sql
from shelfscope.plans.refresh import refresh_catalog
from shelfscope.schema import CATALOG_SCHEMA
from shelfscope.sources.tables import read_catalog
from test_plans import plan_of
from test_prices import duck, folders


def listed(rows):
    return as_bag([[tuple(v) if isinstance(v, list) else v for v in row] for row in rows])


def test_product_analysis_matches_sql(spark, data_dir):
    for folder in folders(data_dir):
        found = product_jobs.product_analysis(spark, folder).collect()
        assert listed(found) == listed(duck(folder).execute(product_sql.PRODUCT_ANALYSIS).fetchall())


def plain_phrases(rows, least):
    counts = Counter()
    for text in [r[2] for r in set(rows) if r[2] is not None]:
        words = [w for w in regex.findall(r"(?<![\p{L}\p{N}_])[a-z]{3,}(?![\p{L}\p{N}_])", text.lower()) if w not in STOP_WORDS]
        found = {(i, j) for i in range(len(words)) for j in range(i + 2, min(i + 12, len(words)) + 1)}
        counts.update({" ".join(words[i:j]) for i, j in found})
    return {(phrase, phrase.count(" ") + 1, n) for phrase, n in counts.items() if n >= least}


def test_phrases_equal_counting_every_phrase(spark, data_dir):
    made = [("B1", f"R{i}", "It broke after two weeks of careful daily use, sadly. " * (1 + i % 2)) for i in range(4)]
    made += [("B1", "R1", made[1][2]), ("B2", None, None), ("B2", None, ""), ("B2", None, "broke café weeks")]
    listing = [read_catalog(spark, folder).select("product_id", "review_id", "review_content") for folder in folders(data_dir)]
    for rows in [spark.createDataFrame(made, listing[0].schema), *listing]:
        found = frequent_review_phrases(rows)
        want = plain_phrases([tuple(r) for r in rows.collect()], 3)
        found = [tuple(r) for r in found.collect()]
        assert len(found) == len(want) and set(found) == want
    assert frequent_review_phrases(listing[0].limit(0)).collect() == []


def test_phrases_cross_the_network_once_to_be_counted(spark, monkeypatch):
    rows = [("B1", f"R{i}", f"strap broke twice {word}") for i, word in enumerate(["today", "again", "outdoors"])]
    listing = spark.createDataFrame(rows, "product_id string, review_id string, review_content string")
    plans, checkpoint = [], type(listing).checkpoint
    monkeypatch.setattr(type(listing), "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df))
    found = frequent_review_phrases(listing)
    assert {tuple(r) for r in found.collect()} == {("strap broke", 2, 3), ("broke twice", 2, 3), ("strap broke twice", 3, 3)}
    # To find equal reviews, to count short phrases, to find where longer ones can be (a join, then by review), to count these.
    assert sum(plan.count("Exchange hashpartitioning") for plan in plans) == 1 + 1 + 3 + 1


def test_refresh_reports_and_runs_again(spark, tmp_path):
    table = f"refreshed_{uuid.uuid4().hex}"
    stored = small_catalog(spark).selectExpr("* EXCEPT (review_id)", "if(id <= 2, 'R1', null) AS review_id")
    migration.catalog_table(stored.select(*CATALOG_SCHEMA.names), table)
    raw = raw_listing(spark, [
        {"product_id": "B1", "review_id": "R1", "rating": "3.0"}, {"product_id": "B9", "review_id": "R2"},
        {"product_id": "B9", "review_id": "R3", "discounted_price": "1.2.3"}, {"product_id": "B9"}])
    for inserted in (1, 0):
        report = refresh_catalog(raw, table, f"{tmp_path}/runs")
        assert {r.figure: r.rows for r in report.collect()} == {
            "landed": 4, "quarantined": 1, "unkeyed": 1, "updated": 2 if inserted else 3, "inserted": inserted, "catalog": 9}
    assert {r.id for r in migration.read_stored_catalog(spark, table).where("rating = 3.0").collect()} == {1, 2, 5}
    runs = os.listdir(f"{tmp_path}/runs")
    assert len(runs) == 2 and all(os.path.exists(f"{tmp_path}/runs/{run}/panels/kpis/_SUCCESS") for run in runs)
    held = spark.read.parquet(f"{tmp_path}/runs/{runs[0]}/listings").where("quarantined = 'true'").collect()
    assert [(r.review_id, r.discounted_price, r.reason) for r in held] == [("R3", "1.2.3", "discounted_price")]
