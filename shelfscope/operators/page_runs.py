"""Page runs: the requests that one view of a page sends, told apart by the pauses between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.requests import PARAM_ORDER

# The longest that the dashboard waits for an answer; after such a pause, a new run begins.
PAUSE_SECONDS = 15
SPAN_SECONDS = 3_600


def asked_question() -> Column:
    """What a request asks, as logged."""
    return F.struct("endpoint", *PARAM_ORDER)


def dashboard_page_runs(requests: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per run: client, first and last request time, requests, and how many of them repeat a question.

    A few clients send all requests, so each one's are dealt into hours. A row for each client
    and hour carries over when its last request came and its last run began.
    """
    pause = pause_seconds * 1_000_000
    rows = requests.select(F.struct("client").alias("who"), F.unix_micros("requested_at").alias("at"),
                           asked_question().alias("question")) \
        .withColumn("span", F.floor(F.col("at") / F.lit(SPAN_SECONDS * 1_000_000)))
    within, spans = Window.partitionBy("who", "span").orderBy("at"), Window.partitionBy("who").orderBy("span")
    ends = rows.groupBy("who", "span").agg(F.max("at").alias("end")) \
        .select("who", "span", F.lag("end").over(spans).alias("before"))
    previous = F.coalesce(F.lag("at").over(within), "before")
    marked = rows.join(ends, ["who", "span"]).withColumn("previous", previous) \
        .withColumn("begin", F.when(F.col("previous").isNull() | (F.col("at") - F.col("previous") >= pause), F.col("at")))
    open_runs = marked.groupBy("who", "span").agg(F.max("begin").alias("begun")).select(
        "who", "span", F.last("begun", ignorenulls=True).over(
            spans.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    # the frame takes in requests of the same moment, of which only one begins the run
    started = F.coalesce(F.max("begin").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow)), "open")
    return marked.join(open_runs, ["who", "span"]).withColumn("started", started) \
        .groupBy("who", "started", "question").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("end")) \
        .groupBy("who", "started").agg(F.max("end").alias("end"), F.sum("n").alias("requests"),
                                       F.count(F.lit(1)).alias("questions")) \
        .select("who.client", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("end").alias("ended_at"),
                "requests", (F.col("requests") - F.col("questions")).alias("repeated"))
