"""Replay the request log against a cache that keeps each answer for a fixed time.

Whether a request is computed depends on the computed one before it, and so on back to the
first. That chain is cut in two ways. A request that comes long enough after the last equal
question is computed whatever happened before. And each question's requests are dealt into
spans of time: the first request after a computed one's answer has expired is found within
its span or the start of the next, so every span can work out where each possible entry leaves
it. Those few links between spans are followed by doubling their length in each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.requests import PARAM_ORDER, validate_api_requests
from shelfscope.session import checkpoint_root

KEEP_SECONDS = 120
SPAN_SECONDS = 3_600

# A request stands in its own span, and as a copy behind the end of the one before or ahead of the next.
_BEFORE, _OWN, _AFTER = -1, 0, 1


class _Spans:
    """Requests of whole spans, sorted by question, span and time. Index -1 stands for none."""

    def __init__(self, rows: pa.Table, keep: int, span: int):
        self.id = rows.column("request_id").to_numpy()
        self.at = rows.column("at").to_numpy()
        own_span, question = rows.column("span").to_numpy(), rows.column("question").combine_chunks()
        other = pc.not_equal(question[1:], question[:-1]).to_numpy(zero_copy_only=False)
        group = np.concatenate([[0], np.cumsum(other | (own_span[1:] != own_span[:-1]))])
        place = rows.column("place").to_numpy()
        self.own, self.after = place == _OWN, place == _AFTER
        self.entry = rows.column("entry").to_numpy()
        self.since_start = self.at - own_span * span
        gap = np.concatenate([[keep], np.where(group[1:] == group[:-1], np.diff(self.at), keep)])
        self.fresh = gap >= keep  # computed in any case
        line = group * (span + 4 * keep) + self.since_start + keep  # spans one after the other, without overlap
        following = np.searchsorted(line, line + keep)
        same = following < len(line)
        same[same] = group[following[same]] == group[same]
        self.following = np.where(same, following, -1)
        self.group = group


def _whole_spans(batches: Iterator[pa.RecordBatch], keep: int, span: int) -> Iterator[_Spans]:
    """Cut sorted rows where a span ends; the last one of a batch may go on in the next."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        question, own_span = batch.column("question"), batch.column("span")
        last = pc.and_(pc.equal(question, question[-1]), pc.equal(own_span, own_span[-1]))
        cut = pc.index(last, True).as_py()
        if cut or waiting and (waiting[-1].column("question")[-1], waiting[-1].column("span")[-1]) != \
                (question[0], own_span[0]):
            done = pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            yield _Spans(done, keep, span)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _Spans(pa.Table.from_batches(waiting), keep, span)


def _links(batches: Iterator[pa.RecordBatch], keep: int, span: int) -> Iterator[pa.RecordBatch]:
    """Where each request that may be the first computed one of its span leads in the next span.

    Links without a start begin at a request that is computed in any case.
    """
    for rows in _whole_spans(batches, keep, span):
        ends = np.append(rows.fresh | rows.after, True)
        leads = np.append(rows.following, -1)
        while not ends[leads].all():
            leads = np.where(ends[leads], leads, leads[leads])
        leads = leads[:-1]
        out = (leads >= 0) & rows.after[leads] & ~rows.fresh[leads] & rows.own \
            & (rows.fresh | (rows.since_start < 2 * keep))
        yield pa.RecordBatch.from_arrays([pa.array(rows.id[out], mask=rows.fresh[out]), pa.array(rows.id[leads[out]])],
                                         ["node", "next"])


def _answers(batches: Iterator[pa.RecordBatch], keep: int, span: int) -> Iterator[pa.RecordBatch]:
    """For every request the computed one that answers it, once the first computed ones of the spans are marked."""
    for rows in _whole_spans(batches, keep, span):
        computed = np.append(rows.own & (rows.fresh | rows.entry), False)
        leads = np.append(np.where(rows.own[rows.following], rows.following, -1), -1)
        while (leads[computed] >= 0).any():
            computed[leads[computed]] = True
            computed[-1] = False
            leads = leads[leads]
        latest = np.maximum.accumulate(np.where(computed[:-1], np.arange(len(rows.id)), -1))
        answered = (latest >= 0) & (rows.group[latest] == rows.group) \
            & (rows.own | rows.after & (rows.at - rows.at[latest] < keep))
        yield pa.RecordBatch.from_arrays([pa.array(rows.id[answered]), pa.array(rows.id[latest[answered]])],
                                         ["request_id", "answered_by"])


def _dealt(requests: DataFrame, keep: int, span: int) -> DataFrame:
    """Requests by question and span, in order, with copies of those near a border in the neighbouring span."""
    def row(shift: int, place: int):
        return F.struct((F.col("span") + shift).alias("span"), F.lit(place).alias("place"))

    since_start = F.col("at") - F.col("span") * span
    places = F.array_compact(F.array(row(0, _OWN), F.when(since_start < 2 * keep, row(-1, _AFTER)),
                                     F.when(since_start >= span - keep, row(1, _BEFORE))))
    return requests.withColumn("span", F.floor(F.col("at") / F.lit(span))).withColumn("to", F.explode(places)) \
        .select("question", "to.span", "to.place", "at", "request_id", "entry") \
        .repartition("question", "span").sortWithinPartitions("question", "span", "at", "request_id")


def _followed(links: DataFrame) -> DataFrame:
    """All requests that the links without a start lead to, however many links away."""
    reached = links.where("node IS NULL").select(F.col("next").alias("request_id")).distinct()
    steps = links.where("node IS NOT NULL")
    while not steps.isEmpty():
        further = reached.join(steps, reached.request_id == steps.node).select(F.col("next").alias("request_id"))
        reached = reached.unionByName(further).distinct().checkpoint()
        onward = steps.select(F.col("node").alias("next"), F.col("next").alias("after"))
        steps = steps.join(onward, "next").select("node", F.col("after").alias("next")).checkpoint()
    return reached


def replay_result_cache(requests: DataFrame, keep_seconds: int = KEEP_SECONDS,
                        span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """For every valid request, whether a stored result would have answered it (``hit``), and whose (``answered_by``).

    Requests ask the same when endpoint and typed parameters are equal. A result serves for
    less than ``keep_seconds`` from the request that computed it; a hit doesn't prolong that.
    Requests count in order of ``requested_at``, then ``request_id``, however late they were logged.
    """
    if span_seconds < 3 * keep_seconds:
        raise ValueError("a span must be at least three times as long as results are kept")
    checkpoint_root(requests.sparkSession)
    keep, span = keep_seconds * 1_000_000, span_seconds * 1_000_000
    numbers = ("min_price", "max_price", "min_rating")
    # Adding 0 makes -0 and 0 one value.
    asked = F.to_json(F.struct("endpoint", *[(F.col(p) + F.lit(0.0)).alias(p) if p in numbers else p for p in PARAM_ORDER]))
    valid = validate_api_requests(requests, keep=("requested_at",)).where("valid") \
        .select("request_id", F.unix_micros("requested_at").alias("at"), asked.alias("question"), F.lit(False).alias("entry"))
    links = _dealt(valid, keep, span).mapInArrow(lambda rows: _links(rows, keep, span), "node long, next long").checkpoint()
    entries = _followed(links).select("request_id", F.lit(True).alias("is_entry"))
    marked = valid.join(entries, "request_id", "left").withColumn("entry", F.col("is_entry").isNotNull())
    return _dealt(marked, keep, span) \
        .mapInArrow(lambda rows: _answers(rows, keep, span), "request_id long, answered_by long") \
        .select("request_id", (F.col("request_id") != F.col("answered_by")).alias("hit"), "answered_by")
