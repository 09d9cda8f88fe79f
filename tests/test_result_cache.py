"""The cache replay against a plain loop over the log. Requests other than the tables' are made up."""

import os
import random
from datetime import datetime, timedelta

import pytest

from shelfscope.operators.requests import PARAM_ORDER, validate_api_requests
from shelfscope.operators.result_cache import replay_result_cache
from shelfscope.schema import REQUEST_SCHEMA
from shelfscope.sources.tables import read_requests

START = datetime(2026, 3, 1)


def plain_replay(requests, keep=120):
    rows = validate_api_requests(requests, keep=("requested_at",)).where("valid").collect()
    stored, out = {}, set()
    for row in sorted(rows, key=lambda r: (r.requested_at, r.request_id)):
        question = (row.endpoint, *(row[p] for p in PARAM_ORDER))
        computed = stored.get(question)
        if computed is None or row.requested_at - computed.requested_at >= timedelta(seconds=keep):
            stored[question] = computed = row
        out.add((row.request_id, computed is not row, computed.request_id))
    return out


def log(spark, rows):
    """Requests from (seconds after the start, endpoint, parameters)."""
    names = REQUEST_SCHEMA.names
    made = []
    for i, (seconds, endpoint, params) in enumerate(rows):
        row = dict.fromkeys(names) | {"request_id": i, "requested_at": START + timedelta(seconds=seconds),
                                      "endpoint": endpoint} | params
        made.append(tuple(row[name] for name in names))
    random.Random(1).shuffle(made)
    return spark.createDataFrame(made, REQUEST_SCHEMA).repartition(4)


def same(found, want):
    rows = [tuple(r) for r in found.select("request_id", "hit", "answered_by").collect()]
    return len(rows) == len(want) and set(rows) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_a_loop_over_the_log(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    requests = read_requests(spark, path)
    assert same(replay_result_cache(requests), plain_replay(requests))


def test_one_question_asked_without_a_pause(spark):
    draw = random.Random(2)
    at, rows = 0.0, []
    for _ in range(4_000):  # over ten hours without a gap of two minutes, so that no span starts afresh
        at += draw.choice([0, 0.5, 3, 10, 30])
        rows.append((at, "/products/kpis", {}))
    rows += [(draw.uniform(0, 40_000), "/products/", {"min_price": draw.choice(["0", "-0", "0.0", None, "x"])})
             for _ in range(2_000)]
    requests = log(spark, rows)
    want = plain_replay(requests)
    assert same(replay_result_cache(requests), want)
    assert same(replay_result_cache(requests, span_seconds=360), want)


def test_borders_of_two_minutes_and_ties(spark):
    rows = [(s, "/products/top10", {}) for s in (0, 119.999999, 120, 239.999999, 240, 240, 3_599, 3_600, 3_719, 3_720)]
    found = {r.request_id: r.answered_by for r in replay_result_cache(log(spark, rows)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 8}


def test_empty_log(spark):
    assert replay_result_cache(spark.createDataFrame([], REQUEST_SCHEMA)).collect() == []


def test_spans_must_outlast_results(spark):
    with pytest.raises(ValueError):
        replay_result_cache(spark.createDataFrame([], REQUEST_SCHEMA), span_seconds=200)
