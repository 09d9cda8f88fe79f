"""Page runs and search suggestions. Requests other than the tables' are made up."""

import os
import random
import re
import tempfile
import uuid
from collections import Counter
from datetime import datetime, timedelta

import duckdb

from conftest import as_bag
from shelfscope.operators.page_runs import dashboard_page_runs
from shelfscope.operators.search import filter_category
from shelfscope.operators.suggestions import suggest_search_texts
from shelfscope.plans import log_jobs, log_sql
from shelfscope.schema import REQUEST_SCHEMA
from shelfscope.sources.tables import read_catalog, read_requests
from shelfscope.streaming import jobs
from test_prices import folders


def log(spark, rows):
    """Requests from (seconds after noon, client, category)."""
    names = REQUEST_SCHEMA.names
    made = [dict.fromkeys(names) | {"request_id": i, "requested_at": datetime(2026, 3, 1, 12) + timedelta(seconds=at),
                                    "endpoint": "/products/", "client": client, "category": category}
            for i, (at, client, category) in enumerate(rows)]
    return spark.createDataFrame([tuple(row[name] for name in names) for row in made], REQUEST_SCHEMA)


def test_page_runs_match_sql(spark, data_dir):
    for folder in folders(data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        con.execute(f"CREATE VIEW api_requests AS SELECT * FROM read_parquet('{folder}/api_requests.parquet')")
        found = log_jobs.dashboard_page_runs(spark, folder).collect()
        assert as_bag(found) == as_bag(con.execute(log_sql.DASHBOARD_PAGE_RUNS).fetchall())


def test_page_runs_in_one_go_and_as_a_stream(spark):
    draw = random.Random(7)
    rows, at = [], 0
    for _ in range(600):
        at += draw.choice([0, 1, 14.999999, 15, 15.000001, 40])
        rows.append((at, draw.choice(["dashboard", None]), draw.choice(["usb", "USB", None])))
    rows += [(9_000 + i * 10, "script", "a") for i in range(1_000)]  # three hours without a pause
    requests = log(spark, rows)
    runs = as_bag(dashboard_page_runs(requests).collect())
    assert sum(r[3] for r in runs) == len(rows) and ("script", 1_000, 999) in {(r[0], r[3], r[4]) for r in runs}
    base = tempfile.mkdtemp(prefix="shelfscope-runs-", dir="/tmp")
    requests.orderBy("client", "category").repartition(3).write.parquet(f"{base}/log")
    table = f"runs_{uuid.uuid4().hex}"
    jobs.stream_page_runs(jobs.request_stream(spark, f"{base}/log", 1), table, f"{base}/checkpoint")
    assert as_bag(jobs.read_page_runs(spark, table).collect()) == runs


def edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def plain_suggestions(requests, catalog):
    asked = Counter(r.category for r in requests.select("category").collect() if r.category is not None)
    categories = Counter(r.category for r in catalog.select("category").collect())
    candidates = Counter()
    for category, n in categories.items():
        levels = [level.strip(" \t\n\r\f\v") for level in category.lower().split("|")]
        candidates.update(dict.fromkeys({c for level in levels for c in [level, *re.split(r"[ \t\n\r\f\v&]+", level)]} - {""}, n))
    out = set()
    for text, n in asked.items():
        like = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in text.lower())
        if any(re.search(like, category.lower(), re.S) for category in categories):
            continue
        wanted = text.lower().strip(" \t\n\r\f\v")
        tries = [(edits(wanted, c), -rows, c) for c, rows in candidates.items() if abs(len(c) - len(wanted)) <= 2]
        best = min(tries, default=(9, 0, None))
        near = best[0] <= 2 and best[0] < len(wanted)
        out.add((text, n, best[2] if near else None, best[0] if near else None))
    return out


def test_suggestions_equal_all_comparisons(spark, data_dir):
    for folder in folders(data_dir):
        catalog, requests = read_catalog(spark, folder), read_requests(spark, folder)
        some = [c.category for c in catalog.select("category").distinct().limit(40).collect()]
        draw = random.Random(8)
        typos = [(0, "api", None)]
        for category in some:  # made-up misspellings of real words
            word = list(draw.choice(re.split(r"[| &]", category.lower())))
            for _ in range(draw.randint(1, 3)):
                at = draw.randint(0, len(word))
                word[at : at + draw.randint(0, 1)] = draw.choice(["", "q", "xé"])
            typos.append((0, "api", " " + "".join(word)))
        requests = requests.unionByName(log(spark, typos))
        found = suggest_search_texts(requests, catalog).collect()
        want = plain_suggestions(requests, catalog)
        assert len(found) == len(want) and {tuple(r) for r in found} == want
        suggested = {r.suggestion for r in found} - {None}
        assert len(suggested) > 3 and all(filter_category(catalog, s).limit(1).count() for s in sorted(suggested)[:5])
