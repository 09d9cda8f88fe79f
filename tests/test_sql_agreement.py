"""Every job that has DuckDB SQL stating its result returns the same rows as DuckDB running it."""

import inspect
import os

import duckdb
import pytest

from conftest import as_bag
from shelfscope.plans import catalog_jobs, catalog_sql, listing_jobs, listing_sql, request_jobs, request_sql

PAIRS = []
for jobs, sqls in ((catalog_jobs, catalog_sql), (listing_jobs, listing_sql), (request_jobs, request_sql)):
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and hasattr(sqls, name.upper()):
            PAIRS.append((name, fn, getattr(sqls, name.upper())))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("product_catalog", "listing_raw", "api_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


def test_pairs_found():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, data_dir, name, job, sql):
    for folder in _folders(data_dir):
        got = as_bag(job(spark, folder).collect())
        want = as_bag(_duck(folder).execute(sql).fetchall())
        assert got == want, f"{name} differs on {folder}"
