"""Run one shelfscope job over a folder of Parquet tables.

    python -m shelfscope list
    python -m shelfscope category_stats /data/tables --show 20
    python -m shelfscope review_words /data/tables --out /data/results/words --format json

Jobs that store tables or keep streaming progress write below the session's
``spark.checkpoint.dir``; pass ``--checkpoint-dir`` when the session has none.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_table():
    from shelfscope.plans import catalog_jobs, listing_jobs, request_jobs, storage_jobs, stream_jobs

    jobs = {}
    for mod in (catalog_jobs, listing_jobs, request_jobs, storage_jobs, stream_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shelfscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding product_catalog, listing_raw, api_requests")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session has none")
    args = parser.parse_args(argv)

    jobs = job_table()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")

    from shelfscope.session import build_session

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        elif args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
