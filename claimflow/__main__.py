"""Command line: run the batch jobs or show a query.

    python -m claimflow etl --tables DIR --out DIR --run-id ID [--run-ts 2024-04-01T00:00:00+00:00]
    python -m claimflow load --landing DIR --out DIR --run-id ID [--run-ts ...]
    python -m claimflow validate --tables DIR --out DIR [--run-ts ...]
    python -m claimflow intake --tables DIR --out DIR
    python -m claimflow requests --tables DIR --out DIR [--run-ts ...]
    python -m claimflow query NAME --tables DIR [--limit 20] [--write DIR]
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from claimflow.plans import claims, curated, intake, jobs, monitoring, quality, review, validation, warehouse
from claimflow.rules import DEFAULT_RUN_TS
from claimflow.session import build_session
from claimflow.sources.tables import read_table

QUERY_MODULES = (claims, quality, validation, intake, monitoring, review, curated, warehouse)


def available_queries() -> dict:
    """Every public query function `fn(spark, tables_dir, ...)` by name."""
    found = {}
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    for name in ("gated_claims_load", "monthly_detail_extract"):
        found[name] = getattr(jobs, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimflow")
    parser.add_argument("--master", default=None, help="Spark master (omit on a cluster)")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("etl", "load", "validate", "intake", "requests"):
        p = sub.add_parser(name)
        if name == "load":
            p.add_argument("--landing", required=True, help="folder with landed claims files")
        else:
            p.add_argument("--tables", required=True, help="folder with the landed tables")
        p.add_argument("--out", required=True, help="output root")
        p.add_argument("--run-id", default="claims-etl-manual")
        p.add_argument("--run-ts", default=DEFAULT_RUN_TS.isoformat())
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--limit", type=int, default=20)
    q.add_argument("--write", default=None, help="write the full result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "query":
        queries = available_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name}; known: {', '.join(sorted(queries))}")
        df = queries[args.name](spark, args.tables)
        if args.write:
            df.write.mode("overwrite").parquet(args.write)
        else:
            df.show(args.limit, truncate=False)
        return
    run_ts = dt.datetime.fromisoformat(args.run_ts)
    if args.command == "load":
        jobs.load_landed_folder(spark, args.landing, args.out, args.run_id, run_ts).show(truncate=False)
        return
    rows, files = read_table(spark, args.tables, "claim_rows"), read_table(spark, args.tables, "claim_files")
    if args.command == "etl":
        result = jobs.run_claims_etl(spark, rows, files, args.out, args.run_id, run_ts)
        result.metrics.show(truncate=False)
    elif args.command == "validate":
        jobs.run_validation(spark, rows, files, args.out, run_ts).select("metadata.file_path", "summary.overall_status").show(truncate=False)
    elif args.command == "requests":
        jobs.run_validation_requests(spark, read_table(spark, args.tables, "validation_requests"), rows, files, args.out, run_ts).show(truncate=False)
    else:
        jobs.run_intake(spark, read_table(spark, args.tables, "arrival_events"), args.out).show(truncate=False)


if __name__ == "__main__":
    main()
