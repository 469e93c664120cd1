"""Command line: run the batch load, one refresh, or any named query.

    python -m martforge load    SOURCE_DIR CURATED_ROOT [--job-name NAME]
    python -m martforge refresh RAW_ROOT WAREHOUSE_ROOT [--job-name NAME]
    python -m martforge query   NAME SOURCE_DIR [--out PATH] [--show N] [--explain]
    python -m martforge list

SOURCE_DIR holds the landed raw tables (raw_customers.parquet ...);
RAW_ROOT holds one folder of CSV files per feed.  The master and other
settings come from spark-submit or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from martforge.plans import queries
from martforge.session import build_session, cluster_settings


def _query_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if f.__module__ == queries.__name__ and not n.startswith("_"))


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="martforge")
    ap.add_argument("--cluster", action="store_true",
                    help="apply the settings for very large loads (session.cluster_settings)")
    sub = ap.add_subparsers(dest="cmd", required=True)
    ld = sub.add_parser("load")
    ld.add_argument("source_dir")
    ld.add_argument("curated_root")
    ld.add_argument("--job-name", default="retail-warehouse-load")
    rf = sub.add_parser("refresh")
    rf.add_argument("raw_root")
    rf.add_argument("root")
    rf.add_argument("--job-name", default="retail-warehouse-load")
    qu = sub.add_parser("query")
    qu.add_argument("name", choices=_query_names())
    qu.add_argument("source_dir")
    qu.add_argument("--out")
    qu.add_argument("--show", type=int, default=20)
    qu.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    sub.add_parser("list")
    args = ap.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(_query_names()))
        return
    spark = build_session(extra=cluster_settings() if args.cluster else None)
    if args.cmd == "load":
        queries.warehouse_load(spark, args.source_dir, args.curated_root,
                               job_name=args.job_name).show(truncate=False)
    elif args.cmd == "refresh":
        from martforge.streaming.refresh import refresh_on_arrival
        out = refresh_on_arrival(spark, args.raw_root, args.root, args.job_name)
        print("no new files" if out is None else out.toPandas().to_string(index=False))
    else:
        df = getattr(queries, args.name)(spark, args.source_dir)
        if args.explain:
            df.explain("formatted")
        elif args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
