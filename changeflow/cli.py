"""Command-line entry points for the jobs (``spark-submit -m``-style launching).

    python -m changeflow.cli ingest --landing L --bronze B --progress P
    python -m changeflow.cli silver-stream --source B --target T --checkpoint C [--quarantine Q]
    python -m changeflow.cli silver-batch --source B --target T --control K --target-name NAME
    python -m changeflow.cli declared-flow --settings S --flow NAME --source B --target T --checkpoint C

Each job processes what is available and stops, so any scheduler can run it.
"""

from __future__ import annotations

import argparse
import logging

from changeflow.session import build_session
from changeflow.sources.keyed import BUCKETS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changeflow")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="append newly landed CSV extracts to the bronze log")
    p.add_argument("--landing", required=True)
    p.add_argument("--bronze", required=True)
    p.add_argument("--progress", required=True)
    p.add_argument("--path-root", default=None, help="volume name recorded instead of the landing folder")
    p.add_argument("--table", default=None, help="name under which the bronze table is registered")

    p = sub.add_parser("silver-stream", help="fold new bronze rows into the strict current state")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--quarantine", default=None)
    p.add_argument("--buckets", type=int, default=BUCKETS, help="buckets of a target that doesn't exist yet")

    p = sub.add_parser("silver-batch", help="merge rows newer than the stored cursor, then advance it")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--control", required=True)
    p.add_argument("--target-name", required=True)
    p.add_argument("--watermark-column", default="_INGESTION_TIME")
    p.add_argument("--per-run", action="store_true", help="merge the backlog one ingestion run after another")
    p.add_argument("--buckets", type=int, default=BUCKETS, help="buckets of a target that doesn't exist yet")

    p = sub.add_parser("declared-flow", help="run a sequenced flow declared in a settings table")
    p.add_argument("--settings", required=True, help="Parquet table of flow declarations")
    p.add_argument("--flow", required=True)
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--totals", default=None, help="also keep per-site totals here")
    p.add_argument("--buckets", type=int, default=BUCKETS, help="buckets of a target that doesn't exist yet")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = build_session(f"changeflow-{args.job}")

    if args.job == "ingest":
        from changeflow.streaming import ingest
        ingest.run_ingest(spark, args.landing, args.bronze, args.progress, path_root=args.path_root,
                          table=args.table)
    elif args.job == "silver-stream":
        from changeflow.streaming import silver
        silver.run_strict_stream(spark, args.source, args.target, args.checkpoint,
                                 quarantine=args.quarantine, buckets=args.buckets)
    elif args.job == "silver-batch":
        from changeflow.plans import cursor
        cursor.run_cursor_batch(spark, args.source, args.target, args.control, args.target_name,
                                args.watermark_column, per_run=args.per_run, buckets=args.buckets)
    else:
        from changeflow.streaming import declarative
        flow = declarative.load_flow(spark.read.parquet(args.settings), args.flow)
        declarative.run_flow(spark, flow, args.source, args.target, args.checkpoint,
                             site_totals=args.totals, buckets=args.buckets)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
