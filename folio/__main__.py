"""Command-line runner for the catalog jobs, for use with spark-submit or a scheduler.

Examples (``python -m folio`` locally, or ``spark-submit --py-files folio.zip
folio/__main__.py`` on a cluster, with the same arguments)::

    python -m folio curate  --data-dir /data/catalog --out /data/curated
    python -m folio curate  --json /landing/editions.jsonl --out /data/curated
    python -m folio publish --curated /data/curated --out /data/reports
    python -m folio ingest  --data-dir /data/catalog --raw /data/raw --quarantine /data/quarantine
    python -m folio merge   --data-dir /data/catalog --out /data/merged
    python -m folio query top_genres --data-dir /data/catalog --out /data/top_genres
    python -m folio stream-ingest --staged /landing/dump --out /data/stream-ingest
    python -m folio stream-latest --staged /landing/edits --out /data/latest --follow
    python -m folio stream-hourly --staged /landing/edits --out /data/hourly

Every job overwrites its output in full, so a rerun after a failure leaves the
same tables.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from folio.plans import jobs, queries
from folio.sources.json_lines import scan_json
from folio.sources.snapshots import scan_snapshot, write_snapshot
from folio.sources.tables import DUMP_LINES, EDITION_CHANGES, EDITIONS, read_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="folio", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("curate", help="clean the raw editions and store the curated catalog")
    src = c.add_mutually_exclusive_group(required=True)
    src.add_argument("--data-dir", help="folder with the staged editions table")
    src.add_argument("--json", help="JSON Lines dump of edition records (files or a folder)")
    c.add_argument("--out", required=True)
    c.add_argument("--num-files", type=int, default=None)
    c.add_argument("--format", default="parquet")
    pub = sub.add_parser("publish", help="run every report on the stored catalog and store each")
    pub.add_argument("--curated", required=True)
    pub.add_argument("--out", required=True)
    pub.add_argument("--format", default="parquet")
    i = sub.add_parser("ingest", help="parse staged dump lines into the raw table and quarantine")
    i.add_argument("--data-dir", required=True)
    i.add_argument("--raw", required=True)
    i.add_argument("--quarantine", required=True)
    m = sub.add_parser("merge", help="merge the edit feed into the newest edition records")
    m.add_argument("--data-dir", required=True)
    m.add_argument("--out", required=True)
    q = sub.add_parser("query", help="run one named catalog query and store its result")
    q.add_argument("name")
    q.add_argument("--data-dir", required=True)
    q.add_argument("--out", required=True)
    for name, help_text in [
        ("stream-ingest", "parse staged dump files into the raw table and quarantine as they arrive"),
        ("stream-latest", "keep the latest state of every edited edition"),
        ("stream-hourly", "count edits per event-time hour and operation"),
    ]:
        st = sub.add_parser(name, help=help_text)
        st.add_argument("--staged", required=True, help="folder where files are staged")
        st.add_argument("--out", required=True, help="folder for output tables and progress")
        st.add_argument("--follow", action="store_true", help="keep running instead of stopping when caught up")
        st.add_argument("--files-per-trigger", type=int, default=None)
    return p


def _run_stream(spark: SparkSession, args) -> None:
    from folio.streaming import dump_ingest, edits

    out = args.out.rstrip("/")
    once = not args.follow
    if args.command == "stream-ingest":
        paths = dump_ingest.DumpIngestPaths(f"{out}/raw", f"{out}/quarantine", f"{out}/ledger", f"{out}/checkpoint")
        query = dump_ingest.start_dump_ingest(spark, args.staged, paths, args.files_per_trigger, once)
    elif args.command == "stream-latest":
        query = edits.start_latest_editions(
            spark, args.staged, f"{out}/table", f"{out}/checkpoint", args.files_per_trigger, once
        )
    else:
        query = edits.start_hourly_change_counts(
            spark, args.staged, f"{out}/table", f"{out}/checkpoint", files_per_trigger=args.files_per_trigger,
            available_now=once,
        )
    query.awaitTermination()
    print(json.dumps({"stream": args.command, "batches": query.lastProgress["batchId"] if query.lastProgress else None}))


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"folio-{args.command}").getOrCreate()
    if args.command == "curate":
        raw = scan_json(spark, args.json) if args.json else read_table(spark, args.data_dir, EDITIONS)
        books = jobs.curate(spark, raw, args.out, format=args.format, num_files=args.num_files)
        print(json.dumps({"curated_rows": books.count(), "path": args.out}))
    elif args.command == "publish":
        counts = jobs.publish(spark, scan_snapshot(spark, args.curated, args.format), args.out, args.format)
        print(json.dumps({r.report: r.row_count for r in counts.collect()}))
    elif args.command == "ingest":
        raw = jobs.ingest_dump(spark, read_table(spark, args.data_dir, DUMP_LINES),
                               jobs.IngestPaths(raw=args.raw, quarantine=args.quarantine))
        print(json.dumps({"raw_rows": raw.count()}))
    elif args.command == "merge":
        merged = jobs.merge_changes(spark, read_table(spark, args.data_dir, EDITIONS),
                                    read_table(spark, args.data_dir, EDITION_CHANGES), args.out)
        print(json.dumps({"merged_rows": merged.count()}))
    elif args.command.startswith("stream-"):
        _run_stream(spark, args)
    elif args.command == "query":
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            raise SystemExit(f"unknown query {args.name!r}")
        write_snapshot(fn(spark, args.data_dir), args.out)
        print(json.dumps({"query": args.name, "path": args.out}))


if __name__ == "__main__":
    main()
