"""Command-line entry points, one per batch job, for ``spark-submit``.

Examples::

    spark-submit -m adlens.cli ingest s3://logs/ad/2026-11-01/ snappy s3://dw/ad_log/dt=2026-11-01
    python -m adlens.cli ingest /data/raw/*.bz2 gzip /data/ad_log --strict
    python -m adlens.cli publish-dict /data/store/v1 /data/dict/app_dict.txt /data/store/v2
    python -m adlens.cli region-report /data/ad_log /data/reports/region --jdbc-url jdbc:mysql://db/rpt
    python -m adlens.cli area-report /data/ad_log --rules exclusive --out /data/reports/area
    python -m adlens.cli media-report /data/ad_log --store /data/store/v2 --out /data/reports/media
    python -m adlens.cli stream-ingest /landing/raw /data/ad_log_stream /chk/ingest --text
    python -m adlens.cli stream-area-report /landing/raw /data/reports/area_live /chk/area --text

Database passwords are read from the environment variable named by
``--jdbc-password-env`` and never passed on the command line.
"""

from __future__ import annotations

import argparse
import os
import sys


from adlens.functions.kpi import RULE_SETS
from adlens.plans.dictionary import file_dictionary, publish_app_dict_job
from adlens.plans.ingest_jobs import REGION_PARTITIONS, ingest_job
from adlens.plans.jobs import (
    JdbcTarget,
    area_report_job,
    daily_batch_run_job,
    media_report_job,
    region_report_job,
)
from adlens.session import build_session
from adlens.sources.app_dict import read_dict_files, read_store
from adlens.sources.log import read_log, read_partitioned_log
from adlens.sources.raw_log import read_raw_log
from adlens.operators.profile import require_log_schema, stored_log
from adlens.sources.sinks import PARQUET_CODECS
from adlens.streaming import jobs as stream_jobs
from adlens.streaming.sources import raw_line_stream, raw_text_stream


def _jdbc(args) -> JdbcTarget | None:
    if not args.jdbc_url:
        return None
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    return JdbcTarget(args.jdbc_url, props, writers=args.jdbc_writers)


def _add_jdbc(p: argparse.ArgumentParser) -> None:
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password-env", help="name of the variable holding the password")
    p.add_argument("--jdbc-driver")
    p.add_argument("--jdbc-writers", type=int, default=2, help="at most this many connections")


def _add_log_layout(p: argparse.ArgumentParser) -> None:
    p.add_argument("--partitioned", action="store_true",
                   help="the log was written with one folder per province and city")


def parser() -> argparse.ArgumentParser:
    """The argument parser with one sub-command per job."""
    ap = argparse.ArgumentParser(prog="adlens", description=__doc__.splitlines()[0])
    sub = ap.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="raw comma-delimited log text -> typed Parquet log")
    p.add_argument("input", help="file, folder or glob; .bz2/.gz are decompressed")
    p.add_argument("codec", choices=PARQUET_CODECS)
    p.add_argument("output")
    p.add_argument("--strict", action="store_true", help="fail on any unparseable number")
    p.add_argument("--partition-by", default="", help="comma-separated, e.g. provincename,cityname")

    p = sub.add_parser("publish-dict", help="apply dictionary files to the app name store")
    p.add_argument("store", help="current store snapshot (read only)")
    p.add_argument("dict_files", help="tab-separated dictionary file(s)")
    p.add_argument("snapshot", help="new snapshot folder (must not exist)")
    p.add_argument("--batch", type=int, default=1)

    p = sub.add_parser("region-report", help="row counts per province and city")
    p.add_argument("log")
    _add_log_layout(p)
    p.add_argument("json_out")
    _add_jdbc(p)

    p = sub.add_parser("area-report", help="nine KPIs per province and city")
    p.add_argument("log")
    _add_log_layout(p)
    p.add_argument("--rules", choices=RULE_SETS, default="independent")
    p.add_argument("--out")
    _add_jdbc(p)

    p = sub.add_parser("media-report", help="nine KPIs per resolved app name")
    p.add_argument("log")
    _add_log_layout(p)
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--dict-files", help="dictionary file(s): name else app id, exclusive rules")
    src.add_argument("--store", help="store snapshot: name else NULL, independent rules")
    p.add_argument("--out")
    _add_jdbc(p)

    p = sub.add_parser("daily-run", help="ingest a day, publish the dictionary, write the reports")
    p.add_argument("raw", help="the day's raw log files (file, folder or glob)")
    p.add_argument("history", help="typed log the reports also cover")
    p.add_argument("store", help="current store snapshot (read only)")
    p.add_argument("out_root", help="new folder for the day's outputs")
    p.add_argument("--dict", action="append", default=[],
                   help="dictionary file(s) of one batch; repeat in batch order")
    _add_jdbc(p)

    for name, help_text in (("stream-ingest", "continuously ingest arriving raw files"),
                            ("stream-dedup-ingest", "ingest only the first copy of each line"),
                            ("stream-area-report", "keep the area KPI report current"),
                            ("stream-region-counts", "keep region row counts current")):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("landing", help="folder where raw files arrive")
        p.add_argument("output")
        p.add_argument("checkpoint", help="query checkpoint folder (shared storage)")
        p.add_argument("--text", action="store_true",
                       help="arriving files are raw text (default: Parquet line files)")
        p.add_argument("--once", action="store_true", help="process what has arrived, then stop")
        p.add_argument("--every", default="1 minute", help="trigger interval")
    return ap


def _stream(spark, args) -> int:
    reader = raw_text_stream if args.text else raw_line_stream
    lines = reader(spark, args.landing)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    start = {"stream-ingest": stream_jobs.start_ingest,
             "stream-dedup-ingest": stream_jobs.start_dedup_ingest,
             "stream-area-report": stream_jobs.start_area_kpis,
             "stream-region-counts": stream_jobs.start_region_counts}[args.command]
    start(lines, args.output, args.checkpoint, trigger).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; returns the exit status."""
    arguments = parser()
    args = arguments.parse_args(argv)
    if args.command in ("area-report", "media-report") and not (args.out or args.jdbc_url):
        arguments.error(f"{args.command} needs --out, --jdbc-url or both")
    spark = build_session(app_name=f"adlens-{args.command}")
    if args.command.startswith("stream-"):
        return _stream(spark, args)
    if args.command == "ingest":
        keys = [k for k in args.partition_by.split(",") if k]
        ingest_job(spark, args.input, args.output, codec=args.codec,
                   mode="strict" if args.strict else "lenient", partition_by=keys)
    elif args.command == "daily-run":
        require_log_schema(spark, stored_log(spark, args.history))
        raw = read_raw_log(spark, args.raw).select("value")
        batches = [read_dict_files(spark, path, batch=i + 1) for i, path in enumerate(args.dict)]
        dict_lines = batches[0] if batches else None
        for more in batches[1:]:
            dict_lines = dict_lines.unionByName(more)
        if dict_lines is None:
            dict_lines = spark.createDataFrame([], "line_id bigint, batch int, value string")
        summary = daily_batch_run_job(spark, raw, read_log(spark, args.history), dict_lines,
                                      args.store, args.out_root, _jdbc(args))
        for row in summary.collect():
            print(f"{row.output}\t{row.rows}")
    elif args.command == "publish-dict":
        lines = read_dict_files(spark, args.dict_files, batch=args.batch)
        publish_app_dict_job(spark, args.store, lines, args.snapshot)
    else:
        if args.partitioned:
            log, keys = read_partitioned_log(spark, args.log), REGION_PARTITIONS
        else:
            log, keys = read_log(spark, args.log), ()
        require_log_schema(spark, stored_log(spark, args.log, keys))
        if args.command == "region-report":
            region_report_job(spark, log, args.json_out, _jdbc(args))
        elif args.command == "area-report":
            area_report_job(log, args.rules, _jdbc(args), args.out)
        elif args.dict_files:
            names = file_dictionary(read_dict_files(spark, args.dict_files))
            media_report_job(log, names, "id", "exclusive", _jdbc(args), args.out)
        else:
            media_report_job(log, read_store(spark, args.store), "null", "independent",
                             _jdbc(args), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
