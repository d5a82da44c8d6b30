"""Command line: run ready-made queries over a data folder, or start live jobs.

    python -m depthflow list
    python -m depthflow run tumbling_depth --data /data/capture --out /data/out/depth

    python -m depthflow relay --frames /data/frames --servers broker:9092 --topic book-depth \
        --checkpoint hdfs:///shared/ck/relay
    python -m depthflow alerts --servers broker:9092 --topic book-depth --store /data/alerts \
        --checkpoint hdfs:///shared/ck/alerts [--threshold 100000]
    python -m depthflow depth --servers broker:9092 --topic book-depth \
        --store mongodb://host:27017 --database book --collection window \
        --checkpoint hdfs:///shared/ck/depth [--window "1 minute"] [--watermark "1 minute"] \
        [--slide "30 seconds"] [--by lastUpdateId]
    python -m depthflow both --servers broker:9092 --topic book-depth --store /data/alerts \
        --window-store /data/windows --checkpoint hdfs:///shared/ck
    python -m depthflow notices --servers broker:9092 --topic book-depth --store /data/notices \
        --checkpoint hdfs:///shared/ck/notices
    python -m depthflow clean --servers broker:9092 --topic book-depth --clean-topic book-depth-clean \
        --store /data/quarantine --checkpoint hdfs:///shared/ck/clean
    python -m depthflow lost --frames /data/frames --servers broker:9092 --topic book-depth \
        --store /data/lost --checkpoint hdfs:///shared/ck/lost

``run`` writes the query's result as Parquet to a new folder ``--out``.  The
live jobs run every ``--every`` (15 seconds) until stopped, or with
``--drain`` until they have taken what is there; a failure ends the command
with an error.  ``--max-records`` caps what a micro-batch reads from the
topic, so that a first run works through a long backlog in steps.  Without
``--servers``, ``--topic-folder`` stands in for the topic.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from depthflow.plans import batch, stores, streams
from depthflow.session import build_session
from depthflow.sinks.documents import DRAIN, DocumentStore, TopicSink
from depthflow.sources.topic import read_capture, read_topic, read_topic_folder
from depthflow.streaming import jobs, notices, topics

PLAN_MODULES = (stores, streams, batch)


def available() -> dict[str, Callable]:
    """Public functions of (spark, data_dir) in the plan modules, by name."""
    found: dict[str, Callable] = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.setdefault(name, fn)
    return found


def _add_live_jobs(sub) -> None:
    add = lambda name, text: sub.add_parser(name, help=text)
    relay = add("relay", "forward captured frames to the topic")
    found = add("alerts", "append large-order alerts to a store")
    depth = add("depth", "append depth totals per time window to a store")
    both = add("both", "run the alert and the depth job side by side")
    notices = add("notices", "report each large order when it appears and when it has gone")
    clean = add("clean", "republish every valid snapshot once, quarantine the rest")
    lost = add("lost", "find captured frames that never reached the topic")
    for job in (relay, lost):
        job.add_argument("--frames", required=True, help="folder where captured frames arrive")
    for job in (found, both, notices):
        job.add_argument("--threshold", type=float, default=100_000.0)
    for job in (depth, both):
        job.add_argument("--window", default="1 minute")
        job.add_argument("--watermark", default="1 minute")
    depth.add_argument("--slide", help="time between window starts, for overlapping windows")
    depth.add_argument("--by", action="append", default=[], help="column to total by, such as symbol or lastUpdateId")
    both.add_argument("--window-store", required=True, help="folder for the windows, or their collection")
    clean.add_argument("--clean-topic", help="name of the clean topic", default="book-depth-clean")
    clean.add_argument("--clean-folder", help="folder that stands in for the clean topic")
    for job in (found, depth, both, notices, clean, lost):
        job.add_argument("--store", required=True, help="folder, or mongodb:// address")
        job.add_argument("--database")
        job.add_argument("--collection")
        job.add_argument("--max-records", type=int, help="most records read per micro-batch")
    for job in (relay, found, depth, both, notices, clean, lost):
        topic = job.add_mutually_exclusive_group(required=True)
        topic.add_argument("--servers", help="brokers of the topic")
        topic.add_argument("--topic-folder", help="folder that stands in for the topic")
        job.add_argument("--topic", default="book-depth")
        job.add_argument("--checkpoint", required=True)
        job.add_argument("--every", default="15 seconds", help="time between micro-batches")
        job.add_argument("--drain", action="store_true", help="end once the source is read")
        job.add_argument("--master", default=None)


LIVE_JOBS = ("relay", "alerts", "depth", "both", "notices", "clean", "lost")


def _store(args: argparse.Namespace, place: str, collection: str | None) -> DocumentStore:
    if args.store.startswith("mongodb"):
        return DocumentStore(uri=args.store, database=args.database, collection=collection)
    return DocumentStore(path=place)


def start_live_jobs(spark, args: argparse.Namespace) -> list:
    """Start the queries of the job that the command names."""
    trigger = DRAIN if args.drain else {"processingTime": args.every}
    if args.command == "relay":
        sink = TopicSink(args.topic, servers=args.servers, path=args.topic_folder)
        return [jobs.run_relay(read_capture(spark, args.frames, stream=True), sink, args.checkpoint,
                               trigger=trigger)]
    if args.max_records and not args.servers:
        raise SystemExit("--max-records needs --servers: a folder is read by files")
    source = (read_topic(spark, args.servers, args.topic, max_per_trigger=args.max_records) if args.servers
              else read_topic_folder(spark, args.topic_folder))
    store = _store(args, args.store, args.collection)
    if args.command == "alerts":
        return [jobs.run_alerts(source, store, args.checkpoint, args.threshold, trigger)]
    if args.command == "depth":
        return [jobs.run_depth(source, store, args.checkpoint, args.window, args.watermark, args.slide, args.by, trigger)]
    if args.command == "both":
        return jobs.run_all(source, store, _store(args, args.window_store, args.window_store), args.checkpoint,
                            args.threshold, args.window, args.watermark, trigger)
    if args.command == "notices":
        return [notices.run_notices(source, store, args.checkpoint, args.threshold, trigger=trigger)]
    if args.command == "clean":
        clean = TopicSink(args.clean_topic, servers=None if args.clean_folder else args.servers, path=args.clean_folder)
        return topics.run_clean_topic(source, clean, store, args.checkpoint, trigger=trigger)
    return [topics.run_lost_frames(read_capture(spark, args.frames, stream=True), source, store, args.checkpoint,
                                   trigger=trigger)]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="depthflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and write its result as Parquet")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding the captured tables")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None)
    _add_live_jobs(sub)
    args = parser.parse_args(argv)

    if args.command in LIVE_JOBS:
        jobs.await_all(start_live_jobs(build_session(f"depthflow {args.command}", args.master), args))
        return 0
    queries = available()
    if args.command == "list":
        for name in sorted(queries):
            print(name)
        return 0
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see 'python -m depthflow list'")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"depthflow {args.name}", args.master, conf)
    queries[args.name](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
