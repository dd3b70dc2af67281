"""Command line: run a batch job, load landing files, or start the streams.

    python -m geopulse job top_cities --tables /data/tables --out /data/out/top_cities
    python -m geopulse upsert merge_ranking_updates --tables /data/tables --table /data/rankings
    python -m geopulse load --input /landing --target /data/log/event_records
    python -m geopulse streams --tables /data/tables --staging /data/clean \\
        --hotspots /data/pub/hotspots --rankings /data/pub/rankings --checkpoints /data/ckpt

Every setting is an argument; Kafka is used when ``--kafka-servers`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from geopulse.plans import analysis, events, files, published, refresh, streams
from geopulse.sources.topics import read_topic_stream, write_topic
from geopulse.streaming import pipelines
from geopulse.streaming.sinks import RecordSink
from geopulse.tables import build_session, table_path

_JOB_MODULES = (events, files, published, refresh, analysis, streams)


def batch_jobs() -> dict:
    """Every ``(spark, folder) -> DataFrame`` job function by name."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


# Jobs whose rows are upserted into a standing table, and how.
UPSERTS = {
    "current_hotspot_totals": ("current_hotspot_totals", published.upsert_cell_totals),
    "apply_events_to_hotspot_totals": ("apply_events_to_hotspot_totals", published.upsert_changed_cells),
    "merge_ranking_updates": ("merge_ranking_updates", published.upsert_rankings_by_rank),
    "restate_rankings": ("restate_rankings", published.upsert_rankings_by_day),
    "top_cities": ("top_cities", published.upsert_rankings_by_day),
}


def _kafka_options(args) -> dict:
    return {"kafka.bootstrap.servers": args.kafka_servers} if args.kafka_servers else {}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="geopulse")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run a batch job over a folder of tables and write Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True, help="new folder for the result; an existing one is an error")

    up = sub.add_parser("upsert", help="run a job and upsert its rows into a table")
    up.add_argument("name", choices=sorted(UPSERTS))
    up.add_argument("--tables", required=True)
    up.add_argument("--table", required=True)

    load = sub.add_parser("load", help="load landing JSON-line files into the event log")
    load.add_argument("--input", required=True)
    load.add_argument("--target", default=None)
    load.add_argument("--topic", default=None)
    load.add_argument("--kafka-servers", default=None)
    load.add_argument("--only-missing", action="store_true", help="leave out lines that the log already holds")
    load.add_argument("--digests", default=None, help="folder that remembers what the log holds between such loads")

    pub = sub.add_parser("publish", help="run a job that encodes records and write them to a topic or folder")
    pub.add_argument("name", choices=["publish_hotspots", "publish_rankings"])
    pub.add_argument("--tables", required=True)
    pub.add_argument("--target", required=True, help="folder, or topic name with Kafka")
    pub.add_argument("--kafka-servers", default=None)

    ref = sub.add_parser("refresh", help="update the stored rankings from the records that arrived since the last run")
    ref.add_argument("--tables", default=None, help="folder with event_records (file source)")
    ref.add_argument("--topic", default="geo-events")
    ref.add_argument("--group", default=None, help="prefix of the Kafka consumer groups")
    ref.add_argument("--kafka-servers", default=None)
    ref.add_argument("--state", required=True, help="folder of the stored rankings and of what earlier runs counted")
    ref.add_argument("--rankings", required=True, help="folder, or topic name with Kafka")

    st = sub.add_parser("streams", help="start the hotspot and ranking streams")
    st.add_argument("--tables", default=None, help="folder with event_records (file source)")
    st.add_argument("--landing", default=None, help="folder of landing JSON-line files to read as they land")
    st.add_argument("--topic", default="geo-events")
    st.add_argument("--group", default=None, help="prefix of the Kafka consumer groups")
    st.add_argument("--kafka-servers", default=None)
    st.add_argument("--staging", required=True)
    st.add_argument("--hotspots", required=True, help="folder, or topic name with Kafka")
    st.add_argument("--rankings", required=True, help="folder, or topic name with Kafka")
    st.add_argument("--checkpoints", required=True)
    st.add_argument("--top", type=int, default=10)
    st.add_argument("--watermark", default="1 hour")
    st.add_argument("--available-now", action="store_true", help="catch up to the end of the input, then stop")
    st.add_argument("--trigger", default="10 seconds", help="micro-batch interval of a continuous run")

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "job":
        jobs = batch_jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name}; one of: {', '.join(sorted(jobs))}")
        jobs[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    elif args.command == "upsert":
        job_name, write = UPSERTS[args.name]
        write(batch_jobs()[job_name](spark, args.tables), args.table)
    elif args.command == "load":
        fmt = "kafka" if args.kafka_servers else "parquet"
        files.load_files_to_log(spark, args.input, args.target, format=fmt, topic=args.topic,
                                options=_kafka_options(args), only_missing=args.only_missing, digests=args.digests)
    elif args.command == "publish":
        fmt = "kafka" if args.kafka_servers else "parquet"
        write_topic(batch_jobs()[args.name](spark, args.tables), args.target, topic=args.target, format=fmt,
                    options=_kafka_options(args))
    elif args.command == "refresh":
        if args.kafka_servers:
            source = {"format": "kafka", "options": {**_kafka_options(args), "subscribe": args.topic},
                      "group_id_prefix": args.group}
            sink = RecordSink(format="kafka", topic=args.rankings, options=_kafka_options(args))
        else:
            source = {"path": table_path(args.tables, events.EVENTS)}
            sink = RecordSink(path=args.rankings)
        refresh.refresh_from_stream(read_topic_stream(spark, **source), args.state, sink)
    else:
        events.prepare(spark)
        if args.kafka_servers:
            records = read_topic_stream(spark, format="kafka", options={**_kafka_options(args), "subscribe": args.topic},
                                        group_id_prefix=args.group)
            hot = RecordSink(format="kafka", topic=args.hotspots, options=_kafka_options(args))
            ranks = RecordSink(format="kafka", topic=args.rankings, options=_kafka_options(args))
        elif args.landing:
            from geopulse.sources.lines import read_lines_stream

            records = pipelines.lines_as_records(read_lines_stream(spark, args.landing))
            hot, ranks = RecordSink(path=args.hotspots), RecordSink(path=args.rankings)
        else:
            records = read_topic_stream(spark, table_path(args.tables, events.EVENTS))
            hot, ranks = RecordSink(path=args.hotspots), RecordSink(path=args.rankings)
        queries = pipelines.start_hotspots_and_rankings(
            records, args.staging, hot, ranks, args.checkpoints, k=args.top,
            watermark_delay=args.watermark, available_now=args.available_now,
            processing_time=None if args.available_now else args.trigger,
        )
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
