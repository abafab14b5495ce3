"""Command line: run one job over a folder of tables.

    python -m contrail list
    python -m contrail run flight_legs --tables /data/tables --out /data/out/legs
    python -m contrail run flights_for_aircraft --tables /data/tables --param icao24=a1b2c3 --show 20
    python -m contrail stream bronze --kafka broker:9092 --topic adsb-states --out /lake/history \
        --checkpoint /lake/checkpoints/bronze

Parameters are ``name=value``; numbers are passed as numbers. ``--out`` writes
Parquet (overwriting that folder); without it the first rows are shown.
"""

from __future__ import annotations

import argparse
import ast
import sys


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    from contrail.plans.catalog import jobs

    p = argparse.ArgumentParser(prog="contrail", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--master", help="Spark master (default: from spark-submit or the environment)")
    st = sub.add_parser("stream", help="start a continuous job")
    st.add_argument("job", choices=sorted(STREAM_JOBS))
    st.add_argument("--kafka", help="Kafka bootstrap servers")
    st.add_argument("--topic", help="Kafka topic of the message frames")
    st.add_argument("--starting-offsets", default="latest", help="start of a new checkpoint: latest or earliest")
    st.add_argument("--frames", help="folder of landed frames instead of Kafka (for responses: the response folder)")
    st.add_argument("--tables", help="folder with carriers, region_boxes and emergency_board")
    st.add_argument("--out", required=True, help="output folder of the job")
    st.add_argument("--checkpoint", required=True, help="checkpoint folder of the job (shared storage)")
    st.add_argument("--once", action="store_true", help="process what is available, then stop")
    st.add_argument("--master", help="Spark master")
    args = p.parse_args(argv)
    if args.cmd == "stream":
        return _stream(args)

    catalog = jobs()
    if args.cmd == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see `python -m contrail list`", file=sys.stderr)
        return 2
    from contrail.session import build_session

    spark = build_session(f"contrail-{args.job}", args.master)
    params = dict(kv.split("=", 1) for kv in args.param)
    df = catalog[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


STREAM_JOBS = {"bronze", "live", "emergency", "dedup", "poll-counts", "windowed", "legs", "episodes", "responses"}


def _stream(args) -> int:
    from contrail.session import build_session
    from contrail.sinks.files import join
    from contrail.sources.tables import Tables
    from contrail.streaming import jobs
    from contrail.streaming.sources import read_message_stream

    spark = build_session(f"contrail-stream-{args.job}", args.master, streaming=True)
    if args.job == "responses":
        from contrail.streaming.sources import read_poll_response_stream

        responses = read_poll_response_stream(spark, args.frames)
        q = jobs.start_response_ingest(responses, join(args.out, "history"), join(args.out, "quarantine"),
                                       args.checkpoint, available_now=args.once)
        q.awaitTermination()
        return 0
    if args.frames:
        frames = read_message_stream(spark, path=args.frames)
    else:
        frames = read_message_stream(spark, bootstrap_servers=args.kafka, topic=args.topic,
                                     starting_offsets=args.starting_offsets)
    common = dict(checkpoint=args.checkpoint, available_now=args.once)
    if args.job == "bronze":
        q = jobs.start_bronze_ingest(frames, join(args.out, "history"), join(args.out, "quarantine"), **common)
    elif args.job == "live":
        t = Tables(spark, args.tables)
        q = jobs.start_gold_snapshot(frames, args.out, t.carriers, t.region_boxes, **common)
    elif args.job == "emergency":
        q = jobs.start_emergency_upsert(frames, args.out, Tables(spark, args.tables).emergency_board, **common)
    elif args.job == "dedup":
        q = jobs.start_dedup_states(frames, args.out, **common)
    elif args.job == "poll-counts":
        q = jobs.start_poll_counts(frames, args.out, **common)
    elif args.job == "windowed":
        q = jobs.start_windowed_airborne(frames, args.out, **common)
    else:
        q = jobs.start_segments(frames, args.job, args.out, **common)
    q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
