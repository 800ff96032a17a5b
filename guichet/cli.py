"""Command line: run the batch jobs and the streams with ``spark-submit`` or ``python -m guichet``.

The topic is a Kafka topic (``--bootstrap-servers``) or a folder of envelope
files (``--topic-path``). Database passwords are read from the environment
variable named by ``--password-env``, never from the command line.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from guichet.plans import batch
from guichet.sinks.jdbc import JdbcConnection
from guichet.sinks.topic import publish_batch
from guichet.sources.files import parquet_scan
from guichet.sources.topic import Topic, topic_replay, topic_snapshot, topic_stream
from guichet.streaming import queries as streams

DEFAULT_TOPIC = "client_tickets"


def _topic(args: argparse.Namespace) -> Topic:
    if args.bootstrap_servers:
        return Topic.kafka(args.topic, args.bootstrap_servers)
    if args.topic_path:
        return Topic.files(args.topic, args.topic_path, file_pattern=args.file_pattern)
    raise SystemExit("give --bootstrap-servers or --topic-path")


def _connection(args: argparse.Namespace) -> JdbcConnection:
    password = os.environ.get(args.password_env) if args.password_env else None
    return JdbcConnection(url=args.url, user=args.user, password=password, driver=args.driver)


def _trigger(args: argparse.Namespace) -> dict | None:
    return {"availableNow": True} if args.available_now else None


def _start_offsets(spark: SparkSession, args: argparse.Namespace):
    return parquet_scan(spark, args.start_offsets) if args.start_offsets else None


def _positions(args: argparse.Namespace) -> str:
    """Where a file-backed topic keeps its first-start positions: beside the checkpoint by default."""
    return args.positions or f"{args.checkpoint.rstrip('/')}-start_offsets"


def _bounds(args: argparse.Namespace) -> dict[str, int | None]:
    return {"max_offsets_per_trigger": args.max_offsets, "max_files_per_trigger": args.max_files}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="guichet", description="Support-ticket analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)

    def with_topic(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument("--topic", default=DEFAULT_TOPIC)
        command.add_argument("--bootstrap-servers")
        command.add_argument("--topic-path")
        command.add_argument("--file-pattern")
        return command

    def with_stream(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument("--start-offsets", help="Parquet table of topic, partition, start_offset")
        command.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        command.add_argument("--tolerate-data-loss", action="store_true")
        return with_bounds(command)

    def with_bounds(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument("--max-offsets", type=int, help="messages of a Kafka topic in one micro-batch")
        command.add_argument("--max-files", type=int, help="files of a file-backed topic in one micro-batch")
        return command

    def with_database(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument("--url", required=True)
        command.add_argument("--user")
        command.add_argument("--password-env", help="environment variable holding the password")
        command.add_argument("--driver")
        return command

    report = with_topic(commands.add_parser("batch-report", help="enriched tickets and five reports, exported"))
    report.add_argument("--out", required=True)
    report.add_argument("--top-k", type=int, default=10)

    with_topic(commands.add_parser("batch-type-report", help="preview and count by type"))

    post = commands.add_parser("report-from-parquet", help="five reports from a Parquet export, and the export as CSV")
    post.add_argument("--export", required=True)
    post.add_argument("--out", required=True)

    monitor = with_stream(with_topic(commands.add_parser("monitor", help="enriched rows and running count by type")))
    monitor.add_argument("--base", required=True)
    monitor.add_argument("--console", action="store_true", help="show rows and counts on the console")

    raw = with_stream(with_topic(commands.add_parser("raw-text", help="each new payload as text, on the console")))
    raw.add_argument("--checkpoint", required=True)
    raw.add_argument("--positions", help="first-start positions of a file-backed topic (default: beside the checkpoint)")

    quality = with_stream(with_topic(commands.add_parser("watch-quality", help="running decode quality of new messages")))
    quality.add_argument("--checkpoint", required=True)
    quality.add_argument("--out", help="folder of complete tables; the console when absent")
    quality.add_argument("--positions", help="first-start positions of a file-backed topic (default: beside the checkpoint)")

    replay = with_bounds(with_topic(commands.add_parser("replay", help="whole backlog, then new messages, as enriched rows")))
    replay.add_argument("--checkpoint", required=True)
    replay.add_argument("--out", required=True)
    replay.add_argument("--available-now", action="store_true")

    to_db = with_database(with_stream(with_topic(commands.add_parser("stream-to-jdbc", help="append compact rows to tickets_enriched"))))
    to_db.add_argument("--checkpoint", required=True)
    to_db.add_argument("--positions", help="first-start positions of a file-backed topic (default: beside the checkpoint)")
    to_db.add_argument("--table", default="tickets_enriched")

    with_database(with_topic(commands.add_parser("batch-to-jdbc", help="replace the two batch tables")))

    publish = with_topic(commands.add_parser("publish", help="publish a Parquet export of tickets as messages"))
    publish.add_argument("--export", required=True)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; the session is the caller's, or the one ``spark-submit`` provides."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"guichet-{args.command}").getOrCreate()
    command = args.command
    if command == "batch-report":
        batch.batch_report(topic_snapshot(spark, _topic(args)), args.out, k=args.top_k).show(truncate=False)
    elif command == "batch-type-report":
        batch.batch_type_report(topic_snapshot(spark, _topic(args)))
    elif command == "report-from-parquet":
        batch.report_from_parquet(spark, args.export, args.out).show(truncate=False)
    elif command == "monitor":
        running = streams.start_ticket_monitor(
            spark,
            _topic(args),
            args.base,
            _start_offsets(spark, args),
            _trigger(args),
            not args.tolerate_data_loss,
            console=args.console,
            **_bounds(args),
        )
        streams.await_queries(running)
    elif command == "raw-text":
        messages = topic_stream(spark, _topic(args), _positions(args), _start_offsets(spark, args), not args.tolerate_data_loss, **_bounds(args))
        streams.await_queries([streams.stream_raw_text(messages, args.checkpoint, trigger=_trigger(args))])
    elif command == "watch-quality":
        messages = topic_stream(spark, _topic(args), _positions(args), _start_offsets(spark, args), not args.tolerate_data_loss, **_bounds(args))
        streams.await_queries([streams.stream_decode_quality(messages, args.checkpoint, args.out, _trigger(args))])
    elif command == "replay":
        query = streams.stream_enriched(topic_replay(spark, _topic(args), **_bounds(args)), args.checkpoint, args.out, trigger=_trigger(args))
        streams.await_queries([query])
    elif command == "stream-to-jdbc":
        messages = topic_stream(spark, _topic(args), _positions(args), _start_offsets(spark, args), not args.tolerate_data_loss, **_bounds(args))
        query = streams.stream_to_jdbc(messages, _connection(args), args.checkpoint, args.table, trigger=_trigger(args))
        streams.await_queries([query])
    elif command == "batch-to-jdbc":
        batch.batch_to_jdbc(topic_snapshot(spark, _topic(args)), _connection(args)).show(truncate=False)
    elif command == "publish":
        sent = publish_batch(spark, parquet_scan(spark, args.export), _topic(args))
        print(f"published {sent.count()} messages")
    return 0
