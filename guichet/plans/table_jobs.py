"""Jobs over a folder of ticket tables, one function per job.

The folder holds Parquet tables: ``ticket_topic.parquet``, a snapshot of the
topic ``client_tickets`` with its message envelope; ``ticket_archive.parquet``,
an older export of decoded tickets; ``db_tickets_enriched.parquet``, the rows of
the database table ``tickets_enriched``; and ``stream_start_offsets.parquet``,
the position of every topic partition when the live stream first started.

Each function takes the session and that folder and returns a DataFrame.
Jobs that write put their outputs in a new folder under the shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back. Streams
run with an ``availableNow`` trigger: they process every message present and
stop, exactly as a live stream would have over the same messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.functions import decode, enrich, routing, timeparse
from guichet.functions.encode import encode_ticket_json as encode_rows
from guichet.functions.schema import ENRICHED_SCHEMA, ENVELOPE_SCHEMA, report_schema
from guichet.operators import history, reports, themes
from guichet.plans import batch
from guichet.sinks import files as file_sinks
from guichet.sinks.topic import topic_publish as publish_rows
from guichet.sources import files as file_sources
from guichet.sources import topic as topic_sources
from guichet.sources.paths import scratch_dir
from guichet.sources.topic import Topic
from guichet.streaming import clean_ingest
from guichet.streaming import queries as streams

TOPIC_NAME = "client_tickets"
AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True, eq=False)
class TicketTables:
    """The ticket tables of one folder."""

    spark: SparkSession
    base: str

    @property
    def topic(self) -> Topic:
        """The topic ``client_tickets``, backed by ``ticket_topic.parquet``."""
        return Topic.files(TOPIC_NAME, f"{self.base}/ticket_topic.parquet")

    @property
    def archive_path(self) -> str:
        """Path of the archived Parquet export."""
        return f"{self.base}/ticket_archive.parquet"

    def snapshot(self) -> DataFrame:
        """One snapshot of the topic, fixed when taken."""
        return topic_sources.topic_snapshot(self.spark, self.topic)

    def archive(self) -> DataFrame:
        """The archived export of decoded tickets."""
        return file_sources.parquet_scan(self.spark, self.archive_path)

    def start_offsets(self) -> DataFrame:
        """Position of every topic partition when the live stream first started."""
        return file_sources.parquet_scan(self.spark, f"{self.base}/stream_start_offsets.parquet")

    def database_rows(self) -> DataFrame:
        """Rows of the database table ``tickets_enriched`` before new appends."""
        return file_sources.parquet_scan(self.spark, f"{self.base}/db_tickets_enriched.parquet")


def _new_messages(tables: TicketTables, work: str) -> DataFrame:
    return topic_sources.topic_stream(
        tables.spark, tables.topic, positions_dir=f"{work}/start_offsets", start_offsets=tables.start_offsets()
    )


# Sources


def topic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retained message of the topic, envelope unchanged."""
    return TicketTables(spark, tables_dir).snapshot()


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages at or after the stream's first-start positions, as a stream sees them."""
    tables = TicketTables(spark, tables_dir)
    work = scratch_dir(spark, "topic_stream")
    query = streams.start_append(_new_messages(tables, work), f"{work}/checkpoints/messages", f"{work}/messages", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{work}/messages")


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message from the earliest offset, as enriched tickets."""
    tables = TicketTables(spark, tables_dir)
    work = scratch_dir(spark, "topic_replay")
    messages = topic_sources.topic_replay(spark, tables.topic)
    query = streams.stream_enriched(messages, f"{work}/checkpoints/enriched", f"{work}/enriched", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{work}/enriched")


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived export, as stored."""
    return TicketTables(spark, tables_dir).archive()


# Decoding and enrichment


def payload_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload as UTF-8 text, for a first look at what producers send."""
    return decode.payload_to_text(TicketTables(spark, tables_dir).snapshot())


def parse_ticket_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload decoded into one ``data`` struct of the six ticket fields."""
    return decode.parse_ticket_json(TicketTables(spark, tables_dir).snapshot())


def flatten_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six ticket fields of every message as flat columns."""
    return decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot())


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded tickets with ``created_at_ts``, the creation time in UTC."""
    return timeparse.parse_created_at(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))


def route_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded tickets with ``equipe_support`` under the four-way rule."""
    return routing.route_team(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))


def route_team_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded tickets with ``support_team`` under the database stream's three-way rule."""
    return routing.route_team_compact(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))


def enrich_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched ticket table the batch job exports and the streams emit."""
    return enrich.enrich_tickets(TicketTables(spark, tables_dir).snapshot())


def enrich_tickets_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched tickets in the layout of the database table ``tickets_enriched``."""
    return enrich.enrich_tickets_compact(TicketTables(spark, tables_dir).snapshot())


def ticket_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched tickets with ``jour``, their UTC creation day."""
    return timeparse.ticket_day(enrich.enrich_tickets(TicketTables(spark, tables_dir).snapshot()))


def ticket_day_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived tickets with ``jour`` parsed from ``created_at``, as the archive has no parsed time."""
    return timeparse.ticket_day_fallback(TicketTables(spark, tables_dir).archive())


def encode_ticket_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived tickets with ``value``, their payload as a producer would send it."""
    return encode_rows(TicketTables(spark, tables_dir).archive())


def decode_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per decode outcome: null payload, undecoded, no or bad date, ok."""
    return reports.decode_quality_report(enrich.decode_with_payload(TicketTables(spark, tables_dir).snapshot()))


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages by delay between creation and send time."""
    snapshot = TicketTables(spark, tables_dir).snapshot()
    data = decode.ticket_struct(decode.payload_text(F.col("value")))
    created = timeparse.created_at_timestamp(data.getField("created_at")).alias("created_at_ts")
    return reports.arrival_lag_report(snapshot.select("timestamp", created))


def producer_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads, messages and producer retries by UTC day of first send."""
    return reports.producer_retry_report(TicketTables(spark, tables_dir).snapshot())


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, messages and missing offsets of every topic partition."""
    return reports.offset_gaps(TicketTables(spark, tables_dir).snapshot())


def producer_retry_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and producer retries of every topic partition."""
    return history.producer_retry_window(TicketTables(spark, tables_dir).snapshot())


# Reports


def arrival_surge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrivals of every team against its usual volume for that weekday."""
    data = decode.ticket_struct(decode.payload_text(F.col("value")))
    sent = TicketTables(spark, tables_dir).snapshot().select("timestamp", data.getField("type_demande").alias("type_demande"))
    return history.arrival_surge_report(routing.route_team(sent))


def request_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets grouped by the problem their request text describes."""
    return themes.request_themes(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))


def repeat_contact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of tickets from clients who had written to the same team in the week before."""
    tables = TicketTables(spark, tables_dir)
    tickets = history.distinct_tickets(decode.flatten_ticket(tables.snapshot()), tables.archive(), tables.database_rows())
    return history.repeat_contact_report(tickets)


def tickets_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket volume per exact request type."""
    return reports.tickets_by_type(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))


def tickets_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket volume per exact priority label."""
    return reports.tickets_by_priority(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))


def tickets_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload per team under the four-way rule."""
    return reports.tickets_by_team(enrich.enrich_tickets(TicketTables(spark, tables_dir).snapshot()))


def tickets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume by UTC creation day."""
    enriched = enrich.enrich_tickets(TicketTables(spark, tables_dir).snapshot())
    return reports.tickets_by_day(timeparse.ticket_day(enriched))


def tickets_by_day_and_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily workload of every support team."""
    enriched = enrich.enrich_tickets(TicketTables(spark, tables_dir).snapshot())
    return reports.tickets_by_day_and_team(timeparse.ticket_day(enriched))


def tickets_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket volume per client."""
    return reports.tickets_by_client(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))


def tickets_by_support_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload per team under the database stream's three-way rule."""
    return reports.tickets_by_support_team(enrich.enrich_tickets_compact(TicketTables(spark, tables_dir).snapshot()))


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest clients, highest count first."""
    return reports.top_clients(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))


def ticket_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty enriched tickets, printed and returned, for a quick look."""
    return reports.ticket_preview(enrich.enrich_tickets(TicketTables(spark, tables_dir).snapshot()))


# Batch jobs


def batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main batch job; returns its five reports stacked."""
    tables = TicketTables(spark, tables_dir)
    return batch.batch_report(tables.snapshot(), scratch_dir(spark, "batch_report"))


def batch_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short batch job: preview and count by type."""
    return batch.batch_type_report(TicketTables(spark, tables_dir).snapshot())


def report_from_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post-analysis of the archived export; returns its five reports stacked."""
    tables = TicketTables(spark, tables_dir)
    return batch.report_from_parquet(spark, tables.archive_path, scratch_dir(spark, "report_from_parquet"))


def report_from_enriched_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the enriched snapshot, then run the post-analysis on it."""
    tables = TicketTables(spark, tables_dir)
    return batch.report_from_enriched_export(tables.snapshot(), scratch_dir(spark, "report_from_enriched_export"))


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic, archived export and database table merged, every ticket once."""
    tables = TicketTables(spark, tables_dir)
    return batch.ticket_history(tables.snapshot(), [tables.archive(), tables.database_rows()], scratch_dir(spark, "ticket_history"))


def archive_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived export converted to CSV, read back."""
    tables = TicketTables(spark, tables_dir)
    return batch.archive_to_csv(spark, tables.archive_path, scratch_dir(spark, "archive_to_csv"))


# Exports, each read back


def export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched tickets written as Parquet, read back."""
    target = scratch_dir(spark, "export_parquet")
    file_sinks.export_parquet(enrich.enrich_tickets(TicketTables(spark, tables_dir).snapshot()), target)
    return file_sources.parquet_scan(spark, target)


def export_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by-priority report written as JSON Lines, read back with its schema."""
    target = scratch_dir(spark, "export_jsonl")
    by_priority = reports.tickets_by_priority(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))
    file_sinks.export_jsonl(by_priority, target)
    return file_sources.jsonl_scan(spark, target, report_schema("priorite", by_priority.schema["priorite"].dataType))


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by-day report written as CSV with a header, read back with its schema."""
    target = scratch_dir(spark, "export_csv")
    enriched = enrich.enrich_tickets(TicketTables(spark, tables_dir).snapshot())
    by_day = reports.tickets_by_day(timeparse.ticket_day(enriched))
    file_sinks.export_csv(by_day, target)
    return file_sources.csv_scan(spark, target, report_schema("jour", by_day.schema["jour"].dataType))


def jsonl_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by-type report written as JSON Lines and read back with an explicit schema."""
    target = scratch_dir(spark, "jsonl_scan")
    by_type = reports.tickets_by_type(decode.flatten_ticket(TicketTables(spark, tables_dir).snapshot()))
    file_sinks.export_jsonl(by_type, target)
    return file_sources.jsonl_scan(spark, target, report_schema("type_demande", by_type.schema["type_demande"].dataType))


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every archived ticket to a new file-backed topic; return what was added."""
    target = Topic.files(TOPIC_NAME, scratch_dir(spark, "topic_publish"))
    return publish_rows(TicketTables(spark, tables_dir).archive(), target)


# Streams


def stream_raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New messages' payloads as text, from a stream started at the saved positions."""
    tables = TicketTables(spark, tables_dir)
    work = scratch_dir(spark, "stream_raw_text")
    query = streams.stream_raw_text(_new_messages(tables, work), f"{work}/checkpoints/raw", f"{work}/raw", fmt="parquet", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    return spark.read.schema("value string").parquet(f"{work}/raw")


def stream_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New messages' enriched tickets, each once, from a stream."""
    tables = TicketTables(spark, tables_dir)
    work = scratch_dir(spark, "stream_enriched")
    query = streams.stream_enriched(_new_messages(tables, work), f"{work}/checkpoints/enriched", f"{work}/enriched", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{work}/enriched")


COUNTS_SCHEMA = "type_demande string, nb_tickets bigint"


def stream_count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running count by type of new messages, as the stream's last complete table."""
    tables = TicketTables(spark, tables_dir)
    work = scratch_dir(spark, "stream_count_by_type")
    query = streams.stream_count_by_type(_new_messages(tables, work), f"{work}/checkpoints/count_by_type", f"{work}/counts", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    return streams.read_complete_table(spark, f"{work}/counts", COUNTS_SCHEMA)


def stream_decode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running decode quality of new messages, as the stream's last complete table."""
    tables = TicketTables(spark, tables_dir)
    work = scratch_dir(spark, "stream_decode_quality")
    query = streams.stream_decode_quality(_new_messages(tables, work), f"{work}/checkpoints/quality", f"{work}/quality", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    return streams.read_complete_table(spark, f"{work}/quality", "category string, nb_messages bigint")


def stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows and running counts over one stream; returns the final counts."""
    tables = TicketTables(spark, tables_dir)
    work = scratch_dir(spark, "stream_monitor")
    running = streams.stream_monitor(_new_messages(tables, work), f"{work}/enriched", f"{work}/counts", f"{work}/checkpoints", trigger=AVAILABLE_NOW)
    streams.await_queries(running)
    return streams.read_complete_table(spark, f"{work}/counts", COUNTS_SCHEMA)


def stream_batch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appender's log, one line per micro-batch: batch id and rows written.

    The appender here writes to a Parquet table in the working folder, so
    the log can be produced without a database; with a database the same
    appender runs through ``guichet.streaming.stream_to_jdbc``.
    """
    tables = TicketTables(spark, tables_dir)
    work = scratch_dir(spark, "stream_batch_log")
    table = f"{work}/tickets_enriched"

    def append_rows(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("append").parquet(table)

    compact = enrich.enrich_tickets_compact(_new_messages(tables, work))
    query = streams.start_batch_appender(compact, f"{work}/checkpoints/appender", append_rows, log_path=f"{work}/batch_log", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    return spark.read.schema(streams.batch_log_schema()).parquet(f"{work}/batch_log").select("batch_id", "nb_rows")


def stream_clean_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket of the topic once, from a stream that leaves out producer retries and undecodable messages."""
    work = scratch_dir(spark, "stream_clean_ingest")
    query = clean_ingest.stream_clean_ingest(topic_sources.topic_replay(spark, TicketTables(spark, tables_dir).topic), work, AVAILABLE_NOW)
    streams.await_queries([query])
    return clean_ingest.clean_tickets(spark, work)
