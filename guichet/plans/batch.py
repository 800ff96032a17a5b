"""Batch jobs over a topic snapshot or a Parquet export of tickets.

The snapshot is decoded once: the main job writes the enriched tickets as
Parquet first and computes every report from that export, so the topic is
scanned a single time and all outputs describe the same messages. The five
reports come from one scan of the export (``report_counts``), whose small
result is checkpointed to the shared folder and then written out by five
concurrent jobs.

Output layout under the base folder ``out``::

    tickets_enriched_parquet/          enriched tickets, Parquet
    tickets_by_type_json/              by type, JSON Lines
    analyses/tickets_by_priority_json/ by priority, JSON Lines
    analyses/tickets_by_team_json/     by team, JSON Lines
    analyses/tickets_by_day_csv/       by day, CSV with header
    analyses/top_clients_csv/          ten busiest clients, CSV with header
    analyses/post_python/              reports recomputed from an export

Every output is replaced on rerun, and a failed write raises.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.functions.decode import flatten_ticket, payload_text, ticket_struct
from guichet.functions.enrich import enrich_tickets
from guichet.functions.timeparse import ticket_day_fallback
from guichet.operators.history import distinct_tickets, no_ticket
from guichet.operators.reports import (
    DEFAULT_PREVIEW_ROWS,
    DEFAULT_TOP_K,
    report_counts,
    split_reports,
    stack_reports,
    ticket_preview,
    tickets_by_type,
)
from guichet.sinks.files import export_csv, export_jsonl, export_parquet
from guichet.sinks.jdbc import JdbcConnection, jdbc_overwrite, read_jdbc_table
from guichet.sources.paths import scratch_dir
from guichet.sources.files import csv_scan, parquet_scan

# Folder of each output of the main job, relative to its base folder.
BATCH_OUTPUTS = {
    "tickets_enriched": "tickets_enriched_parquet",
    "tickets_by_type": "tickets_by_type_json",
    "tickets_by_priority": "analyses/tickets_by_priority_json",
    "tickets_by_team": "analyses/tickets_by_team_json",
    "tickets_by_day": "analyses/tickets_by_day_csv",
    "top_clients": "analyses/top_clients_csv",
}
# Folder of each output of the post-analysis, relative to its base folder.
POST_ANALYSIS_OUTPUTS = {
    "tickets_by_type": "analyses/post_python/tickets_by_type_from_parquet.json",
    "tickets_by_priority": "analyses/post_python/tickets_by_priority_from_parquet.json",
    "tickets_by_team": "analyses/post_python/tickets_by_team_from_parquet.json",
    "tickets_by_day": "analyses/post_python/tickets_by_day_from_parquet.csv",
    "top_clients": "analyses/post_python/top_clients_from_parquet.csv",
    "tickets_csv": "analyses/post_python/tickets_enriched_csv",
}
_CSV_REPORTS = ("tickets_by_day", "top_clients")


def write_reports(reports: dict[str, DataFrame], out: str, outputs: dict[str, str]) -> None:
    """Write the reports as concurrent Spark jobs; the first failure is raised."""

    def write(name: str) -> None:
        target = f"{out}/{outputs[name]}"
        if name in _CSV_REPORTS:
            export_csv(reports[name], target)
        else:
            export_jsonl(reports[name], target)

    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        for done in [pool.submit(write, name) for name in reports]:
            done.result()


def reports_from_export(stored: DataFrame, k: int = DEFAULT_TOP_K) -> dict[str, DataFrame]:
    """The five reports of a ticket export, from one scan of it.

    The day comes from ``created_at_ts`` when the export has that column and
    from ``created_at`` otherwise; the team is the stored ``equipe_support``.
    The counts are checkpointed to the shared folder: they are small (one
    row per distinct key) and are read five times.
    """
    counts = report_counts(ticket_day_fallback(stored)).checkpoint(eager=True)
    return split_reports(counts, k)


def batch_report(snapshot: DataFrame, out: str, k: int = DEFAULT_TOP_K, show: bool = True) -> DataFrame:
    """The main batch job: enriched tickets and five reports, all exported.

    Returns the reports stacked as ``report, key, nb_tickets``.
    """
    spark = snapshot.sparkSession
    enriched_path = f"{out}/{BATCH_OUTPUTS['tickets_enriched']}"
    export_parquet(enrich_tickets(snapshot), enriched_path)
    stored = spark.read.parquet(enriched_path)
    if show:
        ticket_preview(stored, DEFAULT_PREVIEW_ROWS)
    reports = reports_from_export(stored, k)
    if show:
        by_type = reports["tickets_by_type"]
        by_type.show(by_type.count(), truncate=False)
    write_reports(reports, out, BATCH_OUTPUTS)
    return stack_reports(reports)


def batch_type_report(snapshot: DataFrame, show: bool = True) -> DataFrame:
    """The short batch job: preview twenty enriched tickets, count by type.

    The snapshot's end is fixed when it is created, so the preview and the
    count describe the same messages. The preview reads only the first
    partitions it needs; the count is made once and then shown and returned.
    """
    enriched = enrich_tickets(snapshot)
    if show:
        ticket_preview(enriched, DEFAULT_PREVIEW_ROWS)
    by_type = tickets_by_type(enriched).checkpoint(eager=True)
    if show:
        by_type.show(by_type.count(), truncate=False)
    return by_type


def ticket_history(snapshot: DataFrame, exports: Sequence[DataFrame], out: str) -> DataFrame:
    """Merge the topic and older exports into one table in which every ticket stands once.

    Writes ``history`` and, for messages that hold no ticket, ``quarantine``
    with their payload and topic position, each replaced on rerun. Returns
    the history read back; see ``distinct_tickets`` for its columns.
    """
    spark = snapshot.sparkSession
    export_parquet(undecodable(snapshot), f"{out}/quarantine")
    export_parquet(distinct_tickets(flatten_ticket(snapshot), *exports), f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def undecodable(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, value`` of the messages that hold no ticket."""
    position = ["topic", "partition", "offset", "timestamp", "value"]
    data = ticket_struct(payload_text(F.col("value"))).alias("data")
    return messages.select(*position, data).select(*position, "data.*").where(no_ticket()).select(*position)


def archive_to_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Convert a Parquet ticket export to CSV with a header; return the read-back."""
    archive = parquet_scan(spark, path)
    export_csv(archive, target)
    return csv_scan(spark, target, archive.schema)


def report_from_parquet(spark: SparkSession, path: str, out: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Recompute the five reports from a Parquet export and convert it to CSV.

    A missing export is an error. Outputs go under ``analyses/post_python``;
    the CSV conversion runs alongside the report writes. Returns the reports
    stacked as ``report, key, nb_tickets``.
    """
    stored = parquet_scan(spark, path)
    reports = reports_from_export(stored, k)
    with ThreadPoolExecutor(max_workers=1) as pool:
        conversion = pool.submit(export_csv, stored, f"{out}/{POST_ANALYSIS_OUTPUTS['tickets_csv']}")
        write_reports(reports, out, POST_ANALYSIS_OUTPUTS)
        conversion.result()
    return stack_reports(reports)


def report_from_enriched_export(snapshot: DataFrame, out: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Export the enriched snapshot as Parquet, then run the post-analysis on it.

    The rows returned equal ``batch_report``'s over the same snapshot.
    """
    spark = snapshot.sparkSession
    enriched_path = f"{out}/{BATCH_OUTPUTS['tickets_enriched']}"
    export_parquet(enrich_tickets(snapshot), enriched_path)
    reports = reports_from_export(parquet_scan(spark, enriched_path), k)
    write_reports(reports, out, POST_ANALYSIS_OUTPUTS)
    return stack_reports(reports)


def batch_to_jdbc(snapshot: DataFrame, conn: JdbcConnection) -> DataFrame:
    """Replace ``tickets_enriched_batch`` and ``tickets_by_type_batch``.

    Returns ``tickets_by_type_batch`` read back. The enriched tickets are
    written to the shared folder first, so that both tables agree.
    """
    staged = scratch_dir(snapshot.sparkSession, "tickets-for-database")
    export_parquet(enrich_tickets(snapshot), staged)
    enriched = snapshot.sparkSession.read.parquet(staged)
    jdbc_overwrite(enriched, conn, "tickets_enriched_batch")
    jdbc_overwrite(tickets_by_type(enriched), conn, "tickets_by_type_batch")
    return read_jdbc_table(snapshot.sparkSession, conn, "tickets_by_type_batch")

