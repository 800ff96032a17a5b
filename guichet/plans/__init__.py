"""End-to-end jobs: batch reports, post-analysis of exports, database variants."""

from guichet.plans.batch import (
    archive_to_csv,
    batch_report,
    batch_to_jdbc,
    batch_type_report,
    report_from_enriched_export,
    report_from_parquet,
    reports_from_export,
    ticket_history,
)
from guichet.plans.incremental import incremental_report, lost_messages

__all__ = [
    "archive_to_csv",
    "batch_report",
    "batch_to_jdbc",
    "batch_type_report",
    "incremental_report",
    "lost_messages",
    "report_from_enriched_export",
    "report_from_parquet",
    "reports_from_export",
    "ticket_history",
]
