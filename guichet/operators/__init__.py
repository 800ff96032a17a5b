"""Count reports, top-k and previews over ticket DataFrames."""

from guichet.operators.history import arrival_surge_report, distinct_tickets, producer_retry_window, repeat_contact_report
from guichet.operators.reports import (
    REPORT_NAMES,
    arrival_lag_report,
    count_by,
    decode_quality_report,
    offset_gaps,
    producer_retry_report,
    report_counts,
    split_reports,
    stack_reports,
    ticket_preview,
    tickets_by_client,
    tickets_by_day,
    tickets_by_day_and_team,
    tickets_by_priority,
    tickets_by_support_team,
    tickets_by_team,
    tickets_by_type,
    top_clients,
)
from guichet.operators.themes import request_themes

__all__ = [
    "REPORT_NAMES",
    "arrival_lag_report",
    "arrival_surge_report",
    "count_by",
    "decode_quality_report",
    "distinct_tickets",
    "offset_gaps",
    "producer_retry_report",
    "producer_retry_window",
    "repeat_contact_report",
    "report_counts",
    "request_themes",
    "split_reports",
    "stack_reports",
    "ticket_preview",
    "tickets_by_client",
    "tickets_by_day",
    "tickets_by_day_and_team",
    "tickets_by_priority",
    "tickets_by_support_team",
    "tickets_by_team",
    "tickets_by_type",
    "top_clients",
]
