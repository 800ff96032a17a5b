"""Physical plans: no Python in the hot path, pushdown and pruning at the scan."""

from __future__ import annotations

import os

import pytest

from guichet.plans import table_jobs as jobs

LAZY_JOBS = [
    jobs.topic_snapshot, jobs.payload_to_text, jobs.parse_ticket_json, jobs.flatten_ticket, jobs.parse_created_at,
    jobs.route_team, jobs.route_team_compact, jobs.enrich_tickets, jobs.enrich_tickets_compact, jobs.ticket_day,
    jobs.ticket_day_fallback, jobs.encode_ticket_json, jobs.decode_quality_report, jobs.arrival_lag_report,
    jobs.topic_offset_gaps, jobs.producer_retry_report, jobs.tickets_by_type, jobs.tickets_by_priority,
    jobs.tickets_by_team, jobs.tickets_by_day, jobs.tickets_by_day_and_team, jobs.tickets_by_client,
    jobs.tickets_by_support_team, jobs.top_clients, jobs.parquet_scan,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[job.__name__ for job in LAZY_JOBS])
def test_no_python_evaluation(spark, tables_root, job):
    plan = _plan(job(spark, os.path.join(tables_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("job", [jobs.tickets_by_type, jobs.top_clients, jobs.tickets_by_priority])
def test_single_field_reports_prune_the_scan(spark, tables_root, job):
    df = job(spark, os.path.join(tables_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,client_tickets)" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("key" not in line.split("ReadSchema:")[1] for line in scans)
    assert all("timestampType" not in line.split("ReadSchema:")[1] for line in scans)
