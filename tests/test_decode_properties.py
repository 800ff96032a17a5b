"""Spark's decoding against a plain-Python decoder, on generated payloads."""

from __future__ import annotations

import datetime
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from guichet.functions import decode, timeparse
from tests.fixtures import envelope_rows, messages

INT_FIELDS = ("ticket_id", "client_id")
TEXT_FIELDS = ("created_at", "demande", "type_demande", "priorite")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$")


def python_decode(payload: str | None) -> tuple:
    """The decoding rules, stated directly."""
    if payload is None:
        return (None,) * 6
    try:
        obj = json.loads(payload)
    except ValueError:
        return (None,) * 6
    if not isinstance(obj, dict):
        return (None,) * 6
    row = []
    for name in INT_FIELDS:
        value = obj.get(name)
        ok = isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31
        row.append(value if ok else None)
    for name in TEXT_FIELDS:
        value = obj.get(name)
        if value is None or isinstance(value, str):
            row.append(value)
        elif isinstance(value, bool):
            row.append("true" if value else "false")
        elif isinstance(value, int):
            row.append(str(value))
        else:
            row.append(json.dumps(value, separators=(",", ":"), ensure_ascii=False))
    return tuple(row)


def python_created_at(text: str | None) -> datetime.datetime | None:
    if text is None:
        return None
    match = ISO.match(text)
    if not match:
        return None
    date, hours_minutes, seconds, zone = match.groups()
    canonical = f"{date}T{hours_minutes or '00:00'}{seconds or ':00'}{'+00:00' if zone in (None, 'Z') else zone}"
    try:
        return datetime.datetime.fromisoformat(canonical).astimezone(datetime.timezone.utc)
    except ValueError:
        return None


texts = st.one_of(
    st.text(max_size=30),
    st.sampled_from(["technique", "Technique", " technique", "", "facturation", "compte", "haute", "urgente", "é😡\n\t\"'\\"]),
)
created = st.one_of(
    st.sampled_from(["2026-10-03T23:30:00+01:00", "2026-11-31T10:00:00", "16/09/2026 18:21", "", "2026-09-04", "2026-09-04 10:00:00Z"]),
    st.builds(
        lambda d, h, m, s, frac, sep, zone: f"{d.isoformat()}{sep}{h:02d}:{m:02d}:{s:02d}{frac}{zone}",
        st.dates(min_value=datetime.date(1990, 1, 1), max_value=datetime.date(2090, 12, 31)),
        st.integers(0, 23), st.integers(0, 59), st.integers(0, 59),
        st.sampled_from(["", ".5", ".123456", ".1234567"]),
        st.sampled_from(["T", " "]),
        st.sampled_from(["", "Z", "+01:00", "-02:30", "+0100"]),
    ),
)
ints = st.one_of(st.integers(-(2**31), 2**31 - 1), st.integers(2**31, 2**40), st.integers(-(2**40), -(2**31) - 1))
values = {
    "int": ints,
    "quoted": ints.map(str),
    "bool": st.booleans(),
    "null": st.none(),
    "nested": st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 9), max_size=2),
    "list": st.lists(st.integers(0, 9), max_size=3),
}


@st.composite
def payloads(draw) -> str | None:
    kind = draw(st.sampled_from(["object", "object", "object", "array", "junk", "null"]))
    if kind == "null":
        return None
    if kind == "junk":
        return draw(st.sampled_from(["not json", "{", '{"ticket_id": 1', "[]", "5", '"x"', "{}", '{"TICKET_ID":7}', "   "]))
    obj = {}
    for name in INT_FIELDS:
        choice = draw(st.sampled_from(["int", "int", "quoted", "bool", "null", "missing"]))
        if choice != "missing":
            obj[name] = draw(values[choice])
    for name in TEXT_FIELDS:
        choice = draw(st.sampled_from(["text", "text", "int", "bool", "null", "nested", "list", "missing"]))
        if choice == "missing":
            continue
        if choice == "text":
            obj[name] = draw(created if name == "created_at" else texts)
        else:
            obj[name] = draw(values[choice])
    if draw(st.booleans()):
        obj["canal"] = draw(texts)
    keys = list(obj)
    order = draw(st.permutations(keys))
    text = json.dumps({k: obj[k] for k in order}, ensure_ascii=draw(st.booleans()))
    return "[" + text + "]" if kind == "array" else text


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=1, max_size=60))
def test_decoding_matches_python(spark, batch):
    df = messages(spark, envelope_rows(batch))
    got = timeparse.parse_created_at(decode.flatten_ticket(df)).collect()
    for payload, row in zip(batch, got):
        want = python_decode(payload)
        assert tuple(row)[:6] == want, payload
        stamp = row.created_at_ts
        expected = python_created_at(want[2])
        if expected is None:
            assert stamp is None, want[2]
        else:
            assert stamp is not None, want[2]
            assert stamp.replace(tzinfo=datetime.timezone.utc) == expected, want[2]


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=0, max_size=80), st.integers(1, 4))
def test_report_laws(spark, batch, copies):
    from guichet.functions import enrich
    from guichet.operators import reports

    rows = []
    for partition in range(copies):
        rows += envelope_rows(batch, partition=partition)
    enriched = timeparse.ticket_day(enrich.enrich_tickets(messages(spark, rows)))
    split = reports.split_reports(reports.report_counts(enriched))
    for name in ("tickets_by_type", "tickets_by_priority", "tickets_by_team", "tickets_by_day"):
        assert sum(r.nb_tickets for r in split[name].collect()) == len(rows), name
    by_type = {r.type_demande: r.nb_tickets for r in split["tickets_by_type"].collect()}
    by_team = {r.equipe_support: r.nb_tickets for r in split["tickets_by_team"].collect()}
    for label, team in (("technique", "Equipe Technique"), ("facturation", "Equipe Facturation"), ("compte", "Equipe Compte")):
        assert by_team.get(team, 0) == by_type.get(label, 0)
    top = [(r.client_id, r.nb_tickets) for r in split["top_clients"].collect()]
    every = sorted(((r.client_id, r.nb_tickets) for r in reports.tickets_by_client(enriched).collect()),
                   key=lambda p: (-p[1], p[0] is None, p[0] or 0))
    assert top == every[:10]


def test_parse_ticket_json_on_every_message_of_the_odd_tables(spark, tables_root):
    import os

    from guichet.plans import table_jobs

    base = os.path.join(tables_root, "odd")
    payloads = [None if r.value is None else bytes(r.value).decode("utf-8") for r in
                table_jobs.TicketTables(spark, base).snapshot().select("offset", "partition", "value").orderBy("partition", "offset").collect()]
    snapshot = table_jobs.TicketTables(spark, base).snapshot().orderBy("partition", "offset")
    rows = decode.parse_ticket_json(snapshot).collect()
    assert len(rows) == len(payloads)
    for payload, row in zip(payloads, rows):
        got = (None,) * 6 if row.data is None else tuple(row.data)
        assert got == python_decode(payload), payload
