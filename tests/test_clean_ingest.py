"""Tickets stored once, whatever the order and the micro-batches in which messages arrive."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter

import pytest

from guichet.functions.schema import ENVELOPE_SCHEMA
from guichet.sources.topic import Topic, topic_replay
from guichet.streaming import await_queries, clean_tickets, quarantined, stream_clean_ingest
from guichet.streaming.clean_ingest import ingest_batch

START = datetime.datetime(2026, 3, 20, 23, 58, tzinfo=datetime.timezone.utc)


def _messages(rng, count):
    """Made-up tickets sent once to many times, around midnight, and some junk."""
    rows = []
    for offset in range(count):
        at = START + datetime.timedelta(seconds=rng.choice([0, 15, 30, 31]) * rng.randrange(12), microseconds=rng.choice([0, 0, 1]))
        payload = rng.choice([f'{{"ticket_id":{rng.randrange(6)}}}'] * 8 + ["junk", "{}", None])
        rows.append((None, None if payload is None else payload.encode(), "tickets", offset % 3, offset, at, 0))
    return rows


def _expected(rows):
    """Runs of close copies by ticket."""
    sent, runs = {}, Counter()
    for row in rows:
        if row[1] is not None and row[1].startswith(b'{"'):
            sent.setdefault(json.loads(row[1])["ticket_id"], []).append(row[5])
    for ticket, times in sent.items():
        times.sort()
        runs[ticket] = 1 + sum(b - a > datetime.timedelta(seconds=30) for a, b in zip(times, times[1:]))
    return runs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_order_and_split_gives_the_same_tickets(spark, workdir, seed):
    rng = random.Random(seed)
    rows = _messages(rng, 60)
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(1, 60), 4))
    parts = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, 60])]
    for batch_id, part in enumerate(parts):
        batch = spark.createDataFrame(part, ENVELOPE_SCHEMA)
        ingest_batch(batch, batch_id, workdir)
        if batch_id % 2:
            ingest_batch(batch, batch_id, workdir)  # replayed after a failure
    stored = Counter(r["ticket_id"] for r in clean_tickets(spark, workdir).collect())
    assert stored == _expected(rows)
    junk = sorted((r["partition"], r["offset"]) for r in quarantined(spark, workdir).collect())
    assert junk == sorted((row[3], row[4]) for row in rows if row[1] in (None, b"junk", b"{}"))


def test_a_late_message_withdraws_a_stored_ticket(spark, workdir):
    topic_dir, base = f"{workdir}/topic", f"{workdir}/clean"
    row = lambda offset, seconds: (None, b'{"ticket_id":1}', "tickets", 0, offset, START + datetime.timedelta(seconds=seconds), 0)

    def arrive(name, *rows):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{topic_dir}/{name}")
        await_queries([stream_clean_ingest(topic_replay(spark, Topic.files("tickets", topic_dir)), base, {"availableNow": True})])
        return clean_tickets(spark, base).count()

    assert arrive("a", row(0, 0), row(1, 50)) == 2
    assert arrive("b", row(2, 25)) == 1
    assert arrive("c", row(3, 100)) == 2
