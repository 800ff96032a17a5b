"""Exports read back equal to what was written, on generated text."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from guichet.functions.schema import ARCHIVE_SCHEMA
from guichet.sinks import files as sinks
from guichet.sources import files as sources

# Text made up for the tests, rich in separators, quotes, line breaks and spaces.
awkward = st.text(alphabet=st.sampled_from(list('ab ,;"\'\\\n\r\téà😡#|')), max_size=12)
texts = st.one_of(st.none(), awkward, st.text(max_size=8))
ints = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
rows = st.lists(st.tuples(ints, ints, texts, texts, texts, texts, texts.map(lambda t: t or "Equipe Generale")), min_size=1, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])


def _multiset(values):
    return sorted(values, key=repr)


@SETTINGS
@given(rows)
def test_csv_round_trip(spark, batch):
    target = tempfile.mkdtemp(prefix="guichet-csv-")
    sinks.export_csv(spark.createDataFrame(batch, ARCHIVE_SCHEMA), target)
    back = [tuple(r) for r in sources.csv_scan(spark, target, ARCHIVE_SCHEMA).collect()]
    want = [tuple(None if v == "" else v for v in row) for row in batch]
    assert _multiset(back) == _multiset(want)


@SETTINGS
@given(st.lists(st.tuples(texts, st.integers(0, 2**40)), min_size=1, max_size=25))
def test_jsonl_round_trip(spark, batch):
    target = tempfile.mkdtemp(prefix="guichet-jsonl-")
    schema = "type_demande string, nb_tickets bigint"
    sinks.export_jsonl(spark.createDataFrame(batch, schema), target)
    back = [tuple(r) for r in sources.jsonl_scan(spark, target, schema).collect()]
    assert _multiset(back) == _multiset(batch)
