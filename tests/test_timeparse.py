"""Creation time parsing and the UTC day, whatever the session time zone."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from guichet.functions.timeparse import created_at_timestamp, ticket_day_fallback, utc_date

UTC = datetime.timezone.utc

CASES = [
    ("2026-03-20T10:15:30.123456", datetime.datetime(2026, 3, 20, 10, 15, 30, 123456, tzinfo=UTC)),
    ("2026-03-20T23:59:59", datetime.datetime(2026, 3, 20, 23, 59, 59, tzinfo=UTC)),
    ("2026-03-20 08:00:00.5", datetime.datetime(2026, 3, 20, 8, 0, 0, 500000, tzinfo=UTC)),
    ("2026-03-20T23:30:00-02:00", datetime.datetime(2026, 3, 21, 1, 30, tzinfo=UTC)),
    ("2026-10-03T23:30:00+01:00", datetime.datetime(2026, 10, 3, 22, 30, tzinfo=UTC)),
    ("2026-10-03T23:30:00.250000Z", datetime.datetime(2026, 10, 3, 23, 30, 0, 250000, tzinfo=UTC)),
    ("2026-03-21", datetime.datetime(2026, 3, 21, tzinfo=UTC)),
    ("2026-03-20T10:15", datetime.datetime(2026, 3, 20, 10, 15, tzinfo=UTC)),
    ("2026-11-31T10:00:00", None),
    ("2026-02-30", None),
    ("20/03/2026 18:21", None),
    ("", None),
    (None, None),
    ("  2026-03-20", None),
    ("2026", None),
    ("2026-03", None),
    ("2026-03-20T10:15:30.1234567", None),
    ("2026-03-20T10:15:30 UTC", None),
    ("2026-03-20Z", None),
    ("2026-03-20T10:15+01:00", datetime.datetime(2026, 3, 20, 9, 15, tzinfo=UTC)),
    ("2026-03-20T25:00:00", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_created_at_does_not_depend_on_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(text,) for text, _ in CASES], "created_at string")
        got = df.select(
            F.unix_micros(created_at_timestamp(F.col("created_at"))).alias("micros"),
            utc_date(created_at_timestamp(F.col("created_at"))).alias("jour"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (text, want), row in zip(CASES, got):
        if want is None:
            assert row.micros is None, text
            assert row.jour is None, text
        else:
            assert row.micros == int(want.timestamp() * 1_000_000), text
            assert row.jour == want.date(), text


def test_day_of_offset_time_is_the_utc_day(spark):
    df = spark.createDataFrame([("2026-10-03T00:30:00+01:00",)], "created_at string")
    assert df.select(utc_date(created_at_timestamp(F.col("created_at")))).first()[0] == datetime.date(2026, 10, 2)


def test_day_fallback_is_chosen_by_column_presence(spark):
    with_ts = spark.createDataFrame(
        [("2026-03-20T10:00:00", None)], "created_at string, created_at_ts timestamp"
    )
    assert ticket_day_fallback(with_ts).first().jour is None
    without_ts = spark.createDataFrame([("2026-03-20T23:30:00-02:00",)], "created_at string")
    assert ticket_day_fallback(without_ts).first().jour == datetime.date(2026, 3, 21)


def test_line_breaks_and_the_last_day(spark):
    from guichet.functions.timeparse import parse_created_at, ticket_day

    texts = ["2026-03-20\n", "2026-03-20T10:00:00\n", "9999-12-31T23:59:59.999999", "1969-12-31T23:59:59.999999"]
    df = ticket_day(parse_created_at(spark.createDataFrame([(t,) for t in texts], "created_at string")))
    days = {r["created_at"]: r["day"] for r in df.selectExpr("created_at", "string(jour) AS day").collect()}
    assert [days[t] for t in texts] == [None, None, "9999-12-31", "1969-12-31"]
