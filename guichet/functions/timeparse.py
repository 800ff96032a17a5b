"""Creation time and calendar day of a ticket, independent of the session time zone.

``created_at`` is ISO-8601 text written by the producer: a date, or a date and a
time separated by ``T`` or a space, with an optional fraction of up to six
digits and an optional ``Z`` or ``+hh:mm`` offset. Text without an offset is
read as UTC. Anything else, impossible dates included, gives null and never an
error, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted shape of created_at, with groups: date, hours and minutes, seconds
# with their fraction, zone. A zone may only follow a time.
ISO_DATE_TIME = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\z"
# The producers' usual form: a full time with seconds and no zone.
_ZONELESS_WITH_SECONDS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_MICROS_PER_DAY = 86_400_000_000


def created_at_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; text without an offset is UTC.

    Accepted text is rebuilt as ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` followed by
    its zone, ``Z`` when it has none, and then cast. The cast always sees an
    explicit zone, so the instant does not depend on
    ``spark.sql.session.timeZone``; impossible dates give null. The usual
    form only needs ``Z`` appended, which costs one pattern match per row;
    the other forms are taken apart by their pattern groups.
    """

    def group(index: int) -> Column:
        return F.regexp_extract(text, ISO_DATE_TIME, index)

    hours_minutes, seconds, zone = group(2), group(3), group(4)
    canonical = F.concat(
        group(1),
        F.lit("T"),
        F.when(hours_minutes == "", F.lit("00:00")).otherwise(hours_minutes),
        F.when(seconds == "", F.lit(":00")).otherwise(seconds),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return (
        F.when(text.rlike(_ZONELESS_WITH_SECONDS), F.concat(text, F.lit("Z")).try_cast("timestamp"))
        .when(text.rlike(ISO_DATE_TIME), canonical.try_cast("timestamp"))
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros, day = F.unix_micros(ts), F.lit(_MICROS_PER_DAY)
    # Whole numbers throughout: a double would round far-future times up to the next day.
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def parse_created_at(df: DataFrame, out: str = "created_at_ts", text: str = "created_at") -> DataFrame:
    """Add ``out``, the timestamp parsed from ``text``, keeping the text column."""
    return df.withColumn(out, created_at_timestamp(F.col(text)))


def ticket_day(df: DataFrame, ts: str = "created_at_ts", out: str = "jour") -> DataFrame:
    """Add ``jour``, the UTC date of the parsed creation time (null when it is null)."""
    return df.withColumn(out, utc_date(F.col(ts)))


def ticket_day_fallback(df: DataFrame, ts: str = "created_at_ts", text: str = "created_at", out: str = "jour") -> DataFrame:
    """Add ``jour`` to an export that may lack the parsed time column.

    The choice is made once for the whole input, by the presence of the
    column: an export with ``created_at_ts`` takes the day from it even where
    it is null; one without parses ``created_at`` instead.
    """
    if ts in df.columns:
        return df.withColumn(out, utc_date(F.col(ts)))
    return df.withColumn(out, utc_date(created_at_timestamp(F.col(text))))
