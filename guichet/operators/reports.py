"""Count reports over tickets.

Every report is ``COUNT(*)`` per group: duplicates (producer retries) count,
and a null key is a group of its own, so each report sums to the number of
input rows. Spark runs them as a partial aggregation in every task followed
by a small final one, which also absorbs hot keys such as one very busy
client: each task ships at most one row per distinct key.

``report_counts`` computes all five reports of the batch jobs in one scan,
and ``split_reports`` turns its small result back into typed reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.functions.decode import payload_text, ticket_struct
from guichet.functions.schema import TICKET_FIELDS
from guichet.functions.timeparse import ticket_day_fallback, utc_date

COUNT = "nb_tickets"
DEFAULT_TOP_K = 10
DEFAULT_PREVIEW_ROWS = 20

# Report name -> key column, in the order the batch jobs write them.
REPORT_KEYS: dict[str, str] = {
    "tickets_by_type": "type_demande",
    "tickets_by_priority": "priorite",
    "tickets_by_team": "equipe_support",
    "tickets_by_day": "jour",
    "tickets_by_client": "client_id",
}
# The five reports of a batch run: four full reports and the top clients.
REPORT_NAMES: tuple[str, ...] = (
    "tickets_by_type",
    "tickets_by_priority",
    "tickets_by_team",
    "tickets_by_day",
    "top_clients",
)
_KEY_TYPES = {"jour": "date", "client_id": "int"}

# Classes of the delay between a ticket's creation and its send time, tested in
# this order, with their upper bounds in seconds.
ARRIVAL_LAG_CLASSES: tuple[tuple[str, int | None], ...] = (
    ("unparsed", None),
    ("sent_before_created", 0),
    ("within_1h", 3_600),
    ("within_1d", 86_400),
    ("within_7d", 7 * 86_400),
    ("later", None),
)

# Decode outcome of a message, tested in this order.
DECODE_CATEGORIES: tuple[str, ...] = ("null_payload", "undecoded", "no_created_at", "bad_created_at", "ok")


def count_by(df: DataFrame, key: str) -> DataFrame:
    """``key, nb_tickets``: rows per distinct value of ``key``, null included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(COUNT))


def tickets_by_type(tickets: DataFrame) -> DataFrame:
    """Volume per exact ``type_demande`` value."""
    return count_by(tickets, "type_demande")


def tickets_by_priority(tickets: DataFrame) -> DataFrame:
    """Volume per exact ``priorite`` label; labels are never ranked."""
    return count_by(tickets, "priorite")


def tickets_by_team(enriched: DataFrame) -> DataFrame:
    """Workload per ``equipe_support`` (four-way rule)."""
    return count_by(enriched, "equipe_support")


def tickets_by_support_team(compact: DataFrame) -> DataFrame:
    """Workload per ``support_team`` (three-way rule of the database stream)."""
    return count_by(compact, "support_team")


def tickets_by_day(tickets: DataFrame) -> DataFrame:
    """Daily volume by UTC creation day; days without tickets are absent.

    Uses ``jour`` when present, otherwise derives it as ``ticket_day_fallback``
    does. Tickets without a usable creation time form the null day.
    """
    with_day = tickets if "jour" in tickets.columns else ticket_day_fallback(tickets)
    return count_by(with_day, "jour")


def tickets_by_day_and_team(tickets: DataFrame) -> DataFrame:
    """``jour, equipe_support, nb_tickets``: daily workload of every team.

    Days without tickets for a team are absent; the null day holds tickets
    without a usable creation time.
    """
    with_day = tickets if "jour" in tickets.columns else ticket_day_fallback(tickets)
    return with_day.groupBy("jour", "equipe_support").agg(F.count(F.lit(1)).alias(COUNT))


def tickets_by_client(tickets: DataFrame) -> DataFrame:
    """Volume per ``client_id``; ids outside the usual range are kept as they are."""
    return count_by(tickets, "client_id")


def top_clients(tickets_or_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` busiest clients, highest count first.

    Ties are broken by ``client_id`` ascending with the null group last, so
    the set of rows is fixed even when ranks ``k`` and ``k + 1`` tie. Accepts
    tickets or per-client counts. Sort and limit stay adjacent, so Spark plans
    a per-task top-k (``TakeOrderedAndProject``) rather than a global sort.
    """
    counts = tickets_or_counts if COUNT in tickets_or_counts.columns else tickets_by_client(tickets_or_counts)
    return counts.orderBy(F.col(COUNT).desc(), F.col("client_id").asc_nulls_last()).limit(k)


def ticket_preview(df: DataFrame, n: int = DEFAULT_PREVIEW_ROWS, show: bool = True) -> DataFrame:
    """Print ``n`` whole rows on the console and return ``n`` rows.

    No order is defined: Spark reads only as many partitions as it needs.
    """
    if show:
        df.show(n, truncate=False)
    return df.limit(n)


def decode_quality_report(decoded: DataFrame) -> DataFrame:
    """``category, nb_messages``: how well each message decoded.

    ``decoded`` holds the payload ``value``, the six ticket fields and
    ``created_at_ts``. All five categories are always present, zero when
    empty. One global aggregation: each task sends five partial counts.
    """
    fields = [F.col(name) for name in TICKET_FIELDS]
    all_null = F.lit(True)
    for field in fields:
        all_null = all_null & field.isNull()
    category = (
        F.when(F.col("value").isNull(), F.lit("null_payload"))
        .when(all_null, F.lit("undecoded"))
        .when(F.col("created_at").isNull(), F.lit("no_created_at"))
        .when(F.col("created_at_ts").isNull(), F.lit("bad_created_at"))
        .otherwise(F.lit("ok"))
    )
    return _stacked_counts(decoded.select(category.alias("category")), "category", DECODE_CATEGORIES, "nb_messages")


def report_counts(tickets: DataFrame) -> DataFrame:
    """``report, key, nb_tickets`` for the four full reports and the client counts.

    One scan: every ticket yields one (report, key) pair per report, which the
    partial aggregation folds at once, so the shuffle carries at most one row
    per task and distinct key. ``tickets`` needs ``type_demande``,
    ``priorite``, ``equipe_support``, ``client_id`` and ``jour``. Keys become
    text: days as yyyy-MM-dd, ids in decimal, null stays null.
    """
    stack_args = [F.lit(len(REPORT_KEYS))]
    for name, key in REPORT_KEYS.items():
        stack_args += [F.lit(name), F.col(key).cast("string")]
    pairs = tickets.select(F.stack(*stack_args).alias("report", "key"))
    return pairs.groupBy("report", "key").agg(F.count(F.lit(1)).alias(COUNT))


def split_reports(counts: DataFrame, k: int = DEFAULT_TOP_K) -> dict[str, DataFrame]:
    """Typed reports from ``report_counts``: the four full ones and ``top_clients``."""
    reports: dict[str, DataFrame] = {}
    for name, key in REPORT_KEYS.items():
        key_col = F.col("key")
        if key in _KEY_TYPES:
            key_col = key_col.cast(_KEY_TYPES[key])
        reports[name] = counts.where(F.col("report") == name).select(key_col.alias(key), F.col(COUNT))
    reports["top_clients"] = top_clients(reports.pop("tickets_by_client"), k)
    return reports


def stack_reports(reports: Mapping[str, DataFrame], names: tuple[str, ...] = REPORT_NAMES) -> DataFrame:
    """Stack reports as ``report, key, nb_tickets`` with the key as text."""
    stacked: DataFrame | None = None
    for name in names:
        report = reports[name]
        key = next(c for c in report.columns if c != COUNT)
        part = report.select(
            F.lit(name).alias("report"),
            F.col(key).cast("string").alias("key"),
            F.col(COUNT).cast("bigint").alias(COUNT),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    if stacked is None:
        raise ValueError("no report to stack")
    return stacked


def _stacked_counts(labels: DataFrame, column: str, names: tuple[str, ...], out: str) -> DataFrame:
    """Rows per label for every one of ``names``, zero included, from one global aggregation."""
    totals = labels.agg(*[F.count(F.when(F.col(column) == name, 1)).alias(name) for name in names])
    stack_args = [F.lit(len(names))]
    for name in names:
        stack_args += [F.lit(name), F.col(name)]
    return totals.select(F.stack(*stack_args).alias(column, out))


def arrival_lag_report(tickets: DataFrame, sent: str = "timestamp", created: str = "created_at_ts") -> DataFrame:
    """``lag_class, nb_messages``: how long after creation messages were sent.

    Late tickets change the counts of days already reported, and producers
    whose clock runs ahead show up as sent before created. Every class is
    listed, zero when empty; one global aggregation.
    """
    lag = F.unix_micros(F.col(sent)) - F.unix_micros(F.col(created))
    label = F.when(F.col(created).isNull(), F.lit("unparsed"))
    for name, bound in ARRIVAL_LAG_CLASSES[1:-1]:
        label = label.when(lag < F.lit(bound * 1_000_000), F.lit(name))
    label = label.otherwise(F.lit(ARRIVAL_LAG_CLASSES[-1][0]))
    names = tuple(name for name, _ in ARRIVAL_LAG_CLASSES)
    return _stacked_counts(tickets.select(label.alias("lag_class")), "lag_class", names, "nb_messages")


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, messages, and offsets missing between.

    A partition whose log lost data has ``missing > 0``. ``(topic, partition,
    offset)`` identifies a message, so counting rows counts offsets, and the
    query is one partial aggregation over two envelope columns: nothing but
    four numbers per task and partition is shuffled. Messages without a
    partition or offset are skipped.
    """
    return (
        messages.where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
        .groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("nb_messages"),
        )
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "nb_messages",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("nb_messages")).alias("missing"),
        )
    )


def producer_retry_report(messages: DataFrame) -> DataFrame:
    """``jour, nb_payloads, nb_messages, nb_retries`` by UTC day of first send.

    A producer retry sends the same bytes again, possibly to another
    partition. Messages whose payload decodes to a ticket are grouped by a
    SHA-256 digest of the exact payload bytes; every copy after the first
    is a retry, counted on the day the first copy was sent. Null and
    undecodable payloads are left out: equal junk is not a retry.

    Only the 32-byte digest and a send time travel through the shuffle, and
    partial aggregation folds a payload repeated many times before it
    does, so a hot payload costs no more than any other.
    """
    data = ticket_struct(payload_text(F.col("value")))
    decoded = F.lit(False)
    for name in TICKET_FIELDS:
        decoded = decoded | data.getField(name).isNotNull()
    copies = (
        messages.where(F.col("value").isNotNull() & decoded)
        .groupBy(F.sha2(F.col("value"), 256).alias("digest"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_sent"))
    )
    return copies.groupBy(utc_date(F.col("first_sent")).alias("jour")).agg(
        F.count(F.lit(1)).alias("nb_payloads"),
        F.sum("copies").alias("nb_messages"),
        F.sum(F.col("copies") - 1).alias("nb_retries"),
    )
