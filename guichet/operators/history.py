"""Reports that compare tickets over time: retries, repeated contacts, surges, one clean history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.functions.routing import route_team
from guichet.functions.schema import TICKET_FIELDS
from guichet.functions.timeparse import parse_created_at, utc_date
from guichet.operators.runs import first_after_pause

RETRY_SECONDS = 30
REPEAT_DAYS = 7
USUAL_WEEKS = 4


def producer_retry_window(messages: DataFrame, seconds: int = RETRY_SECONDS) -> DataFrame:
    """``topic, partition, nb_messages, nb_retries``: producer retries by the partition that stores them.

    A retry has the same payload bytes as a message of the topic sent at
    most ``seconds`` before it, in any partition. A later copy is a new send,
    so junk repeated far apart gives no retries. Null payloads are never
    retries. Only digests are shuffled.
    """
    sent = messages.where("value is not null").select("topic", "partition", "offset", "timestamp", F.unhex(F.sha2("value", 256)).alias("digest"))
    sends = first_after_pause(sent, ["topic", "digest"], F.col("timestamp"), seconds, ["partition", "offset"])
    new = sends.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("new"))
    stored = messages.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("nb_messages"), F.count("value").alias("filled"))
    retries = F.col("filled") - F.coalesce("new", F.lit(0))
    return stored.join(new, ["topic", "partition"], "left").select("topic", "partition", "nb_messages", retries.alias("nb_retries"))


def arrival_surge_report(messages: DataFrame, weeks: int = USUAL_WEEKS) -> DataFrame:
    """``jour, equipe_support, nb_tickets, usual_tickets, ratio``: daily arrivals against the usual volume.

    ``messages`` holds ``timestamp`` (send time) and ``equipe_support``.
    Usual is the median of the same weekday in the ``weeks`` before, over the
    days with messages; null without any. Later days never change a row.
    """
    daily = messages.groupBy(utc_date(F.col("timestamp")).alias("jour"), "equipe_support").agg(F.count(F.lit(1)).alias("nb_tickets"))
    later = F.explode(F.array(*(F.date_add("jour", 7 * week) for week in range(1, weeks + 1))))
    usual = daily.select(later.alias("jour"), "equipe_support", "nb_tickets").groupBy("jour", "equipe_support").agg(F.median("nb_tickets").alias("usual_tickets"))
    return daily.join(usual, ["jour", "equipe_support"], "left").withColumn("ratio", F.col("nb_tickets") / F.col("usual_tickets"))


def no_ticket():
    """Whether all six ticket fields are null."""
    return reduce(lambda a, b: a & b, (F.col(name).isNull() for name in TICKET_FIELDS))


def distinct_tickets(*sources: DataFrame) -> DataFrame:
    """Every ticket of the sources once, with its time, its team and ``nb_copies``.

    Rows are the same ticket if all six fields are equal, null equalling
    null. Rows of six nulls are left out. Times and teams are derived anew,
    so what a source stored for them doesn't matter. Copies are folded
    before the shuffle.
    """
    rows = reduce(DataFrame.unionByName, (source.select(*TICKET_FIELDS) for source in sources))
    tickets = rows.where(~no_ticket()).groupBy(*TICKET_FIELDS).agg(F.count(F.lit(1)).alias("nb_copies"))
    return route_team(parse_created_at(tickets)).select(*TICKET_FIELDS, "created_at_ts", "equipe_support", "nb_copies")


def repeat_contact_report(tickets: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """``mois, equipe_support, nb_tickets, nb_repeats, repeat_share`` by UTC month of creation.

    A repeat comes from a client who had created another ticket for the same
    team at most ``days`` times 24 hours earlier. Tickets of one instant
    don't make each other repeats. ``tickets`` holds every ticket once;
    those without client or creation time are left out.
    """
    month = F.trunc(utc_date(F.col("created_at_ts")), "month").alias("mois")
    instants = (
        tickets.where("client_id is not null and created_at_ts is not null")
        .groupBy("client_id", "equipe_support", "created_at_ts")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = first_after_pause(instants, ["client_id", "equipe_support"], F.col("created_at_ts"), days * 86_400, ["created_at_ts", "n"])
    counted = instants.select(month, "equipe_support", "n", F.lit(0).cast("long").alias("new")).unionByName(
        first.select(month, "equipe_support", F.lit(0).cast("long").alias("n"), F.col("n").alias("new"))
    )
    totals = counted.groupBy("mois", "equipe_support").agg(F.sum("n").alias("nb_tickets"), F.sum(F.col("n") - F.col("new")).alias("nb_repeats"))
    return totals.withColumn("repeat_share", F.col("nb_repeats") / F.col("nb_tickets"))
