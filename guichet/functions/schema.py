"""Schemas of the ticket data and the two team-routing rules.

The French column names and labels are the data contract shared with the
producers and with downstream readers of the exports; keep them exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The message envelope of a topic, as Spark's Kafka source returns it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The six fields of a ticket payload, all nullable.
TICKET_SCHEMA = T.StructType(
    [
        T.StructField("ticket_id", T.IntegerType(), True),
        T.StructField("client_id", T.IntegerType(), True),
        T.StructField("created_at", T.StringType(), True),
        T.StructField("demande", T.StringType(), True),
        T.StructField("type_demande", T.StringType(), True),
        T.StructField("priorite", T.StringType(), True),
    ]
)

TICKET_FIELDS: tuple[str, ...] = tuple(f.name for f in TICKET_SCHEMA.fields)

# Exported tickets without a parsed time: the six fields plus the stored team.
ARCHIVE_SCHEMA = T.StructType(
    list(TICKET_SCHEMA.fields) + [T.StructField("equipe_support", T.StringType(), True)]
)

# Enriched tickets of the batch jobs and the console streams.
ENRICHED_SCHEMA = T.StructType(
    list(TICKET_SCHEMA.fields)
    + [
        T.StructField("created_at_ts", T.TimestampType(), True),
        T.StructField("equipe_support", T.StringType(), False),
    ]
)

# Four-way routing of the batch jobs: exact request type -> support team.
TEAM_BY_TYPE: dict[str, str] = {
    "technique": "Equipe Technique",
    "facturation": "Equipe Facturation",
    "compte": "Equipe Compte",
}
# Team of every other request type, null included.
DEFAULT_TEAM = "Equipe Generale"

# Three-way routing of the database stream: exact request type -> support team.
COMPACT_TEAM_BY_TYPE: dict[str, str] = {
    "technique": "Equipe Tech",
    "facturation": "Equipe Billing",
}
# Team of every other request type in the database stream, 'compte' and null included.
COMPACT_DEFAULT_TEAM = "Equipe Support"


def report_schema(key: str, key_type: T.DataType) -> T.StructType:
    """Schema of a count report: one key column, then ``nb_tickets``."""
    return T.StructType(
        [T.StructField(key, key_type, True), T.StructField("nb_tickets", T.LongType(), True)]
    )
