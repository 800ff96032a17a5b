"""DuckDB SQL stating what the table jobs return.

Each constant is a complete query over the tables registered as views under
their own names (``ticket_topic``, ``ticket_archive``,
``stream_start_offsets``). The SQL decodes payloads with DuckDB's JSON
functions rather than Spark's, so comparing the two checks the decoding as
well as the counting. Timestamps come out as UTC wall-clock values.

Rules restated here:

* a payload decodes only when it is a JSON object; ints must be JSON
  integers within 32 bits; a non-text value in a text field keeps its JSON
  text; names match exactly;
* ``created_at`` parses when it is an ISO date, or a date-time with an
  optional fraction of up to six digits and an optional ``Z`` or ``+hh:mm``
  offset; without an offset it is UTC;
* teams follow the two routing rules by exact match, null taking the default.
"""

from __future__ import annotations

# Ticket fields of every message of the topic, decoded from the payload.
_DECODED = r"""
  SELECT
    m."topic", m."partition", m."offset", m."timestamp", m.value,
    CASE WHEN json_type(m.j -> '$.ticket_id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(m.j ->> '$.ticket_id' AS INTEGER) END AS ticket_id,
    CASE WHEN json_type(m.j -> '$.client_id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(m.j ->> '$.client_id' AS INTEGER) END AS client_id,
    m.j ->> '$.created_at' AS created_at,
    m.j ->> '$.demande' AS demande,
    m.j ->> '$.type_demande' AS type_demande,
    m.j ->> '$.priorite' AS priorite
  FROM (
    SELECT t.*,
      CASE WHEN json_valid(t.txt) AND json_type(CAST(t.txt AS JSON)) = 'OBJECT'
           THEN CAST(t.txt AS JSON) END AS j
    FROM (
      SELECT "topic", "partition", "offset", "timestamp", value,
             CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
      FROM ticket_topic
    ) t
  ) m
"""

# Parsed creation time as a UTC wall-clock timestamp.
_CREATED_AT_TS = r"""
  CASE WHEN regexp_full_match(created_at,
         '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?')
       THEN CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$')
                 THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ))
                 ELSE TRY_CAST(created_at AS TIMESTAMP) END
  END
"""

_TEAM = r"""
  CASE type_demande
    WHEN 'technique' THEN 'Equipe Technique'
    WHEN 'facturation' THEN 'Equipe Facturation'
    WHEN 'compte' THEN 'Equipe Compte'
    ELSE 'Equipe Generale' END
"""

_COMPACT_TEAM = r"""
  CASE type_demande
    WHEN 'technique' THEN 'Equipe Tech'
    WHEN 'facturation' THEN 'Equipe Billing'
    ELSE 'Equipe Support' END
"""

_TICKET_COLUMNS = "ticket_id, client_id, created_at, demande, type_demande, priorite"

_ENRICHED = f"""
  SELECT {_TICKET_COLUMNS}, {_CREATED_AT_TS} AS created_at_ts, {_TEAM} AS equipe_support
  FROM ({_DECODED}) d
"""

# Messages at or after their partition's first-start position.
_NEW_MESSAGES = """
  SELECT m.*
  FROM ticket_topic m
  LEFT JOIN stream_start_offsets s ON s."topic" = m."topic" AND s."partition" = m."partition"
  WHERE s.start_offset IS NULL OR m."offset" >= s.start_offset
"""

TOPIC_SNAPSHOT_SQL = """
SELECT key, value, "topic", "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM ticket_topic
"""

PAYLOAD_TO_TEXT_SQL = """
SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS json_value FROM ticket_topic
"""

FLATTEN_TICKET_SQL = f"""
SELECT {_TICKET_COLUMNS} FROM ({_DECODED}) d
"""

PARSE_CREATED_AT_SQL = f"""
SELECT {_TICKET_COLUMNS}, {_CREATED_AT_TS} AS created_at_ts FROM ({_DECODED}) d
"""

ROUTE_TEAM_SQL = f"""
SELECT {_TICKET_COLUMNS}, {_TEAM} AS equipe_support FROM ({_DECODED}) d
"""

ROUTE_TEAM_COMPACT_SQL = f"""
SELECT {_TICKET_COLUMNS}, {_COMPACT_TEAM} AS support_team FROM ({_DECODED}) d
"""

ENRICH_TICKETS_SQL = f"""
SELECT {_TICKET_COLUMNS}, created_at_ts, equipe_support FROM ({_ENRICHED}) e
"""

ENRICH_TICKETS_COMPACT_SQL = f"""
SELECT {_TICKET_COLUMNS}, {_CREATED_AT_TS} AS created_ts, {_COMPACT_TEAM} AS support_team
FROM ({_DECODED}) d
"""

TICKET_DAY_SQL = f"""
SELECT {_TICKET_COLUMNS}, created_at_ts, equipe_support, CAST(created_at_ts AS DATE) AS jour
FROM ({_ENRICHED}) e
"""

TICKET_DAY_FALLBACK_SQL = f"""
SELECT {_TICKET_COLUMNS}, equipe_support, CAST({_CREATED_AT_TS} AS DATE) AS jour
FROM ticket_archive
"""

def _decode_quality(decoded: str) -> str:
    """Messages per decode outcome over the decoded rows of ``decoded``."""
    return f"""
WITH labelled AS (
  SELECT CASE
    WHEN value IS NULL THEN 'null_payload'
    WHEN ticket_id IS NULL AND client_id IS NULL AND created_at IS NULL AND demande IS NULL
         AND type_demande IS NULL AND priorite IS NULL THEN 'undecoded'
    WHEN created_at IS NULL THEN 'no_created_at'
    WHEN ({_CREATED_AT_TS}) IS NULL THEN 'bad_created_at'
    ELSE 'ok' END AS category
  FROM ({decoded}) d
),
categories(category) AS (
  VALUES ('null_payload'), ('undecoded'), ('no_created_at'), ('bad_created_at'), ('ok')
)
SELECT c.category, CAST(count(l.category) AS BIGINT) AS nb_messages
FROM categories c LEFT JOIN labelled l ON l.category = c.category
GROUP BY c.category
"""


DECODE_QUALITY_REPORT_SQL = _decode_quality(_DECODED)

TICKETS_BY_TYPE_SQL = f"""
SELECT type_demande, CAST(count(*) AS BIGINT) AS nb_tickets FROM ({_DECODED}) d GROUP BY type_demande
"""

TICKETS_BY_PRIORITY_SQL = f"""
SELECT priorite, CAST(count(*) AS BIGINT) AS nb_tickets FROM ({_DECODED}) d GROUP BY priorite
"""

TICKETS_BY_TEAM_SQL = f"""
SELECT equipe_support, CAST(count(*) AS BIGINT) AS nb_tickets FROM ({_ENRICHED}) e GROUP BY equipe_support
"""

TICKETS_BY_DAY_SQL = f"""
SELECT CAST(created_at_ts AS DATE) AS jour, CAST(count(*) AS BIGINT) AS nb_tickets
FROM ({_ENRICHED}) e GROUP BY 1
"""

TICKETS_BY_DAY_AND_TEAM_SQL = f"""
SELECT CAST(created_at_ts AS DATE) AS jour, equipe_support, CAST(count(*) AS BIGINT) AS nb_tickets
FROM ({_ENRICHED}) e GROUP BY 1, 2
"""

TICKETS_BY_CLIENT_SQL = f"""
SELECT client_id, CAST(count(*) AS BIGINT) AS nb_tickets FROM ({_DECODED}) d GROUP BY client_id
"""

TICKETS_BY_SUPPORT_TEAM_SQL = f"""
SELECT {_COMPACT_TEAM} AS support_team, CAST(count(*) AS BIGINT) AS nb_tickets
FROM ({_DECODED}) d GROUP BY 1
"""

TOP_CLIENTS_SQL = f"""
SELECT client_id, nb_tickets FROM ({TICKETS_BY_CLIENT_SQL}) c
ORDER BY nb_tickets DESC, client_id ASC NULLS LAST LIMIT 10
"""


def _stacked_reports(tickets: str) -> str:
    """The five reports of ``tickets`` (with ``jour``) stacked as report, key, nb_tickets."""
    return f"""
WITH t AS ({tickets}),
by_client AS (SELECT client_id, count(*) AS n FROM t GROUP BY client_id)
SELECT 'tickets_by_type' AS report, type_demande AS key, CAST(count(*) AS BIGINT) AS nb_tickets FROM t GROUP BY 2
UNION ALL
SELECT 'tickets_by_priority', priorite, CAST(count(*) AS BIGINT) FROM t GROUP BY 2
UNION ALL
SELECT 'tickets_by_team', equipe_support, CAST(count(*) AS BIGINT) FROM t GROUP BY 2
UNION ALL
SELECT 'tickets_by_day', strftime(jour, '%Y-%m-%d'), CAST(count(*) AS BIGINT) FROM t GROUP BY jour
UNION ALL
SELECT 'top_clients', CAST(client_id AS VARCHAR), CAST(n AS BIGINT)
FROM (SELECT * FROM by_client ORDER BY n DESC, client_id ASC NULLS LAST LIMIT 10) top
"""


BATCH_REPORT_SQL = _stacked_reports(
    f"SELECT type_demande, priorite, equipe_support, client_id, CAST(created_at_ts AS DATE) AS jour FROM ({_ENRICHED}) e"
)

REPORT_FROM_PARQUET_SQL = _stacked_reports(
    f"SELECT type_demande, priorite, equipe_support, client_id, CAST({_CREATED_AT_TS} AS DATE) AS jour FROM ticket_archive"
)

PARQUET_SCAN_SQL = f"""
SELECT {_TICKET_COLUMNS}, equipe_support FROM ticket_archive
"""

# CSV does not tell empty text from null: both read back as null.
ARCHIVE_TO_CSV_SQL = """
SELECT ticket_id, client_id, NULLIF(created_at, '') AS created_at, NULLIF(demande, '') AS demande,
       NULLIF(type_demande, '') AS type_demande, NULLIF(priorite, '') AS priorite,
       NULLIF(equipe_support, '') AS equipe_support
FROM ticket_archive
"""

TOPIC_STREAM_SQL = f"""
SELECT key, value, "topic", "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM ({_NEW_MESSAGES}) n
"""

_NEW_DECODED = _DECODED.replace("FROM ticket_topic", f"FROM ({_NEW_MESSAGES}) n")

STREAM_RAW_TEXT_SQL = f"""
SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS value FROM ({_NEW_MESSAGES}) n
"""

STREAM_ENRICHED_SQL = f"""
SELECT {_TICKET_COLUMNS}, {_CREATED_AT_TS} AS created_at_ts, {_TEAM} AS equipe_support
FROM ({_NEW_DECODED}) d
"""

STREAM_COUNT_BY_TYPE_SQL = f"""
SELECT type_demande, CAST(count(*) AS BIGINT) AS nb_tickets FROM ({_NEW_DECODED}) d GROUP BY type_demande
"""

_LAG_US = 'epoch_us(d."timestamp") - epoch_us(d.created_at_ts)'

ARRIVAL_LAG_REPORT_SQL = f"""
WITH p AS (
  SELECT "timestamp",
    CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
         THEN CAST(txt AS JSON) ->> '$.created_at' END AS created_at
  FROM (SELECT "timestamp", CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM ticket_topic) r
),
d AS (SELECT "timestamp", {_CREATED_AT_TS} AS created_at_ts FROM p),
labelled AS (
  SELECT CASE
    WHEN created_at_ts IS NULL THEN 'unparsed'
    WHEN {_LAG_US} < 0 THEN 'sent_before_created'
    WHEN {_LAG_US} < 3600000000 THEN 'within_1h'
    WHEN {_LAG_US} < 86400000000 THEN 'within_1d'
    WHEN {_LAG_US} < 604800000000 THEN 'within_7d'
    ELSE 'later' END AS lag_class
  FROM d
),
classes(lag_class) AS (
  VALUES ('unparsed'), ('sent_before_created'), ('within_1h'), ('within_1d'), ('within_7d'), ('later')
)
SELECT c.lag_class, CAST(count(l.lag_class) AS BIGINT) AS nb_messages
FROM classes c LEFT JOIN labelled l ON l.lag_class = c.lag_class
GROUP BY c.lag_class
"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT "topic", "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(count(*) AS BIGINT) AS nb_messages,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM ticket_topic
WHERE "partition" IS NOT NULL AND "offset" IS NOT NULL
GROUP BY "topic", "partition"
"""

PRODUCER_RETRY_REPORT_SQL = f"""
WITH copies AS (
  SELECT value, CAST(count(*) AS BIGINT) AS copies, min("timestamp") AS first_sent
  FROM ({_DECODED}) d
  WHERE value IS NOT NULL
    AND NOT (ticket_id IS NULL AND client_id IS NULL AND created_at IS NULL AND demande IS NULL
             AND type_demande IS NULL AND priorite IS NULL)
  GROUP BY value
)
SELECT CAST(timezone('UTC', first_sent) AS DATE) AS jour,
       CAST(count(*) AS BIGINT) AS nb_payloads,
       CAST(sum(copies) AS BIGINT) AS nb_messages,
       CAST(sum(copies - 1) AS BIGINT) AS nb_retries
FROM copies GROUP BY 1
"""

STREAM_DECODE_QUALITY_SQL = _decode_quality(_NEW_DECODED)

# Messages with the time since the last one of the same payload.
PRODUCER_RETRY_WINDOW_SQL = """
SELECT "topic", "partition", CAST(count(*) AS BIGINT) AS nb_messages,
       CAST(count(*) FILTER (value IS NOT NULL AND "timestamp" - previous <= INTERVAL 30 SECOND) AS BIGINT) AS nb_retries
FROM (
  SELECT *, lag("timestamp") OVER (PARTITION BY "topic", value ORDER BY "timestamp", "partition", "offset") AS previous
  FROM ticket_topic
) m
GROUP BY "topic", "partition"
"""

ARRIVAL_SURGE_REPORT_SQL = f"""
WITH daily AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS jour, {_TEAM} AS equipe_support, count(*) AS nb_tickets
  FROM ({_DECODED}) d GROUP BY ALL
)
SELECT d.jour, d.equipe_support, CAST(d.nb_tickets AS BIGINT) AS nb_tickets,
       CAST(median(u.nb_tickets) AS DOUBLE) AS usual_tickets, d.nb_tickets / median(u.nb_tickets) AS ratio
FROM daily d LEFT JOIN daily u ON u.equipe_support = d.equipe_support AND d.jour - u.jour IN (7, 14, 21, 28)
GROUP BY d.jour, d.equipe_support, d.nb_tickets
"""

TICKET_HISTORY_SQL = f"""
SELECT {_TICKET_COLUMNS}, {_CREATED_AT_TS} AS created_at_ts, {_TEAM} AS equipe_support, nb_copies
FROM (
  SELECT {_TICKET_COLUMNS}, CAST(count(*) AS BIGINT) AS nb_copies
  FROM (
    SELECT {_TICKET_COLUMNS} FROM ({_DECODED}) d
    UNION ALL SELECT {_TICKET_COLUMNS} FROM ticket_archive
    UNION ALL SELECT {_TICKET_COLUMNS} FROM db_tickets_enriched
  ) r
  WHERE COALESCE(CAST(ticket_id AS VARCHAR), CAST(client_id AS VARCHAR), created_at, demande, type_demande, priorite) IS NOT NULL
  GROUP BY {_TICKET_COLUMNS}
) t
"""

REPEAT_CONTACT_REPORT_SQL = f"""
WITH tickets AS (
  SELECT *, max(created_at_ts) OVER (
    PARTITION BY client_id, equipe_support ORDER BY created_at_ts
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
  ) AS earlier
  FROM ({TICKET_HISTORY_SQL}) h WHERE client_id IS NOT NULL AND created_at_ts IS NOT NULL
)
SELECT CAST(date_trunc('month', created_at_ts) AS DATE) AS mois, equipe_support, CAST(count(*) AS BIGINT) AS nb_tickets,
       CAST(count(earlier) AS BIGINT) AS nb_repeats, count(earlier) / count(*) AS repeat_share
FROM tickets GROUP BY ALL
"""

# Producer retries left out: the same payload sent at most 30 seconds after its previous copy.
STREAM_CLEAN_INGEST_SQL = f"""
SELECT {_TICKET_COLUMNS}, {_CREATED_AT_TS} AS created_at_ts, {_TEAM} AS equipe_support
FROM (
  SELECT *, lag("timestamp") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS previous
  FROM ({_DECODED}) d
) d
WHERE COALESCE("timestamp" - previous > INTERVAL 30 SECOND, TRUE)
  AND COALESCE(CAST(ticket_id AS VARCHAR), CAST(client_id AS VARCHAR), created_at, demande, type_demande, priorite) IS NOT NULL
"""
