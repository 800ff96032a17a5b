"""guichet: support-ticket analytics on Spark.

Tickets arrive as JSON messages on a topic. The package decodes them against a
fixed schema, parses their creation time, routes each ticket to a support team
and counts them by type, priority, team, day and client. The same
``DataFrame -> DataFrame`` functions serve batch jobs and Structured Streaming
queries; reading and writing sit at the edges, in ``sources``, ``sinks``,
``streaming`` and ``plans``.

Importing the package starts nothing: every function takes the caller's
``SparkSession`` or DataFrame.
"""

__version__ = "0.1.0"

from guichet.plans.batch import batch_report, report_from_parquet
from guichet.sources.topic import Topic, topic_replay, topic_snapshot, topic_stream
from guichet.streaming.queries import await_queries, monitor_counts, start_ticket_monitor

__all__ = [
    "Topic",
    "await_queries",
    "batch_report",
    "monitor_counts",
    "report_from_parquet",
    "start_ticket_monitor",
    "topic_replay",
    "topic_snapshot",
    "topic_stream",
]
