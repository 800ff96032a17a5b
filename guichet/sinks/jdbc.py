"""Database tables over JDBC, with the connection supplied by the caller.

Spark's tasks connect to the database themselves and write their own
partition in batches; ``num_partitions`` caps the number of connections.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class JdbcConnection:
    """URL, credentials and driver class of a database; nothing is built in."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Reader and writer options of Spark's JDBC source."""
        opts = {"url": self.url, **self.properties}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def _writer(df: DataFrame, conn: JdbcConnection, table: str, num_partitions: int | None, batch_size: int | None):
    writer = df.write.format("jdbc").options(**conn.options()).option("dbtable", table)
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    if batch_size is not None:
        writer = writer.option("batchsize", str(batch_size))
    return writer


def jdbc_overwrite(
    df: DataFrame, conn: JdbcConnection, table: str, num_partitions: int | None = None, batch_size: int | None = None
) -> None:
    """Replace ``table`` with the rows of ``df``; a failure raises."""
    _writer(df, conn, table, num_partitions, batch_size).mode("overwrite").save()


def jdbc_append(
    df: DataFrame, conn: JdbcConnection, table: str, num_partitions: int | None = None, batch_size: int | None = None
) -> None:
    """Append the rows of ``df`` to ``table``, creating it when absent.

    Nothing is updated or deduplicated: appending the same rows twice adds
    them twice.
    """
    _writer(df, conn, table, num_partitions, batch_size).mode("append").save()


def read_jdbc_table(spark: SparkSession, conn: JdbcConnection, table: str) -> DataFrame:
    """A database table as a DataFrame."""
    return spark.read.format("jdbc").options(**conn.options()).option("dbtable", table).load()
