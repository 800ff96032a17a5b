"""Routing of tickets to support teams by exact request type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.functions.schema import (
    COMPACT_DEFAULT_TEAM,
    COMPACT_TEAM_BY_TYPE,
    DEFAULT_TEAM,
    TEAM_BY_TYPE,
)


def team_for(request_type: Column, teams: Mapping[str, str], default: str) -> Column:
    """Team of each row: exact, case-sensitive match of the request type.

    Null and every unmatched value take ``default``, so the result is never null.
    """
    routed: Column | None = None
    for label, team in teams.items():
        test = request_type == F.lit(label)
        routed = F.when(test, F.lit(team)) if routed is None else routed.when(test, F.lit(team))
    if routed is None:
        return F.lit(default)
    return routed.otherwise(F.lit(default))


def route_team(df: DataFrame, request_type: str = "type_demande", out: str = "equipe_support") -> DataFrame:
    """Add ``equipe_support`` under the four-way rule of the batch jobs."""
    return df.withColumn(out, team_for(F.col(request_type), TEAM_BY_TYPE, DEFAULT_TEAM))


def route_team_compact(df: DataFrame, request_type: str = "type_demande", out: str = "support_team") -> DataFrame:
    """Add ``support_team`` under the three-way rule of the database stream."""
    return df.withColumn(out, team_for(F.col(request_type), COMPACT_TEAM_BY_TYPE, COMPACT_DEFAULT_TEAM))
