"""Team routing: exact match, null takes the default, never null."""

from __future__ import annotations

from guichet.functions.routing import route_team, route_team_compact

TYPES = ["technique", "facturation", "compte", "Technique", " technique", "", "5", "commercial", None]


def test_four_way_rule(spark):
    df = spark.createDataFrame([(t,) for t in TYPES], "type_demande string")
    got = [r.equipe_support for r in route_team(df).collect()]
    assert got == ["Equipe Technique", "Equipe Facturation", "Equipe Compte"] + ["Equipe Generale"] * 6


def test_three_way_rule(spark):
    df = spark.createDataFrame([(t,) for t in TYPES], "type_demande string")
    got = [r.support_team for r in route_team_compact(df).collect()]
    assert got == ["Equipe Tech", "Equipe Billing"] + ["Equipe Support"] * 7
