"""Tests that the sketch-based reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from calmroads.operators.pieces import to_pieces
from calmroads.operators.proximity import distance_join
from calmroads.plans import audits, facilities
from calmroads.plans.triggers import HOME_BRANCHES, TRIGGER_KEY, build_triggers
from tests.maps import elements, way


def test_tag_profile(spark):
    tags_expr = (
        "map('few', IF(id % 2 = 0, '', '🚲ü'), 'many', CAST(id % 70000 AS string))"
    )
    nodes_df = spark.range(100_000).selectExpr("id", f"{tags_expr} AS tags")
    profile_df = audits.profile_tags(
        elements(spark, [way(1, [], few=""), way(2, [])])._replace(nodes=nodes_df)
    )
    actual = {tuple(row[:2]): tuple(row[2:]) for row in profile_df.collect()}
    assert actual == {
        ("node", "few"): (100_000, 2, 2),
        ("node", "many"): (100_000, 5, pytest.approx(70_000, rel=0.03)),
        ("way", "few"): (1, 0, 1),
    }


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    frequent_expr = "CASE WHEN id < 30000 THEN '' WHEN id < 30500 THEN 'in' WHEN id < 30899 THEN 'out' END"
    name_expr = f"coalesce({frequent_expr}, IF(id < 100000, hex(id), NULL))"
    actual = audits.find_frequent_names(
        spark.range(101_000).repartition(7).selectExpr(f"{name_expr} AS name")
    ).collect()
    assert {row.n_named for row in actual} == {100_000}
    assert {row.name: row.approx_roads for row in actual} == pytest.approx(
        {"": 30_000, "in": 500}, abs=100
    )


def test_setback_quantiles(layers, analysis):
    homes_df = build_triggers(layers, branches=HOME_BRANCHES)
    pairs_df = distance_join(
        to_pieces(analysis.roads, ["highway"]), homes_df, 50, ["highway", *TRIGGER_KEY]
    )
    setbacks = defaultdict(list)
    for row in pairs_df.orderBy("distance_m").collect():
        setbacks[row.highway].append(row.distance_m)
    actual = facilities.compute_setback_quantiles(layers).collect()
    assert Counter(row.highway for row in actual) == dict.fromkeys(setbacks, 5)
    for row in actual:
        exact = setbacks[row.highway]
        min_rank = (row.pct - 1) * len(exact) // 100
        max_rank = math.ceil((row.pct + 1) * len(exact) / 100)
        assert row.n_homes == len(exact)
        assert exact[max(min_rank, 1) - 1] <= row.setback_m <= exact[max_rank - 1]
