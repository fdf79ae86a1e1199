"""Build triggers: the facilities, zebra crossings and homes that can justify a lower speed limit."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from calmroads.functions.projection import to_metric
from calmroads.functions.sql import with_derived_columns, double, is_in, text
from calmroads.functions.tags import is_facility, is_home, is_zebra
from calmroads.model import LAYER_KINDS, Layers, union_tables
from calmroads.rules import NOISE, SOCIAL, DEFAULT_RULES, Rules

TRIGGER_KEY = ("branch", "trigger_id", "trigger_sub")


class TriggerBranch(NamedTuple):
    """A rule that selects triggers from one layer by tag predicate. A feature can match several branches."""

    number: int
    layer: str
    matches: Callable[[Rules], str]


FACILITY_BRANCHES = (
    TriggerBranch(1, "polygon", is_facility),
    TriggerBranch(2, "point", is_facility),
)
CROSSING_BRANCHES = (
    TriggerBranch(3, "point", is_zebra),
    TriggerBranch(4, "line", is_zebra),
)
HOME_BRANCHES = (
    TriggerBranch(5, "polygon", is_home),
    TriggerBranch(6, "point", is_home),
)
SOCIAL_BRANCHES = FACILITY_BRANCHES + CROSSING_BRANCHES
ALL_BRANCHES = SOCIAL_BRANCHES + HOME_BRANCHES


def branch_filter_expr(branches: Sequence[TriggerBranch]) -> str:
    """Return a SQL predicate that matches triggers in any of ``branches``."""
    return f"branch IN ({', '.join(str(branch.number) for branch in branches)})"


# Aggregate expressions that count the triggers in a group by kind.
KIND_COUNT_AGGREGATES = {
    name: f"count_if({branch_filter_expr(branches)})"
    for name, branches in (
        ("n_facilities", FACILITY_BRANCHES),
        ("n_crossings", CROSSING_BRANCHES),
        ("n_homes", HOME_BRANCHES),
    )
}


def match_branches(
    features: DataFrame, branches: Sequence[TriggerBranch], rules: Rules
) -> DataFrame:
    """Explode each feature into one row per ``branch`` that its tags match, in a single scan."""
    branch_exprs = ", ".join(
        f"IF({branch.matches(rules)}, {branch.number}, NULL)" for branch in branches
    )
    matched_features = features.filter(
        " OR ".join(branch.matches(rules) for branch in branches)
    )
    return with_derived_columns(
        matched_features, branch=f"explode(array({branch_exprs}))"
    ).filter("branch IS NOT NULL")


def add_buffer_columns(triggers: DataFrame, rules: Rules) -> DataFrame:
    """Add each branch's ``trigger_type`` and buffer ``radius_m``. The buffer geometry itself is never constructed."""
    return with_derived_columns(
        triggers,
        trigger_type=f"IF({branch_filter_expr(HOME_BRANCHES)}, {text(NOISE)}, {text(SOCIAL)})",
        radius_m=f"IF({branch_filter_expr(HOME_BRANCHES)}, {double(rules.noise_m)}, {double(rules.social_m)})",
    )


def build_triggers(
    layers: Layers,
    rules: Rules = DEFAULT_RULES,
    branches: Sequence[TriggerBranch] = ALL_BRANCHES,
) -> DataFrame:
    """Return one row per branch and matching feature, with the trigger key, ``geom`` in metres, type and radius."""
    triggers = union_tables(
        match_branches(layer, layer_branches, rules).selectExpr(
            "branch", "osm_id AS trigger_id", "sub AS trigger_sub", "geom"
        )
        for kind, layer in zip(LAYER_KINDS, layers)
        if (layer_branches := [branch for branch in branches if branch.layer == kind])
    )
    return add_buffer_columns(
        to_metric(triggers.dropDuplicates(list(TRIGGER_KEY))), rules
    )


def explode_by_trigger_type(roads: DataFrame, rules: Rules) -> DataFrame:
    """Explode each road row into one row per ``trigger_type`` that applies to its class.

    Using the type as a join key avoids pairing homes, by far the most numerous triggers, with roads they cannot affect.
    """
    types_expr = f"IF({is_in('highway', rules.noisy_classes)}, array({text(SOCIAL)}, {text(NOISE)}), array({text(SOCIAL)}))"
    return with_derived_columns(roads, trigger_type=f"explode({types_expr})")
