"""What-if scenarios for the zone analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from calmroads.functions.projection import to_metric
from calmroads.functions.sql import with_derived_columns, text
from calmroads.model import Layers, union_tables
from calmroads.operators.keys import FEATURE_KEY
from calmroads.plans.roads import ROAD_COLUMNS, select_road_class_lines, relevant_roads
from calmroads.plans.triggers import TRIGGER_KEY, build_triggers, add_buffer_columns
from calmroads.plans.workspace import Workspace
from calmroads.plans.zones import Analysis, build_pieces_with_residential
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.runtime import materialize_all, map_concurrently

# Distance presets for planners to compare, expressed as overrides of the standard rules.
DISTANCE_VARIANTS = {
    "standard": {},
    "narrow": {"social_m": 25, "noise_m": 3, "expansion_m": 75, "closing_m": 125},
    "wide": {"social_m": 100, "noise_m": 10, "expansion_m": 200, "closing_m": 300},
}


def run_distance_sweep(
    layers: Layers,
    workspace: Workspace,
    variants: Mapping[str, Mapping[str, float]] = DISTANCE_VARIANTS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Analyse and store each variant, and return the union of their zones with a ``variant_name`` column.

    Roads and triggers are selected and projected once for all variants.
    """
    roads = relevant_roads(layers.lines, rules)
    unbuffered_triggers = build_triggers(layers, rules).select(*TRIGGER_KEY, "geom")
    pieces, triggers = materialize_all(
        build_pieces_with_residential(roads), unbuffered_triggers
    )

    def run_variant(name: str) -> DataFrame:
        variant_rules = rules.with_distances(**variants[name])
        zones = Analysis(
            roads, add_buffer_columns(triggers, variant_rules), variant_rules, pieces
        ).zones
        return with_derived_columns(
            workspace.table(f"variants/{name}").replace(zones), variant_name=text(name)
        )

    return union_tables(map_concurrently(workspace.spark, run_variant, variants))


def compare_with_existing_limits(
    layers: Layers, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the analysis ignoring existing speed limits, then compare each road's zone with its current limit."""
    lines = select_road_class_lines(layers.lines, rules)
    zones = Analysis(
        to_metric(lines.select(*ROAD_COLUMNS, "geom")),
        build_triggers(layers, rules),
        rules,
    ).zones
    agreement_expr = "IF(justification IS NULL, IF(is_slow, 'missed', 'neither'), IF(is_slow, 'confirmed', 'proposed'))"
    return lines.join(
        zones.select(*FEATURE_KEY, "justification", "length_m"),
        list(FEATURE_KEY),
        "left",
    ).selectExpr(
        *FEATURE_KEY,
        "highway",
        "is_slow AS already_slow",
        "justification",
        f"{agreement_expr} AS agreement",
        "coalesce(length_m, 0D) AS zone_m",
    )
