"""Reports by administrative district."""

from pyspark.sql import DataFrame

from calmroads.functions.projection import to_metric
from calmroads.functions.shapes import length
from calmroads.functions.sql import with_derived_columns, aggregate_by
from calmroads.functions.tags import tag
from calmroads.operators.keys import FEATURE_KEY, deduplicate_features
from calmroads.operators.pieces import to_pieces
from calmroads.operators.polygons import (
    measure_lengths_in_polygons,
    join_lines_to_polygons,
)
from calmroads.plans.segments import join_roads_to_triggers
from calmroads.plans.triggers import TRIGGER_KEY
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.runtime import materialize, materialize_all

DISTRICT_KEY = ("district_id", "district_sub")
IS_MUNICIPALITY = "admin_level = '8'"


def extract_districts(polygons: DataFrame) -> DataFrame:
    """Extract the administrative areas of a polygon layer in metric coordinates, with ``name`` and ``admin_level``."""
    areas = deduplicate_features(
        polygons.filter(f"{tag('boundary')} = 'administrative'")
    )
    tag_exprs = (f"{tag(key)} AS {key}" for key in ("name", "admin_level"))
    return to_metric(
        areas.selectExpr(
            "osm_id AS district_id", "sub AS district_sub", *tag_exprs, "geom"
        )
    )


def compute_zone_shares(
    districts: DataFrame, roads: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute each district's eligible road length and zone length, clipped to its boundary, and their ratio."""
    road_lines = roads.selectExpr(*FEATURE_KEY, "false AS is_zone", "geom")
    districts, lines = materialize_all(
        districts, road_lines.union(zones.selectExpr(*FEATURE_KEY, "true", "geom"))
    )
    totals = aggregate_by(
        measure_lengths_in_polygons(
            lines, [*FEATURE_KEY, "is_zone"], districts, DISTRICT_KEY
        ),
        DISTRICT_KEY,
        eligible_m="sum(IF(is_zone, 0D, length_m))",
        zone_m="least(sum(IF(is_zone, length_m, 0D)), sum(IF(is_zone, 0D, length_m)))",
    )
    district_totals = (
        districts.drop("geom").join(totals, list(DISTRICT_KEY), "left").fillna(0)
    )
    return with_derived_columns(
        district_totals, zone_share="try_divide(zone_m, eligible_m)"
    )


def rank_top_streets(
    districts: DataFrame,
    roads: DataFrame,
    triggers: DataFrame,
    top_n: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``top_n`` street names per district, ranked by distinct trigger count.

    Roads are not clipped: each counts in full in every district that it enters.
    """
    districts, named_roads = materialize_all(
        districts, with_derived_columns(roads.filter("name != ''"), length_m=length())
    )
    district_roads = materialize(
        join_lines_to_polygons(
            named_roads, [*FEATURE_KEY, "name", "length_m"], districts, DISTRICT_KEY
        )
    )
    street_key = [*DISTRICT_KEY, "name"]
    road_triggers = join_roads_to_triggers(
        to_pieces(named_roads, [*FEATURE_KEY, "highway"]), triggers, rules
    )
    district_triggers = district_roads.join(road_triggers, list(FEATURE_KEY))
    streets = aggregate_by(
        district_triggers,
        street_key,
        n_triggers=f"count(DISTINCT {', '.join(TRIGGER_KEY)})",
    ).join(
        aggregate_by(
            district_roads, street_key, n_roads="count(*)", length_m="sum(length_m)"
        ),
        street_key,
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(DISTRICT_KEY)} ORDER BY n_triggers DESC, name)"
    return with_derived_columns(streets, street_rank=rank_expr).filter(
        f"street_rank <= {top_n}"
    )
