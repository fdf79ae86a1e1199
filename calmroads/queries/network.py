"""Jobs that analyse road network connectivity and crossings."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.projection import to_web_mercator
from calmroads.operators.keys import FEATURE_KEY
from calmroads.plans import junctions, network
from calmroads.plans.roads import select_eligible_lines, relevant_roads
from calmroads.plans.workspace import Workspace
from calmroads.sources.tables import read_layers, read_table


def road_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each eligible road with its connected component, to reveal isolated fast roads and mapping gaps."""
    return network.find_road_islands(read_table(spark, data_dir, "layer_lines"))


def whole_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected ways with the same name into streets, keeping same-name streets elsewhere separate."""
    return network.aggregate_streets(read_table(spark, data_dir, "layer_lines"))


def network_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each road within 150 m of a segment, by network distance."""
    return network.RoadNetwork(read_layers(spark, data_dir)).expansion()


def network_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each road in a gap of under 500 m between two corridors, by network distance."""
    return network.RoadNetwork(read_layers(spark, data_dir)).gap_fill()


def grade_separated_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eligible roads that cross without a junction, where a zone could extend onto a bridge or tunnel."""
    crossings = junctions.find_grade_separated_crossings(
        select_eligible_lines(read_table(spark, data_dir, "layer_lines"))
    )
    return crossings.select(*junctions.PAIR_KEY, "n_crossings", "explanation")


def dual_carriageways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the two directions of each dual carriageway, which should get the same speed limit."""
    one_way_lines = read_table(spark, data_dir, "layer_lines").filter(
        junctions.IS_NAMED_ONE_WAY
    )
    return junctions.find_dual_carriageways(relevant_roads(one_way_lines))


def junction_aware_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store zones that handle roundabouts, dual carriageways, wide junctions and elevated roads consistently."""
    zones = junctions.junction_aware_zones(read_layers(spark, data_dir))
    stored = (
        Workspace.for_run(spark, "layout")
        .table("junction_aware_zones")
        .replace(to_web_mercator(zones))
    )
    return stored.selectExpr(
        *FEATURE_KEY,
        "name",
        "highway",
        "justification",
        "size(runs) AS n_runs",
        "length_m",
        *junctions.STEP_LENGTH_COLUMNS
    )
