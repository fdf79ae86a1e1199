"""Jobs on triggers (facilities, crossings and homes) and the roads near them."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.shapes import expand_bbox_columns, with_bbox
from calmroads.operators.keys import FEATURE_KEY
from calmroads.operators.nearest import find_k_nearest_lines
from calmroads.operators.pieces import to_pieces
from calmroads.plans import districts, facilities, segments, triggers
from calmroads.plans.roads import relevant_roads
from calmroads.plans.triggers import FACILITY_BRANCHES, SOCIAL_BRANCHES, TRIGGER_KEY
from calmroads.plans.zones import Analysis
from calmroads.rules import DEFAULT_RULES
from calmroads.sources.tables import read_layers, read_tables

_FEATURE_KEY_ALIASES = ("branch", "trigger_id AS osm_id", "trigger_sub AS sub")


def trigger_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility, zebra crossing and home with the radius and bounding box of its buffer."""
    triggers_df = with_bbox(triggers.build_triggers(read_layers(spark, data_dir)))
    return triggers_df.selectExpr(
        *_FEATURE_KEY_ALIASES,
        "trigger_type",
        "radius_m",
        *expand_bbox_columns("radius_m"),
    )


def road_trigger_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each eligible road to the triggers whose buffers it intersects, with the distance to each."""
    analysis = Analysis.of(read_layers(spark, data_dir))
    return segments.join_roads_to_triggers(analysis.pieces, analysis.stored_triggers)


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each eligible road to each trigger buffer, and measure the segments along the road."""
    spans = Analysis.of(read_layers(spark, data_dir)).spans
    return segments.measure_segments(spans).withColumnRenamed("name", "road_name")


def triggered_road_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each eligible road directly inside trigger buffers, counting overlaps once."""
    analysis = Analysis.of(read_layers(spark, data_dir))
    return facilities.compute_triggered_lengths(
        analysis.pieces, analysis.stored_triggers
    )


def extra_trigger_impact(
    spark: SparkSession,
    data_dir: str,
    amenities: tuple[str, ...] = ("place_of_worship",),
    leisure: tuple[str, ...] = ("sports_centre", "pitch"),
) -> DataFrame:
    """Compute the per-road impact of additional trigger types, by default places of worship and sports facilities."""
    return facilities.compute_extra_trigger_impact(
        read_layers(spark, data_dir), amenities, leisure
    )


def facility_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the roads near each facility and zebra crossing are already slow."""
    protection = facilities.compute_facility_protection(read_layers(spark, data_dir))
    return protection.selectExpr(
        *_FEATURE_KEY_ALIASES, "n_slow", "n_eligible", "status", "top_class"
    )


def nearest_roads(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest eligible roads to each facility, with no distance limit."""
    layers = read_layers(spark, data_dir)
    pieces = to_pieces(relevant_roads(layers.lines), [*FEATURE_KEY, "highway"])
    nearest = find_k_nearest_lines(
        triggers.build_triggers(layers, branches=FACILITY_BRANCHES),
        TRIGGER_KEY,
        pieces,
        k,
    )
    return nearest.selectExpr(
        *TRIGGER_KEY, "rank AS road_rank", *FEATURE_KEY, "highway", "distance_m"
    )


def noise_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the homes within 5, 10 and 25 m of each eligible primary road."""
    return facilities.compute_noise_exposure(read_layers(spark, data_dir))


def approx_setback_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of home-to-road distance per eligible road class, to calibrate the noise distance."""
    return facilities.compute_setback_quantiles(read_layers(spark, data_dir))


def trigger_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facilities, crossings and homes per cell on 250 m, 1 km and 4 km grids."""
    return facilities.compute_trigger_density(
        triggers.build_triggers(read_layers(spark, data_dir))
    )


def duplicate_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities mapped as both a point and a polygon, which produce duplicate triggers."""
    return facilities.find_duplicate_facilities(
        *read_tables(spark, data_dir, "layer_points", "layer_polygons")
    )


def facility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities and crossings whose buffers intersect, so one traffic order could cover each cluster."""
    social_triggers = triggers.build_triggers(
        read_layers(spark, data_dir), branches=SOCIAL_BRANCHES
    )
    clustered = facilities.cluster_facilities(
        social_triggers, 2 * DEFAULT_RULES.social_m
    )
    return clustered.selectExpr(
        *_FEATURE_KEY_ALIASES, f"* EXCEPT ({', '.join(TRIGGER_KEY)})"
    )


def top_streets_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five streets in each municipality by number of nearby facilities and crossings."""
    layers = read_layers(spark, data_dir)
    ranked = districts.rank_top_streets(
        districts.extract_districts(layers.polygons).filter(districts.IS_MUNICIPALITY),
        relevant_roads(layers.lines),
        triggers.build_triggers(layers, branches=SOCIAL_BRANCHES),
    )
    return ranked.select(
        *districts.DISTRICT_KEY,
        "street_rank",
        "name",
        "n_triggers",
        "n_roads",
        "length_m",
    )
