"""Jobs on the snapshot of decoded nodes, ways and relations."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions import tags
from calmroads.functions.projection import to_metric, with_metric_geometry
from calmroads.functions.shapes import BBOX_COLUMNS, length, vertex_count, with_bbox
from calmroads.model import ELEMENT_TYPES, Elements
from calmroads.operators.polygons import compute_even_odd_area
from calmroads.plans import audits, elements, layers
from calmroads.plans.elements import current
from calmroads.plans.workspace import Workspace
from calmroads.runtime import materialize, map_concurrently
from calmroads.sources.schemas import TAG_COLUMNS
from calmroads.sources.tables import read_elements, read_table, read_tables

COMMON_KEYS = ("amenity", "leisure", "highway", "building", "name")


def _store_layer(layer: DataFrame, name: str) -> DataFrame:
    return Workspace.for_run(layer.sparkSession, "layer").table(name).replace(layer)


def _load_resolved_ways(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    ways, nodes = map(current, read_tables(spark, data_dir, "osm_ways", "osm_nodes"))
    return layers.resolve_ways(ways.filter(condition), nodes)


def _load_relations_with_members(
    spark: SparkSession, data_dir: str, condition: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = read_elements(spark, data_dir).map(current)
    filtered = snapshot._replace(
        relations=materialize(snapshot.relations.filter(condition))
    )
    return filtered.relations, layers.resolve_members(filtered)


def current_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest version of each element, with its row and version counts before deduplication."""
    workspace = Workspace.for_run(spark, "elements")

    def store_latest(element_type: str, df: DataFrame) -> DataFrame:
        return workspace.table(f"{element_type}s", "id").replace(
            elements.get_current_with_counts(df)
        )

    stored = Elements(
        *map_concurrently(
            spark, store_latest, ELEMENT_TYPES, read_elements(spark, data_dir)
        )
    )
    return stored.stacked().selectExpr(
        "element_type",
        "id",
        "version",
        "edited_at",
        "uid",
        f"{tags.tag_text()} AS tag_text",
        "n_rows",
        "n_versions",
    )


def promote_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged element with common tags promoted to columns and the remaining tags as text."""
    tagged = read_elements(spark, data_dir).map(current).stacked().filter(tags.HAS_TAGS)
    return tags.promote_tags(tagged, COMMON_KEYS).selectExpr(
        "element_type",
        "id",
        *COMMON_KEYS,
        f"{tags.tag_text()} AS other_tags",
        "size(tags) AS n_other",
    )


def build_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the point layer from tagged nodes, and return its points."""
    points = _store_layer(
        layers.build_points(current(read_table(spark, data_dir, "osm_nodes"))), "points"
    )
    return points.selectExpr(
        "osm_id",
        *TAG_COLUMNS["point"],
        "size(tags) AS n_other_tags",
        "inline(geom.parts[0])",
    )


def build_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the line layer from ways, and return each line's endpoints, length and missing node count."""
    lines = _store_layer(
        layers.build_lines(
            _load_resolved_ways(spark, data_dir, layers.IS_LINE), ["n_missing"]
        ),
        "lines",
    )
    endpoints = (("start", 1), ("end", -1))
    return with_metric_geometry(lines).selectExpr(
        "osm_id",
        *TAG_COLUMNS["line"],
        f"{vertex_count()} AS n_vertices",
        "n_missing",
        *(
            f"element_at(geom.parts[0], {index}).{axis} AS {prefix}_{axis}"
            for prefix, index in endpoints
            for axis in "xy"
        ),
        f"{length('metric')} AS length_m",
    )


def build_way_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store polygons from closed area ways, and return their perimeters and bounding boxes."""
    polygons = _store_layer(
        layers.build_way_polygons(_load_resolved_ways(spark, data_dir, layers.IS_AREA)),
        "polygons",
    )
    return with_metric_geometry(with_bbox(polygons)).selectExpr(
        "osm_id",
        *TAG_COLUMNS["polygon"],
        f"{vertex_count()} AS n_vertices",
        f"{length('metric')} AS perimeter_m",
        *BBOX_COLUMNS,
    )


def build_multipolygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store polygons from relations, and return their perimeters and areas."""
    count_columns = ["n_ways", "n_open_ways"]
    multipolygons = layers.build_multipolygons(
        *_load_relations_with_members(spark, data_dir, layers.IS_AREA_RELATION),
        count_columns,
    )
    polygons = materialize(to_metric(_store_layer(multipolygons, "polygons")))
    return polygons.join(
        compute_even_odd_area(polygons, ["osm_id"]), "osm_id", "left"
    ).selectExpr(
        "osm_id",
        "amenity",
        "leisure",
        f"{tags.tag('name')} AS name",
        *count_columns,
        f"{length()} AS perimeter_m",
        "coalesce(area_m2, 0D) AS area_m2",
    )


def build_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected lines of each route relation, with their lengths."""
    routes = layers.build_route_lines(
        *_load_relations_with_members(spark, data_dir, layers.IS_ROUTE)
    )
    return to_metric(routes).selectExpr(
        "osm_id",
        "sub",
        "first_way_id",
        f"{tags.tag('route')} AS route",
        f"{tags.tag('ref')} AS route_ref",
        "n_ways",
        f"{length()} AS length_m",
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find way and relation references to missing elements, which truncate roads and leave rings unclosed."""
    return elements.find_dangling_references(read_elements(spark, data_dir))


def editor_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize who last edited the map and when, to detect bulk imports and stale sources."""
    return audits.summarize_editor_activity(read_elements(spark, data_dir).map(current))


def approx_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage count and approximate distinct value count of each tag key."""
    return audits.profile_tags(read_elements(spark, data_dir).map(current))
