"""Jobs that validate, reproject and export all three imported layers."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.projection import WEB_MERCATOR_SRID, lonlat_position, to_metric
from calmroads.functions.sql import with_derived_columns
from calmroads.functions.wkb import to_wkb
from calmroads.operators import keys
from calmroads.operators.keys import LAYER_FEATURE
from calmroads.operators.pieces import to_vertices
from calmroads.plans import audits
from calmroads.plans.workspace import Workspace
from calmroads.sources.tables import read_layers


def _read_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_layers(spark, data_dir).stacked().dropDuplicates(list(LAYER_FEATURE))


def scan_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and geographic extent of each layer. Fail if a layer does not match its declared schema."""
    return audits.summarize_layers(read_layers(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-unique ``osm_id`` values in each layer, and classify the cause as duplicate rows, splits or both."""
    features = read_layers(spark, data_dir).stacked()
    violations = keys.find_key_violations(
        features, ["layer", "osm_id"], n_subs="count(DISTINCT sub)"
    )
    return with_derived_columns(
        violations,
        cause="CASE n_subs WHEN 1 THEN 'copies' WHEN n_rows THEN 'split' ELSE 'both' END",
    )


def geometry_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the features whose geometry is missing, degenerate or self-intersecting."""
    faults = audits.geometry_faults(read_layers(spark, data_dir))
    return Workspace.for_run(spark, "faults").table("geometry_faults").replace(faults)


def near_miss_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that fail the exact-match rules only because of case, whitespace or multi-value lists."""
    return audits.find_near_miss_tags(read_layers(spark, data_dir))


def reproject_to_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature vertex reprojected to UTM zone 32N, in metres."""
    return to_vertices(
        to_metric(_read_distinct_features(spark, data_dir)), LAYER_FEATURE
    )


def reproject_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature vertex as longitude and latitude, in degrees."""
    lon, lat = lonlat_position("x", "y")
    return with_derived_columns(
        to_vertices(_read_distinct_features(spark, data_dir), LAYER_FEATURE),
        lon=lon,
        lat=lat,
    ).drop("x", "y")


def export_layers_wkb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the layers as Parquet with Well-Known Binary geometry, and read the geometry back in hexadecimal."""

    def encode_layer(layer: DataFrame) -> DataFrame:
        return with_derived_columns(
            keys.deduplicate_features(layer).withColumn("wkb", to_wkb()),
            srid=str(WEB_MERCATOR_SRID),
        ).drop("geom")

    exported = Workspace.for_run(spark, "wkb").replace_layers(
        read_layers(spark, data_dir).map(encode_layer)
    )
    return exported.stacked().selectExpr(
        *LAYER_FEATURE, "srid", "octet_length(wkb) AS n_bytes", "hex(wkb) AS wkb_hex"
    )
