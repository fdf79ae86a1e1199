"""DDL schemas for all input tables."""

TAGS_DDL = "tags map<string,string>"
GEOM_DDL = (
    "geom struct<kind:string,srid:int,parts:array<array<struct<x:double,y:double>>>>"
)
REFS_DDL = "refs array<bigint>"
MEMBERS_DDL = "members array<struct<type:string,ref:bigint,role:string>>"

# Tag keys promoted to top-level columns in each layer.
TAG_COLUMNS = {
    "point": ("amenity", "leisure", "highway", "building"),
    "line": ("highway", "name"),
    "polygon": ("amenity", "leisure", "building"),
}

# Columns specific to each element type, in addition to id, version and tags.
ELEMENT_BODY_COLUMNS = {
    "node": ("lon", "lat"),
    "way": ("refs",),
    "relation": ("members",),
}

_ELEMENT_DDL = "id bigint, version int, edited_at timestamp, uid bigint"


def _layer(geometry_type: str) -> str:
    return ", ".join(
        [
            "osm_id bigint",
            "sub int",
            *(f"{key} string" for key in TAG_COLUMNS[geometry_type]),
            TAGS_DDL,
            GEOM_DDL,
        ]
    )


TABLE_SCHEMAS = {
    "osm_extracts": "file_name string, modified_at timestamp, file_bytes binary",
    "osm_nodes": f"{_ELEMENT_DDL}, lon double, lat double, {TAGS_DDL}",
    "osm_ways": f"{_ELEMENT_DDL}, {REFS_DDL}, {TAGS_DDL}",
    "osm_relations": f"{_ELEMENT_DDL}, {MEMBERS_DDL}, {TAGS_DDL}",
    "osm_changes": (
        "id bigint, element_type string, version int, change_kind string, diff_no bigint, edited_at timestamp,"
        f" uid bigint, lon double, lat double, {REFS_DDL}, {MEMBERS_DDL}, {TAGS_DDL}"
    ),
    "layer_points": _layer("point"),
    "layer_lines": _layer("line"),
    "layer_polygons": _layer("polygon"),
    "map_probes": "probe_id bigint, clicked_at timestamp, received_at timestamp, lon double, lat double",
    "map_views": "view_id bigint, west double, south double, east double, north double",
}
