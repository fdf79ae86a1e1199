"""Helpers for building small test maps. Coordinates are offsets in metres from an origin near Bremen."""

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calmroads.functions.projection import (
    LONLAT_SRID,
    METRIC_SRID,
    WEB_MERCATOR_SRID,
    transform_coordinates,
)
from calmroads.model import LAYER_KINDS, Elements, Layers
from calmroads.sources.schemas import GEOM_DDL, TABLE_SCHEMAS, TAG_COLUMNS

ORIGIN = np.array([480000.0, 5880000.0])
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def arrow(rows, schema):
    """Convert dicts to an Arrow table. ``schema`` is an input table name or a DDL string. Missing values are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    )


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(arrow(rows, schema))


def geom(kind, parts, srid=METRIC_SRID):
    return {
        "kind": kind,
        "srid": srid,
        "parts": [[{"x": x, "y": y} for x, y in part] for part in parts],
    }


def shapes(spark, kind, parts_by_id, key="osm_id"):
    """Build a layer in the metric CRS with only key and geometry columns, using the coordinates as given."""
    rows = [
        {key: feature_id, "geom": geom(kind, parts)}
        for feature_id, parts in parts_by_id.items()
    ]
    return make_dataframe(spark, rows, f"{key} long, {GEOM_DDL}")


def rectangle(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def project_points(points, srid):
    return np.column_stack(
        transform_coordinates(*(np.array(points, float) + ORIGIN).T, METRIC_SRID, srid)
    ).tolist()


class MapBuilder:
    """Builder for the point, line and polygon layers. Each feature is offset north by the current ``shift``."""

    def __init__(self):
        self.rows = {kind: [] for kind in LAYER_KINDS}
        self.shift = 0

    def add(self, kind, osm_id, parts, **tags):
        columns = {key: tags.pop(key, None) for key in TAG_COLUMNS[kind]}
        projected = [
            project_points([(x, y + self.shift) for x, y in part], WEB_MERCATOR_SRID)
            for part in parts or []
        ]
        geometry = None if parts is None else geom(kind, projected, WEB_MERCATOR_SRID)
        self.rows[kind].append(
            {
                "osm_id": osm_id,
                "sub": 0,
                **columns,
                "tags": tags or None,
                "geom": geometry,
            }
        )

    def road(self, osm_id, *points, highway="primary", name="A", **tags):
        self.add("line", osm_id, [points], highway=highway, name=name, **tags)

    def point(self, x, y, **tags):
        self.add("point", len(self.rows["point"]) + 1, [[(x, y)]], **tags)

    def polygon(self, *rings, **tags):
        self.add("polygon", len(self.rows["polygon"]) + 1, rings, **tags)

    def school(self, x):
        """Add a school whose trigger range covers 40 m on either side of ``x`` on a road along y = 0."""
        self.point(x, 30, amenity="school")

    def house(self, x):
        """Add a house whose trigger range covers 14 m on either side of ``x`` on a primary road along y = 0."""
        self.polygon(rectangle(x - 10, 3, x + 10, 13), building="house")

    def layers(self, spark):
        return Layers(
            *(
                make_dataframe(spark, self.rows[kind], f"layer_{kind}s")
                for kind in LAYER_KINDS
            )
        )


def node(number, x, y, version=1, **tags):
    [(lon, lat)] = project_points([(x, y)], LONLAT_SRID)
    position = {"lon": round(lon, 7), "lat": round(lat, 7)}
    return {
        "element_type": "node",
        "id": number,
        "version": version,
        **position,
        "tags": tags,
    }


def way(number, refs, version=1, **tags):
    return {
        "element_type": "way",
        "id": number,
        "version": version,
        "refs": refs,
        "tags": tags,
    }


def relation(number, way_ids, version=1, **tags):
    members = [{"type": "way", "ref": ref, "role": "outer"} for ref in way_ids]
    return {
        "element_type": "relation",
        "id": number,
        "version": version,
        "members": members,
        "tags": tags,
    }


def make_change(element, kind="modify", edited_at=NOON, diff_no=1):
    payload = (
        {key: element[key] for key in ("element_type", "id", "version")}
        if kind == "delete"
        else element
    )
    return payload | {"change_kind": kind, "diff_no": diff_no, "edited_at": edited_at}


def elements(spark, rows):
    def filter_element_type(kind):
        return make_dataframe(
            spark, [row for row in rows if row["element_type"] == kind], f"osm_{kind}s"
        )

    return Elements(
        filter_element_type("node"),
        filter_element_type("way"),
        filter_element_type("relation"),
    )
