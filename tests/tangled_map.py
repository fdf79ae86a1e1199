"""Generator for a small synthetic dataset made up mostly of degenerate cases.

All vertices lie on a coarse grid, so lines overlap, touch and cross at vertices, rings self-intersect, and roads
run along boundaries. The tables also contain duplicate rows, null values and dangling references.
"""

import random
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq

from calmroads.functions.projection import (
    LONLAT_SRID,
    WEB_MERCATOR_SRID,
    transform_coordinates,
)
from calmroads.sources.schemas import TAG_COLUMNS
from tests.maps import NOON, arrow, make_change, geom

# Far from the central meridian and far north, where the Web Mercator and metric projections differ most.
GRID_ORIGIN = np.array([1_900_000.0, 10_500_000.0])
GRID_STEP = 125.0
GRID_SIZE = 24

TAG_VALUES = {
    "highway": [
        "primary",
        "primary",
        "tertiary",
        "residential",
        "crossing",
        "Primary; x",
        None,
    ],
    "name": ["A", "A", "a", "", "Ä", "🚲", None],
    "maxspeed": [None, None, None, "50", "30", "walk", "30\n", "9" * 12],
    "amenity": [
        None,
        None,
        "school",
        "social_facility",
        "place_of_worship",
        " SCHOOL\t",
    ],
    "leisure": [None, None, None, "playground", "pitch"],
    "building": [None, None, "house", "yes"],
    "crossing": [None, "zebra"],
    "social_facility:for": [None, "senior"],
    "oneway": [None, "yes"],
    "bridge": [None, None, "yes", "no"],
    "layer": [None, "0", "1"],
    "area": [None, None, None, "yes", "no"],
    "boundary": [None, None, "administrative"],
    "admin_level": ["8", "6"],
    "type": ["route", "route", "multipolygon", None],
}


class RandomMapGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def tags(self):
        sampled_tags = {
            key: self.random.choice(values) for key, values in TAG_VALUES.items()
        }
        non_null_tags = {
            key: value for key, value in sampled_tags.items() if value is not None
        }
        return self.random.choice([None, {}, *[non_null_tags] * 12])

    def walk(self, n_vertices, max_step):
        steps = [
            [self.random.randint(-max_step, max_step) for _ in "xy"]
            for _ in range(n_vertices)
        ]
        start = [self.random.randrange(GRID_SIZE) for _ in "xy"]
        return (
            GRID_ORIGIN
            + GRID_STEP * np.clip(start + np.cumsum(steps, axis=0), 0, GRID_SIZE)
        ).tolist()

    def position(self):
        lon, lat = transform_coordinates(
            *np.array(self.walk(1, 0)[0]), WEB_MERCATOR_SRID, LONLAT_SRID
        )
        return {"lon": float(lon), "lat": float(lat)}

    def parts(self, kind):
        n_vertices, max_step = self.random.choice(
            [(2, 0), (2, 1), (3, 1), (4, 2), (5, 12), (40, 1)]
        )
        if kind != "polygon":
            return [self.walk(n_vertices if kind == "line" else 1, max_step)]
        rings = (
            self.walk(n_vertices + 1, max_step)
            for _ in range(self.random.randint(1, 2))
        )
        return [[*ring, ring[0]] for ring in rings]

    def layer(self, kind):
        for n in range(120):
            tags = self.tags()
            columns = {key: tags.pop(key, None) for key in TAG_COLUMNS[kind] if tags}
            parts = self.random.choice([None, [], [[]], *[self.parts(kind)] * 25])
            geometry = None if parts is None else geom(kind, parts, WEB_MERCATOR_SRID)
            feature = {
                "osm_id": n // 2 - 20,
                "sub": n % 2,
                **columns,
                "tags": tags,
                "geom": geometry,
            }
            yield feature
            if kind == "line" and parts and "oneway" in (tags or {}):
                yield feature | {
                    "sub": 2 + n % 2,
                    "geom": geom(kind, [parts[0][::-1]], WEB_MERCATOR_SRID),
                }

    def element(self, kind, element_id, version):
        def sample_ids():
            return self.random.choices(
                range(1, 70), k=self.random.choice([0, 1, 2, 3, 6, 12])
            )

        refs = sample_ids()
        member_types = ["way", "way", "way", "node", "relation"]
        fields_by_kind = {
            "node": self.position(),
            "way": {"refs": refs + refs[: self.random.choice([0, 0, 1])]},
            "relation": {
                "members": [
                    {"type": self.random.choice(member_types), "ref": ref, "role": ""}
                    for ref in sample_ids()
                ]
            },
        }
        metadata = {
            "edited_at": self.random.choice([None, NOON]),
            "uid": self.random.choice([None, 1, 2]),
        }
        return {
            "element_type": kind,
            "id": element_id,
            "version": version,
            **metadata,
            **fields_by_kind[kind],
            "tags": self.tags(),
        }

    def versions(self, kind, id_limit, count):
        keys = [
            (element_id, version)
            for element_id in range(1, id_limit)
            for version in (1, 2, 3)
        ]
        return [self.element(kind, *key) for key in self.random.sample(keys, count)]

    def changes(self):
        for kind in ("node", "way", "relation"):
            for diff_no, element in enumerate(self.versions(kind, 70, 40)):
                edited_at = NOON + timedelta(minutes=30 * self.random.randint(-4, 4))
                yield make_change(
                    element,
                    self.random.choice(["create", "modify", "delete"]),
                    edited_at,
                    diff_no,
                )

    def views(self):
        for view_id in range(20):
            bounds = [
                value + self.random.uniform(-1e-4, 1e-4)
                for _ in "ab"
                for value in self.position().values()
            ]
            yield dict(
                zip(("view_id", "west", "south", "east", "north"), (view_id, *bounds))
            )

    def write(self, output_dir):
        tables = {
            **{f"layer_{kind}s": self.layer(kind) for kind in TAG_COLUMNS},
            **{
                f"osm_{kind}s": self.versions(kind, 60, 120)
                for kind in ("node", "way", "relation")
            },
            "osm_changes": self.changes(),
            "map_probes": [
                {"probe_id": n, "received_at": NOON, **(self.position() if n else {})}
                for n in range(150)
            ],
            "map_views": self.views(),
            "osm_extracts": [],
        }
        for name, rows in tables.items():
            rows = list(rows)
            pq.write_table(
                arrow(rows + self.random.choices(rows, k=len(rows) // 4), name),
                f"{output_dir}/{name}.parquet",
            )
