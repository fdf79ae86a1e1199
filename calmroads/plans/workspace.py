"""The pipeline's output folder and its tables."""

from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from calmroads.functions.projection import METRIC_SRID, WEB_MERCATOR_SRID
from calmroads.model import LAYER_KINDS, Layers
from calmroads.operators.keys import FEATURE_KEY
from calmroads.plans.elements import ElementStore
from calmroads.runtime import map_concurrently, new_run_dir
from calmroads.sources.catalog import create_workspace, publish_layer, is_published
from calmroads.sources.geojson import LINE, MULTI_LINE
from calmroads.sources.storage import StoredTable, create_marker_file, list_entry_names

# Catalog database and table names for the two published layers.
DATABASE = "roads_ws"
ROADS_LAYER = "relevant_roads"
ZONES_LAYER = "speed_zones"


class Workspace:
    """Provides access to the tables under one folder. Creating an instance performs no I/O."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rejected_files = StoredTable(
            spark, self.path("rejected_files"), ["file_name"]
        )
        self.elements = ElementStore(spark, self.path("elements"))
        self.layer_tables = [
            StoredTable(spark, self.path(f"layers/{kind}s"), FEATURE_KEY)
            for kind in LAYER_KINDS
        ]
        self.roads = self._layer(ROADS_LAYER, METRIC_SRID)
        self.zones = self._layer(ZONES_LAYER, WEB_MERCATOR_SRID)
        self._published = {
            ROADS_LAYER: (self.roads, LINE),
            ZONES_LAYER: (self.zones, MULTI_LINE),
        }

    def _layer(self, name: str, srid: int) -> StoredTable:
        return StoredTable(
            self.spark,
            self.path(name),
            FEATURE_KEY,
            srid,
            partial(self._keep_published, name),
        )

    def _keep_published(self, name: str) -> None:
        table, geometry_type = self._published[name]
        for database in self.databases():
            if is_published(table, database, name):
                publish_layer(table, database, name, geometry_type)

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "Workspace":
        """Return a new workspace in the cluster's shared folder."""
        return cls(spark, new_run_dir(spark, label))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this workspace."""
        return f"{self.folder}/{name}"

    def table(self, name: str, *key_columns: str) -> StoredTable:
        """Return a handle to an additional table in this workspace."""
        return StoredTable(self.spark, self.path(name), key_columns)

    def databases(self) -> list[str]:
        """List the databases in which the roads and zones have been published."""
        return list(map(unquote, list_entry_names(self.spark, self.path("published"))))

    def publish(self, database: str = DATABASE) -> None:
        """Register the stored roads and zones in the catalog. The entries are refreshed on every later write."""
        create_workspace(self.spark, database, self.path("catalog"))
        create_marker_file(
            self.spark, self.path(f"published/{quote(database, safe='')}")
        )

        def publish_table(name: str) -> None:
            table, geometry_type = self._published[name]
            publish_layer(table, database, name, geometry_type)

        map_concurrently(self.spark, publish_table, self._published)

    def attach(self) -> None:
        """Re-register this workspace's published tables in a session that has its own catalog."""
        for database in self.databases():
            self.publish(database)

    def has_layers(self) -> bool:
        """Return whether all three layer tables exist."""
        return all(table.exists() for table in self.layer_tables)

    def read_layers(self) -> Layers:
        """Read the stored point, line and polygon layers."""
        return Layers(*(table.read() for table in self.layer_tables))

    def replace_layers(self, layers: Layers) -> Layers:
        """Overwrite all three layers and return them as stored."""
        return Layers(
            *map_concurrently(
                self.spark, StoredTable.replace, self.layer_tables, layers
            )
        )
