"""Versioned tables and exports with atomic overwrites and upserts, so readers never see a partial write.

Each write goes to a new numbered subfolder and is committed only once it has a ``_SUCCESS`` marker, so a failed job
leaves the previous version active. Nothing is deleted: the owner is responsible for cleaning up superseded versions.
Concurrent writers to the same folder are not supported.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from calmroads.functions.projection import with_lonlat_bbox
from calmroads.functions.shapes import LONLAT_BBOX_COLUMNS, with_bbox
from calmroads.functions.sql import with_derived_columns, double, quote_identifier
from calmroads.operators.grid import z_order_expr
from calmroads.operators.keys import get_latest_by_key
from calmroads.runtime import broadcast_if_small, materialize
from calmroads.sources.tables import as_glob

MAX_PATCHES = 16

_VERSION = re.compile(r"(\d{8})-(full|patch)")
_ROWS_PER_GROUP = 2048


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the fully qualified Hadoop path and its file system."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path), file_system


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the scheme that Spark would use for it."""
    return _resolve_hadoop_path(spark, path)[0].toString()


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the same path as ``qualify_path``, with special characters percent-encoded."""
    return _resolve_hadoop_path(spark, path)[0].toUri().toASCIIString()


def list_entry_names(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """List a folder's entry names. If ``suffix`` is given, include only entries that contain that subpath."""
    pattern, file_system = _resolve_hadoop_path(spark, f"{as_glob(folder)}/*{suffix}")
    paths = [
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    ]
    return sorted(path.removesuffix(suffix).rpartition("/")[2] for path in paths)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    hadoop_path, file_system = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


class VersionedFolder:
    """A folder that stores each version of a dataset in a numbered subfolder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _subfolders(self, suffix: str = "") -> list[str]:
        return list(
            filter(_VERSION.fullmatch, list_entry_names(self.spark, self.path, suffix))
        )

    def _next(self, kind: str) -> str:
        version = (
            max((int(name.partition("-")[0]) for name in self._subfolders()), default=0)
            + 1
        )
        return f"{self.path}/{version:08d}-{kind}"

    def current(self) -> list[str]:
        """Return the paths of the latest committed full version and its patches, or an empty list if there is none."""
        active_paths: list[str] = []
        for name in self._subfolders("/_SUCCESS"):
            active_paths = [
                *(active_paths if name.endswith("patch") else []),
                f"{self.path}/{name}",
            ]
        return active_paths

    def require(self) -> list[str]:
        """Return the same paths as ``current``, but raise ``FileNotFoundError`` if nothing has been committed."""
        if active_paths := self.current():
            return active_paths
        raise FileNotFoundError(f"nothing has been stored in {self.path}")

    def add(self, writer: DataFrameWriter, kind: str = "full") -> str:
        """Save ``writer`` to the next version's subfolder and return its path."""
        path = self._next(kind)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    @contextmanager
    def adding(self) -> Iterator[str]:
        """Yield the next version's path for the caller to write to, and commit it if the block exits without error."""
        path = self._next("full")
        yield path
        create_marker_file(self.spark, f"{path}/_SUCCESS")


def apply_patch(
    base_df: DataFrame, patch_df: DataFrame, key: Sequence[str], delete_where: str
) -> DataFrame:
    """Upsert a stored ``patch_df`` into ``base_df`` by key. Patch rows that match ``delete_where`` are deletes."""
    keys_df = broadcast_if_small(patch_df.select(*key), patch_df.count())
    unchanged_df = base_df.join(keys_df, list(key), "left_anti").select(
        *base_df.columns
    )
    return unchanged_df.union(
        patch_df.filter(f"NOT ({delete_where})").select(*base_df.columns)
    )


def cluster_spatially(layer: DataFrame) -> DataFrame:
    """Z-order a layer by its bounding box columns, so that each file and row group covers a small area."""
    cell_size = "IF(geom.srid = 4326, 0.001D, 100D)"
    keyed_df = layer.selectExpr(
        "*",
        f"{z_order_expr('(xmin + xmax) / 2', '(ymin + ymax) / 2', cell_size)} AS place",
    )
    return (
        keyed_df.repartitionByRange("place", "osm_id")
        .sortWithinPartitions("place")
        .drop("place")
    )


class StoredTable:
    """A versioned Parquet table that supports upserts by key.

    A table with an ``srid`` is a spatial layer. Its rows get bounding box columns, in native units and in degrees,
    and are spatially clustered so that file and row group statistics serve as a spatial index.
    ``on_change`` is called after every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        srid: int | None = None,
        on_change: Callable[[], None] = lambda: None,
    ) -> None:
        self.folder = VersionedFolder(spark, path)
        self.key = tuple(key)
        self.srid = srid
        self.on_change = on_change
        self._known_schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.folder.current())

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.folder.spark.read
        schema = self._known_schemas.get(paths[0])
        return (reader.schema(schema) if schema else reader).parquet(
            *map(as_glob, paths)
        )

    def _write(self, df: DataFrame, kind: str) -> str:
        options = (
            {"parquet.block.row.count.limit": _ROWS_PER_GROUP} if self.srid else {}
        )
        path = self.folder.add(df.write.format("parquet").options(**options), kind)
        self._known_schemas[path] = df.schema
        self.on_change()
        return path

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        base_path, *patch_paths = self.folder.require()
        if not patch_paths:
            return self._scan(base_path)
        patch_df = self._scan(*patch_paths)
        latest_df = (
            get_latest_by_key(patch_df, self.key, "_patch_no")
            if len(patch_paths) > 1
            else patch_df
        )
        return apply_patch(self._scan(base_path), latest_df, self.key, "_deleted")

    def as_sql(self) -> str:
        """Return a SQL query equivalent to ``read``, for use in a view definition."""
        paths = (
            as_glob(qualify_path(self.folder.spark, path))
            for path in self.folder.require()
        )
        base_query, *patch_queries = (
            f"SELECT * FROM {quote_identifier('parquet', path)}" for path in paths
        )
        if not patch_queries:
            return base_query
        key = ", ".join(self.key)
        return (
            f"WITH patch AS ({' UNION ALL '.join(patch_queries)}),"
            f" ranked AS (SELECT *, max(_patch_no) OVER (PARTITION BY {key}) AS _last FROM patch)"
            f" {base_query} AS base LEFT ANTI JOIN patch ON {' AND '.join(f'base.{k} = patch.{k}' for k in self.key)}"
            " UNION ALL SELECT * EXCEPT (_deleted, _patch_no, _last) FROM ranked"
            " WHERE _patch_no = _last AND NOT _deleted"
        )

    def read_area(
        self, xmin: float, ymin: float, xmax: float, ymax: float
    ) -> DataFrame:
        """Return rows whose bounding box intersects the given one. The filter is pushed down to the Parquet scan."""
        west, south, east, north = map(double, (xmin, ymin, xmax, ymax))
        return self.read().filter(
            f"xmax >= {west} AND ymax >= {south} AND xmin <= {east} AND ymin <= {north}"
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. Existing lon/lat bounding boxes are reused."""
        if self.srid:
            df = cluster_spatially(with_bbox(df))
            df = (
                df
                if set(LONLAT_BBOX_COLUMNS) <= set(df.columns)
                else with_lonlat_bbox(df, self.srid)
            )
        return self._scan(self._write(df, "full"))

    def upsert(self, df: DataFrame, delete_where: str = "false") -> None:
        """Upsert rows by key, and delete the keys of rows that match ``delete_where``.

        Only the given rows, if any, are written as a patch. The table is compacted once it has ``MAX_PATCHES`` patches.
        """
        active_paths = self.folder.current()
        if not active_paths:
            self.replace(df.filter(f"NOT ({delete_where})"))
            return
        patch_df = materialize(
            with_derived_columns(
                df, _deleted=delete_where, _patch_no=str(len(active_paths))
            )
        )
        if patch_df.isEmpty():
            return
        if self.srid:
            patch_df = with_lonlat_bbox(with_bbox(patch_df), self.srid)
        self._write(
            patch_df.select(
                *self._scan(active_paths[0]).columns, "_deleted", "_patch_no"
            ),
            "patch",
        )
        if len(active_paths) >= MAX_PATCHES:
            self.compact()

    def compact(self) -> str:
        """Merge any patches into a full version and return the path of that plain Parquet folder."""
        if len(self.folder.require()) > 1:
            self.replace(self.read())
        return self.folder.require()[0]
