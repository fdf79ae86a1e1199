"""Readers for the input tables in a data folder, each stored as ``NAME.parquet`` (a file or a folder of files)."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from calmroads.model import Elements, Layers
from calmroads.runtime import map_concurrently
from calmroads.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def check_schema(df: DataFrame, table: str) -> None:
    """Validate ``df`` against the declared schema of ``table``. Spark would silently read missing columns as nulls."""
    actual_types = {name: dtype.removesuffix("_ntz") for name, dtype in df.dtypes}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(TABLE_SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Validate the Parquet files at ``path`` and read them with the declared schema of ``table``."""
    check_schema(spark.read.parquet(path), table)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table from a data folder."""
    return read_with_schema(spark, f"{as_glob(data_dir)}/{table}.parquet", table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, running file listing and schema validation concurrently."""
    return map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )


def read_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Read the raw point, line and polygon layers, including duplicates."""
    return Layers(
        *read_tables(spark, data_dir, "layer_points", "layer_lines", "layer_polygons")
    )


def read_elements(spark: SparkSession, data_dir: str) -> Elements:
    """Read the raw node, way and relation tables, including duplicates and older versions."""
    return Elements(
        *read_tables(spark, data_dir, "osm_nodes", "osm_ways", "osm_relations")
    )


def as_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read one input table as a file stream. Existing files must match the declared schema."""
    pattern = f"{as_glob(data_dir)}/{table}.parquet"
    if spark.read.schema(TABLE_SCHEMAS[table]).parquet(pattern).inputFiles():
        check_schema(spark.read.parquet(pattern), table)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source accepts a single file, rather than a folder, only through a glob pattern.
    return reader.parquet(f"{as_glob(data_dir)}/{{{table}.parquet}}")
