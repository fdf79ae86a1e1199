"""Publish stored layers to the session catalog, so that readers can look them up by name instead of by path."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.sql import quote_identifier, text
from calmroads.sources.storage import StoredTable, qualify_path


class PublishedLayer(NamedTuple):
    """A layer resolved from the catalog: a snapshot of its rows, and the underlying table for spatial queries."""

    rows: DataFrame
    srid: int
    geometry_type: str
    table: StoredTable


def _get_table_properties(
    spark: SparkSession, workspace: str, name: str
) -> dict[str, str]:
    return dict(
        spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(workspace, name)}").collect()
    )


def create_workspace(spark: SparkSession, workspace: str, location: str) -> None:
    """Create the database ``workspace`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(workspace)} LOCATION {text(qualify_path(spark, location))}"
    )


def publish_layer(
    table: StoredTable, workspace: str, name: str, geometry_type: str
) -> None:
    """Create or replace the view ``workspace.name`` over the table's current rows, in one step and without copying data."""
    spark = table.folder.spark
    properties = {
        "srid": str(table.srid),
        "geometry_type": geometry_type,
        "folder": qualify_path(spark, table.folder.path),
        "key_columns": ",".join(table.key),
    }
    properties_sql = ", ".join(
        f"{text(key)} = {text(value)}" for key, value in properties.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(workspace, name)} TBLPROPERTIES ({properties_sql}) AS {table.as_sql()}"
    )


def is_published(table: StoredTable, workspace: str, name: str) -> bool:
    """Return whether ``workspace.name`` exists in the session catalog and points to this table."""
    spark = table.folder.spark
    view_exists = spark.catalog.tableExists(quote_identifier(workspace, name))
    return view_exists and _get_table_properties(spark, workspace, name).get(
        "folder"
    ) == qualify_path(spark, table.folder.path)


def open_layer(spark: SparkSession, workspace: str, name: str) -> PublishedLayer:
    """Look up a published layer by name. The result includes later writes by processes using a different catalog."""
    properties = _get_table_properties(spark, workspace, name)
    table = StoredTable(
        spark,
        properties["folder"],
        properties["key_columns"].split(","),
        int(properties["srid"]),
    )
    return PublishedLayer(table.read(), table.srid, properties["geometry_type"], table)
