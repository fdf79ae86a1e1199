"""Containers for the DataFrames passed between jobs: map elements and the layers built from them."""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

ELEMENT_TYPES = ("node", "way", "relation")
LAYER_KINDS = ("point", "line", "polygon")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


class Elements(NamedTuple):
    """OpenStreetMap nodes, ways and relations. Each type has its own id space."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Elements":
        """Apply ``transform`` to all three tables."""
        return Elements(*map(transform, self))

    def stacked(self) -> DataFrame:
        """Union the three tables, adding an ``element_type`` discriminator column."""
        return union_tables(
            df.selectExpr(f"'{kind}' AS element_type", "*")
            for kind, df in zip(ELEMENT_TYPES, self)
        )


class Layers(NamedTuple):
    """Point, line and polygon features in Web Mercator, keyed by ``(osm_id, sub)`` within each layer."""

    points: DataFrame
    lines: DataFrame
    polygons: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Layers":
        """Apply ``transform`` to all three layers."""
        return Layers(*map(transform, self))

    @classmethod
    def unstacked(cls, df: DataFrame) -> "Layers":
        """Split a table by its ``layer`` column."""
        return cls(
            *(df.filter(f"layer = '{kind}'").drop("layer") for kind in LAYER_KINDS)
        )

    def stacked(self) -> DataFrame:
        """Union the three layers, adding a ``layer`` discriminator column."""
        return union_tables(
            df.selectExpr(f"'{kind}' AS layer", "*")
            for kind, df in zip(LAYER_KINDS, self)
        )
