"""Versioned OSM elements: selecting the latest versions, merging diffs and storing the element tables."""

from pyspark.sql import DataFrame, SparkSession

from calmroads.functions.sql import with_derived_columns, filter_no_pushdown, text
from calmroads.model import ELEMENT_TYPES, Elements, union_tables
from calmroads.operators.keys import get_first_by_key, get_latest_by_key
from calmroads.runtime import materialize_distinct_keys, map_concurrently
from calmroads.sources.schemas import ELEMENT_BODY_COLUMNS
from calmroads.sources.storage import StoredTable

# A way's node ids or a relation's members as a string, for tables that union all three element types.
REF_TEXT = (
    "array_join(CASE element_type WHEN 'way' THEN coalesce(CAST(refs AS array<string>), array()) WHEN 'relation'"
    " THEN coalesce(transform(members, m -> concat_ws(':', m.type, CAST(m.ref AS string), m.role)), array()) END, ',')"
)

# Defaults for the stored table columns that some sources lack.
_COLUMN_DEFAULTS = {
    "uid": "CAST(NULL AS bigint)",
    "origin": "CAST(NULL AS struct<file_name: string, block_at: bigint, place: bigint>)",
    "is_deleted": "false",
}

IDS_PER_TASK = 1_000_000
# An id is skewed if its row count exceeds both this threshold and the table's row count divided by it.
_SKEW_THRESHOLD_ROWS = 1000


def current(table: DataFrame, **aggregates: str) -> DataFrame:
    """Deduplicate an element table by ``id``, keeping the highest version."""
    return get_latest_by_key(table, ["id"], **aggregates)


def _find_skewed_ids(table: DataFrame) -> list[int | None]:
    """Find the few ids with too many rows for a single task, estimated with a fixed-size sketch."""
    top_ids, n_rows = table.selectExpr(
        f"approx_top_k(id, {_SKEW_THRESHOLD_ROWS}, {3 * _SKEW_THRESHOLD_ROWS})",
        "count(*)",
    ).first()
    return [
        element_id
        for element_id, count in top_ids
        if count > max(_SKEW_THRESHOLD_ROWS, n_rows / _SKEW_THRESHOLD_ROWS)
    ]


def get_current_with_counts(table: DataFrame) -> DataFrame:
    """Return the latest version of each element, with its ``n_rows`` and ``n_versions``.

    A distinct count shuffles full rows twice, by id and version and then by id, whereas a window needs one shuffle.
    Only skewed ids use the distinct count, because it partially aggregates their rows before they reach a single task.
    """

    def count_with_window(df: DataFrame) -> DataFrame:
        flagged = with_derived_columns(
            df,
            is_new="version IS DISTINCT FROM lag(version) OVER (PARTITION BY id ORDER BY version)",
        )
        return current(flagged, n_rows="count(*)", n_versions="count_if(is_new)").drop(
            "is_new"
        )

    if not (skewed_ids := _find_skewed_ids(table)):
        return count_with_window(table)
    is_skewed = table.id.isNull() | table.id.isin(
        [element_id for element_id in skewed_ids if element_id is not None]
    )
    skewed_latest = current(
        table.filter(is_skewed), n_rows="count(*)", n_versions="count(DISTINCT version)"
    )
    return count_with_window(table.filter(~is_skewed)).unionByName(skewed_latest)


def filter_element_type(df: DataFrame, element_type: str) -> DataFrame:
    """Filter to one ``element_type`` and drop the columns specific to the other types."""
    other_columns = (
        name
        for other_type in ELEMENT_TYPES
        if other_type != element_type
        for name in ELEMENT_BODY_COLUMNS[other_type]
    )
    return df.filter(f"element_type = {text(element_type)}").drop(
        "element_type", *other_columns
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert diff rows to element versions with an ``is_deleted`` flag."""
    return with_derived_columns(changes, is_deleted="change_kind = 'delete'").drop(
        "change_kind", "diff_no"
    )


def merge_table_changes(
    stored: DataFrame, changes: DataFrame, element_type: str
) -> DataFrame:
    """Apply diffs to one element table, keeping the highest version and preferring the stored row on a tie."""
    existing = with_derived_columns(stored, is_deleted="false", seniority="1")
    versions = union_tables(
        [
            existing,
            with_derived_columns(
                filter_element_type(changes_to_versions(changes), element_type),
                seniority="0",
            ),
        ]
    )
    latest = get_latest_by_key(versions, ["id"], "version * 2L + seniority")
    # A plain filter here would prevent a later semi join on the id from being pushed below the aggregate.
    return filter_no_pushdown(latest, "NOT is_deleted").select(*stored.columns)


def merge_element_changes(stored: Elements, changes: DataFrame) -> Elements:
    """Apply diffs to all three element tables. Deletes do not cascade."""
    return Elements(
        *(
            merge_table_changes(table, changes, element_type)
            for element_type, table in zip(ELEMENT_TYPES, stored)
        )
    )


def find_dangling_references(snapshot: Elements) -> DataFrame:
    """Find references from current ways and relations to elements that have no version in the snapshot.

    Ids compress so well that shuffle size is a poor estimate of sort memory, so partitions are sized by row count.
    """
    elements = snapshot.stacked()
    [n_ids] = elements.selectExpr(
        "coalesce(sum(1 + greatest(size(refs), size(members), 0)), 0)"
    ).first()
    n_partitions = max(
        n_ids // IDS_PER_TASK + 1, elements.sparkSession.sparkContext.defaultParallelism
    )

    def find_unmatched_refs(refs: DataFrame, targets: DataFrame) -> DataFrame:
        left, right = (
            df.repartition(n_partitions, *targets.columns) for df in (refs, targets)
        )
        return left.join(right.hint("merge"), targets.columns, "left_anti").selectExpr(
            "owner_type",
            "id AS owner_id",
            "entry_no",
            "type AS ref_type",
            "ref AS ref_id",
            "n_entries",
        )

    way_refs = current(snapshot.ways.repartition(n_partitions, "id")).selectExpr(
        "'way' AS owner_type",
        "id",
        "size(refs) AS n_entries",
        "'node' AS type",
        "posexplode(refs) AS (entry_no, ref)",
    )
    relation_members = current(
        snapshot.relations.repartition(n_partitions, "id")
    ).selectExpr(
        "'relation' AS owner_type",
        "id",
        "size(members) AS n_entries",
        "posexplode(members) AS (entry_no, member)",
    )
    relation_refs = relation_members.select("*", "member.type", "member.ref").drop(
        "member"
    )
    dangling_way_refs = find_unmatched_refs(
        way_refs, snapshot.nodes.selectExpr("id AS ref")
    )
    return dangling_way_refs.unionByName(
        find_unmatched_refs(
            relation_refs, elements.selectExpr("element_type AS type", "id AS ref")
        )
    )


class ElementStore:
    """Storage for the node, way and relation tables, with one row per id.

    A deleted element is kept as a tombstone (``is_deleted``), so that a late-arriving older version cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tables = {
            element_type: StoredTable(spark, f"{folder}/{element_type}s", ["id"])
            for element_type in ELEMENT_TYPES
        }

    def read(self, with_deleted: bool = False) -> Elements:
        """Read the current snapshot of the stored elements."""
        stored = Elements(*(table.read() for table in self.tables.values()))
        return (
            stored
            if with_deleted
            else stored.map(lambda table: table.filter("NOT is_deleted"))
        )

    @staticmethod
    def _winners(versions: DataFrame, element_type: str) -> DataFrame:
        missing_defaults = {
            name: value
            for name, value in _COLUMN_DEFAULTS.items()
            if name not in versions.columns
        }
        return get_first_by_key(
            with_derived_columns(
                filter_element_type(versions, element_type), **missing_defaults
            ),
            ["id"],
            "struct(-1L * version AS age, origin)",
        )

    def replace(self, versions: DataFrame) -> Elements:
        """Overwrite the tables from rows with an ``element_type``. Version ties go to the lowest ``origin``."""

        def overwrite_table(element_type: str) -> DataFrame:
            return self.tables[element_type].replace(
                self._winners(versions, element_type)
            )

        return Elements(*map_concurrently(self.spark, overwrite_table, ELEMENT_TYPES))

    def merge(self, versions: DataFrame) -> None:
        """Upsert the rows that are new or supersede stored rows. Idempotent and independent of order and batching."""

        def upsert_table(element_type: str) -> None:
            table = self.tables[element_type]
            updates = self._winners(versions, element_type)
            if table.exists():
                affected = table.read().join(
                    materialize_distinct_keys(
                        filter_element_type(versions, element_type).select("id")
                    ),
                    "id",
                    "left_semi",
                )
                stored_versions = affected.selectExpr(
                    "id", "version AS held", "origin AS held_origin"
                )
                updates = updates.join(stored_versions, "id", "left").filter(
                    "held IS NULL OR version > held OR (version = held AND origin < held_origin)"
                )
            table.upsert(updates)

        map_concurrently(self.spark, upsert_table, ELEMENT_TYPES)
