"""Incrementally update the stored roads, layers and zones from map diffs, recomputing only the affected features.

The jobs take the elements *after* the edits, and ``edits``, any table with ``element_type`` and ``id``. They rebuild
the affected features and diff them against the stored tables. Updates are therefore idempotent: stale and duplicate
edits are no-ops, and an interrupted run can be completed by rerunning it. For small batches of edits, stored elements
and layers are filtered by broadcast keys rather than shuffled.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from calmroads.functions.projection import (
    CENTRAL_MERIDIAN,
    EARTH_RADIUS_M,
    to_web_mercator,
)
from calmroads.functions.shapes import (
    BBOX_COLUMNS,
    expand_bbox_bounds,
    make_vertex,
    with_bbox,
)
from calmroads.functions.sql import with_derived_columns, double, aggregate_by, text
from calmroads.functions.tags import is_eligible, sorted_tags
from calmroads.functions.tiles import TILE_COLUMNS, explode_to_tiles
from calmroads.model import Elements, Layers, union_tables
from calmroads.operators.grid import CELL_KEY, explode_boxes_to_cells
from calmroads.operators.keys import (
    FEATURE_KEY,
    LAYER_FEATURE,
    assign_ids,
    diff_by_key,
    validate_primary_key,
)
from calmroads.plans.elements import merge_table_changes, changes_to_versions, current
from calmroads.plans.layers import (
    IS_AREA_RELATION,
    build_layers,
    build_points,
    get_member_ways,
    resolve_ways,
)
from calmroads.plans.refresh import STORED_ZONE_COLUMNS
from calmroads.plans.roads import filter_eligible_ways, build_roads_from_ways
from calmroads.plans.triggers import ALL_BRANCHES
from calmroads.plans.workspace import Workspace
from calmroads.plans.zones import IS_RESIDENTIAL, Analysis
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.runtime import (
    materialize_distinct_keys,
    materialize,
    map_concurrently,
    run_concurrently,
)
from calmroads.sources.storage import StoredTable, apply_patch

CHANGE_TYPE_EXPR = "CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'removed' ELSE 'updated' END"

_CELL_UNITS = 1000.0
# Extra margin to cover the grid cells used to trace the mask boundary.
_MARGIN_M = 50.0


def _get_edited_ids(edits: DataFrame, element_type: str) -> DataFrame:
    return edits.filter(f"element_type = {text(element_type)}").select("id")


def _filter_by_ids(df: DataFrame, ids: DataFrame, id_column: str = "id") -> DataFrame:
    return df.join(ids.toDF(id_column), id_column, "left_semi")


def _to_patch(changed: DataFrame) -> DataFrame:
    return changed.selectExpr(*FEATURE_KEY, "after.*", "after IS NULL AS is_gone")


def _get_node_ids(*way_tables: DataFrame) -> DataFrame:
    return materialize_distinct_keys(
        union_tables(table.selectExpr("explode(refs) AS id") for table in way_tables)
    )


def find_affected_way_ids(
    ways: DataFrame, edited_node_ids: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the distinct ids of directly edited ways and of ``ways`` that reference an edited node."""
    edited_node_refs = _filter_by_ids(
        ways.selectExpr("id", "explode(refs) AS ref"), edited_node_ids, "ref"
    )
    return materialize_distinct_keys(
        edited_node_refs.select("id").union(_get_edited_ids(edits, "way"))
    )


def find_changed_ways(
    nodes: DataFrame, ways: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ways that ``changes`` create, delete, reshape or retag relative to a snapshot."""

    def build_way_state(
        alias: str, state_ways: DataFrame, state_nodes: DataFrame
    ) -> DataFrame:
        resolved = resolve_ways(state_ways, state_nodes, make_vertex("lon", "lat"))
        return resolved.selectExpr(
            "id", f"struct(version, vertices, {sorted_tags()} AS tags) AS {alias}"
        )

    ways = materialize(
        _filter_by_ids(
            ways,
            find_affected_way_ids(
                ways,
                materialize_distinct_keys(_get_edited_ids(changes, "node")),
                changes,
            ),
        )
    )
    nodes = _filter_by_ids(nodes, _get_node_ids(ways, changes))
    joined = build_way_state("before", current(ways), current(nodes)).join(
        build_way_state(
            "after",
            merge_table_changes(ways, changes, "way"),
            merge_table_changes(nodes, changes, "node"),
        ),
        "id",
        "full",
    )
    compared = with_derived_columns(
        joined,
        moved="before.vertices != after.vertices",
        retagged="before.tags != after.tags",
    )
    return compared.selectExpr(
        "id",
        "CASE WHEN before IS NULL THEN 'created' WHEN after IS NULL THEN 'deleted' WHEN moved AND retagged THEN 'both'"
        " WHEN moved THEN 'shape' WHEN retagged THEN 'tags' END AS effect",
        "NOT before.version <=> after.version AS edited_directly",
        "array_size(before.vertices) AS vertices_before",
        "array_size(after.vertices) AS vertices_after",
    ).filter("effect IS NOT NULL")


def compute_road_changes(
    roads: DataFrame,
    nodes: DataFrame,
    ways: DataFrame,
    edits: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the eligible roads inserted, removed or updated by ``edits``, with ``before`` and ``after`` structs."""
    affected_way_ids = find_affected_way_ids(
        filter_eligible_ways(ways, rules),
        materialize_distinct_keys(_get_edited_ids(edits, "node")),
        edits,
    )
    affected_ways = filter_eligible_ways(
        materialize(_filter_by_ids(ways, affected_way_ids)), rules
    )
    rebuilt_roads = build_roads_from_ways(
        affected_ways, _filter_by_ids(nodes, _get_node_ids(affected_ways)), rules
    )
    return diff_by_key(
        _filter_by_ids(roads, affected_way_ids, "osm_id"), rebuilt_roads, FEATURE_KEY
    )


def update_roads(
    table: StoredTable,
    nodes: DataFrame,
    ways: DataFrame,
    edits: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert and delete the affected rows of the stored road table, and return those changes."""
    changed = materialize(compute_road_changes(table.read(), nodes, ways, edits, rules))
    table.upsert(_to_patch(changed), "is_gone")
    return changed


def expired_tiles(changed: DataFrame) -> DataFrame:
    """Return the map tiles covering the old or new geometry of changed roads, with road counts by change type."""
    geometries = with_derived_columns(
        changed,
        outcome=CHANGE_TYPE_EXPR,
        geom="explode(array(before.geom, after.geom))",
    )
    road_tiles = (
        explode_to_tiles(with_bbox(to_web_mercator(geometries)))
        .select(*TILE_COLUMNS, *FEATURE_KEY, "outcome")
        .distinct()
    )
    count_exprs = {
        f"n_{outcome}": f"count_if(outcome = '{outcome}')"
        for outcome in ("inserted", "removed", "updated")
    }
    return aggregate_by(road_tiles, TILE_COLUMNS, **count_exprs)


def compute_layer_changes(
    layers: Layers, updated_elements: Elements, edits: DataFrame
) -> DataFrame:
    """Return the features changed by ``edits`` in each ``layer``, with ``before`` and ``after`` structs."""
    node_ids = materialize_distinct_keys(_get_edited_ids(edits, "node"))
    way_ids = find_affected_way_ids(updated_elements.ways, node_ids, edits)
    area_relations = updated_elements.relations.filter(IS_AREA_RELATION)
    edited_relation_ids = _get_edited_ids(edits, "relation")
    parent_relation_ids = _filter_by_ids(
        get_member_ways(area_relations), way_ids
    ).select("relation_id")
    relations = materialize(
        _filter_by_ids(area_relations, parent_relation_ids.union(edited_relation_ids))
    )
    negated_relation_ids = (
        relations.select("id").union(edited_relation_ids).selectExpr("-id")
    )
    osm_ids = materialize_distinct_keys(
        way_ids.union(get_member_ways(relations).select("id")).union(
            negated_relation_ids
        )
    )

    ways = materialize(_filter_by_ids(updated_elements.ways, osm_ids))
    _, lines, polygons = build_layers(
        Elements(
            _filter_by_ids(updated_elements.nodes, _get_node_ids(ways)), ways, relations
        )
    )
    # Checkpoint to stop the tag filter from running before the id filter, which would merge updates for all nodes.
    rebuilt_layers = Layers(
        build_points(materialize(_filter_by_ids(updated_elements.nodes, node_ids))),
        lines,
        polygons,
    )
    stored_layers = Layers(
        *(
            _filter_by_ids(layer, ids, "osm_id")
            for layer, ids in zip(layers, (node_ids, osm_ids, osm_ids))
        )
    )
    return diff_by_key(stored_layers.stacked(), rebuilt_layers.stacked(), LAYER_FEATURE)


def _inputs(features: DataFrame, rules: Rules) -> DataFrame:
    """Filter stacked features to the analysis inputs, adding a bounding box, ``is_road`` and ``branches`` flags."""
    branch_predicates = (
        f"(layer = {text(branch.layer)} AND {branch.matches(rules)}) IS TRUE"
        for branch in ALL_BRANCHES
    )
    flagged = with_derived_columns(
        features,
        is_road=f"(layer = 'line' AND {is_eligible(rules)}) IS TRUE",
        branches=f"array({', '.join(branch_predicates)})",
    )
    return with_bbox(flagged.filter("is_road OR array_contains(branches, true)"))


def _explode_to_nearby_cells(features: DataFrame, distance_m: float) -> DataFrame:
    """Explode features to the Web Mercator cells that may be within ``distance_m`` of their metric bounding box.

    The margin accounts for the Web Mercator scale factor and the rotation between the two grids.
    """
    radius = double(EARTH_RADIUS_M)
    meridian = double(math.radians(CENTRAL_MERIDIAN))
    with_margin = with_derived_columns(
        features,
        reach=f"{double(distance_m)} * cosh(greatest(abs(ymin), abs(ymax)) / {radius})",
        tilt=f"greatest(abs(xmin / {radius} - {meridian}), abs(xmax / {radius} - {meridian})) + 0.01D",
        margin="reach + tilt * (2 * reach + (xmax - xmin) + (ymax - ymin))",
    )
    return explode_boxes_to_cells(
        with_margin, expand_bbox_bounds("margin"), _CELL_UNITS
    )


def _prefilter_nearby(
    features: DataFrame, reference_boxes: DataFrame, distance_m: float
) -> DataFrame:
    """Return a superset of the features whose bounding box is within ``distance_m`` of any of ``reference_boxes``.

    Uses a semi-join on grid cells to avoid a pairwise join.
    """
    nearby_cells = materialize_distinct_keys(
        _explode_to_nearby_cells(reference_boxes, distance_m).select(*CELL_KEY)
    )
    matches = _explode_to_nearby_cells(features, 0).join(
        nearby_cells, list(CELL_KEY), "left_semi"
    )
    return matches.select(*features.columns).dropDuplicates(list(LAYER_FEATURE))


def _compute_zone_patch(layers: Layers, changed: DataFrame, rules: Rules) -> DataFrame:
    """Recompute the zone of every road the changed features can affect. Roads with no zone get a null justification.

    Features beyond the trigger influence distance cannot affect a road, so analysing the affected roads with only the
    features inside that distance gives the same result as a full recompute.
    """
    versions = changed.selectExpr(
        *LAYER_FEATURE, "inline(array_compact(array(before, after)))"
    )
    input_versions = with_derived_columns(
        _inputs(versions, rules), label="IF(is_road, struct(highway, name), NULL)"
    )
    # Ignore edits whose before and after versions match on every column the analysis uses.
    version_counts = aggregate_by(
        input_versions,
        [*LAYER_FEATURE, *BBOX_COLUMNS, "is_road", "label", "branches", "geom"],
        n="count(*)",
    )
    changed_inputs = materialize(
        version_counts.filter("n = 1").select(*FEATURE_KEY, *BBOX_COLUMNS, "is_road")
    )

    inputs = _inputs(layers.stacked(), rules)
    search_radius_m = rules.influence_m + _MARGIN_M
    main_roads = inputs.filter(f"layer = 'line' AND is_road AND NOT {IS_RESIDENTIAL}")
    nearby_roads = materialize(
        _prefilter_nearby(main_roads, changed_inputs, search_radius_m)
    )
    nearby_inputs = materialize(
        _prefilter_nearby(
            inputs,
            nearby_roads.select(*BBOX_COLUMNS).union(
                changed_inputs.select(*BBOX_COLUMNS)
            ),
            search_radius_m,
        )
    )
    zones = Analysis.of(Layers.unstacked(nearby_inputs), rules).zones
    affected_keys = (
        nearby_roads.select(*FEATURE_KEY)
        .union(changed_inputs.filter("is_road").select(*FEATURE_KEY))
        .distinct()
    )
    return to_web_mercator(
        affected_keys.join(
            zones.select(*STORED_ZONE_COLUMNS), list(FEATURE_KEY), "left"
        )
    )


def _upsert_zones(table: StoredTable, patch: DataFrame) -> None:
    """Apply a zone patch, preserving existing zone ids and assigning new ids above the stored maximum."""
    stored_ids = table.read().select("id", *FEATURE_KEY)
    patch = materialize(patch)
    existing_ids = materialize(
        stored_ids.join(
            materialize_distinct_keys(patch.select(*FEATURE_KEY)),
            list(FEATURE_KEY),
            "left_semi",
        )
    )
    joined = patch.join(existing_ids, list(FEATURE_KEY), "left")
    max_id = stored_ids.selectExpr("coalesce(max(id), 0)").first()[0]
    new_zones = assign_ids(
        joined.filter("id IS NULL AND justification IS NOT NULL").drop("id"),
        FEATURE_KEY,
        max_id,
    )
    patch_with_ids = materialize(joined.filter("id IS NOT NULL").unionByName(new_zones))
    # Validating only the patch is enough: each of its ids either replaces a stored row or exceeds the stored maximum.
    validate_primary_key(patch_with_ids, ["id"])
    table.upsert(patch_with_ids, "justification IS NULL")


class PendingUpdate(NamedTuple):
    """Uncommitted upserts and deletes for the stored layers and, optionally, the stored zones."""

    zones: DataFrame | None
    layers: Layers


def prepare_update(
    stored_layers: Layers,
    updated_elements: Elements,
    edits: DataFrame,
    rules: Rules = DEFAULT_RULES,
    with_zones: bool = True,
) -> PendingUpdate:
    """Compute the layer and zone patches for ``edits`` without modifying the stored tables."""
    changed = materialize(compute_layer_changes(stored_layers, updated_elements, edits))
    patches = Layers.unstacked(changed).map(_to_patch)
    if not with_zones:
        return PendingUpdate(None, patches)
    updated_layers = Layers(
        *(
            apply_patch(layer, patch, FEATURE_KEY, "is_gone")
            for layer, patch in zip(stored_layers, patches)
        )
    )
    return PendingUpdate(_compute_zone_patch(updated_layers, changed, rules), patches)


def commit_update(workspace: Workspace, update: PendingUpdate) -> None:
    """Write a pending update. Layers are written last so that a retry before then detects the same changes."""

    def upsert_layer(table: StoredTable, patch: DataFrame) -> None:
        table.upsert(patch, "is_gone")

    if update.zones is not None:
        _upsert_zones(workspace.zones, update.zones)
    map_concurrently(
        workspace.spark, upsert_layer, workspace.layer_tables, update.layers
    )


def propagate_edits(
    workspace: Workspace,
    updated_elements: Elements,
    edits: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Sync the roads with the edited elements, along with the layers and zones if the workspace has them."""

    def sync_roads() -> None:
        if workspace.roads.exists():
            update_roads(
                workspace.roads,
                updated_elements.nodes,
                updated_elements.ways,
                edits,
                rules,
            )
        else:
            workspace.roads.replace(
                build_roads_from_ways(
                    updated_elements.ways, updated_elements.nodes, rules
                )
            )

    def sync_layers() -> None:
        if workspace.has_layers():
            update = prepare_update(
                workspace.read_layers(),
                updated_elements,
                edits,
                rules,
                workspace.zones.exists(),
            )
            commit_update(workspace, update)

    run_concurrently(workspace.spark, sync_roads, sync_layers)


def apply_changes(
    workspace: Workspace, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Merge diffs into the elements of an imported workspace and propagate them to its derived tables."""
    workspace.elements.merge(changes_to_versions(changes))
    propagate_edits(workspace, workspace.elements.read(), changes, rules)


def diff_zones(
    before: DataFrame, after: DataFrame, tolerance_m: float = 10.0
) -> DataFrame:
    """Return the roads whose zone is gained, lost, relabelled, or resized by more than ``tolerance_m``."""
    old_zones, new_zones = (
        zones.selectExpr(
            *FEATURE_KEY,
            f"justification AS justification_{suffix}",
            f"length_m AS length_{suffix}_m",
        )
        for suffix, zones in (("before", before), ("after", after))
    )
    difference_expr = (
        "CASE WHEN justification_before IS NULL THEN 'gained' WHEN justification_after IS NULL THEN 'lost'"
        " WHEN justification_before != justification_after THEN 'relabelled'"
        f" WHEN abs(length_after_m - length_before_m) > {double(tolerance_m)} THEN 'resized' END"
    )
    return with_derived_columns(
        old_zones.join(new_zones, list(FEATURE_KEY), "full"), difference=difference_expr
    ).filter("difference IS NOT NULL")
