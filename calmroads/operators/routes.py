"""Multi-source shortest paths with a distance limit."""

from pyspark.sql import DataFrame

from calmroads.functions.sql import with_derived_columns, double, aggregate_by
from calmroads.model import union_tables
from calmroads.runtime import broadcast_if_small, materialize_distinct_keys, materialize

_ROUTE_COLUMNS = ("node", "source", "distance_m")


def find_nearest_sources(
    links: DataFrame, initial_routes: DataFrame, limit_m: float, keep: int = 1
) -> DataFrame:
    """Return each node's ``keep`` nearest distinct sources within ``limit_m``, as ``node, source, distance_m``.

    ``links`` are undirected edges ``a, b, length_m``; ``initial_routes`` has the same columns as the result. Each
    iteration extends only the routes improved by the previous one, and ranks them only against the known routes of
    the nodes they reach. The distance limit bounds the number of iterations, regardless of network size.
    """

    def select_shortest_routes(routes: DataFrame) -> DataFrame:
        shortest = aggregate_by(
            routes,
            ["node", "source"],
            distance_m="min(distance_m)",
            improved="NOT min(distance_m) <=> min(IF(known, distance_m, NULL))",
        )
        ranked = with_derived_columns(
            shortest,
            rank="row_number() OVER (PARTITION BY node ORDER BY distance_m, source)",
        )
        return ranked.filter(f"rank <= {keep}")

    both_directions_expr = (
        "inline(array(struct(a AS node, b AS next), struct(b AS node, a AS next)))"
    )
    directed_links = materialize(
        links.filter(f"a != b AND length_m <= {double(limit_m)}").selectExpr(
            both_directions_expr, "length_m"
        )
    )
    candidates = initial_routes.select(*_ROUTE_COLUMNS)
    frontiers = []
    while True:
        routes = with_derived_columns(
            candidates.filter(f"distance_m <= {double(limit_m)}"), known="false"
        )
        if frontiers:
            known_routes = union_tables(frontiers).join(
                materialize_distinct_keys(routes.select("node")), "node", "left_semi"
            )
            routes = routes.union(with_derived_columns(known_routes, known="true"))
        frontiers.append(
            materialize(
                select_shortest_routes(routes)
                .filter("improved")
                .select(*_ROUTE_COLUMNS)
            )
        )
        if not (n_improved := frontiers[-1].count()):
            return select_shortest_routes(
                with_derived_columns(union_tables(frontiers), known="true")
            ).select(*_ROUTE_COLUMNS)
        outgoing_links = directed_links.join(
            broadcast_if_small(frontiers[-1], n_improved), "node"
        )
        candidates = outgoing_links.selectExpr(
            "next AS node", "source", "distance_m + length_m AS distance_m"
        )
