"""Graph components and longest paths, using one row per node or edge rather than per node pair.

The algorithms take ``src, dst`` edges between the integer IDs from :func:`assign_node_ids`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tidewatch.plans.frames import union_all
from tidewatch.plans.paths import STEPS_PER_PLAN
from tidewatch.plans.scratch import (
    materialize,
    materialize_and_count,
    iterate_until_converged,
)
from tidewatch.plans.skew import SaltedJoin, adaptive_skew_join

# A trim costs one join, while another round of cycle detection costs a dozen or more.
TRIMS_PER_ROUND = 3


def assign_node_ids(
    edges: DataFrame, isolated_nodes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Assign each node an integer ID. Return the ``name, node`` mapping and the edges between IDs.

    IDs are assigned in hash order because the algorithms below converge fastest when IDs are
    uncorrelated with graph structure. ``isolated_nodes`` adds names that may have no edges.
    """
    names = edges.select(explode(array("src", "dst")).alias("name"))
    if isolated_nodes is not None:
        names = names.unionByName(isolated_nodes)
    hash_ordered = names.distinct().sortWithinPartitions(xxhash64("name"), "name")
    node_ids = materialize(
        hash_ordered.withColumn("node", monotonically_increasing_id())
    )
    return node_ids, contract_edges(
        edges, node_ids.selectExpr("name AS node", "node AS value")
    )


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their ``value`` labels, dropping self-loops and duplicates."""
    relabeled = _join_endpoint_labels(edges, labels).selectExpr(
        "src_value AS src", "dst_value AS dst"
    )
    return relabeled.where("src <> dst").distinct()


def connected_components(edges: DataFrame, steps: int = STEPS_PER_PLAN) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge, ignoring edge direction.

    Each node is merged into the smallest ID within ``steps`` hops, and the contracted graph is
    solved recursively. Even a long chain shrinks by a constant factor in each round.
    """
    propagation = _MinPropagation(
        _flat_map_edges(edges, ("src", "dst"), ("dst", "src"))
    )
    if propagation.is_empty:
        return edges.selectExpr("src AS node", "dst AS component").where("false")
    propagated = propagation.offers(propagation.own_ids(), steps)
    labels, changed_count = materialize_and_count(propagated, col("has_changed"))
    if not changed_count:
        return labels.selectExpr("node", "value AS component")
    components = connected_components(
        contract_edges(propagation.links.where("src < dst"), labels)
    )
    resolved = propagation.by_value(labels).join(
        components.withColumnRenamed("node", "value"), "left"
    )
    return resolved.selectExpr("node", "coalesce(component, value) AS component")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` on a cycle. Omitted nodes are singletons.

    Each node is labeled with the smallest ID that reaches it and the smallest ID that it reaches.
    If the two match, that ID is its component. Edges between nodes with different label pairs
    cannot be on a cycle, so they are dropped before repeating on the remaining graph.
    """
    components = [edges.selectExpr("src AS node", "dst AS component").where("false")]
    # Even IDs encode the graph and odd IDs its reverse, so one propagation covers both directions.
    directions = ("2 * src", "2 * dst"), ("2 * dst + 1", "2 * src + 1")
    while not (
        propagation := _MinPropagation(
            _flat_map_edges(_trim_sources_and_sinks(edges), *directions)
        )
    ).is_empty:
        labels = propagation.settle(propagation.own_ids(), values_are_nodes=True)
        label_pairs = labels.groupBy(expr("node div 2 AS node")).agg(
            expr("max(IF(node & 1 = 0, value div 2, NULL)) AS component"),
            expr("max(IF(node & 1 = 1, value div 2, NULL)) AS reached"),
        )
        label_pairs, unresolved_count = materialize_and_count(
            label_pairs, expr("component <> reached")
        )
        components.append(label_pairs.where("component = reached").drop("reached"))
        if not unresolved_count:
            break
        labeled_edges = _join_endpoint_labels(
            _flat_map_edges(
                propagation.links.where("src & 1 = 0 AND src <> dst"),
                ("src div 2", "dst div 2"),
            ),
            label_pairs.where("component <> reached").selectExpr(
                "node", "(component, reached) AS value"
            ),
        )
        edges = labeled_edges.where("src_value = dst_value").select("src", "dst")
    return union_all(components)


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the maximum total ``weight`` of a path ending at each ``node``, as ``length``.

    The graph must be acyclic. Only nodes that have an edge are included.
    """
    propagation = _MinPropagation(edges.withColumn("weight", -col("weight")))
    distances = propagation.settle(propagation.own_ids().withColumn("value", lit(0)))
    return distances.selectExpr("node", "-value AS length")


class _MinPropagation:
    """Minimize each node's ``value`` by edge relaxation: predecessor value plus edge ``weight``."""

    def __init__(self, edges: DataFrame):
        # Self-loops preserve each node's value, so a step reads the previous result only once.
        weight = "weight" if "weight" in edges.columns else "0"
        with_self_loops = _flat_map_edges(
            edges, ("src", "dst", weight), ("src", "src", "0"), ("dst", "dst", "0")
        )
        self.links, self._link_count = materialize_and_count(with_self_loops.distinct())
        self.is_empty = not self._link_count
        self._outgoing = SaltedJoin(self.links, ["src"], self._link_count)

    def own_ids(self) -> DataFrame:
        return self.links.where("src = dst").selectExpr("src AS node", "src AS value")

    def offers(self, values: DataFrame, steps: int = STEPS_PER_PLAN) -> DataFrame:
        """Return the minimum value propagated to each node within ``steps`` hops.

        ``has_changed`` flags values updated by the last step. Each step's output is already
        partitioned for the next join, so a step takes one stage.
        """
        for _ in range(steps):
            messages = self._outgoing.join(
                values.selectExpr("node AS src", "value").hint("merge")
            )
            min_aggs = _min_value_aggregates("value + weight", "src <> dst")
            values = messages.groupBy(expr("dst AS node")).agg(*min_aggs)
        return values

    def settle(self, values: DataFrame, values_are_nodes: bool = False) -> DataFrame:
        """Propagate until convergence, with pointer jumping if ``values_are_nodes`` is set.

        After the first iteration, only nodes whose value just changed send messages.
        """

        def run_iteration(state: DataFrame) -> tuple[DataFrame, int]:
            if state is values:
                return materialize_and_count(self.offers(values), col("has_changed"))
            active = state.where("has_changed")
            if values_are_nodes:
                shortcuts = state.selectExpr("node AS value", "value AS shortcut")
                jumps = (
                    self.by_value(state)
                    .join(shortcuts)
                    .where("has_changed OR shortcut < value")
                )
                active = jumps.selectExpr("node", "shortcut AS value")
            candidates = state.withColumn("has_changed", lit(False)).unionByName(
                self.offers(active)
            )
            next_state = candidates.groupBy("node").agg(
                *_min_value_aggregates("value", "has_changed")
            )
            return materialize_and_count(next_state, col("has_changed"))

        return iterate_until_converged(values, run_iteration)

    def by_value(self, values: DataFrame) -> SaltedJoin:
        """Prepare a salted join on ``value``, which skews as whole components converge on one."""
        return SaltedJoin(values, ["value"], self._link_count)


def _min_value_aggregates(value_sql: str, is_update_sql: str) -> list[Column]:
    """Build aggregates for the minimum ``value`` and its ``has_changed`` flag.

    The flag is set when the minimum comes only from rows matching ``is_update_sql``.
    """
    return [
        expr(f"min({value_sql}) AS value"),
        expr(
            f"NOT min({value_sql}) <=> min(IF({is_update_sql}, NULL, {value_sql})) AS has_changed"
        ),
    ]


def _flat_map_edges(edges: DataFrame, *projections: tuple[str, ...]) -> DataFrame:
    """Emit one row per edge and projection (SQL for ``src``, ``dst`` and optionally ``weight``)."""
    columns = ", ".join(["src", "dst", "weight"][: len(projections[0])])
    return edges.selectExpr(
        f"stack({len(projections)}, {', '.join(sum(projections, ()))}) AS ({columns})"
    )


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Join both endpoints to their labels, letting AQE split skew from high-degree nodes."""
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.selectExpr(
            f"node AS {endpoint}", f"value AS {endpoint}_value"
        )
        edges = adaptive_skew_join(edges, endpoint_labels, endpoint)
    return edges


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Return the edges left after removing source and sink nodes ``TRIMS_PER_ROUND`` times."""
    adjacency = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (other, node, inward)"
    )

    def find_internal_nodes(adjacency_df: DataFrame) -> DataFrame:
        has_in_and_out_edges = expr("min(inward) < max(inward) AS value")
        return adjacency_df.groupBy("node").agg(has_in_and_out_edges).where("value")

    internal_nodes = find_internal_nodes(adjacency)
    for _ in range(TRIMS_PER_ROUND - 1):
        neighbors = internal_nodes.selectExpr("node AS other")
        internal_nodes = find_internal_nodes(
            adaptive_skew_join(adjacency, neighbors, "other")
        )
    return _join_endpoint_labels(edges, internal_nodes).select("src", "dst")
