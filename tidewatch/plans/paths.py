"""Traversals and shortest paths over a graph of ``src, dst`` edges.

Every loop checkpoints to shared storage, so query plans stay small and losing an executor costs
only one step. Joins on high-degree nodes are either salted or shuffled on both sides so that
adaptive query execution (AQE) can split skewed partitions.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from tidewatch.plans.frames import union_all
from tidewatch.plans.scratch import materialize, materialize_and_count
from tidewatch.plans.skew import SaltedJoin

STEPS_PER_PLAN = 6


def iterate_steps(
    initial_df: DataFrame, step_fn: Callable[[DataFrame, int], DataFrame], steps: int
) -> DataFrame:
    """Apply ``step_fn(df, step)`` up to ``steps`` times and union the results, tagged by ``step``."""
    if steps < 1:
        raise ValueError(f"A walk needs at least one step, not {steps}")
    checkpoints = []
    pending = []
    frontier = initial_df
    for step in range(1, steps + 1):
        frontier = step_fn(frontier, step)
        pending.append(frontier.withColumn("step", lit(step)))
        if step % STEPS_PER_PLAN == 0 and step < steps:
            is_frontier = col("step") == step
            checkpoint, frontier_size = materialize_and_count(
                union_all(pending), is_frontier
            )
            checkpoints.append(checkpoint)
            pending = []
            frontier = checkpoint.where(is_frontier).drop("step")
            if not frontier_size:
                break
    return union_all(checkpoints + pending)


class CyclicTraversal:
    """Graph traversal that cycles through several edge sets, using one per step.

    Alternating table-to-job and job-to-table edges this way avoids a cross product of a wide job's
    inputs and outputs. Edges of high-degree nodes are salted to spread their fan-out across tasks.
    ``edge_count`` is a tight upper bound on the number of edges across all sets.
    """

    def __init__(self, edge_sets: Sequence[DataFrame], edge_count: int):
        self._link_sets = edge_sets
        self._outgoing = [SaltedJoin(edges, ["src"], edge_count) for edges in edge_sets]

    @property
    def set_count(self) -> int:
        return len(self._link_sets)

    def follow(self, frontier: DataFrame, step: int) -> DataFrame:
        """Replace each row's ``node`` with its successors in the edge set used at ``step``."""
        outgoing = self._outgoing[(step - 1) % self.set_count]
        successors = outgoing.join(frontier.withColumnRenamed("node", "src"))
        return successors.withColumnRenamed("dst", "node").drop("src")

    def walks(self, sources: DataFrame | None, steps: int) -> DataFrame:
        """Return one row per ``source``, reachable ``node`` and ``step`` at which it is reached.

        ``sources`` has a single column of node names. Pass None to start from all nodes.
        """
        return iterate_steps(
            self._first_step(sources), partial(self._advance, 0), steps
        )

    def shortest(
        self, sources: DataFrame | None, max_steps: int | None = None
    ) -> DataFrame:
        """Like :meth:`walks`, but keep only the minimum ``step`` per source, node and edge set.

        Each iteration expands and stores only newly visited nodes, so the cost scales with the
        reachable subgraph.
        """
        visit_keys = ["source", "node", "link_set"]
        visited = []
        frontier = self._first_step(sources)
        steps_taken = 0
        while True:
            steps = (
                STEPS_PER_PLAN
                if max_steps is None
                else min(STEPS_PER_PLAN, max_steps - steps_taken)
            )
            step = col("step") + steps_taken
            reached = (
                iterate_steps(frontier, partial(self._advance, steps_taken), steps)
                .groupBy("source", "node", (step % self.set_count).alias("link_set"))
                .agg(F.min(step).alias("step"))
            )
            if visited:
                reached = reached.join(union_all(visited), visit_keys, "left_anti")
            steps_taken += steps
            newly_visited, frontier_size = materialize_and_count(
                reached, col("step") == steps_taken
            )
            visited.append(newly_visited)
            if not frontier_size or steps_taken == max_steps:
                return union_all(visited).drop("link_set")
            frontier = newly_visited.where(col("step") == steps_taken).select(
                "source", "node"
            )

    def _first_step(self, sources: DataFrame | None) -> DataFrame:
        edges = self._link_sets[0]
        if sources is not None:
            edges = self._outgoing[0].join(sources.toDF("src").distinct(), "left_semi")
        return edges.selectExpr("src AS source", "dst AS node")

    def _advance(self, steps_taken: int, frontier: DataFrame, step: int) -> DataFrame:
        if steps_taken + step == 1:
            return frontier
        return (
            self.follow(frontier, steps_taken + step)
            .select("source", "node")
            .distinct()
        )


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` to a forest of ``node, parent`` rows.

    Uses pointer jumping, so the number of iterations is logarithmic in the tree depth.
    """
    initial_df = parents.selectExpr("node", "parent", "parent AS root", "1 AS depth")
    pointers, row_count = materialize_and_count(initial_df)
    changed_count = row_count
    while changed_count:
        ancestors = pointers.selectExpr(
            "node AS root", "root AS next_root", "depth AS further"
        )
        next_pointers = (
            SaltedJoin(pointers, ["root"], row_count)
            .join(ancestors, "left")
            .selectExpr(
                "node",
                "parent",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(further, 0) AS depth",
                "next_root IS NOT NULL AS has_moved",
            )
        )
        pointers, changed_count = materialize_and_count(next_pointers, col("has_moved"))
    return pointers.drop("has_moved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the ``score`` of every ``node`` after a fixed number of PageRank iterations.

    Dangling nodes distribute their score evenly across all nodes. Both that contribution and the
    teleport term are uniform, so the scores are a weighted sum of the steps of one damped walk.
    The walk needs no global aggregation per step and drops nodes that no longer receive mass.
    """
    edges = materialize(edges)
    weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    weighted_edges, edge_count = materialize_and_count(
        SaltedJoin(edges, ["src"]).join(weights)
    )
    outgoing = SaltedJoin(weighted_edges, ["src"], edge_count)

    def propagate_mass(masses: DataFrame, _: int) -> DataFrame:
        contributions = outgoing.join(masses.withColumnRenamed("node", "src"))
        return contributions.groupBy(col("dst").alias("node")).agg(
            expr("sum(mass * share) AS mass")
        )

    initial_df = nodes.select("node", lit(1.0).alias("mass"))
    visits = materialize(
        initial_df.withColumn("step", lit(0)).unionByName(
            iterate_steps(initial_df, propagate_mass, iterations)
        )
    )
    mass_by_step = dict(visits.groupBy("step").sum("mass").collect())

    # Scores sum to 1, so each iteration's uniform term is the mass not propagated along edges.
    uniform_terms: list[float] = []
    for _ in range(iterations + 1):
        edge_mass = sum(
            u * mass_by_step.get(step, 0.0)
            for step, u in enumerate(reversed(uniform_terms), 1)
        )
        uniform_terms.append((1 - edge_mass) / mass_by_step.get(0, 1.0))
    step_weight = get(lit(uniform_terms[::-1]), "step")
    return visits.groupBy("node").agg(F.sum(col("mass") * step_weight).alias("score"))
