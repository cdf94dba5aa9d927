"""Multi-source reachability, stored as bitsets instead of one row per source and node.

Multi-source BFS (Then et al., 2014) searches from all sources at once. Each source is assigned one
``bit`` of a 64-bit ``word``, and a node stores only its non-zero words. Sources that are numbered
consecutively and are close together in the graph therefore share rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, element_at, expr, lit

from tidewatch.plans.frames import union_all
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.paths import STEPS_PER_PLAN, CyclicTraversal, iterate_steps
from tidewatch.plans.scratch import materialize, materialize_and_count

_WORD_BITS, _KINDS = 64, 128


def assign_source_bits(
    sources: DataFrame, order_by: Sequence[str], kind: Column | int = 0
) -> DataFrame:
    """Assign each source a ``word`` and ``bit`` in ``order_by`` order. Sources must be distinct.

    ``kind`` must be below 128. Sources of different kinds never share a word.
    """
    sources_with_kind, source_count = materialize_and_count(
        sources.withColumn("kind", lit(kind))
    )
    numbered_df = (
        OrderedGroups.of(sources_with_kind, ["kind"], order_by, source_count)
        .number("number")
        .rows()
    )
    word_sql = f"(number - 1) div {_WORD_BITS} * {_KINDS} + kind AS word"
    bit_sql = f"int((number - 1) % {_WORD_BITS}) AS bit"
    return materialize(numbered_df.selectExpr(*sources.columns, word_sql, bit_sql))


def source_kind_from_word() -> Column:
    """Decode the source ``kind`` from the ``word`` column."""
    return (col("word") % _KINDS).cast("int")


def multi_source_bfs(
    traversal: CyclicTraversal, sources: DataFrame, min_cols: Sequence[str] = ()
) -> DataFrame:
    """Find which ``sources`` (rows of ``node``, ``word``, ``bit``) reach each ``node``.

    Each output row holds the ``bits`` of one ``word`` newly set on a node in one iteration.
    ``gains`` breaks those bits down by step, starting at ``first_step``. ``link_set`` is the step
    modulo the number of edge sets. Per node and edge set, a bit is reported at most once, and the
    initial bits are excluded. ``min_cols`` are propagated with the sources and aggregated to their
    minimum at each node.
    """
    visit_keys = ["node", "word", "link_set"]
    min_aggs = [F.min(name).alias(name) for name in min_cols]

    def expand_frontier(steps_taken: int, frontier: DataFrame, step: int) -> DataFrame:
        successors = traversal.follow(frontier, steps_taken + step)
        return successors.groupBy("node", "word").agg(
            bit_or("bits").alias("bits"), *min_aggs
        )

    frontier = sources.selectExpr(
        "node", "word", "shiftleft(1L, bit) AS bits", *min_cols
    )
    visited = [frontier.withColumn("link_set", lit(0))]
    results = []
    cumulative_bits = [
        f"bit_or(IF(step <= {step}, bits, 0))" for step in range(STEPS_PER_PLAN + 1)
    ]
    deltas_sql = ", ".join(
        f"{after} ^ {before}"
        for before, after in zip(cumulative_bits, cumulative_bits[1:])
    )
    while True:
        steps_taken = STEPS_PER_PLAN * len(results)
        reached = iterate_steps(
            frontier, partial(expand_frontier, steps_taken), STEPS_PER_PLAN
        )
        newly_visited, frontier_size = materialize_and_count(
            reached.withColumn(
                "link_set", (col("step") + steps_taken) % traversal.set_count
            )
            .unionByName(union_all(visited).withColumn("step", lit(0)))
            .groupBy(*visit_keys)
            .agg(
                expr(f"{cumulative_bits[-1]} ^ {cumulative_bits[0]} AS bits"),
                expr(f"array({deltas_sql}) AS gains"),
                *min_aggs,
            )
            .where("bits <> 0"),
            element_at("gains", -1) != 0,
        )
        visited.append(newly_visited.drop("gains"))
        results.append(newly_visited.withColumn("first_step", lit(steps_taken + 1)))
        if not frontier_size:
            return union_all(results)
        frontier_bits = element_at("gains", -1).alias("bits")
        frontier = newly_visited.select("node", "word", frontier_bits, *min_cols).where(
            "bits <> 0"
        )


def count_reached_per_step(bfs_result: DataFrame) -> DataFrame:
    """Count the ``nodes`` that each source (``word``, ``bit``) first reaches at each ``step``."""
    bit_counts_sql = ", ".join(
        f"sum(int(getbit(gain, {bit})))" for bit in range(_WORD_BITS)
    )
    return (
        bfs_result.selectExpr(
            "word", "first_step", "posexplode(gains) AS (later, gain)"
        )
        .where("gain <> 0")
        .groupBy("word", expr("first_step + later AS step"))
        .agg(expr(f"array({bit_counts_sql}) AS counts"))
        .selectExpr("word", "step", "posexplode(counts) AS (bit, nodes)")
        .where("nodes > 0")
    )
