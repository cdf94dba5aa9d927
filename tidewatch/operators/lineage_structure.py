"""Structural lineage analysis: cycles, build order, connected components and criticality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tidewatch.operators.lineage import (
    get_table_dependencies,
    get_read_edges,
    get_write_edges,
)
from tidewatch.plans.components import (
    connected_components,
    longest_paths,
    assign_node_ids,
    contract_edges,
    strongly_connected_components,
)
from tidewatch.plans.paths import page_rank
from tidewatch.plans.scratch import materialize
from tidewatch.plans.skew import salted_join, adaptive_skew_join
from tidewatch.schemas import JOB, READS_FROM, TABLE, WRITES_TO


def lineage_cycles(edges: DataFrame) -> DataFrame:
    """Find tables with circular dependencies, grouped by strongly connected component."""
    node_ids, indexed_edges = assign_node_ids(_data_flow_edges(edges, TABLE))
    members = _with_strong_components(node_ids, indexed_edges).withColumnRenamed(
        "value", "component"
    )
    is_table = col("label") == TABLE
    cycles = members.groupBy("component").agg(
        F.min(when(is_table, col("name"))).alias("cycle_id"),
        count_if(is_table).alias("cycle_size"),
    )
    self_loops = get_read_edges(edges).join(get_write_edges(edges), ["job", "table"])
    self_loops = self_loops.selectExpr(
        "table AS name", "true AS feeds_itself"
    ).distinct()
    return (
        salted_join(members.where(is_table), cycles, ["component"])
        .join(self_loops, "name", "left")
        .where("cycle_size > 1 OR feeds_itself")
        .selectExpr("name AS table_name", "cycle_id", "cycle_size", "feeds_itself")
        .fillna({"feeds_itself": False})
    )


def rebuild_order(edges: DataFrame) -> DataFrame:
    """Assign each job a topological level (``wave``) after the jobs that write its inputs.

    Jobs in a dependency cycle form one group and share a wave. A table with multiple writers and
    readers stays in the graph as a zero-weight node, which avoids a cross product between them.
    """
    node_ids, indexed_edges = assign_node_ids(_data_flow_edges(edges, JOB))
    members = _with_strong_components(node_ids, indexed_edges)
    jobs = members.where(col("label") == JOB).selectExpr(
        "name AS job_name", "value AS node"
    )
    groups = jobs.groupBy("node").agg(F.min("job_name").alias("group_id"))
    component_edges = contract_edges(indexed_edges, members).withColumnRenamed(
        "src", "node"
    )
    weighted_edges = salted_join(component_edges, groups, ["node"], "left").selectExpr(
        "node AS src", "dst", "int(group_id IS NOT NULL) AS weight"
    )
    waves = groups.join(longest_paths(weighted_edges), "node", "left")
    return salted_join(jobs, waves, ["node"]).selectExpr(
        "job_name", "group_id", "int(coalesce(length, 0)) AS wave"
    )


def lineage_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the failure domain of each node, defined as its weakly connected component."""
    endpoints = edges.select(
        _node_struct(col("src_label"), "src").alias("src"),
        _node_struct(col("dst_label"), "dst").alias("dst"),
    )
    declared_nodes = nodes.select(
        _node_struct(col("node_label"), "node_name").alias("name")
    )
    node_ids, indexed_edges = assign_node_ids(endpoints, declared_nodes)
    members = materialize(
        node_ids.join(connected_components(indexed_edges), "node", "left").selectExpr(
            "name.label AS node_label",
            "name.name AS node_name",
            "coalesce(component, node) AS component",
        )
    )
    components = members.groupBy("component").agg(
        F.min(concat_ws(":", "node_label", "node_name")).alias("component_id"),
        count("*").alias("component_size"),
    )
    return salted_join(members, components, ["component"]).drop("component")


def table_criticality(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each table's criticality with PageRank over the edges from tables to their inputs."""
    tables = edges.where(col("rel").isin(READS_FROM, WRITES_TO)).selectExpr(
        "dst AS node"
    )
    dependencies = get_table_dependencies(edges).where("src <> dst")
    scores = page_rank(tables.distinct(), dependencies, iterations, damping)
    return scores.withColumnRenamed("node", "table_name")


def _node_struct(label: Column, name_column: str) -> Column:
    return struct(label.alias("label"), col(name_column).alias("name"))


def _with_strong_components(node_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``label``, ``name`` and strong component id (``value``)."""
    return materialize(
        node_ids.join(strongly_connected_components(edges), "node", "left").selectExpr(
            "name.*", "node", "coalesce(component, node) AS value"
        )
    )


def _data_flow_edges(edges: DataFrame, label: str) -> DataFrame:
    """Return the data flow edges between nodes with the given label, retaining all such nodes.

    A node with the other label is contracted into its only predecessor or successor, and dropped if
    it lacks either. This roughly halves path lengths, adds no edges and preserves reachability.
    """
    job = _node_struct(lit(JOB), "src")
    table = _node_struct(lit(TABLE), "dst")
    primary, intermediate, inbound_relation = (
        (job, table, WRITES_TO) if label == JOB else (table, job, READS_FROM)
    )
    io_edges = edges.where(col("rel").isin(READS_FROM, WRITES_TO)).select(
        primary.alias("own"),
        intermediate.alias("via"),
        (col("rel") == inbound_relation).alias("feeds"),
    )
    predecessor = "IF(feeds, own, NULL)"
    successor = "IF(feeds, NULL, own)"
    replacement_expr = f"""CASE
        WHEN min(feeds) = max(feeds) THEN NULL
        WHEN min({predecessor}) = max({predecessor}) THEN min({predecessor})
        WHEN min({successor}) = max({successor}) THEN min({successor})
        ELSE via END AS stand_in"""
    joined = adaptive_skew_join(
        io_edges, io_edges.groupBy("via").agg(expr(replacement_expr)), "via"
    )
    return materialize(
        joined.withColumn("via", coalesce("stand_in", "own")).selectExpr(
            "IF(feeds, own, via) AS src", "IF(feeds, via, own) AS dst"
        )
    )
