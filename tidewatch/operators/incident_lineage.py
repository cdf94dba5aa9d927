"""Impact and root cause analysis of incidents over the lineage graph."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    lit,
    nullif,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tidewatch.functions.times import HOUR, micros, period_index
from tidewatch.operators.incident_reports import explode_incident_tables
from tidewatch.operators.lineage import downstream_routes
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.paths import find_roots
from tidewatch.plans.reach import (
    multi_source_bfs,
    source_kind_from_word,
    assign_source_bits,
    count_reached_per_step,
)
from tidewatch.plans.scratch import materialize, materialize_and_count
from tidewatch.plans.skew import salted_join
from tidewatch.schemas import INVESTIGATING, OPEN, SEVERITIES

# BFS source kind reserved for tables. A source with a smaller kind represents 2**kind incidents.
_TABLE_KIND = 64


def incident_blast_radius(incidents: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the jobs and tables downstream of each table affected by an unresolved incident.

    Each table is traversed once regardless of its number of incidents, and only counts are kept.
    """
    incident_tables = explode_incident_tables(_filter_unresolved(incidents)).selectExpr(
        "incident_id", "table_name node"
    )
    start_nodes = (
        incident_tables.select("node")
        .distinct()
        .join(_distinct_tables(edges), "node", "left_semi")
    )
    start_nodes = assign_source_bits(start_nodes, ["node"])
    downstream_counts = (
        count_reached_per_step(multi_source_bfs(downstream_routes(edges), start_nodes))
        .groupBy("word", "bit")
        .agg(
            expr("sum(IF(step % 2 = 1, nodes, 0)) AS downstream_jobs"),
            expr("sum(IF(step % 2 = 0, nodes, 0)) AS downstream_tables"),
            F.max("step").alias("max_distance"),
        )
    )
    downstream_counts = start_nodes.join(
        downstream_counts, ["word", "bit"], "left"
    ).fillna(0)
    return salted_join(incident_tables, downstream_counts, ["node"]).selectExpr(
        "incident_id",
        "node AS table_name",
        "downstream_jobs",
        "downstream_tables",
        "max_distance",
    )


def table_exposure(incidents: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each table's upstream dependencies and the unresolved incidents that affect it.

    An incident counts as the table's own if it lists the table, and as inherited if it only lists
    upstream tables. ``worst_severity`` and ``suspect_since`` cover both. Tables and incidents are
    counted once even if they are reachable by multiple paths.
    """
    tables = materialize(_distinct_tables(edges))
    table_sources = tables.selectExpr("array(node) AS nodes", f"{_TABLE_KIND} AS scale")
    sources = _group_incident_sources(incidents, tables).unionByName(
        table_sources, allowMissingColumns=True
    )
    sources = assign_source_bits(sources, ["nodes"], kind=col("scale"))
    start_nodes = sources.withColumn("node", explode("nodes"))
    upstream = multi_source_bfs(
        downstream_routes(edges), start_nodes, ["rank", "since"]
    ).where("link_set = 0")

    direct = start_nodes.selectExpr(
        "node", "scale", "rank", "since", "1L AS own", "0L AS others"
    )
    inherited = upstream.withColumn("scale", source_kind_from_word()).selectExpr(
        "node",
        "scale",
        "rank",
        "since",
        "0L AS own",
        "bigint(bit_count(bits)) AS others",
    )

    def count_incidents(count_column: str) -> Column:
        return expr(
            f"sum(IF(scale = {_TABLE_KIND}, 0, shiftleft({count_column}, scale)))"
        )

    return (
        direct.unionByName(inherited)
        .groupBy(col("node").alias("table_name"))
        .agg(
            expr(f"sum(IF(scale = {_TABLE_KIND}, others, 0)) AS upstream_count"),
            count_incidents("own").alias("own_incidents"),
            count_incidents("others").alias("inherited_incidents"),
            get(lit(list(SEVERITIES)), F.min("rank") - 1).alias("worst_severity"),
            F.min("since").alias("suspect_since"),
        )
    )


def incident_upstream_causes(
    incidents: DataFrame, edges: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Link each incident to the latest upstream incident within ``lookback`` and find its root cause.

    For each incident, look up the latest preceding incident on every upstream table that had one
    around that time. This is an as-of scan, which avoids a pairwise join of two tables' incidents.
    """
    detections = explode_incident_tables(
        incidents.where("detected_at IS NOT NULL")
    ).select(
        col("table_name").alias("table"),
        period_index("detected_at", lookback).alias("period"),
        unix_micros("detected_at").alias("at"),
        "incident_id",
    )
    # Each table has at most one entry per time bucket, regardless of its number of incidents.
    affected_tables = detections.groupBy("table").agg(
        collect_set("period").alias("periods")
    )
    candidates = _upstream_with_recent_failures(
        assign_source_bits(affected_tables, ["table"]), edges
    )
    probes = salted_join(detections, candidates, ["table", "period"]).selectExpr(
        "src AS table", "at", "incident_id", "false AS is_answer"
    )
    candidate_causes = detections.groupBy("table", "at").agg(
        F.min("incident_id").alias("incident_id"), lit(True).alias("is_answer")
    )
    timeline, row_count = materialize_and_count(probes.unionByName(candidate_causes))
    causes = (
        OrderedGroups.of(
            timeline, ["table"], ["at", "is_answer", "incident_id"], row_count
        )
        .latest_before("cause", when(col("is_answer"), struct("at", "incident_id")))
        .rows()
        .withColumn("lead", col("at") - col("cause.at"))
        .where(~col("is_answer") & (col("lead") <= micros(lookback)))
        .groupBy(col("incident_id").alias("node"))
        .agg(F.min(struct("lead", "cause.incident_id"))["incident_id"].alias("parent"))
    )
    return find_roots(causes).selectExpr(
        "node AS incident_id",
        "parent AS cause_id",
        "root AS root_id",
        "depth AS chain_length",
    )


def _filter_unresolved(incidents: DataFrame) -> DataFrame:
    return incidents.where(col("status").isin(OPEN, INVESTIGATING))


def _distinct_tables(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS node").distinct()


def _group_incident_sources(incidents: DataFrame, tables: DataFrame) -> DataFrame:
    """Group unresolved incidents into BFS sources by their set of affected tables, ``nodes``.

    Each group produces one source per set bit of its size, representing ``2**scale`` incidents.
    A table with a million incidents therefore needs at most twenty bits.
    """
    severity_rank = nullif(
        array_position(lit(list(SEVERITIES)), col("severity")), lit(0)
    )
    incident_tables = explode_incident_tables(_filter_unresolved(incidents)).withColumn(
        "rank", severity_rank.cast("int")
    )
    incident_tables = incident_tables.selectExpr(
        "incident_id", "table_name AS node", "rank", "detected_at"
    )
    return (
        salted_join(incident_tables, tables, ["node"], "left_semi", by=["incident_id"])
        .groupBy("incident_id", "rank", "detected_at")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .groupBy("nodes")
        .agg(
            expr("count(*) size"),
            expr("min(rank) rank"),
            expr("min(detected_at) since"),
        )
        .withColumn(
            "scale", explode(expr("filter(sequence(0, 62), n -> getbit(size, n) = 1)"))
        )
        .drop("size")
    )


def _upstream_with_recent_failures(
    affected_tables: DataFrame, edges: DataFrame
) -> DataFrame:
    """Per ``table`` and ``period``, find upstream tables with incidents in that or the prior period."""
    reached = multi_source_bfs(
        downstream_routes(edges), affected_tables.withColumnRenamed("table", "node")
    )
    upstream = reached.where("link_set = 0").selectExpr("node AS table", "word", "bits")
    probes = salted_join(
        upstream, affected_tables.select("table", "periods"), ["table"]
    )
    probes = probes.selectExpr("table", "word", "bits", "explode(periods) AS period")
    same_and_next_period = "explode(array_union(periods, transform(periods, period -> period + 1))) AS period"
    recent_sources = (
        affected_tables.selectExpr(
            "word", "struct(bit, table AS src) AS source", same_and_next_period
        )
        .groupBy("word", "period")
        .agg(collect_list("source").alias("sources"))
    )
    return salted_join(probes, recent_sources, ["word", "period"]).selectExpr(
        "table",
        "period",
        "explode(filter(sources, s -> getbit(bits, s.bit) = 1).src) AS src",
    )
