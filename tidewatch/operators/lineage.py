"""Upstream and downstream traversals of the lineage graph.

Every edge points to a table: a job reads or writes it, or a check monitors it. Traversals start
from all nodes, or from the names in a single-column DataFrame, and process all sources at once.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lit,
    sort_array,
    when,
)

from tidewatch.functions.times import DAY, instant
from tidewatch.plans.frames import union_all
from tidewatch.plans.paths import CyclicTraversal
from tidewatch.plans.skew import salted_join
from tidewatch.schemas import JOB, MONITORS, READS_FROM, TABLE, WRITES_TO


def get_read_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct (``job``, ``table``) pairs where the job reads the table."""
    return _edges_by_relation(edges, READS_FROM)


def get_write_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct (``job``, ``table``) pairs where the job writes the table."""
    return _edges_by_relation(edges, WRITES_TO)


def downstream_routes(edges: DataFrame) -> CyclicTraversal:
    """Build a downstream traversal: odd steps reach reader jobs, even steps their output tables."""
    return CyclicTraversal(
        [
            _table_to_job_edges(get_read_edges(edges)),
            _job_to_table_edges(get_write_edges(edges)),
        ],
        edges.count(),
    )


def upstream_routes(edges: DataFrame) -> CyclicTraversal:
    """Build an upstream traversal: odd steps reach writer jobs, even steps their input tables."""
    return CyclicTraversal(
        [
            _table_to_job_edges(get_write_edges(edges)),
            _job_to_table_edges(get_read_edges(edges)),
        ],
        edges.count(),
    )


def get_table_dependencies(edges: DataFrame) -> DataFrame:
    """Return the distinct edges from each table ``src`` to its direct upstream tables ``dst``."""
    return find_upstream_tables(edges).selectExpr(
        "source AS src", "affected_table AS dst"
    )


def find_upstream_tables(
    edges: DataFrame, tables: DataFrame | None = None, max_hops: int | None = 1
) -> DataFrame:
    """Find the tables upstream of each ``source``, through at most ``max_hops`` jobs.

    ``depth`` is the number of edges on the shortest path, two per job.
    """
    traversal = upstream_routes(edges)
    max_steps = max_hops and 2 * max_hops
    reached = (
        traversal.walks(tables, max_steps)
        if max_hops == 1
        else traversal.shortest(tables, max_steps)
    )
    return reached.where("step % 2 = 0").selectExpr(
        "source", "node affected_table", "step depth"
    )


def upstream_closure(edges: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Return each table's upstream transitive closure, flagging tables derived from no other."""
    closure = find_upstream_tables(edges, tables, max_hops=None)
    closure = closure.withColumnRenamed("affected_table", "upstream_table")
    input_bounds = (
        get_read_edges(edges)
        .groupBy("job")
        .agg(expr("min(table) low"), expr("max(table) high"))
    )
    derived_writes = salted_join(get_write_edges(edges), input_bounds, ["job"]).where(
        "low <> table OR high <> table"
    )
    derived_tables = derived_writes.selectExpr(
        "table AS upstream_table", "true AS is_fed"
    )
    return salted_join(
        closure, derived_tables.distinct(), ["upstream_table"], "left"
    ).selectExpr("source", "upstream_table", "depth", "is_fed IS NULL AS is_origin")


def dependent_job_pairs(edges: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Return :func:`downstream_dependencies` exploded, for reader lists too large for an array."""
    outputs = _filter_by_names(get_write_edges(edges), "job", jobs).selectExpr(
        "job AS job_name", "table"
    )
    readers = get_read_edges(edges).withColumnRenamed("job", "dependent_job")
    unread_outputs = outputs.join(
        readers.select("table").distinct(), "table", "left_anti"
    )
    pairs = salted_join(readers, outputs, ["table"]).unionByName(
        unread_outputs, allowMissingColumns=True
    )
    return pairs.selectExpr("job_name", "table AS table_name", "dependent_job")


def downstream_dependencies(
    edges: DataFrame, jobs: DataFrame | None = None
) -> DataFrame:
    """For each job and output table, return a sorted array of the jobs that read the table."""
    outputs = _filter_by_names(get_write_edges(edges), "job", jobs)
    readers = (
        get_read_edges(edges)
        .join(outputs, "table", "left_semi")
        .groupBy("table")
        .agg(sort_array(collect_list("job")).alias("readers"))
    )
    return salted_join(outputs, readers, ["table"], "left").selectExpr(
        "job AS job_name",
        "table AS table_name",
        "coalesce(readers, array()) AS dependent_jobs",
    )


def analyze_impact(
    edges: DataFrame, tables: DataFrame | None = None, max_depth: int = 6
) -> DataFrame:
    """Return the jobs and tables downstream of each table, once per distinct ``distance``."""
    node_type = when(col("step") % 2 == 1, JOB).otherwise(TABLE)
    reached = (
        downstream_routes(edges).walks(tables, max_depth).withColumn("type", node_type)
    )
    return reached.selectExpr("source", "type", "node AS name", "step AS distance")


def find_writer_jobs(edges: DataFrame, tables: DataFrame) -> DataFrame:
    """Find the jobs that write any of the given tables."""
    return (
        _filter_by_names(get_write_edges(edges), "table", tables)
        .select("job")
        .distinct()
    )


def lineage_lookups(
    edges: DataFrame, tables: DataFrame, jobs: DataFrame, max_depth: int = 6
) -> DataFrame:
    """Union the upstream and impact lookups for ``tables`` with the dependents of ``jobs``.

    ``question`` is the lookup type (upstream, impact or dependencies), and ``source`` is the table
    or job that was looked up.
    """
    null_job = lit(None).cast("string")
    null_distance = lit(None).cast("int")
    name_columns = [
        when(col("type") == node_type, col("name")) for node_type in (TABLE, JOB)
    ]
    results = {
        "upstream": find_upstream_tables(edges, tables).select(
            "source", "affected_table", null_job, "depth"
        ),
        "dependencies": dependent_job_pairs(edges, jobs).select("*", null_distance),
        "impact": analyze_impact(edges, tables, max_depth).select(
            "source", *name_columns, "distance"
        ),
    }
    columns = ["question", "source", "table_name", "job_name", "distance"]
    return union_all(
        df.select(lit(name), "*").toDF(*columns) for name, df in results.items()
    )


def monitoring_gaps(
    nodes: DataFrame,
    edges: DataFrame,
    checks: DataFrame,
    as_of: datetime,
    max_check_age: timedelta = 7 * DAY,
) -> DataFrame:
    """Return each declared table's reader count and coverage: unmonitored, silent or covered."""
    tables = nodes.where(col("node_label") == TABLE).selectExpr(
        "node_name AS table_name"
    )
    edge_counts = (
        edges.where(col("rel").isin(READS_FROM, MONITORS))
        .selectExpr("dst AS table_name", "rel", "src")
        .distinct()
        .groupBy("table_name")
        .agg(
            count_if(col("rel") == READS_FROM).alias("reader_jobs"),
            count_if(col("rel") == MONITORS).alias("monitors"),
        )
    )
    latest_checks = (
        checks.where(col("checked_at") <= instant(as_of))
        .groupBy("table_name")
        .agg(F.max("checked_at").alias("last_checked_at"))
    )
    coverage = (
        when(col("monitors") == 0, "unmonitored")
        .when(col("last_checked_at") >= instant(as_of - max_check_age), "covered")
        .otherwise("silent")
    )
    return (
        tables.distinct()
        .join(edge_counts, "table_name", "left")
        .join(latest_checks, "table_name", "left")
        .fillna({"reader_jobs": 0, "monitors": 0})
        .withColumn("coverage", coverage)
    )


def _edges_by_relation(edges: DataFrame, relation: str) -> DataFrame:
    return (
        edges.where(col("rel") == relation)
        .selectExpr("src AS job", "dst AS table")
        .distinct()
    )


def _table_to_job_edges(job_table_pairs: DataFrame) -> DataFrame:
    return job_table_pairs.selectExpr("table AS src", "job AS dst")


def _job_to_table_edges(job_table_pairs: DataFrame) -> DataFrame:
    return job_table_pairs.selectExpr("job AS src", "table AS dst")


def _filter_by_names(df: DataFrame, column: str, names: DataFrame | None) -> DataFrame:
    return df if names is None else df.join(names.toDF(column), column, "left_semi")
