"""Queries on the lineage graph of tables, jobs and checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.functions.times import instant
from tidewatch.jobs import lineage as jobs
from tidewatch.operators import incident_lineage, lineage, lineage_structure
from tidewatch.operators.incident_reports import explode_incident_tables
from tidewatch.plans.scratch import materialize
from tidewatch.schemas import INVESTIGATING, OPEN
from tidewatch.sources.inputs import scan_table
from tidewatch.sources.warehouse import Warehouse

# Both times are in UTC.
SECOND_LOAD_FROM = datetime(2024, 2, 1)
COVERAGE_AS_OF = datetime(2024, 3, 1)


def merge_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lineage declarations in two loads and return the deduplicated nodes and edges."""
    warehouse = Warehouse.temporary(spark)
    nodes = _nodes(spark, data_dir)
    edges = _load_edges(spark, data_dir)
    is_first_load = col("declared_at") < instant(SECOND_LOAD_FROM)
    for load_id, load_filter in enumerate([is_first_load, ~is_first_load], 1):
        jobs.merge_lineage(
            nodes.where(load_filter), edges.where(load_filter), warehouse, load_id
        )
    stored_nodes = warehouse.lineage_nodes.read().selectExpr(
        "'node' AS element",
        "node_label AS label",
        "node_name AS name",
        "node_type",
        "first_load",
    )
    stored_edges = warehouse.lineage_edges.read().selectExpr(
        "'edge' AS element", "src_label AS label", "src AS name", "*"
    )
    return stored_nodes.unionByName(stored_edges, allowMissingColumns=True).select(
        "element", "label", "name", "node_type", "rel", "dst_label", "dst", "first_load"
    )


def upstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's direct upstream tables: the inputs of the jobs that write it."""
    return lineage.find_upstream_tables(_load_edges(spark, data_dir))


def upstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of each table's upstream dependencies."""
    return lineage.upstream_closure(_load_edges(spark, data_dir))


def downstream_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job and output table, list the jobs that read that table."""
    return lineage.downstream_dependencies(_load_edges(spark, data_dir))


def dependent_job_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job, output table and reader job, which suits high-fan-out tables."""
    return lineage.dependent_job_pairs(_load_edges(spark, data_dir))


def lineage_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For tables with unresolved incidents, look up inputs, impact and their writers' dependents."""
    incidents = scan_table(spark, data_dir, "incidents")
    edges = _load_edges(spark, data_dir)
    unresolved = incidents.where(col("status").isin(OPEN, INVESTIGATING))
    affected_tables = materialize(
        explode_incident_tables(unresolved).select("table_name").distinct()
    )
    return lineage.lineage_lookups(
        edges, affected_tables, lineage.find_writer_jobs(edges, affected_tables)
    )


def impact_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs and tables up to six hops downstream of each table."""
    return lineage.analyze_impact(_load_edges(spark, data_dir))


def monitoring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's reader job count and whether it lacks a monitor or recent checks."""
    nodes = _nodes(spark, data_dir)
    edges = _load_edges(spark, data_dir)
    checks = scan_table(spark, data_dir, "check_log")
    return lineage.monitoring_gaps(nodes, edges, checks, COVERAGE_AS_OF)


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables with circular dependencies."""
    return lineage_structure.lineage_cycles(_load_edges(spark, data_dir))


def rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort jobs into backfill waves, with producers before their consumers."""
    return lineage_structure.rebuild_order(_load_edges(spark, data_dir))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's connected components, each an independent failure domain."""
    return lineage_structure.lineage_components(
        _nodes(spark, data_dir), _load_edges(spark, data_dir)
    )


def table_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each table with PageRank to measure how much of the platform depends on it."""
    return lineage_structure.table_criticality(_load_edges(spark, data_dir))


def incident_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs and tables downstream of each table with an unresolved incident."""
    incidents = scan_table(spark, data_dir, "incidents")
    return incident_lineage.incident_blast_radius(
        incidents, _load_edges(spark, data_dir)
    )


def table_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's upstream tables and summarize the unresolved incidents that affect it."""
    incidents = scan_table(spark, data_dir, "incidents")
    return incident_lineage.table_exposure(incidents, _load_edges(spark, data_dir))


def incident_upstream_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's likely upstream cause and the root cause of that chain."""
    incidents = scan_table(spark, data_dir, "incidents")
    return incident_lineage.incident_upstream_causes(
        incidents, _load_edges(spark, data_dir)
    )


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "lineage_nodes")


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "lineage_edges")
