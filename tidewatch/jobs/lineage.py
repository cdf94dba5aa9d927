"""The job that merges declared nodes and edges into the stored lineage graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidewatch.plans.concurrency import run_concurrently
from tidewatch.schemas import (
    CHECK,
    EDGES,
    JOB,
    MONITORS,
    NODES,
    READS_FROM,
    TABLE,
    WRITES_TO,
)
from tidewatch.sources.tables import AppendTable
from tidewatch.sources.warehouse import Warehouse

# Lineage node names for the built-in jobs and checks, mapped to the tables they write or monitor.
EVENT_TABLE = "raw_events"
MART_JOBS = {
    "computeDailyRevenue": "analytics_daily_revenue",
    "computeUserFunnel": "analytics_user_funnel",
    "computeUserRetention": "analytics_user_retention",
}
TABLE_CHECKS = {
    "check_raw_events": EVENT_TABLE,
    "check_daily_revenue": "analytics_daily_revenue",
}


def merge_lineage(
    nodes: DataFrame, edges: DataFrame, warehouse: Warehouse, load_id: int
) -> None:
    """Insert new nodes and edges into the graph, recording ``load_id`` as their ``first_load``."""

    def merge(declared: DataFrame, table: AppendTable) -> None:
        distinct_keys = declared.select(*table.key).distinct()
        table.insert_new(distinct_keys.withColumn("first_load", lit(load_id)))

    run_concurrently(
        warehouse.spark,
        lambda: merge(nodes, warehouse.lineage_nodes),
        lambda: merge(edges, warehouse.lineage_edges),
    )


def build_builtin_lineage(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build the nodes and edges for the event table, the three marts, and their jobs and checks."""
    nodes, edges = [(EVENT_TABLE, TABLE, "raw")], []
    for job, mart in MART_JOBS.items():
        nodes += [(mart, TABLE, "analytics"), (job, JOB, "batch")]
        edges += [
            (job, JOB, READS_FROM, EVENT_TABLE, TABLE),
            (job, JOB, WRITES_TO, mart, TABLE),
        ]
    for check, table in TABLE_CHECKS.items():
        nodes.append((check, CHECK, "data_quality"))
        edges.append((check, CHECK, MONITORS, table, TABLE))
    return spark.createDataFrame(nodes, NODES), spark.createDataFrame(edges, EDGES)
