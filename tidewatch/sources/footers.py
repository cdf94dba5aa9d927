"""Count rows from Parquet footer metadata without scanning the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidewatch.plans.frames import empty_frame, union_all
from tidewatch.sources.tables import Table

_V1_SOURCE_LIST_CONF = "spark.sql.sources.useV1SourceList"


class FooterRowCounter:
    """Counts rows using aggregate pushdown, which requires the DataSource V2 Parquet reader.

    The reader is enabled in a separate session to leave the caller's configuration unchanged.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._session = spark.newSession()
        for name, value in (
            spark.conf.getAll.items() - self._session.conf.getAll.items()
        ):
            self._session.conf.set(name, value)
        self._session.conf.set(_V1_SOURCE_LIST_CONF, "")
        self._session.conf.set("spark.sql.parquet.aggregatePushdown", "true")

    def table_counts(self, tables: Mapping[str, Table]) -> DataFrame:
        """Return the ``row_count`` per ``table_name``, with 0 for empty or unwritten tables."""
        count_dfs = (
            self._counts(table).withColumn("table_name", lit(name))
            for name, table in tables.items()
        )
        return (
            union_all(count_dfs)
            .groupBy("table_name")
            .agg(F.sum("count").alias("row_count"))
        )

    def partition_counts(self, table: Table, partition_col: str) -> DataFrame:
        """Return the ``row_count`` for each value of a partition column."""
        return (
            self._counts(table, partition_col)
            .groupBy(partition_col)
            .agg(F.sum("count").alias("row_count"))
        )

    def _counts(self, table: Table, *group_cols: str) -> DataFrame:
        """Return partial row counts. DataFrame sources, such as external history, need a scan."""
        sources = table.pieces()
        paths = [source for source in sources if isinstance(source, str)]
        # Partitioned directories with different roots cannot be loaded in a single read.
        path_groups = [[path] for path in paths] if table.partition_by else [paths]
        parquet_dfs = [
            self._session.read.schema(table.schema).parquet(*group)
            for group in path_groups
            if group
        ]
        other_dfs = [source for source in sources if not isinstance(source, str)]
        all_dfs = [empty_frame(self._spark, table.schema), *parquet_dfs, *other_dfs]
        return union_all(df.groupBy(*group_cols).count() for df in all_dfs)
