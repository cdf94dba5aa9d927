"""Batch and streaming readers for the input tables. Schemas are declared, never inferred."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatch.plans.frames import conform_to_schema
from tidewatch.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_files(spark, table_path(data_dir, name), INPUT_TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving files of the named input table."""
    return stream_files(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory in any format that Spark supports."""
    return spark.read.schema(schema).format(file_format).load(path)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Stream the files at ``path``, starting with those that already exist."""
    # Spark can stream a single file only if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).format(file_format)
    return reader.load(f"{parent}{separator}{{{name}}}").select(*schema.names)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table or subquery over JDBC. Pass Spark's partitioning options to read in parallel."""
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=table, **(options or {})
    )
    return conform_to_schema(reader.load(), schema)
