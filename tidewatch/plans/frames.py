"""DataFrame helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct
from pyspark.sql.types import StructType

_MEGABYTE = 1 << 20


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate. Useful for choosing a plan, but not a bound."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input is too small to split across cores."""
    if frame.isStreaming:
        return frame
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        _MEGABYTE // 2 < estimated_bytes(frame) < 16 * _MEGABYTE * parallelism
    )
    return frame.repartition(parallelism) if needs_repartition else frame


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    empty_df = spark.sql(
        f"SELECT CAST(NULL AS {schema.simpleString()}) AS fields WHERE false"
    )
    return empty_df.select("fields.*")


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to its types."""
    return frame.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, frame: acc.unionByName(frame), frames)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _one_per_key(frame, keys, order_by, min_by)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, pre-aggregated like :func:`first_per_key`."""
    return _one_per_key(frame, keys, order_by, max_by)


def top_n_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``position``.

    Spark applies the limit in each task before the shuffle, so hot keys stay small.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn("position", position).where(col("position") <= n)


def _one_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    value_cols = [name for name in frame.columns if name not in keys]
    selected_row = agg_fn(struct(*value_cols), struct(*order_by)).alias("_row")
    return frame.groupBy(*keys).agg(selected_row).select(*keys, "_row.*")
