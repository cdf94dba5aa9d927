"""Helpers for running this subpackage's NumPy code in Spark tasks on size-bounded text batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.llm.ragged import lengths_to_offsets, run_offsets
from tidewatch.plans.scratch import create_scratch_folder
from tidewatch.sources.folders import Folder

# A task's working memory is a small multiple of this size or the longest text, whichever is larger.
SLICE_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]

_prepared_app_ids: set[str] = set()
_prepare_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Distribute the library to all current and future executors, once per application.

    Also caps the Arrow batch size at a few slices unless the session already sets a limit. Both
    the JVM and Python hold these batches off-heap, where Spark does not account for them.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(4 * SLICE_BYTES))
    package_path = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _prepare_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if sc.applicationId in _prepared_app_ids or not package_path.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_path in sorted(package_path.rglob("*.py")):
                archive.write(source_path, source_path.relative_to(package_path.parent))
        folder = Folder(spark, create_scratch_folder(spark))
        sc.addPyFile(
            folder.write_file(f"{package_path.name}-tasks.zip", zip_buffer.getvalue())
        )
        _prepared_app_ids.add(sc.applicationId)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``limit`` by at most their last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit))
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts totalling about ``limit`` bytes each. Texts must not be null."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), limit)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches.

    ``func`` yields mappings from column name to values, which may be of any array type.
    """
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of rows bounded by the total size of their ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, rebatch_by_text_size(batches)), schema
    )


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], limit)
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound group sizes."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(columns, arrow_schema) for columns in func(group)],
            arrow_schema,
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], data_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that returns one number per text. Texts must not be null."""
    prepare_session(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [func(texts[row_slice]) for row_slice in text_slices(texts)]
        return pa.array(np.concatenate(results or [func(texts)]))

    return arrow_udf(process_batch, data_type)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
