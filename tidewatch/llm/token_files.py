"""Binary storage for a tokenized corpus, with random access to tokens and no block decoding.

A folder contains ``*.dac`` files and a Parquet table, ``index``, that lists each file with the
corpus offset of its first token. Only indexed files are valid: failed or re-executed tasks may
leave orphan files behind. The file layout is little-endian, with sections padded to 8 bytes::

    "TOKDAC01", document count: int64
    doc ids: int64 each; doc id null mask: one byte each
    start offset of each document's tokens, then the total token count: int64 each
    tokens, in the format described in :mod:`tidewatch.llm.direct_codes`
"""

import math
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    octet_length,
    xxhash64,
)

from tidewatch.llm import direct_codes
from tidewatch.llm.documents import sanitized_text
from tidewatch.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from tidewatch.llm.tasks import (
    Columns,
    map_partitions,
    rebatch_by_text_size,
    slices_by_size,
)
from tidewatch.llm.tokenizing import encoder
from tidewatch.plans.scratch import materialize, scratch_scope
from tidewatch.sources.folders import Folder

MAGIC = b"TOKDAC01"
TOKENS_PER_FILE = 4 << 20
PARTITION_BYTES = 64 << 20
_MIN_PARTITION_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 18
_INDEX_SCHEMA = "file string, start long, n_documents long, n_tokens long"


class TokenFile:
    """Reader for one token file, memory-mapped if it is local. Does not need a Spark session.

    ``tokens.at(positions)`` and ``tokens.between(start, stop)`` read token ids; document ``i``
    spans ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, uri: str):
        file_system, path = _locate(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            content = source.read_buffer()
        if content[: len(MAGIC)].to_pybytes() != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        sections = direct_codes.SectionReader(content, len(MAGIC))
        n_docs = int(sections.next("<i8", 1)[0])
        self.doc_ids = pa.array(
            sections.next("<i8", n_docs), mask=sections.next("?", n_docs)
        )
        self.offsets = sections.next("<i8", n_docs + 1)
        self.tokens = direct_codes.DirectCodeReader(sections)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Write each text's token ids and ``end_id`` in ascending ``doc_id`` order; return the index.

    ``folder`` must be on storage shared by the executors and must not already contain an index.
    Documents are range-partitioned by id and encoded in parallel. Files roll over at the first
    document boundary after ``tokens_per_file``.

    Rows are not deduplicated. Null ids sort last, and ties are broken by text hash. Null or empty
    text is written as just ``end_id``, and long text is never truncated. Other columns are
    ignored. Empty input gives an empty index.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.child("index").exists():
        raise FileExistsError(f"{folder} already holds token files")
    target.create()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        encoded = (
            (batch["doc_id"], encoder(tokenizer_path).encode(batch["text"], end_id))
            for batch in rebatch_by_text_size(batches, min(tokens_per_file, 2 << 20))
        )
        for file_idx, (doc_ids, tokens) in enumerate(
            _batch_into_files(encoded, tokens_per_file)
        ):
            file_name = (
                f"tokens-{partition_id:07d}-{file_idx:04d}-{uuid.uuid4().hex}.dac"
            )
            _write_file(f"{uri}/{file_name}", doc_ids, tokens)
            counts = {"n_documents": [len(tokens)], "n_tokens": [len(tokens.values)]}
            yield {
                "part": [partition_id],
                "file": [file_name],
                "start": [start],
                **counts,
            }
            start += len(tokens.values)

    with scratch_scope():
        sorted_df = _range_partition_by_id(documents, partition_bytes)
        files_df = materialize(
            map_partitions(sorted_df, write_partition, f"part int, {_INDEX_SCHEMA}")
        )
        _with_global_offsets(files_df).write.parquet(target.child("index").path)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``file``, ``start`` (corpus offset), ``n_documents`` and ``n_tokens``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        Folder(spark, folder).child("index").path
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids, including the end-of-document id.
    """
    uri = Folder(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile(f"{uri}/{entry['file']}")
            for doc_slice in slices_by_size(np.diff(file.offsets), _TOKENS_PER_BATCH):
                offsets = file.offsets[doc_slice.start : doc_slice.stop + 1]
                tokens = Ragged(
                    file.tokens.between(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield {
                    "doc_id": file.doc_ids[doc_slice],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": tokens.lengths,
                    "ids": tokens.to_binaries(),
                }

    index_df = read_index(spark, folder)
    n_files = index_df.count()
    n_partitions = max(
        min(n_files, spark.sparkContext.defaultParallelism), n_files // 8, 1
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(index_df.repartition(n_partitions), read_partition, schema)


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token`` at each corpus ``position``. Out-of-range positions are dropped."""
    spark = positions.sparkSession
    uri = Folder(spark, folder).uri()
    stripes_sql = f"sequence(start div {TOKENS_PER_FILE}, (start + n_tokens) div {TOKENS_PER_FILE})"
    files_df = read_index(spark, folder).withColumn(
        "stripe", explode(expr(stripes_sql))
    )
    matched_df = (
        positions.selectExpr(
            "bigint(position) position", f"position div {TOKENS_PER_FILE} stripe"
        )
        .join(files_df, "stripe")
        .where("position >= start AND position < start + n_tokens")
        .sortWithinPartitions("position")
    )

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            starts = batch["start"].to_numpy()
            batch_positions = batch["position"].to_numpy()
            by_file = Ragged(batch_positions, run_offsets(starts))
            for i, first_row in enumerate(by_file.offsets[:-1]):
                tokens = TokenFile(f"{uri}/{batch['file'][first_row]}").tokens
                yield {
                    "position": by_file[i],
                    "token": tokens.at(by_file[i] - starts[first_row]),
                }

    return map_partitions(matched_df, read_tokens, "position long, token long")


def _range_partition_by_id(documents: DataFrame, partition_bytes: int) -> DataFrame:
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    n_bytes = texts_df.select(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_bytes / partition_bytes),
        min(n_cores, n_bytes // _MIN_PARTITION_BYTES),
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    return texts_df.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _batch_into_files(
    encoded: Iterator[tuple[pa.Array, Ragged]], tokens_per_file: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Concatenate consecutive document batches until they reach ``tokens_per_file`` tokens."""
    while True:
        doc_ids, tokens, lengths = [], [], []
        for batch_doc_ids, batch_tokens in encoded:
            doc_ids += batch_doc_ids.to_pylist()
            tokens.append(batch_tokens.values)
            lengths.append(batch_tokens.lengths)
            if sum(map(len, tokens)) >= tokens_per_file:
                break
        if not doc_ids:
            return
        file_tokens = Ragged(
            np.concatenate(tokens), lengths_to_offsets(np.concatenate(lengths))
        )
        yield pa.array(doc_ids, pa.int64()), file_tokens


def _write_file(uri: str, doc_ids: pa.Array, tokens: Ragged) -> None:
    header = [
        np.array([len(tokens)], "<i8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        tokens.offsets.astype("<i8"),
    ]
    file_system, path = _locate(uri)
    with file_system.open_output_stream(path) as sink:
        sink.write(MAGIC + b"".join(map(direct_codes.padded, header)))
        sink.write(direct_codes.encode(tokens.values))


def _with_global_offsets(files_df: DataFrame) -> DataFrame:
    """Convert ``start`` from a partition to a corpus offset. Collects one total per partition."""
    totals = sorted(files_df.groupBy("part").sum("n_tokens").collect())
    prefix_sums = accumulate((total for _, total in totals), initial=0)
    offsets = [
        {"part": part, "shift": offset}
        for (part, _), offset in zip(totals, prefix_sums)
    ]
    schema = pa.schema({"part": pa.int32(), "shift": pa.int64()})
    offsets = files_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, schema)
    )
    shifted_df = files_df.join(offsets, "part").withColumn(
        "start", col("start") + col("shift")
    )
    return shifted_df.drop("part", "shift")


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return fs.FileSystem.from_uri(f"s3:{uri[4:]}" if uri.startswith("s3a:") else uri)
