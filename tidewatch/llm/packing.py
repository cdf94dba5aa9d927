"""Pack documents into training sequences using bounded-space online best-fit bin packing.

A document is split only if it is longer than a sequence. Pieces are hash-partitioned into shards,
each streamed through its own packer, so no single source or group of duplicates can skew a task.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tidewatch.llm.documents import select_keyed_texts
from tidewatch.llm.ragged import Ragged, concat_ranges
from tidewatch.llm.tasks import Columns, map_partitions, map_text_batches
from tidewatch.llm.tokenizing import encoder

SHARD_BYTES = 64 << 20
_ROW_BYTES = 64
_SEQUENCE_BITS = 36


class BestFitPacker:
    """Online bin packer that assigns each item to the open bin with the tightest fit.

    At most ``open_bins`` bins are open at once. When another is needed, the fullest is closed
    permanently. Bit ``n`` of a bitmask is set if some open bin has ``n`` units free, so finding
    the best fit and finding the fullest bin are both lowest-set-bit lookups.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._vacancies = open_bins
        self._free_sizes = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self._bins_used = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset in that bin."""
        if fit_mask := self._free_sizes >> size:
            free_space = size + _lowest_set_bit_index(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._bins_used
            self._bins_used += 1
        if free_space > size:
            if not self._vacancies:
                self._take(_lowest_set_bit_index(self._free_sizes))
            self._bins_by_free[free_space - size].append(bin_id)
            self._free_sizes |= 1 << (free_space - size)
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = 2048,
    open_bins: int = 4096,
    with_ids: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Assign each piece from :func:`split_into_pieces` a ``sequence_id`` and an ``offset``.

    Sequences are contiguous and hold at most ``max_tokens`` tokens. Each shard is processed in
    buckets of about ``open_bins`` documents, longest piece first, so that short pieces can fill
    bins that are still open. The order depends only on row content, so task retries are
    deterministic. If ``with_ids`` is false, token ids are dropped before the shuffle, which then
    moves only a few bytes per piece.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only ``end_id``. Other columns are ignored, and empty input produces empty output.
    """
    if max_tokens < 1 or open_bins < 1:
        raise ValueError(
            "A sequence needs room for a token, and the packer an open bin"
        )
    n_rows, n_bytes = documents.select(count("*"), F.sum(octet_length("text"))).first()
    n_shards = math.ceil(((n_bytes or 0) + _ROW_BYTES * n_rows) / shard_bytes) or 1
    n_buckets = math.ceil(n_rows / n_shards / open_bins) or 1

    pieces = split_into_pieces(documents, tokenizer_path, end_id, max_tokens)
    pieces = pieces if with_ids else pieces.drop("ids")
    key_columns = ["doc_id", "piece", "ids_crc32"]
    sorted_pieces = pieces.repartition(n_shards, *key_columns).sortWithinPartitions(
        pmod(xxhash64(*key_columns), lit(n_buckets)), desc("length"), *key_columns
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = BestFitPacker(max_tokens, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            columns = dict(zip(batch.column_names, batch.columns))
            yield {
                **columns,
                "sequence_id": base_sequence_id + bin_ids,
                "offset": offsets,
            }

    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_partitions(sorted_pieces, pack_partition, schema)


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``max_tokens``.

    The last piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token
    offset in the document), ``length``, ``ids`` (little-endian unsigned 32-bit integers) and their
    checksum ``ids_crc32``.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = encoder(tokenizer_path).encode(batch["text"], end_id)
        piece_counts = -(-token_ids.lengths // max_tokens)
        doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts = piece_indices * max_tokens
        pieces = Ragged(
            token_ids.values,
            np.append(token_ids.offsets[doc_indices] + starts, len(token_ids.values)),
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": starts,
            "length": pieces.lengths,
            "ids": pieces.to_binaries(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    pieces = map_text_batches(
        select_keyed_texts(documents).select("doc_id", "text"), split_batch, schema
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Each row has the sequence's ``ids`` and ``length``, plus the ``doc_ids`` and ``offsets`` of its
    pieces. A trainer needs the offsets to mask attention across document boundaries.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
