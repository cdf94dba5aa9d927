"""Sequence packing with the Sum-of-Squares online bin packing algorithm (Csirik et al., 2006).

The packer counts open windows by fill level and places each piece so as to minimize the sum of
squared counts. This spreads the open windows across many levels, so most pieces fill one exactly.
Each task packs the documents in its own partition, so tokens are never shuffled.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, lit, rpad, when

from tidewatch.llm.documents import row_key_columns, sanitized_text
from tidewatch.llm.packing import assemble_sequences
from tidewatch.llm.tasks import Columns, map_partitions, rebatch_by_text_size
from tidewatch.llm.tokenizing import encoder
from tidewatch.plans.frames import estimated_bytes, ensure_parallelism

_ID_BYTES = 4
_SEQUENCE_BITS = 36
_WINDOWS_PER_BATCH = 512
# Each task's last window needs padding, so set a minimum input size per task to limit the waste.
_MIN_TASK_BYTES = 4 << 20
_COLUMNS = ["doc_id", "doc_tokens", "start", "ids", "length", "sequence_id", "offset"]


class Piece(NamedTuple):
    """A chunk of a document's token ``ids`` beginning at ``start``, as little-endian uint32."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: _ID_BYTES * length]
        tail = self.ids[_ID_BYTES * length :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer. ``counts[n]`` is the number of open windows holding ``n`` tokens."""

    def __init__(self, capacity: int):
        self.capacity, self.open_windows = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self._at_level: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fullest level that minimizes the sum of squares, or 0 for a new window."""
        max_level = self.capacity - size
        remove_cost = 1 - 2 * self.counts[: max_level + 1]
        add_cost = 1 + 2 * self.counts[size:]
        remove_cost[0] = add_cost[max_level] = 0
        levels = np.flatnonzero(remove_cost <= 0)[::-1]
        return int(levels[(remove_cost + add_cost)[levels].argmin()])

    def place(self, piece: Piece) -> Window | None:
        """Add a piece and return its window if it is now full, otherwise ``None``."""
        level, window = self.best_level(piece.length), []
        if level:
            window = self._at_level[level].pop()
            self._count(level, -1)
        window.append(piece)
        if level + piece.length == self.capacity:
            return window
        self._at_level[level + piece.length].append(window)
        self._count(level + piece.length, 1)
        return None

    def drain(self, min_gap: int) -> Iterator[Window]:
        """Flush all open windows, splitting the emptiest to fill gaps of at least ``min_gap``."""
        levels = sorted(self._at_level, reverse=True)
        windows = deque(
            window for level in levels for window in self._at_level.pop(level)
        )
        self.counts[:] = self.open_windows = 0
        while windows:
            window = windows.popleft()
            gap = self.capacity - sum(piece.length for piece in window)
            while windows and gap >= min_gap:
                head, tail = windows[-1].pop().split(gap)
                window.append(head)
                gap -= head.length
                if tail.length:
                    windows[-1].append(tail)
                elif not windows[-1]:
                    windows.pop()
            yield window

    def _count(self, level: int, delta: int) -> None:
        self.counts[level] += delta
        self.open_windows += delta


def pack_windows(
    pieces: Iterable[Piece], capacity: int, max_open_windows: int, min_gap: int
) -> Iterator[Window]:
    """Pack pieces into windows, flushing at ``max_open_windows`` and at the end of the stream."""
    packer = SumOfSquaresPacker(capacity)
    for piece in pieces:
        if full_window := packer.place(piece):
            yield full_window
        if packer.open_windows >= max_open_windows:
            yield from packer.drain(min_gap)
    yield from packer.drain(min_gap)


def pack_by_level(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = 1024,
    max_open_windows: int = 8192,
    min_gap: int = 16,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack them into sequences of up to ``max_tokens``.

    Returns one row per piece, with ``doc_id``, ``doc_tokens``, ``start`` (the piece's token offset
    in its document), ``ids``, ``length``, ``sequence_id`` and ``offset``. Pieces are contiguous
    within a sequence. Documents are split every ``max_tokens`` tokens. A few are split further to
    fill windows that remain open with at least ``min_gap`` free tokens; set ``min_gap`` to
    ``max_tokens`` to disable this. ``max_open_windows`` bounds memory per task. Each partition is
    sorted by row hash, so task retries produce the same packing.

    Every row is packed without truncation, including duplicates and rows with a null ID. Null or
    empty text produces only ``end_id``. Other columns are ignored. Empty input returns no rows.
    """
    if min(max_tokens, max_open_windows, min_gap) < 1:
        raise ValueError(
            "The sequence length, the open windows and the gap must be positive"
        )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in rebatch_by_text_size(batches):
            encoded = encoder(tokenizer_path).encode(batch["text"], end_id)
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                ids = encoded[row]
                for start in range(0, len(ids), max_tokens):
                    yield Piece(
                        doc_id,
                        len(ids),
                        start,
                        ids[start : start + max_tokens].tobytes(),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        windows = pack_windows(
            tokenize_and_split(batches), max_tokens, max_open_windows, min_gap
        )
        indexed_windows = enumerate(
            windows, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        for window_batch in batched(indexed_windows, _WINDOWS_PER_BATCH):
            yield dict(zip(_COLUMNS, zip(*_rows(window_batch))))

    texts = documents.select("doc_id", "text")
    max_partitions = min(
        math.ceil(estimated_bytes(texts) / _MIN_TASK_BYTES) or 1, 1 << 27
    )
    texts = (
        ensure_parallelism(texts)
        .coalesce(max_partitions)
        .select(*row_key_columns(), sanitized_text().alias("text"))
    )
    schema = ", ".join(
        f"{name} {'binary' if name == 'ids' else 'long'}" for name in _COLUMNS
    )
    return map_partitions(
        texts.sortWithinPartitions("row_hash"), pack_partition, schema
    )


def assemble_padded_sequences(
    pieces: DataFrame, pad_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Run :func:`.packing.assemble_sequences` and right-pad ``ids`` to ``max_tokens``.

    Sequences whose ``length`` is a power of two are left unpadded so they can be batched with
    others of the same length. Empty input returns no rows.
    """
    length = col("length")
    padded_length = (
        when(bit_count(length) == 1, length).otherwise(max_tokens).cast("int")
    )
    ids = rpad(
        "ids", _ID_BYTES * padded_length, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return assemble_sequences(pieces).withColumn("ids", ids)


def _rows(indexed_windows: Iterable[tuple[int, Window]]) -> Iterator[tuple]:
    for sequence_id, window in indexed_windows:
        offset = 0
        for piece in window:
            yield *piece, piece.length, sequence_id, offset
            offset += piece.length
