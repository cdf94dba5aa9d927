"""Exact substring deduplication: remove long repeated strings using a distributed suffix array.

A byte-level suffix array would shuffle about 100 times the corpus size. This one is built over
phrases (:mod:`tidewatch.llm.phrases`) but produces a byte-identical result:

1. Filter out text between unique phrases, since it cannot be part of a repeat. Short phrases are
   the least likely to be unique, so they are assumed to repeat instead of being counted.
2. Sort the suffixes of the remaining regions (:mod:`tidewatch.llm.suffix_array`).
3. Compare adjacent suffixes to find repeated runs of whole phrases. Any window inside such a run
   is a repeat.
4. A repeat may extend a few bytes into the phrases at either end of a run. Resolve those bytes
   with an exact check of the windows that cross a run boundary.

Phrases and the boundary windows of step 4 are compared by hashes of at least 64 bits. No task holds
more than one block of text or one bucket of records, regardless of the corpus's duplication rate.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tidewatch.llm import spans
from tidewatch.llm.documents import select_keyed_texts
from tidewatch.llm.packets import (
    PACKET_SCHEMA,
    Channel,
    map_packets_by_target,
    checkpoint_packets,
)
from tidewatch.llm.phrases import MARGIN_PHRASES, PhraseSplitter, phrase_symbols
from tidewatch.llm.ragged import (
    Ragged,
    covered,
    merge_overlaps,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from tidewatch.llm.suffix_array import (
    BUCKET_RECORDS,
    MATCHES,
    SYMBOLS,
    find_adjacent_matches,
    build_suffix_array,
)
from tidewatch.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    rebatch_by_text_size,
)
from tidewatch.plans.scratch import materialize_with_cleanup, release_shuffle_files

_TEXT = Channel("text", "u1")
_REGIONS = Channel(
    "regions",
    [
        ("row_hash", "i8"),
        ("doc_id", "i8"),
        ("lacks_id", "?"),
        ("offset", "i8"),
        ("length", "i8"),
    ],
)
# A position (owner, start) identifies a phrase in a row or a window in a block. An occurrence with
# `asks` set queries whether its key also occurs elsewhere; otherwise it only records the key.
_OCCURRENCES = Channel(
    "seen", [("key", "u8"), ("owner", "i8"), ("start", "i4"), ("asks", "?")]
)
_REPEATED = Channel("repeated", [("owner", "i8"), ("start", "i4"), ("length", "i4")])

_BLOCKS_PER_PARTITION = 1 << 14


def remove_repeated_strings(
    documents_df: DataFrame,
    min_bytes: int = 400,
    block_bytes: int = SLICE_BYTES,
    bucket_records: int = BUCKET_RECORDS,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Repeats are detected
    on the original input and never span documents. Returns every row with the columns of
    :func:`.spans.remove_spans_with_stats`, which also adds any ``notes``.

    Null, empty and short texts are unchanged, and long texts are searched in full. IDs may be null
    or non-unique; a duplicate row counts as another occurrence. Other columns are preserved unless
    their names collide with an output column. Empty input produces empty output. Block and bucket
    sizes affect only how work is split across tasks, not the result.
    """
    texts_df = select_keyed_texts(documents_df)
    spans_df = find_repeated_spans(
        texts_df,
        min_bytes,
        _total_text_bytes(documents_df),
        block_bytes,
        bucket_records,
    )
    return spans.remove_spans_with_stats(documents_df, spans_df, notes)


def drop_repeated_strings(documents_df: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Deduplicate ``text`` like :func:`remove_repeated_strings`, with the same rows and columns."""
    spans_df = find_repeated_spans(
        select_keyed_texts(documents_df), min_bytes, _total_text_bytes(documents_df)
    )
    return spans.remove_spans(documents_df, spans_df)


def find_repeated_spans(
    texts_df: DataFrame,
    min_bytes: int,
    total_bytes: int | None = None,
    block_bytes: int = SLICE_BYTES,
    bucket_records: int = BUCKET_RECORDS,
    code_bytes: int = 1,
) -> DataFrame:
    """Return repeated spans per row key, in the format of :func:`.spans.collect_spans_by_document`.

    ``text`` may contain arbitrary bytes. If it consists of fixed-width codes of ``code_bytes``
    bytes each, the spans are exact at code granularity rather than byte granularity.
    """
    if min_bytes < 2:
        raise ValueError(f"A repeat has at least two bytes, not {min_bytes}")
    corpus_bytes = total_bytes or _total_text_bytes(texts_df)
    search = _RepeatSearch(
        PhraseSplitter(min_bytes), corpus_bytes, block_bytes, bucket_records, code_bytes
    )
    texts_df = texts_df.where(octet_length("text") >= min_bytes)
    spans_df = materialize_with_cleanup(
        lambda: spans.collect_spans_by_document(search.repeats(texts_df))
    )
    release_shuffle_files(texts_df.sparkSession)
    return spans_df


def _total_text_bytes(df: DataFrame) -> int:
    return df.select(F.sum(octet_length("text"))).first()[0] or 1


@dataclass(frozen=True)
class _RepeatSearch:
    phrasing: PhraseSplitter
    corpus_bytes: int
    block_bytes: int
    bucket_records: int
    code_bytes: int

    @property
    def buckets(self) -> int:
        """Number of hash buckets for occurrences, based on the expected phrase count."""
        return math.ceil(
            self.corpus_bytes / (2 * self.phrasing.radius + 1) / self.bucket_records
        )

    def repeats(self, texts_df: DataFrame) -> DataFrame:
        """Return the maximal spans of repeated bytes in each document."""
        blocks_df = checkpoint_packets(lambda: self._regions_with_repeats(texts_df))
        depth = self.phrasing.most_in_core
        suffix_array_df = build_suffix_array(
            blocks_df, depth, self.bucket_records, linked=True
        )
        matches_df = checkpoint_packets(
            lambda: find_adjacent_matches(
                blocks_df, suffix_array_df, depth, MARGIN_PHRASES
            )
        )

        regions_df = _REGIONS.select(blocks_df)
        windows_df = map_packets_by_target(
            matches_df.union(regions_df).union(_TEXT.select(blocks_df)),
            self._judge_windows,
        )
        repeated_df = _find_repeated(windows_df, lambda block: block)
        schema = "doc_id long, row_hash long, start long, end long"
        return spans.merge_adjacent_spans(
            map_packets_by_target(repeated_df.union(regions_df), self._locate, schema)
        )

    def _regions_with_repeats(self, texts_df: DataFrame) -> DataFrame:
        """Return blocks of the candidate text regions that may contain a repeat."""
        # Sort for determinism, so a retried task produces the same slices and packets.
        sorted_df = texts_df.drop("doc_id").sortWithinPartitions("row_hash")
        occurrences_df = map_partitions(sorted_df, self._sight_phrases, PACKET_SCHEMA)
        repeated_df = _find_repeated(
            occurrences_df, lambda row_hash: row_hash % self.buckets
        )
        phrases_df = map_packets_by_target(
            repeated_df, _collect_phrases, "row_hash long, phrases array<int>"
        )
        joined_df = texts_df.join(phrases_df, "row_hash", "left")
        return map_partitions(joined_df, self._cut_blocks, PACKET_SCHEMA)

    def _sight_phrases(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            texts = Ragged.of_bytes(batch["text"])
            bounds = self.phrasing.bounds(texts)
            occurrences = _OCCURRENCES.records(
                key=phrase_symbols(texts, bounds),
                owner=np.repeat(batch["row_hash"].to_numpy(), bounds.lengths),
                start=concat_ranges(0, bounds.lengths),
                asks=True,
            )
            occurrences = occurrences.compress(self.phrasing.is_long(bounds))
            yield from self._report(occurrences, occurrences["key"])

    def _report(
        self, occurrences: np.ndarray, partition_keys: np.ndarray
    ) -> Iterator[Columns]:
        """Emit each key once, resolving local duplicates here so hot keys cannot skew a bucket."""
        order = np.argsort(occurrences["key"])
        occurrences = occurrences.take(order)
        key_groups = Ragged(occurrences, run_offsets(occurrences["key"]))
        targets = (
            partition_keys[order[key_groups.offsets[:-1]]] % self.buckets
        ).astype(np.int64)
        first_occurrences = occurrences.take(key_groups.offsets[:-1])
        first_occurrences["asks"] &= key_groups.lengths == 1
        yield _OCCURRENCES.deal(targets, first_occurrences)
        yield self._pass_on(_select_repeated_positions(key_groups))

    def _pass_on(self, known_repeats: np.ndarray) -> Columns:
        """Forward known repeated positions to their owners through an arbitrary bucket."""
        return _REPEATED.to(
            xxh3_64_intdigest(known_repeats.tobytes()) % self.buckets, known_repeats
        )

    def _cut_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_block = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
        region_batches = _coalesce_batches(
            map(self._cut_regions, rebatch_by_text_size(batches)), 4 * self.block_bytes
        )
        for batch_index, batch in enumerate(
            rebatch_by_text_size(region_batches, self.block_bytes)
        ):
            if batch_index == _BLOCKS_PER_PARTITION:
                raise ValueError(
                    "Too much text in a task: raise spark.sql.shuffle.partitions"
                )
            block = first_block + batch_index
            texts = Ragged.of_bytes(batch["text"])
            regions = _REGIONS.records(
                row_hash=batch["row_hash"],
                doc_id=batch["doc_id"].fill_null(0),
                lacks_id=batch["doc_id"].is_null(),
                offset=batch["offset"],
                length=texts.lengths,
            )
            yield _REGIONS.to(block, regions)
            yield _TEXT.to(block, texts.values)
            yield SYMBOLS.to(block, phrase_symbols(texts, self.phrasing.bounds(texts)))

    def _cut_regions(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Ragged.of_bytes(batch["text"])
        bounds = self.phrasing.bounds(texts)
        repeat_counts = pc.list_value_length(batch["phrases"]).fill_null(0).to_numpy()
        may_repeat = ~self.phrasing.is_long(bounds)
        may_repeat[bounds.offsets[1:] - 1] = False
        may_repeat[
            np.repeat(bounds.offsets[:-1], repeat_counts) + batch["phrases"].flatten()
        ] = True

        run_windows = self.phrasing.possible_windows(
            bounds, *find_true_runs(may_repeat)
        )
        windows = np.hstack([run_windows, self.phrasing.coreless_windows(bounds)])
        starts, stops = windows[:, windows[0] < windows[1]]
        starts, ends = merge_overlaps(starts, stops - 1 + self.phrasing.window)
        row_indices = texts.rows_at(starts)
        region_bytes = texts.values[covered(len(texts.values), starts, ends)]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "row_hash": batch["row_hash"].take(row_indices),
                "offset": starts - texts.offsets[row_indices],
                "text": Ragged.of_lengths(region_bytes, ends - starts).to_binaries(),
            }
        )

    def _judge_windows(self, block: int, inbox: pa.Table) -> Iterator[Columns]:
        """Mark windows inside matches as repeated and emit those that cross a match boundary.

        If an unmatched window has a duplicate, at least one duplicate is emitted too: walking the
        suffix array from that duplicate to the window, there is a first match whose boundary the
        duplicated text crosses.
        """
        regions = _REGIONS.read(inbox)
        texts = Ragged.of_lengths(_TEXT.read(inbox), regions["length"])
        num_bytes = len(texts.values)
        window_size = self.phrasing.window
        bounds = self.phrasing.bounds(texts)
        matches = MATCHES.read(inbox)
        match_starts = matches["index"]
        match_ends = matches["index"] + matches["length"]
        starts = bounds.values[match_starts]
        stops = bounds.values[match_ends] - window_size + 1

        is_matched = covered(num_bytes, starts, stops)
        run_starts, run_ends = find_true_runs(is_matched)
        yield self._pass_on(
            _REPEATED.records(
                start=run_starts, length=run_ends - run_starts, owner=block
            )
        )

        lower, upper = self.phrasing.possible_windows(bounds, match_starts, match_ends)
        left = (lower, np.minimum(starts, upper))
        right = (np.maximum(stops, lower), upper)
        edge_ranges = np.hstack([left, right, self.phrasing.coreless_windows(bounds)])
        positions = np.flatnonzero(covered(num_bytes, *edge_ranges))
        if self.code_bytes > 1:
            shifts = regions["offset"] - texts.offsets[:-1]
            positions = positions[
                (positions + shifts[texts.rows_at(positions)]) % self.code_bytes == 0
            ]
        content = texts.values.tobytes()
        for chunk in np.array_split(positions, len(positions) // BUCKET_RECORDS + 1):
            digests = b"".join(
                [xxh3_128_digest(content[i : i + window_size]) for i in chunk.tolist()]
            )
            keys, partition_keys = np.frombuffer(digests, "<u8").reshape(-1, 2).T
            occurrences = _OCCURRENCES.records(
                key=keys, owner=block, start=chunk, asks=~is_matched[chunk]
            )
            yield from self._report(occurrences, partition_keys)

    def _locate(self, _: int, inbox: pa.Table) -> Iterator[Columns]:
        """Convert a block's repeated windows to byte spans in their source documents."""
        regions = _REGIONS.read(inbox)
        windows = _REPEATED.read(inbox)
        starts = windows["start"].astype(np.int64)
        starts, ends = merge_overlaps(
            starts, starts + windows["length"] - 1 + self.phrasing.window
        )
        layout = Ragged.of_lengths(np.empty(0), regions["length"])
        region_indices = layout.rows_at(starts)
        source_regions = regions.take(region_indices)
        shifts = source_regions["offset"] - layout.offsets[region_indices]
        yield {
            "doc_id": pa.array(
                source_regions["doc_id"].copy(), mask=source_regions["lacks_id"].copy()
            ),
            "row_hash": source_regions["row_hash"].copy(),
            "start": starts + shifts,
            "end": ends + shifts,
        }


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that each, except the last, has at least ``min_batch_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_batch_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _find_repeated(
    occurrences_df: DataFrame, partitioner: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Find positions whose key occurs more than once and send them to ``partitioner(owner)``."""

    def resolve_bucket(_: int, inbox: pa.Table) -> Iterator[Columns]:
        occurrences = _OCCURRENCES.read(inbox)
        occurrences = occurrences.take(np.argsort(occurrences["key"]))
        new_repeats = _select_repeated_positions(
            Ragged(occurrences, run_offsets(occurrences["key"]))
        )
        repeated = np.concatenate([new_repeats, _REPEATED.read(inbox)])
        yield _REPEATED.deal(partitioner(repeated["owner"]), repeated)

    return map_packets_by_target(occurrences_df, resolve_bucket)


def _select_repeated_positions(key_groups: Ragged) -> np.ndarray:
    """Return the distinct positions of occurrences that have ``asks`` set and a duplicate key."""
    is_duplicate = np.repeat(key_groups.lengths > 1, key_groups.lengths)
    duplicates = key_groups.values.compress(is_duplicate & key_groups.values["asks"])
    positions = pa.table({name: duplicates[name].copy() for name in ("owner", "start")})
    positions = positions.group_by(positions.column_names, use_threads=False).aggregate(
        []
    )
    return _REPEATED.records(
        owner=positions["owner"], start=positions["start"], length=1
    )


def _collect_phrases(_: int, inbox: pa.Table) -> Iterator[Columns]:
    repeated = _REPEATED.read(inbox)
    order = np.argsort(repeated["owner"])
    row_hashes = repeated["owner"][order]
    phrases = Ragged(repeated["start"][order], run_offsets(row_hashes))
    yield {"row_hash": row_hashes[phrases.offsets[:-1]], "phrases": phrases.to_lists()}
