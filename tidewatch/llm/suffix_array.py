"""Distributed suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003).

1. Sort the triples at the sample positions (1 or 2 modulo 3) and assign them lexicographic names.
2. Recurse on the string of names to rank the sample suffixes.
3. Merge in the non-sample suffixes. Any two suffixes both reach a sample position within two
   steps, so two symbols and one rank are enough to compare them.

The input is one :data:`SYMBOLS` packet per block. A block contains complete, zero-terminated
strings of non-zero symbols. A position encodes a block ID and an index within that block.

Suffixes are sorted by their first ``depth`` symbols, up to the terminator; beyond that their order
is arbitrary. The recursion depth is therefore fixed, however repetitive the data is. Every sort is
a sample sort over bounded-size buckets that duplicate keys cannot skew. Names and ranks encode a
bucket ID and an index within that bucket, so only their relative order is meaningful.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm.packets import (
    Channel,
    map_packets,
    map_packets_by_target,
    checkpoint_packets,
)
from tidewatch.llm.ragged import Ragged, concat_ranges, find_true_runs
from tidewatch.llm.tasks import Columns

INDEX_BITS = 28
BUCKET_RECORDS = 250_000
# Splitters are chosen from a fixed-size sample per bucket, so these two limits bound the amount of
# data collected to the driver.
MAX_BUCKETS = 1 << 17
SAMPLES_PER_BUCKET = 24

SYMBOLS = Channel("symbols", "u8")
ORDER = Channel("order", "i8")
MATCHES = Channel("matches", [("index", "i4"), ("length", "i4")])

# A suffix is linked if it starts with the same symbol as the previous suffix in its bucket.
_LINKED_ORDER = Channel("linked order", [("position", "i8"), ("is_linked", "?")])
_TRIPLES = Channel("triples", [("position", "i8"), ("key", "S24")])
_VALUES = Channel("values", [("index", "i4"), ("value", "u8")])
_RANKED = Channel("ranked", [("symbol", "u8"), ("rank", "u8")])
_SUFFIXES = Channel(
    "suffixes", [("position", "i8"), ("symbols", "u8", 2), ("ranks", "u8", 3)]
)
_BUCKET_BOUNDS = Channel("ends", [("bucket", "i8"), ("first", "i8"), ("last", "i8")])
_NEIGHBOURS = Channel("neighbours", [("later", "i8"), ("earlier", "i8")])
_PREFIXES = Channel("prefixes", "u8")

_INDEX_MASK = (1 << INDEX_BITS) - 1
_LOCAL_RANK_BITS = 32
# Number of steps until two positions are both in the sample, indexed by their remainders modulo 3.
_STEPS_TO_SAMPLE = ((1, 1, 2), (1, 0, 0), (2, 0, 0))


def build_suffix_array(
    blocks_df: DataFrame,
    depth: int,
    bucket_records: int = BUCKET_RECORDS,
    linked: bool = False,
) -> DataFrame:
    """Return all positions in suffix order, as :data:`ORDER` packets ordered by their target.

    With ``linked``, the output also flags adjacent suffixes that start with the same symbol, as
    required by :func:`find_adjacent_matches`.
    """
    symbols_df = SYMBOLS.select(blocks_df)
    emit = _emit_linked_order if linked else _emit_plain_order
    level = _RecursionLevel(SYMBOLS.count(symbols_df), bucket_records)
    return checkpoint_packets(
        lambda: level.merge(level.rank_sample(symbols_df, depth), emit)
    )


def find_adjacent_matches(
    blocks_df: DataFrame, order: DataFrame, depth: int, margin: int
) -> DataFrame:
    """Compare the prefixes of adjacent suffixes and send :data:`MATCHES` to both source blocks.

    Every repeated run of up to ``depth`` symbols is contained in a match. The comparison extends
    ``margin`` symbols beyond each end of a prefix. Adjacent suffixes that are not linked in
    ``order`` have no common prefix and are skipped.
    """
    symbols_df = SYMBOLS.select(blocks_df)
    bucket_pairs_df = map_packets(order, _LINKED_ORDER, _pair_linked_suffixes)
    boundary_pairs_df = map_packets_by_target(
        map_packets(order, _LINKED_ORDER, _emit_bucket_bounds), _pair_across_buckets
    )
    prefixes_df = map_packets_by_target(
        symbols_df.union(bucket_pairs_df).union(boundary_pairs_df),
        partial(_send_prefixes, depth, margin),
    )
    return map_packets_by_target(symbols_df.union(prefixes_df), _compare_prefixes)


class _RecursionLevel:
    """Distributed sorts for one recursion level with approximately ``num_symbols`` symbols."""

    def __init__(self, num_symbols: int, bucket_records: int):
        self._size = num_symbols
        self._bucket_records = bucket_records
        self._buckets = min(math.ceil(num_symbols / bucket_records), MAX_BUCKETS) or 1

    def rank_sample(self, symbols_df: DataFrame, depth: int) -> DataFrame:
        """Return each block's symbols with the ranks of the suffixes at its sample positions."""
        next_level = _RecursionLevel(
            math.ceil(self._size * 2 / 3), self._bucket_records
        )
        next_depth = math.ceil(depth / 3)

        def compute_ranks() -> DataFrame:
            names_df = checkpoint_packets(
                lambda: map_packets_by_target(
                    next_level.name_triples(symbols_df, _sample_indices), _emit_symbols
                )
            )
            if next_depth <= 3:
                ranks_df = next_level.name_triples(names_df, np.arange)
            else:
                ranks_df = next_level.merge(
                    next_level.rank_sample(names_df, next_depth), _emit_ranks
                )
            return map_packets_by_target(symbols_df.union(ranks_df), _attach_ranks)

        return checkpoint_packets(compute_ranks)

    def name_triples(
        self, symbols_df: DataFrame, select_indices: Callable[[int], np.ndarray]
    ) -> DataFrame:
        """Assign order-preserving names to the selected triples and send them to their blocks."""

        def build_triples(block: int, symbols: np.ndarray) -> np.ndarray:
            indices = select_indices(len(symbols))
            padded = np.pad(symbols, (0, 2))
            keys = _encode_sort_keys(
                padded[indices], padded[indices + 1], padded[indices + 2]
            )
            return _TRIPLES.records(
                position=_global_positions(block, len(indices)), key=keys
            )

        sampled_keys = np.sort(
            self._draw(symbols_df, SYMBOLS, build_triples, _TRIPLES)["key"]
        )
        splitters = np.unique(sampled_keys[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET])
        splitters = np.append(splitters, b"\xff" * sampled_keys.itemsize)

        # A triple equal to a splitter gets the same name in any bucket, so these triples are
        # distributed round-robin to avoid skew.
        def partition_triples(block: int, symbols: np.ndarray) -> Columns:
            records = build_triples(block, symbols)
            range_ids = np.searchsorted(splitters, records["key"])
            round_robin_ids = (block + np.arange(len(records))) % self._buckets
            is_splitter = splitters[range_ids] == records["key"]
            return _TRIPLES.deal(
                np.where(is_splitter, round_robin_ids, range_ids), records
            )

        def assign_names(_: int, inbox: pa.Table) -> Iterator[Columns]:
            records = _TRIPLES.read(inbox)
            keys, key_indices = np.unique(records["key"], return_inverse=True)
            range_ids = np.searchsorted(splitters, keys)
            local_ranks = np.arange(1, len(keys) + 1)
            local_ranks[splitters[range_ids] == keys] = (1 << _LOCAL_RANK_BITS) - 1
            yield _send_to_source_blocks(
                records["position"],
                (range_ids << _LOCAL_RANK_BITS | local_ranks)[key_indices],
            )

        return map_packets_by_target(
            map_packets(symbols_df, SYMBOLS, partition_triples), assign_names
        )

    def merge(
        self, ranked: DataFrame, emit: Callable[[int, np.ndarray], Columns]
    ) -> DataFrame:
        """Sort all suffixes and call ``emit`` with each bucket's ID and sorted suffixes."""
        sampled_suffixes = _merged(
            self._draw(ranked, _RANKED, _build_suffix_records, _SUFFIXES)
        )
        splitters = sampled_suffixes[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]

        def partition_suffixes(block: int, records: np.ndarray) -> Columns:
            suffixes = _build_suffix_records(block, records)
            return _SUFFIXES.deal(_count_smaller(suffixes, splitters), suffixes)

        def sort_bucket(bucket: int, inbox: pa.Table) -> Iterator[Columns]:
            yield emit(bucket, _merged(_SUFFIXES.read(inbox)))

        return map_packets_by_target(
            map_packets(ranked, _RANKED, partition_suffixes), sort_bucket
        )

    def _draw(
        self,
        blocks_df: DataFrame,
        input_channel: Channel,
        build_records: Callable[[int, np.ndarray], np.ndarray],
        output_channel: Channel,
    ) -> np.ndarray:
        """Collect a random sample of each block's derived records, used only to balance buckets."""
        if self._buckets == 1:
            return np.empty(0, output_channel.dtype)
        fraction = SAMPLES_PER_BUCKET * self._buckets / self._size

        def sample_block(block: int, payload: np.ndarray) -> Columns:
            records = build_records(block, payload)
            sampled = records[
                np.random.default_rng(block).random(len(records)) < fraction
            ]
            return output_channel.deal(np.zeros(len(sampled), np.int64), sampled)

        return output_channel.read(
            map_packets(blocks_df, input_channel, sample_block).toArrow()
        )


def _sample_indices(length: int) -> np.ndarray:
    """Return the sample indices in the order their names appear in the reduced string."""
    return np.concatenate([np.arange(1, length, 3), np.arange(2, length, 3)])


def _global_positions(block: int, count: int) -> np.ndarray:
    return (block << INDEX_BITS) + np.arange(count)


def _encode_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode tuples of non-negative integers as byte strings with the same sort order."""
    table = np.empty((len(columns[0]), len(columns)), ">u8")
    for i, column in enumerate(columns):
        table[:, i] = column
    return table.view(f"S{8 * len(columns)}").ravel()


def _send_to_source_blocks(positions: np.ndarray, values: np.ndarray) -> Columns:
    records = _VALUES.records(index=positions & _INDEX_MASK, value=values)
    return _VALUES.deal(positions >> INDEX_BITS, records)


def _emit_ranks(bucket: int, suffixes: np.ndarray) -> Columns:
    positions = suffixes["position"]
    return _send_to_source_blocks(
        positions, (bucket << _LOCAL_RANK_BITS) + np.arange(1, len(positions) + 1)
    )


def _emit_plain_order(bucket: int, suffixes: np.ndarray) -> Columns:
    return ORDER.to(bucket, suffixes["position"])


def _emit_linked_order(bucket: int, suffixes: np.ndarray) -> Columns:
    order = _LINKED_ORDER.records(position=suffixes["position"], is_linked=False)
    first_symbols = suffixes["symbols"][:, 0]
    order["is_linked"][1:] = first_symbols[1:] == first_symbols[:-1]
    return _LINKED_ORDER.to(bucket, order)


def _collect_values(inbox: pa.Table) -> np.ndarray:
    """Return the values sent to a block in index order, followed by a zero terminator."""
    records = _VALUES.read(inbox)
    values = np.zeros(len(records) + 1, np.uint64)
    values[records["index"]] = records["value"]
    return values


def _emit_symbols(block: int, inbox: pa.Table) -> Iterator[Columns]:
    yield SYMBOLS.to(block, _collect_values(inbox))


def _attach_ranks(block: int, inbox: pa.Table) -> Iterator[Columns]:
    ranked = _RANKED.records(symbol=SYMBOLS.read(inbox), rank=0)
    sample_indices = _sample_indices(len(ranked))
    ranked["rank"][sample_indices] = _collect_values(inbox)[: len(sample_indices)]
    yield _RANKED.to(block, ranked)


def _build_suffix_records(block: int, ranked: np.ndarray) -> np.ndarray:
    """Build one record per position with the symbols and ranks needed to compare its suffix."""
    sliding_window = np.lib.stride_tricks.sliding_window_view
    return _SUFFIXES.records(
        position=_global_positions(block, len(ranked)),
        symbols=sliding_window(np.pad(ranked["symbol"], (0, 1)), 2),
        ranks=sliding_window(np.pad(ranked["rank"], (0, 2)), 3),
    )


def _indices_mod_3(suffixes: np.ndarray) -> np.ndarray:
    return (suffixes["position"] & _INDEX_MASK) % 3


def _suffix_keys(suffixes: np.ndarray, steps: int) -> np.ndarray:
    symbols = suffixes["symbols"].T[:steps]
    return _encode_sort_keys(
        *symbols, suffixes["ranks"][:, steps], suffixes["position"]
    )


def _count_smaller(suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Count how many of ``others`` sort before each suffix. Fastest when ``others`` is sorted."""
    counts = np.zeros(len(suffixes), np.int64)
    remainders = _indices_mod_3(suffixes)
    other_remainders = _indices_mod_3(others)
    for remainder, steps_by_other in enumerate(_STEPS_TO_SAMPLE):
        query_indices = np.flatnonzero(remainders == remainder)
        queries = suffixes.take(query_indices)
        for other_remainder, steps in enumerate(
            steps_by_other if len(query_indices) else ()
        ):
            keys = _suffix_keys(
                others.compress(other_remainders == other_remainder), steps
            )
            keys.sort(kind="stable")
            counts[query_indices] += np.searchsorted(keys, _suffix_keys(queries, steps))
    return counts


def _merged(suffixes: np.ndarray) -> np.ndarray:
    """Sort sample suffixes by rank and the others by symbol and next rank, then merge them."""
    in_sample = _indices_mod_3(suffixes) != 0
    sample = suffixes.compress(in_sample)
    non_sample = suffixes.compress(~in_sample)
    sample = sample.take(np.argsort(_suffix_keys(sample, 0)))
    non_sample = non_sample.take(np.argsort(_suffix_keys(non_sample, 1)))
    return np.insert(sample, _count_smaller(non_sample, sample), non_sample)


def _emit_neighbour_pairs(positions: np.ndarray, next_positions: np.ndarray) -> Columns:
    later = np.maximum(positions, next_positions)
    earlier = np.minimum(positions, next_positions)
    return _NEIGHBOURS.deal(
        later >> INDEX_BITS, _NEIGHBOURS.records(later=later, earlier=earlier)
    )


def _pair_linked_suffixes(_: int, order: np.ndarray) -> Columns:
    linked = np.flatnonzero(order["is_linked"])
    return _emit_neighbour_pairs(
        order["position"][linked - 1], order["position"][linked]
    )


def _emit_bucket_bounds(bucket: int, order: np.ndarray) -> Columns:
    positions = order["position"]
    return _BUCKET_BOUNDS.to(
        0,
        _BUCKET_BOUNDS.records(first=positions[:1], last=positions[-1], bucket=bucket),
    )


def _pair_across_buckets(_: int, inbox: pa.Table) -> Iterator[Columns]:
    bounds = np.sort(_BUCKET_BOUNDS.read(inbox), order="bucket")
    yield _emit_neighbour_pairs(bounds["last"][:-1], bounds["first"][1:])


def _send_prefixes(
    depth: int, margin: int, _: int, inbox: pa.Table
) -> Iterator[Columns]:
    """Send the prefix of each pair's later suffix to the block of the earlier suffix.

    Consecutive suffixes with consecutive neighbours are coalesced into one message. A message
    contains the two positions (each incremented by one), the symbols and a zero terminator.
    """
    symbols = SYMBOLS.read(inbox)
    pairs = _NEIGHBOURS.read(inbox)
    pairs = pairs.compress(symbols[pairs["later"] & _INDEX_MASK] != 0)
    pairs = pairs.take(np.lexsort((pairs["later"], pairs["later"] - pairs["earlier"])))
    is_boundary = np.ones(len(pairs) + 1, bool)
    is_boundary[1:-1] = (np.diff(pairs["later"]) != 1) | (
        np.diff(pairs["earlier"]) != 1
    )
    first_pairs = pairs[is_boundary[:-1]]
    last_indices = pairs["later"][is_boundary[1:]] & _INDEX_MASK

    starts = first_pairs["later"] & _INDEX_MASK
    terminators = np.append(-1, np.flatnonzero(symbols == 0))
    string_ids = np.searchsorted(terminators, starts)
    max_lookback = np.minimum(
        starts - terminators[string_ids - 1] - 1, first_pairs["earlier"] & _INDEX_MASK
    )
    lookback = np.minimum(max_lookback, margin)
    sizes = (
        np.minimum(last_indices + depth + margin, terminators[string_ids])
        - (starts - lookback)
        + 3
    )
    payload = symbols.take(concat_ranges(starts - lookback - 2, sizes), mode="clip")
    messages = Ragged.of_lengths(payload, sizes)
    messages.values[messages.offsets[:-1]] = first_pairs["later"] - lookback + 1
    messages.values[messages.offsets[:-1] + 1] = first_pairs["earlier"] - lookback + 1
    messages.values[messages.offsets[1:] - 1] = 0
    yield _PREFIXES.deal(
        np.repeat(first_pairs["earlier"] >> INDEX_BITS, sizes), messages.values
    )


def _compare_prefixes(_: int, inbox: pa.Table) -> Iterator[Columns]:
    symbols = SYMBOLS.read(inbox)
    stream = _PREFIXES.read(inbox)
    messages = Ragged(stream, np.append(0, np.flatnonzero(stream == 0) + 1))
    header_offsets = messages.offsets[:-1]
    later = stream[header_offsets].astype(np.int64) - 1
    earlier = stream[header_offsets + 1].astype(np.int64) - 1

    local_symbols = symbols.take(
        concat_ranges((earlier & _INDEX_MASK) - 2, messages.lengths), mode="clip"
    )
    is_match = (stream == local_symbols) & (stream != 0)
    is_match[header_offsets] = is_match[header_offsets + 1] = False
    starts, ends = find_true_runs(is_match)
    message_ids = messages.rows_at(starts)
    for base_positions in (later, earlier):
        positions = (
            base_positions[message_ids] + starts - header_offsets[message_ids] - 2
        )
        matches = MATCHES.records(index=positions & _INDEX_MASK, length=ends - starts)
        yield MATCHES.deal(positions >> INDEX_BITS, matches)
