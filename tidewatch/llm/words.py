"""Vectorised word splitting, hashing and caching. Expensive work runs once per distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tidewatch.llm.ragged import RaggedBuffer, Ragged, concat_ranges

CACHE_BYTES = 64 << 20

# The multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the vocabulary and each text's indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = Ragged.of_lengths(
        encoded.indices.to_numpy(), pc.list_value_length(word_lists)
    )
    empty_word_id = encoded.dictionary.index("").as_py()
    return encoded.dictionary, (
        word_ids
        if empty_word_id < 0
        else word_ids.where(word_ids.values != empty_word_id)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    contents = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, contents), np.uint64, len(contents))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with one more item. The result is order-dependent."""
    mixed = prefix_hashes * GOLDEN + next_hashes
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SCRAMBLE
    return mixed


class WordCache:
    """Caches a row of values per word, and clears itself once it exceeds ``CACHE_BYTES``.

    The cache is direct-mapped: each word hashes to a slot that points to the last word stored
    there, so lookup cost does not depend on how full the cache is. Lookups compare the words
    themselves, so a word evicted by a collision is simply recomputed.
    """

    def __init__(self, compute: Callable[[list[str]], Ragged]):
        self._compute = compute
        self._forget()

    def lookup(self, distinct_words: pa.Array) -> Ragged:
        """Return the row for each word, computing and storing any cache misses."""
        cached = (self._words.rows, self._results.rows)
        if (
            sum(rows.values.nbytes + rows.offsets.nbytes for rows in cached)
            > CACHE_BYTES
        ):
            self._forget()
        keys = distinct_words.cast(pa.large_string())
        slots = (_fast_hash_strings(Ragged.of_bytes(keys)) >> 32).astype(
            np.int64
        ) % len(self._slots)
        indices = self._slots[slots]
        is_hit = pc.equal(
            self._stored_words().take(pa.array(indices, mask=indices < 0)), keys
        )
        misses = np.flatnonzero(~is_hit.fill_null(False).to_numpy(zero_copy_only=False))

        new_words = keys.take(misses)
        new_rows = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        indices[misses] = len(self._words.rows) + np.arange(len(misses))
        self._words.extend(Ragged.of_bytes(new_words))
        self._results.extend(new_rows)
        self._slots[slots[misses]] = indices[misses]
        return self._results.rows.take(indices)

    def _stored_words(self) -> pa.Array:
        words = self._words.rows
        buffers = [None, pa.py_buffer(words.offsets), pa.py_buffer(words.values)]
        return pa.Array.from_buffers(pa.large_string(), len(words), buffers)

    def _forget(self) -> None:
        self._slots = np.full(CACHE_BYTES // 8, -1, np.int32)
        self._words = RaggedBuffer(np.dtype(np.uint8))
        self._results = RaggedBuffer(self._compute([]).values.dtype)


def _fast_hash_strings(strings: Ragged) -> np.ndarray:
    """Hash strings in 8-byte chunks. The hashes are well distributed but not collision-resistant."""
    chunk_counts = -(-strings.lengths // 8)
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    padded = np.append(strings.values, np.zeros(8, np.uint8))
    chunk_at_byte = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    chunks = chunk_at_byte[
        np.repeat(strings.offsets[:-1], chunk_counts) + chunk_offsets
    ]
    excess_bytes = np.maximum(
        chunk_offsets + 8 - np.repeat(strings.lengths, chunk_counts), 0
    ).astype(np.uint64)
    mixed = combine_hashes(chunks << 8 * excess_bytes, chunk_offsets.astype(np.uint64))
    return Ragged.of_lengths(mixed, chunk_counts).reduce(np.add, np.uint64(0))
