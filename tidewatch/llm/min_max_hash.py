"""Word shingling and min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of hash evaluations.
They are also slightly negatively correlated, which gives lower variance than two separate minima.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewatch.llm.ragged import Ragged, concat_ranges
from tidewatch.llm.tasks import slices_by_size
from tidewatch.llm.words import combine_hashes, hash_strings, split_words

_SHINGLES_PER_PASS = 1 << 16


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with A-Z lowercased.

    A text shorter than ``shingle_words`` words has one shingle, and a text with no words has none.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(vocabulary)[words.values]
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        next_hashes = word_hashes.take(starts + offset, mode="clip") * (
            starts + offset < text_ends
        )
        shingle_hashes = combine_hashes(shingle_hashes, next_hashes)

    shingles = Ragged.of_lengths(shingle_hashes, counts)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.ones(len(shingle_hashes) + 1, bool)
    is_first[1:-1] = shingle_hashes[1:] != shingle_hashes[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def compute_signatures(sets: Ragged, num_permutations: int) -> np.ndarray:
    """Return each set's minimum and maximum hash per permutation. Sets must be non-empty."""
    seeds = np.arange(1, 2 * num_permutations + 1, dtype=np.uint64)
    hash_params = _high_32_bits(
        combine_hashes(combine_hashes(seeds, seeds), seeds)
    ).reshape(-1, 2)
    signatures = np.empty((len(sets), num_permutations, 2), np.uint32)
    for rows in slices_by_size(sets.lengths, _SHINGLES_PER_PASS):
        begin = sets.offsets[rows.start]
        end = sets.offsets[rows.stop]
        hashes = _high_32_bits(sets.values[begin:end])
        starts = sets.offsets[rows] - begin
        permuted = np.empty_like(hashes)
        for i, (mask, multiplier) in enumerate(hash_params):
            np.bitwise_xor(hashes, mask, out=permuted)
            permuted *= multiplier | 1
            signatures[rows, i, 0] = np.minimum.reduceat(permuted, starts)
            signatures[rows, i, 1] = np.maximum.reduceat(permuted, starts)
    return signatures


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme. Sets whose signatures match on an entire band are candidate pairs."""

    bands: int
    permutations_per_band: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Choose bands that limit the false negative rate at ``similarity`` to ``miss_rate``."""
        per_band = max([1, *(n for n in range(1, 9) if similarity ** (2 * n) >= 0.2)])
        collision_prob = min(similarity ** (2 * per_band), 1 - miss_rate)
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), per_band
        )

    def buckets(self, sets: Ragged) -> np.ndarray:
        """Return a 64-bit bucket key for each set and band. Sets must be non-empty."""
        signatures = compute_signatures(sets, self.bands * self.permutations_per_band)
        signatures = signatures.reshape(
            len(sets), self.bands, 2 * self.permutations_per_band
        )
        keys = np.tile(np.arange(1, self.bands + 1, dtype=np.uint64), (len(sets), 1))
        for column in np.moveaxis(signatures, 2, 0):
            keys = combine_hashes(keys, column)
        return keys.view(np.int64)


def _high_32_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32)
