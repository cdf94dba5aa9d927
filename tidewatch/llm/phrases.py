"""Split texts into phrases using content-defined chunking.

A phrase starts where the hash of a four-byte n-gram is the strict minimum within a fixed radius.
Identical substrings therefore get identical boundaries, except near their ends. A window's *core*
is the sequence of complete phrases that it must share with any duplicate of itself.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from tidewatch.llm.ragged import Ragged

# A window extends at most this many phrases beyond its core on either side.
MARGIN_PHRASES = 2

_NGRAM_BYTES = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SCAN_BYTES = 1 << 16


@dataclass(frozen=True)
class PhraseSplitter:
    """Splits texts so that a window of ``window`` bytes contains about a dozen phrases."""

    window: int

    @property
    def radius(self) -> int:
        return max(self.window // 25, 1)

    @property
    def most_in_core(self) -> int:
        """Maximum number of phrases in a core, given that each is longer than the radius."""
        return max(
            (self.window - 2 * self.radius - _NGRAM_BYTES) // (self.radius + 1), 1
        )

    def bounds(self, texts: Ragged) -> Ragged:
        """Return each text's phrase starts followed by its end, as offsets into ``texts.values``."""
        minima = _find_local_minima(texts.values, self.radius)
        rows = texts.rows_at(minima)
        is_inside = minima - self.radius >= texts.offsets[rows]
        is_inside &= minima + self.radius + _NGRAM_BYTES <= texts.offsets[rows + 1]
        bounds = np.sort(
            np.concatenate([texts.offsets[:-1], minima[is_inside], texts.offsets[1:]])
        )
        return Ragged.of_lengths(
            bounds, np.bincount(rows[is_inside], minlength=len(texts)) + 2
        )

    def is_long(self, bounds: Ragged) -> np.ndarray:
        """Return a mask of the boundaries that start a long phrase.

        Phrases span at least one radius and two on average; the threshold is halfway between.
        Identical phrases always get the same result.
        """
        return np.diff(bounds.values, append=bounds.values[-1:]) > 1.5 * self.radius

    def possible_windows(
        self, bounds: Ragged, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a range per boundary pair, covering all window starts whose core lies between them.

        A range may be empty. A window can only be a duplicate if its core is duplicated or empty.
        """
        rows = bounds.rows_at(first_indices)
        text_starts = bounds.values[bounds.offsets[rows]]
        text_ends = bounds.values[bounds.offsets[rows + 1] - 1]
        prev_bounds, next_bounds = (
            bounds.values.take(indices, mode="clip")
            for indices in (first_indices - 1, last_indices + 1)
        )
        max_ends = np.minimum(next_bounds + self.radius + _NGRAM_BYTES - 1, text_ends)
        return (
            np.maximum(prev_bounds - self.radius + 1, text_starts),
            max_ends - self.window + 1,
        )

    def coreless_windows(self, bounds: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return ranges covering all window starts whose core is empty.

        Such windows occur, for example, in a long run of a single character.
        """
        all_indices = np.arange(len(bounds.values))
        return self.possible_windows(bounds, all_indices, all_indices)


def phrase_symbols(texts: Ragged, bounds: Ragged) -> np.ndarray:
    """Return one symbol per boundary: a non-zero hash of its phrase, or zero at a text's end."""
    content = texts.values.tobytes()
    hashes = [
        xxh3_64_intdigest(content[start:end]) or 1
        for start, end in pairwise(bounds.values.tolist())
    ]
    symbols = np.zeros(len(bounds.values), np.uint64)
    symbols[:-1] = np.array(hashes, np.uint64)
    symbols[bounds.offsets[1:] - 1] = 0
    return symbols


def _find_local_minima(data: np.ndarray, radius: int) -> np.ndarray:
    """Return the positions whose n-gram hash is the strict minimum within ``radius``."""
    ngrams = np.ndarray(max(len(data) - _NGRAM_BYTES + 1, 0), "<u4", data, strides=1)
    positions = [np.empty(0, np.int64)]
    for start in range(0, len(ngrams) - 2 * radius, _SCAN_BYTES):
        hashes = ngrams[start : start + _SCAN_BYTES + 2 * radius] * _HASH_MULTIPLIER
        rolling_min, width = hashes, 1
        while width < radius:
            step = min(width, radius - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        neighbour_min = np.minimum(
            rolling_min[: -radius - 1], rolling_min[radius + 1 :]
        )
        positions.append(
            np.flatnonzero(hashes[radius:-radius] < neighbour_min) + start + radius
        )
    return np.concatenate(positions)
