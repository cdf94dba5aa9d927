"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark strings.

The similarity of two words is based on their shared subsequences, with each subsequence
down-weighted for every character it skips. Inserting or deleting a character therefore reduces
the similarity only slightly, whereas it would break most shared substrings.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tidewatch.llm.ragged import Ragged, run_offsets
from tidewatch.llm.tasks import slices_by_size
from tidewatch.llm.words import combine_hashes

_GAP_BITS, _CODE_BITS = 4, 44
_CHARACTERS_PER_PASS = 1 << 14


def hash_subsequences(
    words: Ragged, offsets: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and hashes of within-word subsequences at these ascending offsets."""
    rows, span = words.row_numbers(), offsets[-1]
    starts = np.flatnonzero(rows[: max(len(rows) - span, 0)] == rows[span:])
    hashes = np.zeros(len(starts), np.uint64)
    for offset in offsets:
        hashes = combine_hashes(hashes, words.values[starts + offset])
    return starts, (hashes >> 64 - _CODE_BITS).astype(np.int64)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of ``length`` characters that skip at most ``max_gaps`` characters.

    Each skipped character multiplies the weight by ``decay``. The kernel value is the cosine
    similarity of two words' weight vectors.
    """

    length: int = 4
    max_gaps: int = 2
    decay: float = 0.9

    def features(self, words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sparse vectors as row indices, subsequence codes and weights."""
        rows, entry_chunks = words.row_numbers(), []
        for tail_offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts, codes = hash_subsequences(words, (0, *tail_offsets))
            gaps = tail_offsets[-1] + 1 - self.length
            entry_chunks.append(
                (rows[starts] << _CODE_BITS | codes) << _GAP_BITS | gaps
            )
        entries = np.sort(np.concatenate(entry_chunks))
        group_offsets = run_offsets(entries >> _GAP_BITS)
        entry_weights = (self.decay ** np.arange(1 << _GAP_BITS))[
            entries & (1 << _GAP_BITS) - 1
        ]
        weights = Ragged(entry_weights, group_offsets).reduce(np.add, 0.0)
        rows, codes = np.divmod(
            entries[group_offsets[:-1]] >> _GAP_BITS, 1 << _CODE_BITS
        )
        return rows, codes, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


class Landmarks:
    """A small set of strings spanning the kernel feature subspace in which a model is fitted."""

    def __init__(self, strings: list[str], kernel: SubsequenceKernel):
        self.strings, self._kernel = strings, kernel
        rows, codes, weights = kernel.features(Ragged.of_code_points(strings))
        order = np.argsort(codes, kind="stable")
        self._postings = Ragged(order, run_offsets(codes[order]))
        self._codes = np.append(
            codes[order][self._postings.offsets[:-1]], 1 << _CODE_BITS
        )
        self._rows, self._weights = rows, weights

    def compare(
        self, words: list[str], weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, or its product with ``weights`` if given."""
        result = np.empty(
            (len(words), len(self.strings)) if weights is None else len(words), "f4"
        )
        for chunk in slices_by_size(
            np.array(list(map(len, words)), int), _CHARACTERS_PER_PASS
        ):
            rows = self._kernel_rows(words[chunk])
            result[chunk] = (
                rows if weights is None else np.einsum("ij,j->i", rows, weights)
            )
        return result

    def whitening(self) -> np.ndarray:
        """Return the Nyström map from kernel rows to features.

        Inner products of the resulting features approximate the kernel.
        """
        eigvals, eigvecs = np.linalg.eigh(self._kernel_rows(self.strings))
        return eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])

    def _kernel_rows(self, words: list[str]) -> np.ndarray:
        rows, codes, weights = self._kernel.features(Ragged.of_code_points(words))
        code_idx = np.searchsorted(self._codes, codes)
        matched_idx = np.flatnonzero(self._codes[code_idx] == codes)
        postings = self._postings.take(code_idx[matched_idx])
        word_entries = np.repeat(matched_idx, postings.lengths)
        landmark_entries = postings.values
        num_landmarks = len(self.strings)
        products = weights[word_entries] * self._weights[landmark_entries]
        cosines = np.bincount(
            rows[word_entries] * num_landmarks + self._rows[landmark_entries],
            products,
            len(words) * num_landmarks,
        )
        return cosines.reshape(len(words), num_landmarks)
