"""Find the runs (maximal repetitions) in a sequence using Lyndon arrays (Bannai et al., 2017).

A Lyndon word is strictly smaller than all its other rotations, so exactly one rotation of a run's
period is a Lyndon word: its Lyndon root. Under either the symbol order or its reverse, a root is
the longest Lyndon word starting at its position. This leaves two candidate periods per position.
"""

from collections import defaultdict

import numpy as np

from tidewatch.llm.ragged import Ragged


class _Group:
    """A group of suffixes known to start with the same Lyndon word, called the group context.

    ``splits`` holds the groups split off from this one, in descending order. They all rank between
    this group and the one that was previously directly above it.
    """

    __slots__ = ("places", "splits", "splits_done")

    def __init__(self, positions: list[int], group_of: list["_Group"]):
        self.places = positions
        self.splits = []
        self.splits_done = 0
        for pos in positions:
            group_of[pos] = self


def lyndon_array(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word starting at each position.

    Symbols must be small non-negative integers. This is the first phase of Baier's suffix sorting
    algorithm (2016). Suffixes are grouped by first symbol, and groups are processed in descending
    order. A processed group's context is appended to the context immediately preceding each of its
    members, which moves those suffixes to new groups. By the time a group is processed, its
    context is the longest Lyndon prefix of its members.
    """
    lengths = [1] * len(symbols)
    group_of = [None] * len(symbols)
    context_ending_at = list(range(-1, len(symbols)))
    by_symbol = Ragged.of_lengths(
        np.argsort(symbols, kind="stable"), np.bincount(symbols)
    )
    stack = [
        _Group(by_symbol[symbol].tolist(), group_of) for symbol in range(len(by_symbol))
    ]
    while stack:
        group = stack[-1]
        if group.splits_done < len(group.splits):
            stack.append(group.splits[group.splits_done])
            group.splits_done += 1
            continue
        stack.pop()

        append_counts = defaultdict(int)
        for pos in group.places:
            if group_of[pos] is group:
                prev = context_ending_at[pos + lengths[pos]] = context_ending_at[pos]
                if prev >= 0:
                    lengths[prev] += lengths[pos]
                    append_counts[prev] += 1
        split_positions = defaultdict(list)
        for pos, count in append_counts.items():
            split_positions[count, group_of[pos]].append(pos)
        for count, parent in sorted(split_positions, key=lambda split: -split[0]):
            parent.splits.append(_Group(split_positions[count, parent], group_of))
    return np.array(lengths, np.int64)


class LongestCommonExtensions:
    """Longest common extension (LCE) queries using exact substring ranks from prefix doubling.

    The last symbol must be a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray):
        self._names: list[tuple[int, np.ndarray]] = []
        distinct, ranks = np.unique(symbols, return_inverse=True)
        while len(distinct) < len(ranks):
            width = 1 << len(self._names)
            self._names.insert(0, (width, ranks.astype(np.int32)))
            distinct, ranks = np.unique(
                ranks << 32 | np.roll(ranks, -width), return_inverse=True
            )

    def forward(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the common prefix starting at each pair of distinct positions."""
        lce = np.zeros(len(first), np.int64)
        for width, ranks in self._names:
            lce += width * (ranks[first + lce] == ranks[second + lce])
        return lce

    def backward(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the common suffix length before each position pair, where ``first < second``."""
        lce = np.zeros(len(first), np.int64)
        for width, ranks in self._names:
            offset = lce + width
            first_ranks, second_ranks = (
                ranks.take(pos - offset, mode="clip") for pos in (first, second)
            )
            lce += width * ((first >= offset) & (first_ranks == second_ranks))
        return lce


def find_maximal_runs(symbols: np.ndarray) -> np.ndarray:
    """Return a sorted ``(start, period, length)`` row per run. The last symbol must be unique.

    A run is a periodic substring that is at least twice as long as its smallest period and cannot
    be extended in either direction.
    """
    ranks = np.unique(symbols, return_inverse=True)[1]
    lce, runs = LongestCommonExtensions(ranks), []
    for ordering in (ranks, ranks.max(initial=0) - ranks):
        periods = lyndon_array(ordering)
        roots = np.flatnonzero(np.arange(len(ranks)) + periods < len(ranks))
        periods = periods[roots]
        left_extension = lce.backward(roots, roots + periods)
        lengths = left_extension + periods + lce.forward(roots, roots + periods)
        is_first_root = (left_extension < periods) & (lengths >= 2 * periods)
        runs.append(
            np.column_stack([roots - left_extension, periods, lengths])[is_first_root]
        )
    return np.unique(np.concatenate(runs), axis=0)
