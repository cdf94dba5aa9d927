"""Exact byte-level BPE token counts, with merges vectorized across pre-tokens in NumPy."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from tidewatch.llm.documents import sanitized_text
from tidewatch.llm.ragged import Ragged
from tidewatch.llm.tasks import make_text_udf
from tidewatch.llm.tokenizing import TextSplitter, load_tokenizer, get_step_configs
from tidewatch.llm.words import WordCache
from tidewatch.plans.frames import ensure_parallelism

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) columns.

    Counts match the ``tokenizers`` library without BOS or EOS tokens; a special token inside a
    text counts as one token. Rows are processed independently, so ids may be null or duplicated.
    Null or empty text has zero tokens, and long text is never truncated. Other columns are
    preserved unless they share a name with an output column. Empty input gives empty output.

    Raises ``ValueError`` if the tokenizer file is not a plain byte-level BPE.
    """
    _get_token_counter(tokenizer_path)
    token_count_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: _get_token_counter(tokenizer_path).count(texts),
        "long",
    )
    text = sanitized_text()
    count_cols = {
        "n_bytes": octet_length(text).cast("long"),
        "n_tokens": token_count_udf(text),
    }
    counts_df = ensure_parallelism(documents).withColumns(count_cols)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class MergeTable:
    """Array-backed lookup table for the merge rules of a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._size = max(vocabulary.values()) + 1
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, self._merged = np.array(ids, np.int64).reshape(-1, 3).T
        creation_rank = np.full(self._size, -1)
        np.maximum.at(creation_rank, self._merged, np.arange(len(merges)))
        if np.any(
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merges))
        ):
            raise ValueError(
                "Every merge must rank after the merges that make its two parts"
            )
        pair_keys = left * self._size + right
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], self._size**2)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

        alphabet = ByteLevel.alphabet()
        self._letter_ids = np.zeros(max(map(ord, alphabet)) + 1, np.int64)
        self._letter_ids[list(map(ord, alphabet))] = [
            vocabulary[char] for char in alphabet
        ]
        self._may_join = np.zeros((len(self._letter_ids),) * 2, bool)
        for a, b in merges:
            self._may_join[ord(a[-1]), ord(b[0])] = True

    def count_symbols(self, pre_tokens: Ragged) -> np.ndarray:
        """Return the number of symbols left in each pre-token after applying all merges.

        Pre-tokens must use the byte-level alphabet. Each iteration merges the lowest-ranked pair
        of every sequence at once. Sequences with no remaining merges are dropped from the arrays.
        """
        chars, counts, row_ids = (
            pre_tokens.values,
            pre_tokens.lengths,
            pre_tokens.row_numbers(),
        )
        # Also split between characters that no merge can join, which shortens long sequences.
        is_last = np.ones(len(chars), bool)
        is_last[:-1] = (row_ids[1:] != row_ids[:-1]) | ~self._may_join[
            chars[:-1], chars[1:]
        ]
        symbols = self._letter_ids[chars]
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale_idx = np.flatnonzero(~is_last)
        while len(symbols):
            ranks[stale_idx] = self._rank_of(symbols[stale_idx], symbols[stale_idx + 1])
            sequences = Ragged(ranks, np.append(0, np.flatnonzero(is_last) + 1))
            min_ranks = np.repeat(
                sequences.reduce(np.minimum, np.int32(0)), sequences.lengths
            )
            keep = min_ranks != _NO_MERGE
            starts = _drop_overlapping_pairs(
                np.flatnonzero(keep & (ranks == min_ranks))
            )

            np.subtract.at(counts, row_ids[starts], 1)
            symbols[starts], is_last[starts] = (
                self._merged[ranks[starts]],
                is_last[starts + 1],
            )
            ranks[starts], keep[starts + 1] = _NO_MERGE, False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[starts] = is_stale[starts - 1] = True
            symbols, ranks, row_ids, is_last = (
                a[keep] for a in (symbols, ranks, row_ids, is_last)
            )
            stale_idx = np.flatnonzero(is_stale[keep] & ~is_last)
        return counts

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * self._size + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )


class TokenCounter:
    """Counts tokens by pre-tokenizing with ``tokenizers`` and merging with :class:`MergeTable`."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        model = json.loads(tokenizer.to_str())["model"]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or tokenizer.normalizer is not None
            or [step["type"] for step in get_step_configs(tokenizer.pre_tokenizer)][-1:]
            != ["ByteLevel"]
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = MergeTable(model["vocab"], model["merges"])
        self._cutter = TextSplitter(tokenizer)
        self._cache = WordCache(self._count_parts)

    def count(self, texts: pa.Array) -> np.ndarray:
        segments, indices = self._cutter.cut(texts)
        counts = self._cache.lookup(segments).values
        return Ragged(counts[indices.values], indices.offsets).reduce(np.add)

    def _count_parts(self, segments: list[str]) -> Ragged:
        pre_tokens, offsets, n_special = [], [0], []
        for segment in segments:
            spans = self._special.split(segment)
            pre_tokens += [
                token for span in spans for token, _ in self._pre_tokenize(span)
            ]
            offsets.append(len(pre_tokens))
            n_special.append(len(spans) - 1)
        n_symbols = self._merges.count_symbols(Ragged.of_code_points(pre_tokens))
        counts = Ragged(n_symbols, np.array(offsets)).reduce(np.add) + np.array(
            n_special, np.int64
        )
        return Ragged(counts, np.arange(len(segments) + 1))


@lru_cache(maxsize=1)
def _get_token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    is_run_start = np.diff(pair_starts, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, pair_starts, 0))
    return pair_starts[(pair_starts - run_starts) % 2 == 0]
