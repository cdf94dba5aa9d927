"""Split texts into sentences of normalized words, reversing simple obfuscation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewatch.llm.ragged import (
    Ragged,
    covered,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from tidewatch.llm.words import split_words

MAX_SENTENCE_WORDS = 24
_MIN_SPELLED_LETTERS = 3
# Shorter target terms are within one edit of too many unrelated words.
_MIN_RESTORED_LETTERS = 4


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences for a batch of texts.

    ``words`` holds each sentence's distinct words as indices into ``vocabulary``. Text ``i``
    consists of the sentences from ``text_offsets[i]`` to ``text_offsets[i + 1]``.
    """

    vocabulary: pa.Array
    words: Ragged
    text_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        target_terms: Sequence[str] = (),
        allowlist: Sequence[str] = (),
    ) -> "Sentences":
        """Split texts at newlines and terminal punctuation, and break up overlong sentences.

        Words are lowercased, reduced to letters and digits, and wrapped in ``^`` and ``$``.
        Spelled-out words (``w o r d``) are merged. So are two adjacent words that form the prefix
        and suffix of one of the ``target_terms``, which lets subsequences match across the space.
        A target term with one character inserted, or one letter replaced by a digit or symbol, is
        normalized to that term unless the spelling is in ``allowlist``.
        """
        lines = pc.split_pattern(texts.cast(pa.string()), "\n")
        tokens, line_tokens = split_words(lines.flatten())
        text_starts = line_tokens.offsets[
            lengths_to_offsets(pc.list_value_length(lines).to_numpy())
        ]
        is_terminal = pc.match_substring_regex(tokens, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        is_start = np.append(True, is_terminal[line_tokens.values])
        is_start[line_tokens.offsets] = True
        is_start[:-1] |= (
            concat_ranges(0, np.diff(np.flatnonzero(is_start))) % MAX_SENTENCE_WORDS
            == 0
        )
        offsets = np.flatnonzero(is_start)

        lowercased = pc.utf8_lower(tokens)
        normalized = pc.replace_substring_regex(lowercased, r"[^\pL\pN]+", "")
        normalized = _restore_obfuscated_terms(
            lowercased, normalized, target_terms, allowlist
        )
        normalized, word_ids = _merge_spelled_out_words(normalized, line_tokens)
        normalized, word_ids = _merge_split_terms(
            normalized, Ragged(word_ids, offsets), target_terms
        )
        encoded = pc.binary_join_element_wise(
            "^", normalized, "$", ""
        ).dictionary_encode()
        words = Ragged(encoded.indices.to_numpy()[word_ids], offsets).as_sets()
        return cls(encoded.dictionary, words, np.searchsorted(offsets, text_starts))

    def sums(self, word_values: np.ndarray) -> Ragged:
        """Sum ``word_values`` over each sentence's distinct words, returning one row per text."""
        sums = Ragged(word_values[self.words.values], self.words.offsets).reduce(
            np.add, 0.0
        )
        return Ragged(sums, self.text_offsets)


def match_terms_with_insertion(
    words: pa.Array, target_terms: Sequence[str]
) -> pa.Array:
    """Return the target term each word matches after deleting one interior character, or null."""
    eligible_terms = pa.array(
        [term for term in target_terms if len(term) >= _MIN_RESTORED_LETTERS],
        pa.string(),
    )
    is_candidate = pc.is_in(
        _first_and_last_characters(words), _first_and_last_characters(eligible_terms)
    )
    candidates = words.filter(is_candidate)
    matches = pa.nulls(len(candidates), pa.string())
    lengths = pc.utf8_length(candidates)
    for i in range(1, max(map(len, target_terms), default=0)):
        variants = pc.utf8_replace_slice(candidates, i, i + 1, "")
        matches = pc.if_else(
            pc.and_(pc.is_in(variants, eligible_terms), pc.greater(lengths, i + 1)),
            variants,
            matches,
        )
    return pc.replace_with_mask(
        pa.nulls(len(words), pa.string()), is_candidate, matches
    )


def _first_and_last_characters(words: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(words, 1, -1, "")


def _match_masked_terms(tokens: pa.Array, target_terms: Sequence[str]) -> pa.Array:
    """Match tokens to target terms that have one letter replaced by a digit or interior symbol."""
    terms_by_mask = {
        f"{term[:i]}*{term[i + 1 :]}": term
        for term in target_terms
        for i in range(len(term))
        if len(term) >= _MIN_RESTORED_LETTERS
    }
    trimmed = pc.utf8_trim(tokens, punctuation)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
    masks = pc.replace_substring_regex(trimmed.filter(is_non_alpha), r"\PL", "*")
    indices = pc.index_in(masks, pa.array(terms_by_mask, pa.string()))
    matches = pa.array(terms_by_mask.values(), pa.string()).take(indices)
    return pc.replace_with_mask(
        pa.nulls(len(tokens), pa.string()), is_non_alpha, matches
    )


def _restore_obfuscated_terms(
    tokens: pa.Array,
    normalized: pa.Array,
    target_terms: Sequence[str],
    allowlist: Sequence[str],
) -> pa.Array:
    """Replace obfuscated spellings in ``normalized`` with their target term, except known words."""
    matches = match_terms_with_insertion(normalized, target_terms), _match_masked_terms(
        tokens, target_terms
    )
    is_known = pc.is_in(normalized, pa.array([*target_terms, *allowlist], pa.string()))
    return pc.if_else(is_known, normalized, pc.coalesce(*matches, normalized))


def _merge_spelled_out_words(
    vocabulary: pa.Array, lines: Ragged
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first token of each run of single letters in a line with the word they spell."""
    is_letter = (pc.utf8_length(vocabulary).to_numpy() == 1)[lines.values]
    is_continuation = np.zeros(len(is_letter) + 1, bool)
    is_continuation[1:-1] = is_letter[1:] & is_letter[:-1]
    is_continuation[lines.offsets] = False
    continuation_starts, ends = find_true_runs(is_continuation)
    is_long = ends - continuation_starts + 1 >= _MIN_SPELLED_LETTERS
    starts = continuation_starts[is_long] - 1
    ends = ends[is_long]
    letters = vocabulary.take(lines.values[covered(len(is_letter), starts, ends)])
    merged_words = pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(ends - starts), letters), ""
    )
    word_ids = lines.values.copy()
    word_ids[starts] = len(vocabulary) + np.arange(len(starts))
    return pa.concat_arrays([vocabulary, merged_words]), word_ids


def _merge_split_terms(
    vocabulary: pa.Array, sentences: Ragged, target_terms: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Replace two adjacent words with their concatenation if they form a target term.

    One letter of the term may be missing at the split point.
    """
    splits = {
        (term[:i], term[i + n_missing :])
        for term in target_terms
        for n_missing in (0, 1)
        for i in range(1, len(term) - n_missing)
    }
    fragment_to_id = {fragment: i for i, fragment in enumerate(set(chain(*splits)))}
    word_to_fragment = (
        pc.index_in(vocabulary, pa.array(fragment_to_id, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    fragment_ids = word_to_fragment[sentences.values].astype(np.int64)
    starts = np.flatnonzero((fragment_ids[:-1] >= 0) & (fragment_ids[1:] >= 0))
    pair_keys = [
        fragment_to_id[prefix] << 32 | fragment_to_id[suffix]
        for prefix, suffix in splits
    ]
    starts = starts[
        np.isin(fragment_ids[starts] << 32 | fragment_ids[starts + 1], pair_keys)
    ]
    starts = starts[sentences.rows_at(starts) == sentences.rows_at(starts + 1)]
    word_ids = sentences.values.copy()
    merged_words = pc.binary_join_element_wise(
        *(vocabulary.take(word_ids[starts + offset]) for offset in (0, 1)), ""
    )
    word_ids[starts] = word_ids[starts + 1] = len(vocabulary) + np.arange(len(starts))
    return pa.concat_arrays([vocabulary, merged_words]), word_ids
