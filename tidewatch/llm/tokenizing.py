"""Encode text to token ids with a ``tokenizers`` JSON file, which every executor must be able to read.

The library spends most of its time re-encoding repeated words. Texts are therefore split at
boundaries that no token can cross, and each distinct segment is encoded once. The resulting ids
are identical to those from encoding the whole text.
"""

import json
import os
from functools import lru_cache
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidewatch.llm.ragged import RaggedBuffer, Ragged
from tidewatch.llm.words import WordCache

# Normalizers that never look back across whitespace, or from punctuation to a preceding letter.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# The character that represents a space in the byte-level alphabet.
_BYTE_LEVEL_SPACE = "Ġ"
_PLAIN_WORD_PATTERN = r"^ \pL+$"
_PARTS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_step_configs(component: object | None) -> list[dict]:
    """Return the config of each step of a normalizer or pre-tokenizer."""
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers", config.get("pretokenizers", [config]))


class TextSplitter:
    """Splits texts into segments that can be tokenized independently.

    If splitting is not known to be safe for the tokenizer, each text is a single segment.
    """

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        steps = get_step_configs(tokenizer.pre_tokenizer)
        other_steps = [step for step in steps if step != _WORD_SPLITTER]
        self.may_cut = (
            all(
                step in _LOCAL_NORMALIZERS
                for step in get_step_configs(tokenizer.normalizer)
            )
            and all(
                step["type"] == "ByteLevel" and not step["add_prefix_space"]
                for step in other_steps
            )
            and any(
                step == _WORD_SPLITTER or step.get("use_regex") for step in steps[:1]
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                char in token.content for token in added_tokens for char in " \n.,"
            )
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Split and dictionary-encode texts, returning distinct segments and per-text indices."""
        data = Ragged.of_bytes(texts)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[data.offsets] = True
        if self.may_cut:
            is_boundary[_find_word_ends(data.values)] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Ragged(data.values, boundaries).to_binaries().dictionary_encode()
        indices = Ragged(
            segments.indices.to_numpy(), np.searchsorted(boundaries, data.offsets)
        )
        return segments.dictionary.cast(pa.string()), indices


class Encoder:
    """Encodes texts without adding special tokens. Those already in a text keep their ids."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        self._cutter = TextSplitter(self._tokenizer)
        self._word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_word_edge = _word_boundary_token_mask(
            self._tokenizer, self._word_suffix
        )
        self._cache = WordCache(self._encode_parts)

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's token ids followed by ``end_id``, as little-endian uint32."""
        segments, indices = self._cutter.cut(texts)
        ids = (
            self._cache.lookup(segments).take(indices.values).join_rows(indices.offsets)
        )
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_parts(self, segments: list[str]) -> Ragged:
        is_plain = pc.match_substring_regex(
            pa.array(segments, pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._cutter.may_cut
        encoded = RaggedBuffer(np.dtype("<u4"))
        for batch in batched(compress(segments, ~is_plain), _PARTS_PER_CALL):
            encoded.extend(self._encode_singly(batch))
        for batch in batched(compress(segments, is_plain), _PARTS_PER_CALL):
            encoded.extend(self._encode_together(batch))
        inverse_order = np.empty(len(segments), np.int64)
        inverse_order[np.argsort(is_plain, kind="stable")] = np.arange(len(segments))
        return encoded.rows.take(inverse_order)

    def _encode_singly(self, segments: tuple[str, ...]) -> Ragged:
        encoding = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(segments)
        )
        return Ragged.of_lengths(np.array(encoding.ids, "<u4"), lengths)

    def _encode_together(self, words: tuple[str, ...]) -> Ragged:
        """Encode plain words as one string, which is twice as fast, then split the ids by word.

        Every word has a boundary token, so the split is unambiguous if there is exactly one per
        word. Otherwise, fall back to encoding the words separately.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        boundaries = np.flatnonzero(self._is_word_edge[ids])
        if len(boundaries) != len(words):
            return self._encode_singly(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._word_suffix
            else np.append(boundaries, len(ids))
        )
        return Ragged(ids, offsets)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the per-process encoder, so that its cache is reused across tasks."""
    return Encoder(path)


def _word_boundary_token_mask(
    tokenizer: Tokenizer, word_suffix: str | None
) -> np.ndarray:
    """Return a mask of the ids that can end a word, or that start one if there is no word suffix."""
    vocabulary = tokenizer.get_vocab()
    if word_suffix:
        boundary_ids = [
            idx for token, idx in vocabulary.items() if token.endswith(word_suffix)
        ]
        boundary_ids += tokenizer.get_added_tokens_decoder()
    else:
        boundary_ids = [
            idx
            for token, idx in vocabulary.items()
            if token.startswith(_BYTE_LEVEL_SPACE)
        ]
    return np.isin(np.arange(max(vocabulary.values()) + 1), boundary_ids)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces and newlines after non-whitespace, and periods and commas after an ASCII letter."""
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev = data[spaces - 1]
    second_prev = data[np.maximum(spaces - 2, 0)]
    follows_space = (prev <= ord(" ")) | (prev >= 0x80) & np.isin(
        second_prev, _WIDE_SPACE_BYTES
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[punctuation - 1] | 0x20
    follows_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return np.concatenate([spaces[~follows_space], punctuation[follows_letter]])
