"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Level 0 stores the lowest bits of every value, level 1 the next bits of the values that need
more, and so on. Besides its chunks, every level except the last has a continuation bitmap and a
rank directory that counts set bits in constant time. A value's rank is its position in the next
level.

Layout, little-endian, with every section padded to a multiple of 8 bytes::

    levels: int64, then for each level its chunk width and its number of chunks: 2 x int64
    for each level:  chunks, bit-packed, followed by 4 padding bytes
                     continuation bitmap: uint64 words             (not in the last level)
                     rank at each 1024-word superblock: int64      (not in the last level)
                     rank of each word in its superblock: uint16   (not in the last level)
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from tidewatch.llm.ragged import lengths_to_offsets

# Widths are even so that four chunks pack into a whole number of bytes within a 64-bit word.
_CHUNK_WIDTHS = range(2, 17, 2)
_WORDS_PER_SECTION = 1024
_PADDING_BYTES = 4


def padded(array: np.ndarray) -> bytes:
    """Return the array's bytes, zero-padded to a multiple of 8."""
    return array.tobytes() + bytes(-array.nbytes % 8)


class SectionReader:
    """Zero-copy reader for consecutive 8-byte-aligned sections of a buffer."""

    def __init__(self, buffer: object, position: int = 0):
        self._buffer, self._position = buffer, position

    def next(self, dtype: str, count: int) -> np.ndarray:
        array = np.frombuffer(self._buffer, dtype, count, self._position)
        self._position += array.nbytes + -array.nbytes % 8
        return array


def optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the per-level chunk widths that minimize the encoded size of the values."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)

    @cache
    def find_best_widths(bit_offset: int) -> tuple[float, tuple[int, ...]]:
        if bit_offset >= max_bits:
            return 0, ()
        count = (
            np.count_nonzero(values >= 1 << bit_offset) if bit_offset else len(values)
        )
        candidates = []
        for width in _CHUNK_WIDTHS:
            tail_bits, tail_widths = find_best_widths(bit_offset + width)
            # A non-final level adds 1 bit per value for its bitmap and 0.25 for its rank directory.
            candidates.append(
                (
                    count * (width + 1.25 * bool(tail_widths)) + tail_bits,
                    (width, *tail_widths),
                )
            )
        return min(candidates)

    return find_best_widths(0)[1]


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values as directly addressable codes."""
    widths = optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values, width))
        if level < len(widths):
            has_more = values >= 1 << width
            sections += _build_bitmap_index(has_more)
            values = values[has_more] >> width
    return b"".join(map(padded, [np.array(header, "<i8"), *sections]))


class DirectCodeReader:
    """Random-access decoder that reads only the bytes needed for the requested values."""

    def __init__(self, reader: SectionReader):
        n_levels = int(reader.next("<i8", 1)[0])
        level_headers = reader.next("<i8", 2 * n_levels).reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        self._levels = []
        for level, (width, count) in enumerate(level_headers, 1):
            packed = reader.next("u1", -(-count // 4) * width // 2 + _PADDING_BYTES)
            unaligned = np.ndarray(len(packed) - 3, "<u4", packed, strides=1)
            bitmap = _Bitmap.read(reader, count) if level < n_levels else None
            self._levels.append(_Level(width, unaligned, bitmap))

    def __len__(self) -> int:
        return self._count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions, with one chunk and rank lookup per level."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= len(self))):
            raise IndexError(f"Positions must lie from 0 to {len(self) - 1}")
        values = np.zeros(len(positions), "<u4")
        pending, shift = np.arange(len(positions)), 0
        for level in self._levels:
            values[pending] |= level.chunks(positions) << shift
            if level.bitmap:
                has_more = level.bitmap.test(positions)
                pending = pending[has_more]
                positions = level.bitmap.rank(positions[has_more])
                shift += level.width
        return values

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``, with two rank lookups per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"A range must lie within 0 to {len(self)}")
        return self._from_level(0, start, stop)

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks(np.arange(start, stop))
        if level.bitmap:
            high_bits = self._from_level(
                depth + 1, *level.bitmap.rank(np.array([start, stop]))
            )
            values[np.flatnonzero(level.bitmap.between(start, stop))] |= (
                high_bits << level.width
            )
        return values


@dataclass(frozen=True)
class _Bitmap:
    words: np.ndarray
    before_section: np.ndarray
    before_word: np.ndarray

    @classmethod
    def read(cls, reader: SectionReader, n_bits: int) -> "_Bitmap":
        n_words = n_bits // 64 + 1
        return cls(
            reader.next("<u8", n_words),
            reader.next("<i8", -(-n_words // _WORDS_PER_SECTION)),
            reader.next("<u2", n_words),
        )

    def test(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6] >> (positions & 63).astype("u8") & 1).astype(
            bool
        )

    def between(self, start: int, stop: int) -> np.ndarray:
        bits = np.unpackbits(
            self.words.view("u1")[start // 8 : stop // 8 + 1], bitorder="little"
        )
        return bits[start % 8 :][: stop - start].view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        lower_bits = self.words[word_index] & (
            (np.uint64(1) << (positions & 63).astype("u8")) - 1
        )
        base_rank = (
            self.before_section[word_index // _WORDS_PER_SECTION]
            + self.before_word[word_index]
        )
        return base_rank + np.bitwise_count(lower_bits)


@dataclass(frozen=True)
class _Level:
    width: int
    word_at_byte: np.ndarray
    bitmap: _Bitmap | None

    def chunks(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (
            self.word_at_byte[bit_offsets >> 3] >> (bit_offsets.astype("u1") & 7)
            & (1 << self.width) - 1
        )


def _pack_chunks(values: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros(-(-len(values) // 4), "<u8")
    for slot in range(4):
        chunks = values[slot::4] & (1 << width) - 1
        words[: len(chunks)] |= chunks.astype("<u8") << slot * width
    packed_bytes = words.view("u1").reshape(-1, 8)[:, : width // 2]
    return np.append(packed_bytes, np.zeros(_PADDING_BYTES, "u1"))


def _build_bitmap_index(bits: np.ndarray) -> list[np.ndarray]:
    """Build the three sections of a :class:`_Bitmap`: words, superblock ranks and word ranks."""
    words = np.zeros(len(bits) // 64 + 1, "<u8")
    packed = np.packbits(bits, bitorder="little")
    words.view("u1")[: len(packed)] = packed
    ranks = lengths_to_offsets(np.bitwise_count(words))[:-1]
    superblock_ranks = ranks[::_WORDS_PER_SECTION]
    relative_ranks = (
        ranks - np.repeat(superblock_ranks, _WORDS_PER_SECTION)[: len(words)]
    )
    return [words, superblock_ranks.astype("<i8"), relative_ranks.astype("<u2")]
