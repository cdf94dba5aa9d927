"""Detect benchmark contamination in training documents using spaced-seed hashing.

A seed is a hash of the words at a mask's 1 positions; words at its 0 positions may differ.
Document seeds are joined with benchmark seeds, and each hit is verified by comparing the
surrounding words. A Bloom filter of bounded size discards nearly all document seeds before the
join, with no false negatives.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    reverse,
    shiftrightunsigned,
    when,
    zip_with,
)

from tidewatch.llm.documents import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    flatten_with_results,
)
from tidewatch.llm.ragged import Ragged
from tidewatch.llm.tasks import Columns, map_text_batches
from tidewatch.llm.words import combine_hashes, hash_strings, split_words
from tidewatch.plans.scratch import materialize, materialize_and_count

# Cap the Bloom filter at 2**23 words of 8 bytes, regardless of benchmark size.
MAX_BITMAP_BITS = 23
# Items shorter than a window are matched with seeds of this many consecutive words.
SHORT_SEED_WORDS = 4
_SEED_SCHEMA = (
    "doc_id long, row_hash long, n_words int, at int, seed long, context array<int>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    At least one mask must hit for every placement of the substitutions. Items shorter than the
    window are compared in full, allowing one substitution at 9 words and one more per 4 words.
    """

    window: int = 16
    substitutions: int = 3
    masks: tuple[str, ...] = ("1110111", "110000010111")

    def __post_init__(self):
        if (
            not all(mask[:1] == mask[-1:] == "1" for mask in self.masks)
            or self.window > 32
        ):
            raise ValueError(
                "Masks begin and end with 1, and a window has at most 32 words"
            )
        seed_placements = [
            {shift + offset for offset in offsets}
            for offsets in self.mask_offsets
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seed_placements):
                raise ValueError(
                    f"No mask hits a window with the words {substituted} changed"
                )

    @property
    def mask_offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(SHORT_SEED_WORDS, *map(len, self.masks))

    def required_matches(self, item_words: Column) -> Column:
        """Return the number of words that must match. Short items always keep one seed intact."""
        spare_seeds = greatest(floor((item_words - 1) / SHORT_SEED_WORDS) - 1, lit(0))
        short_item_matches = item_words - least(spare_seeds, lit(self.substitutions))
        return when(item_words < self.window, short_item_matches).otherwise(
            self.window - self.substitutions
        )

    def seedings(self, of_items: bool) -> list[tuple[list[int], int, float]]:
        """Return each mask's offsets and the min and max word counts of the texts it applies to."""
        short_length = SHORT_SEED_WORDS
        max_words = self.window - 1 if of_items else math.inf
        return [
            *(
                (offsets, self.window if of_items else 0, math.inf)
                for offsets in self.mask_offsets
            ),
            (list(range(short_length)), short_length, max_words),
            *(
                (list(range(n_words)), n_words, n_words)
                for n_words in range(1, short_length)
            ),
        ]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Each row has the document's row key, ``item_id``, the maximum ``matching_words`` in any window,
    and the zero-based ``first_word`` and ``last_word`` matched in any qualifying window.

    Words are lowercased runs of letters and digits, or single Chinese or Japanese characters.
    Items of fewer than four words often occur by chance, so they match only when they make up the
    entire document.
    """
    items = select_keyed_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_seeds = map_text_batches(
        items, partial(_extract_seeds, overlap, None), _SEED_SCHEMA
    )
    item_seeds, n_seeds = materialize_and_count(item_seeds)
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, n_seeds)
    )
    doc_seeds = map_text_batches(
        select_keyed_texts(documents),
        partial(_extract_seeds, overlap, bitmap),
        _SEED_SCHEMA,
    )
    item_seeds = item_seeds.selectExpr(
        "seed", "doc_id item_id", "n_words item_words", "context expected"
    )

    # Bit i is set when word i is present and equal in both contexts.
    word_matches = zip_with(
        "context", "expected", lambda a, b: ((a == b) & (a != 0)).cast("long")
    )
    match_bits = aggregate(
        reverse(word_matches), lit(0).cast("long"), lambda acc, bit: 2 * acc + bit
    )
    min_matches = overlap.required_matches(col("item_words"))
    windows = [
        col("agreement").bitwiseAND(((1 << overlap.window) - 1) << shift)
        for shift in range(overlap.lead + 1)
    ]
    qualifying_windows = [
        when(bit_count(bits) >= min_matches, bits).otherwise(0) for bits in windows
    ]
    matched = reduce(lambda acc, bits: acc.bitwiseOR(bits), qualifying_windows)
    base_position = f"at - {overlap.lead + 1}"
    return (
        doc_seeds.join(item_seeds, "seed")
        .withColumn("agreement", match_bits)
        .withColumns(
            {"matched": matched, "most": greatest(lit(0), *map(bit_count, windows))}
        )
        .withColumn("matched", nullif("matched", lit(0)))
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            F.max("most").alias("matching_words"),
            expr(
                f"min({base_position} + length(bin(matched & -matched))) AS first_word"
            ),
            expr(f"max({base_position} + length(bin(matched))) AS last_word"),
        )
        .where("first_word IS NOT NULL")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of matching items and the smallest matching item id.

    See :func:`find_overlaps`. Null or empty documents and items never match, and long texts are
    searched in full. Ids may be null or duplicated: each document row produces one output row, and
    items that share an id count once. Other columns are preserved unless a result column has the
    same name. Empty input produces empty output, and an empty benchmark flags no documents.
    """
    overlaps = find_overlaps(documents, benchmark, overlap)
    aggregations = [
        count("*").alias("n_items"),
        F.min("item_id").alias("first_item_id"),
    ]
    return flatten_with_results(
        join_results(
            documents, materialize(overlaps.groupBy(*ROW_KEY).agg(*aggregations))
        ),
        contaminated=isnotnull("n_items"),
        n_items=coalesce("n_items", lit(0)),
        first_item_id=col("first_item_id"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the columns unchanged."""
    overlap_counts = (
        find_overlaps(documents, benchmark, overlap).groupBy(*ROW_KEY).count()
    )
    return flatten_with_results(
        join_results(documents, materialize(overlap_counts)).where("count IS NULL")
    )


def _hash_words(texts: pa.Array) -> Ragged:
    chunks, chunk_ids = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunks), r"[^\pL\pN\pM]+", " "
    )
    normalized = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    vocabulary, word_ids = split_words(normalized)
    hashes_by_chunk = Ragged(
        hash_strings(vocabulary)[word_ids.values], word_ids.offsets
    )
    return hashes_by_chunk.take(chunk_ids.values).join_rows(chunk_ids.offsets)


def _extract_seeds(
    overlap: OverlapConfig, bitmap: Broadcast | None, rows: pa.RecordBatch
) -> Columns:
    """Extract the seeds that pass the Bloom filter, if any, with zero-padded context words."""
    words = _hash_words(rows["text"])
    seed_arrays, position_arrays = [], []
    for offsets, min_words, max_words in overlap.seedings(of_items=bitmap is None):
        is_eligible = (words.lengths >= min_words) & (words.lengths <= max_words)
        eligible = (
            words if is_eligible.all() else words.take(np.flatnonzero(is_eligible))
        )
        n_seeds = max(len(eligible.values) - offsets[-1], 0)
        seeds = np.full(n_seeds, len(seed_arrays), np.uint64)
        for offset in offsets:
            seeds = combine_hashes(seeds, eligible.values[offset : offset + n_seeds])
        positions = (
            np.arange(n_seeds)
            if bitmap is None
            else np.flatnonzero(_might_contain(bitmap.value, seeds))
        )
        positions = positions[
            eligible.rows_at(positions) == eligible.rows_at(positions + offsets[-1])
        ]
        seed_arrays.append(seeds[positions])
        position_arrays.append(
            positions
            + (words.offsets[:-1][is_eligible] - eligible.offsets[:-1])[
                eligible.rows_at(positions)
            ]
        )

    positions = np.concatenate(position_arrays)
    row_indices = words.rows_at(positions)
    starts = words.offsets[row_indices]
    ends = words.offsets[row_indices + 1]
    short_hashes = words.values.astype(np.int32) | 1
    context = np.empty((len(positions), overlap.lead + overlap.window), np.int32)
    for column, neighbors in enumerate(
        positions + step for step in range(-overlap.lead, overlap.window)
    ):
        context[:, column] = (
            short_hashes.take(neighbors, mode="clip")
            * (starts <= neighbors)
            * (neighbors < ends)
        )
    return {
        **{name: rows[name].take(row_indices) for name in ROW_KEY},
        "n_words": ends - starts,
        "at": positions - starts,
        "seed": np.concatenate(seed_arrays).view(np.int64),
        "context": Ragged(
            context.ravel(), np.arange(len(positions) + 1) * context.shape[1]
        ).to_lists(),
    }


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter: each seed sets two bits in the word its high bits select."""
    index_bits = min(math.ceil(math.log2(8 * n_seeds + 2)), MAX_BITMAP_BITS)
    bitmask_sql = (
        "shiftleft(1L, int(seed >> 20 & 63)) | shiftleft(1L, int(seed >> 26 & 63))"
    )
    seeds_by_word = seeds.groupBy(
        shiftrightunsigned("seed", 64 - index_bits).alias("word")
    )
    nonzero_words = seeds_by_word.agg(
        bit_or(expr(bitmask_sql)).alias("marks")
    ).toArrow()
    bitmap = np.zeros(1 << index_bits, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["marks"].to_numpy()
    return bitmap.view(np.uint64)


def _might_contain(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    words = bitmap[seeds >> 65 - len(bitmap).bit_length()]
    return words >> (seeds >> 20 & 63) & words >> (seeds >> 26 & 63) & 1
