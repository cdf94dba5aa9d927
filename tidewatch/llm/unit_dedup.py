"""Deduplicate passages by hashing paragraphs, lines or the sentences within lines."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct
from xxhash import xxh3_128_digest

from tidewatch.llm import spans
from tidewatch.llm.documents import ROW_KEY, row_key_columns, sanitized_text
from tidewatch.llm.ragged import lengths_to_offsets, run_offsets
from tidewatch.llm.tasks import Columns, map_text_batches
from tidewatch.plans.frames import ensure_parallelism, union_all
from tidewatch.plans.scratch import (
    materialize,
    materialize_with_cleanup,
    release_shuffle_files,
)

# Delimiter for each unit type. Trailing whitespace belongs to the preceding unit.
UNIT_END_PATTERNS = {
    "paragraph": re.compile(rb"\n[ \t\r]*\n\s*"),
    "line": re.compile(rb"\n\s*"),
    "sentence": re.compile(rb"[\n.!?](?:(?<=\n)|\s)\s*"),
}

# On average, one in this many words is selected by hash as an anchor that starts a clause.
WORDS_PER_ANCHOR = 8

_WORD_PATTERN = re.compile(rb"\s*\S+\s*")
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_UNIT_SCHEMA = (
    "doc_id long, row_hash long, rank double, start long, end long, n_words int, "
    "is_conclusive boolean, digest_high long, digest_low long"
)


@dataclass(frozen=True)
class MinWordThresholds:
    """Minimum word counts for a match to count as a duplicate in sentence-level deduplication.

    A duplicate ``line`` or ``sentence`` that meets its threshold is removed regardless of context.
    So is a duplicate ``clause``: that many consecutive words within a longer sentence. Sentences
    shorter than ``telling`` only count as duplicates when part of a sequence repeated in order.
    """

    line: int = 4
    sentence: int = 8
    clause: int = 12
    telling: int = 4

    def __post_init__(self):
        if min(self.line, self.sentence, self.clause, self.telling) < 1:
            raise ValueError(f"Every one of {self} must be at least one word")


def remove_repeated_units(
    documents: DataFrame,
    unit: str = "sentence",
    min_words: int = 25,
    rank: Column | None = None,
    floors: MinWordThresholds = MinWordThresholds(),
) -> DataFrame:
    """Keep the first occurrence of each unit in the corpus and remove its duplicates.

    Units are compared after NFKC normalisation, case folding and whitespace collapsing.
    Occurrences are ordered by numeric ``rank``, then ``doc_id``, then offset, with nulls last and
    a hash of the text as the tiebreaker. Consecutive duplicates are removed when they total at
    least ``min_words``. In sentence mode, duplicates that meet ``floors`` are also removed on their
    own. Clauses are taken from the start and end of a long sentence and from hash-selected anchor
    words, so the copied part of a partially duplicated sentence is removed too. Returns each row
    with the columns of :func:`.spans.remove_spans_with_stats`, which retain the original offsets.

    Null or empty text has no units, and long text is not truncated. Rows with the same id and text
    are treated as one document and get the same result. Other columns are preserved unless their
    names collide with an output column. Empty input produces empty output.
    """
    if unit not in UNIT_END_PATTERNS:
        raise ValueError(
            f"The unit must be one of {', '.join(UNIT_END_PATTERNS)}, not {unit!r}"
        )
    rank = (lit(0) if rank is None else rank).cast("double").alias("rank")
    texts = ensure_parallelism(
        documents.select(*row_key_columns(), rank, sanitized_text().alias("text"))
    )

    def find_duplicate_clauses() -> DataFrame:
        clauses = materialize(
            map_text_batches(texts, partial(_hash_clauses, floors.clause), _UNIT_SCHEMA)
        )
        return spans.merge_adjacent_spans(_find_duplicate_occurrences(clauses)).select(
            *_SPAN_COLUMNS
        )

    def find_duplicate_units() -> DataFrame:
        hash_units = partial(_hash_units, unit, min_words, floors)
        units = materialize(map_text_batches(texts, hash_units, _UNIT_SCHEMA))
        duplicates = materialize(_find_duplicate_occurrences(units))
        runs = spans.merge_adjacent_spans(duplicates, F.sum("n_words").alias("n_words"))
        removal_spans = runs.where(col("n_words") >= min_words).select(*_SPAN_COLUMNS)
        removal_spans = removal_spans.union(
            duplicates.where("is_conclusive").select(*_SPAN_COLUMNS)
        )
        return spans.merge_adjacent_spans(removal_spans).select(*_SPAN_COLUMNS)

    def find_duplicate_spans() -> DataFrame:
        # Run the passes sequentially so that only one set of digests is on disk at a time.
        passes = (
            [find_duplicate_units, find_duplicate_clauses]
            if unit == "sentence"
            else [find_duplicate_units]
        )
        span_dfs = []
        for run_pass in passes:
            span_dfs.append(materialize_with_cleanup(run_pass))
            release_shuffle_files(documents.sparkSession)
        return spans.collect_spans_by_document(
            spans.merge_adjacent_spans(union_all(span_dfs))
        )

    return spans.remove_spans_with_stats(
        documents, materialize_with_cleanup(find_duplicate_spans)
    )


def _find_duplicate_occurrences(units: DataFrame) -> DataFrame:
    """Return the occurrences of each unit that follow its first one without overlapping it.

    Partial aggregation reduces a hot key to one row per task, and the skewed join can be split.
    """
    sort_key = struct(
        isnull("rank").alias("lacks_rank"),
        "rank",
        isnull("doc_id").alias("lacks_id"),
        *ROW_KEY,
        "start",
        "end",
    )
    groups = units.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(sort_key).alias("earliest"), count("*").alias("n")
    )
    duplicate_digests = materialize(groups.where("n > 1").drop("n"))
    release_shuffle_files(units.sparkSession)
    in_same_row = " AND ".join(f"{name} <=> earliest.{name}" for name in ROW_KEY)
    duplicates = units.join(duplicate_digests, _DIGEST_COLUMNS).where(
        f"NOT ({in_same_row} AND start < earliest.end)"
    )
    return duplicates.select(*_SPAN_COLUMNS, "n_words", "is_conclusive")


def _hash_units(
    unit: str, min_words: int, floors: MinWordThresholds, rows: pa.RecordBatch
) -> Columns:
    """Hash each unit, plus each group of sentences that the run-length check would miss.

    ``n_words`` is the number of words that count towards a run of duplicates. A duplicate with
    ``is_conclusive`` set is removed regardless of run length.
    """
    units, digests, line_id = [], [], 0
    for row_index, content in enumerate(rows["text"].cast(pa.binary()).to_pylist()):
        for start, end in _unit_spans(unit, content):
            normalised = _normalise_text(content[start:end])
            if words := normalised.split():
                units += row_index, line_id, start, end, len(words)
                digests.append(xxh3_128_digest(" ".join(words).encode()))
            line_id += "\n" in normalised or end == len(content)
    row_indices, line_ids, starts, ends, n_words = (
        np.array(units, np.int64).reshape(-1, 5).T
    )
    is_conclusive, groups = np.zeros(len(row_indices), bool), np.empty((0, 2), np.int64)
    if unit == "sentence":
        is_conclusive = n_words >= floors.sentence
        passages = _shortest_passage_ranges(row_indices, n_words, min_words)
        groups = np.concatenate(
            [passages, _long_line_ranges(line_ids, n_words, floors.line)]
        )
        n_words = np.where(n_words >= floors.telling, n_words, 0)
        needs_hash = (_sum_by_group(n_words, groups) < min_words) & (
            _sum_by_group(~is_conclusive, groups) > 0
        )
        groups = groups[needs_hash]
        digests += [
            xxh3_128_digest(b"".join(digests[a:b]), seed=1) for a, b in groups.tolist()
        ]
    first_indices = groups[:, 0]
    last_indices = groups[:, 1] - 1
    return {
        **{
            name: rows[name].take(np.append(row_indices, row_indices[first_indices]))
            for name in (*ROW_KEY, "rank")
        },
        **dict(
            zip(
                _DIGEST_COLUMNS,
                np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T,
            )
        ),
        "start": np.append(starts, starts[first_indices]),
        "end": np.append(ends, ends[last_indices]),
        "n_words": np.append(n_words, np.zeros(len(groups), np.int64)),
        "is_conclusive": np.append(is_conclusive, np.ones(len(groups), bool)),
    }


def _hash_clauses(length: int, rows: pa.RecordBatch) -> Columns:
    """Hash each clause of ``length`` words, using the same output schema as :func:`_hash_units`."""
    clauses, digests = [], []
    for row_index, content in enumerate(rows["text"].cast(pa.binary()).to_pylist()):
        for start, end in _clause_spans(length, content):
            clauses += row_index, start, end
            words = _normalise_text(content[start:end]).split()
            digests.append(xxh3_128_digest(" ".join(words).encode()))
    row_indices, starts, ends = np.array(clauses, np.int64).reshape(-1, 3).T
    return {
        **{name: rows[name].take(row_indices) for name in (*ROW_KEY, "rank")},
        **dict(
            zip(
                _DIGEST_COLUMNS,
                np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T,
            )
        ),
        "start": starts,
        "end": ends,
        "n_words": np.full(len(row_indices), length),
        "is_conclusive": np.ones(len(row_indices), bool),
    }


def _clause_spans(length: int, content: bytes) -> Iterator[tuple[int, int]]:
    for start, end in _unit_spans("sentence", content):
        if (
            end - start <= 2 * length
            or len(content[start:end].split(None, length)) <= length
        ):
            continue
        words = _WORD_PATTERN.findall(content, start, end)
        offsets = list(accumulate(map(len, words), initial=start))
        last_start = len(words) - length
        for i in range(last_start + 1):
            if i in (0, last_start) or _is_anchor(words[i]):
                yield offsets[i], offsets[i + length]


def _is_anchor(word: bytes) -> bool:
    return crc32(_normalise_text(word).strip().encode()) % WORDS_PER_ANCHOR == 0


def _unit_spans(unit: str, content: bytes) -> Iterator[tuple[int, int]]:
    ends = [match.end() for match in UNIT_END_PATTERNS[unit].finditer(content)]
    return pairwise([0, *ends, len(content)])


def _normalise_text(content: bytes) -> str:
    return unicodedata.normalize("NFKC", content.decode()).casefold()


def _shortest_passage_ranges(
    row_indices: np.ndarray, n_words: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the shortest passages of at least ``min_words`` starting or ending at each sentence.

    Passages are half-open ranges of sentence indices. Any longer passage is covered by the ranges
    it contains, regardless of its position in the text.
    """
    offsets = lengths_to_offsets(n_words)
    indices = np.arange(len(row_indices))
    target_words = max(min_words, 1)
    starts = np.append(
        indices, np.searchsorted(offsets, offsets[1:] - target_words, "right") - 1
    )
    stops = np.append(
        np.searchsorted(offsets, offsets[:-1] + target_words), indices + 1
    )
    in_bounds = (starts >= 0) & (stops < len(offsets))
    starts, stops = np.divmod(
        np.unique((starts * len(offsets) + stops)[in_bounds]), len(offsets)
    )
    return np.column_stack([starts, stops])[
        row_indices[starts] == row_indices[stops - 1]
    ]


def _long_line_ranges(
    line_ids: np.ndarray, n_words: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the half-open sentence range of each line long enough to be removed on its own."""
    boundaries = run_offsets(line_ids)
    groups = np.column_stack([boundaries[:-1], boundaries[1:]])
    return groups[_sum_by_group(n_words, groups) >= min_words]


def _sum_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[groups]).ravel()
