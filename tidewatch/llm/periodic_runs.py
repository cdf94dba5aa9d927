"""Detect consecutively repeated word sequences and collapse each to a single copy.

Documents are processed independently, so no shuffle is needed. Run detection is implemented in
:mod:`tidewatch.llm.lyndon`.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from tidewatch.llm.documents import flatten_with_results, sanitized_text
from tidewatch.llm.lyndon import find_maximal_runs
from tidewatch.llm.ragged import Ragged, covered, run_offsets
from tidewatch.llm.tasks import prepare_session, text_slices
from tidewatch.llm.words import split_words
from tidewatch.plans.frames import ensure_parallelism

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_WORD_END_PATTERN = re.compile(r"(?<=\S)(?!\S)", re.ASCII)
_FILTER_PASSES = 3


@dataclass(frozen=True)
class RepetitionThresholds:
    """Minimum size of a run: at least ``min_words`` words and ``min_copies`` full periods."""

    min_words: int = 6
    min_copies: int = 4

    def __post_init__(self):
        if self.min_copies < 2:
            raise ValueError(f"A run has at least two copies, not {self.min_copies}")


def collapse_runs(
    documents: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Add a ``runs`` column and collapse each run in ``text`` to its first period.

    A run is a maximal span in which words ``period`` positions apart are identical, where
    ``period`` is the smallest such distance. Runs may overlap and nest. Each is reported with its
    ``length``, sorted by ``start`` (zero-based word index in the original text) and then period.
    Words are delimited by ASCII whitespace. Removing a word also removes the whitespace before
    it; the rest of the text is unchanged.

    Null and empty texts have no runs and are unchanged, and long texts are searched in full. Rows
    are processed independently, so null ids, duplicate ids and duplicate rows are allowed. Other
    columns are preserved, except that an existing ``runs`` column is replaced. Empty input
    produces empty output.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def collapse_runs_udf(texts: pa.Array) -> pa.Array:
        return _find_and_collapse_runs(texts, thresholds)

    prepare_session(documents.sparkSession)
    result_column = collapse_runs_udf(sanitized_text()).alias("found")
    rows = ensure_parallelism(documents).select(struct("*").alias("row"), result_column)
    text = coalesce("found.collapsed", col("row.text").cast("string"))
    return flatten_with_results(rows, text=text, runs=col("found.runs"))


def find_runs(words: Ragged, thresholds: RepetitionThresholds) -> Ragged:
    """Return the start, period and length of the runs in each sequence of word ids."""
    candidates = _find_candidate_spans(words, thresholds)
    ends = candidates.offsets[1:]
    # Append a unique sentinel to each span so all can be searched at once and no run crosses spans.
    runs = find_maximal_runs(
        np.insert(words.values[candidates.values], ends, -1 - np.arange(len(ends)))
    )
    runs = runs[
        runs[:, 2]
        >= np.maximum(thresholds.min_words, thresholds.min_copies * runs[:, 1])
    ]
    starts = np.insert(candidates.values, ends, 0)[runs[:, 0]]
    runs[:, 0] = starts - words.offsets[words.rows_at(starts)]
    return Ragged(runs, np.searchsorted(starts, words.offsets))


def _find_candidate_spans(words: Ragged, thresholds: RepetitionThresholds) -> Ragged:
    """Return the word positions of each span that could contain a run.

    Every word in a run occurs in it at least ``min_copies`` times, so spans are split at less
    frequent words. Splitting lowers the per-span counts, so another pass can prune more words.
    """
    candidates = Ragged(np.arange(len(words.values)), words.offsets)
    for _ in range(_FILTER_PASSES):
        span_ids = candidates.row_numbers()
        group_ids = pa.array(
            span_ids << 32 | words.values[candidates.values]
        ).dictionary_encode()
        group_ids = group_ids.indices.to_numpy()
        is_frequent = np.bincount(group_ids)[group_ids] >= thresholds.min_copies
        lengths = np.diff(
            run_offsets((span_ids + np.cumsum(~is_frequent))[is_frequent])
        )
        is_long = lengths >= thresholds.min_words
        positions = candidates.values[is_frequent][np.repeat(is_long, lengths)]
        candidates = Ragged.of_lengths(positions, lengths[is_long])
    return candidates


def _find_and_collapse_runs(
    texts: pa.Array, thresholds: RepetitionThresholds
) -> pa.Array:
    """Return each text's runs and its collapsed text, which is null if there are no runs."""
    results = [{"runs": []}] * len(texts)
    for row_slice in text_slices(texts):
        runs = find_runs(split_words(texts[row_slice])[1], thresholds)
        for row in np.flatnonzero(runs.lengths):
            results[row_slice.start + row] = {
                "runs": [
                    (start, length, period)
                    for start, period, length in runs[row].tolist()
                ],
                "collapsed": _collapse_text(
                    texts[row_slice.start + row].as_py(), runs[row]
                ),
            }
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.array(
        results, pa.struct({"runs": pa.list_(run_type), "collapsed": pa.string()})
    )


def _collapse_text(text: str, runs: np.ndarray) -> str:
    starts, periods, lengths = runs.T
    words = np.array(_WORD_END_PATTERN.split(text), object)
    return "".join(words[~covered(len(words), starts + periods, starts + lengths)])
