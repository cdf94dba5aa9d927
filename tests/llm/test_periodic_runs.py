import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    frame,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm.lyndon import lyndon_array
from tidewatch.llm.periodic_runs import RepetitionThresholds, collapse_runs, find_runs
from tidewatch.llm.ragged import Ragged, find_true_runs

SYMBOLS = st.lists(st.integers(0, 2), max_size=40)
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 3), max_size=3),
    lambda part: st.builds(
        lambda a, b, n, c: a + b * n + c, part, part, st.integers(1, 5), part
    ),
    max_leaves=8,
)


def brute_force_runs(words, min_words=6, min_copies=4):
    """Return each run's start, smallest period and length by trying periods in ascending order."""
    words = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_copies + 1):
        for start, end in zip(*find_true_runs(words[period:] == words[:-period])):
            if end - start + period >= max(min_words, min_copies * period):
                periods.setdefault((int(start), int(end - start + period)), period)
    return sorted(
        [start, period, length] for (start, length), period in periods.items()
    )


def remove_repeated_words(words, runs):
    dropped = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def split_words(text):
    return re.findall(r"\S+", text or "", re.ASCII)


@given(SYMBOLS | NESTED_REPEATS)
def test_lyndon_array_gives_distance_to_next_smaller_suffix(symbols):
    indices = range(len(symbols) + 1)
    expected = [
        next(j - i for j in indices[i:] if symbols[j:] < symbols[i:])
        for i in indices[:-1]
    ]
    assert lyndon_array(np.array(symbols, int)).tolist() == expected


@given(
    st.lists(SYMBOLS | NESTED_REPEATS, max_size=4), st.integers(1, 8), st.integers(2, 4)
)
def test_find_runs_matches_brute_force(texts, min_words, min_copies):
    words = Ragged.of_lengths(np.array(sum(texts, []), np.int32), list(map(len, texts)))
    runs = find_runs(words, RepetitionThresholds(min_words, min_copies))
    expected = [brute_force_runs(text, min_words, min_copies) for text in texts]
    assert [runs[row].tolist() for row in range(len(texts))] == expected


def test_collapses_nested_runs_and_preserves_whitespace(spark):
    text = "Intro:\n\n" + ("ha  " * 6 + "ho\t") * 4 + "\nThe  end\n"
    [row] = collapse_runs(frame(spark, [(1, text)])).collect()
    assert row.text == "Intro:\n\nha  ho\t\nThe  end\n"
    assert list(map(tuple, row.runs)) == [
        (1, 6, 1),
        (1, 28, 7),
        (8, 6, 1),
        (15, 6, 1),
        (22, 6, 1),
    ]


def test_runs_require_identical_words_and_never_cross_documents(spark):
    rows = list(
        enumerate(["a a a", "a a a", "a a a A a a a", "a b a b a b a", "a " * 9])
    )
    result = collapse_runs(frame(spark, rows).coalesce(1)).collect()
    assert sorted(map(tuple, result)) == [(*row, []) for row in rows]


def test_preserves_edge_case_rows_and_collapses_very_long_runs(spark):
    period = generate_text(1, 5000)
    rows = edge_case_rows() + [(30, "é " * 100_000), (31, " ".join([period] * 4))]
    documents = with_conflicting_columns(
        frame(spark, rows), "found", "collapsed", "runs"
    )
    result = collapse_runs(documents)
    assert result.columns == documents.columns
    expected = edge_case_rows() + [(30, "é "), (31, period)]
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collapse_runs(frame(spark, [])).collect() == []


def test_rejects_min_copies_of_one():
    with pytest.raises(ValueError):
        RepetitionThresholds(min_copies=1)
