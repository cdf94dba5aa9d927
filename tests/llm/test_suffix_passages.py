import random
import re
from collections import Counter

from tests.llm.samples import (
    frame,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm.suffix_passages import deduplicate_passages, find_repeated_passages


def brute_force_passage_dedup(rows, min_words):
    """Yield deduplicated rows by scanning the corpus in order and tracking every word window."""
    seen = set()
    for doc_id, text in sorted(rows):
        prefix, *tokens = re.split(r"(?<!\S)(?=\S)|(?=[　-鿿])", text, flags=re.ASCII)
        words, removed = tuple(token.strip(" \n") for token in tokens), set()
        for i in range(len(words) - min_words + 1):
            if words[i : i + min_words] in seen:
                removed.update(range(i, i + min_words))
            seen.add(words[i : i + min_words])
        if len(removed) < len(words) or not words:
            yield doc_id, prefix + "".join(
                token for i, token in enumerate(tokens) if i not in removed
            )


def test_dense_overlapping_repeats_match_brute_force(spark):
    rng = random.Random(0)
    words = ["a ", "a\n", "bé  ", "long-word ", "日", " "]
    rows = [(n, "".join(rng.choices(words, k=rng.randrange(80)))) for n in range(300)]
    rows += [
        (300, "ha " * 500),
        (301, rows[7][1]),
        (302, generate_text(1, 99)),
        (-1, generate_text(1, 80)),
    ]
    assert dict(deduplicate_passages(frame(spark, rows), 8).collect()) == dict(
        brute_force_passage_dedup(rows, 8)
    )


def test_preserves_edge_case_rows_and_earliest_near_duplicate(spark):
    words = generate_text(40, 200).split()
    original = " ".join(words)
    edited = " ".join([*words[:100], "changed", *words[101:]])
    rows = [
        *edge_case_rows(),
        (40, original),
        (41, edited),
        (None, generate_text(21, 90)),
    ]
    documents = with_conflicting_columns(
        frame(spark, rows), "kept", "stretches", "earliest", "first"
    )
    result = deduplicate_passages(documents)
    assert result.dtypes == documents.dtypes
    expected = [*edge_case_rows(), (40, original), (41, "changed ")]
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        expected
    )


def test_find_repeated_passages_matches_brute_force(spark):
    rng = random.Random(1)
    source = generate_text(1, 3000).split()
    texts = [source[:1500], ["ha"] * 52, ["ho"] * 51]
    for n in range(150):
        start = rng.randrange(2900)
        size = rng.choice([50, 51, 52, rng.randrange(100)])
        texts.append(
            [*generate_text(100 + n, 5).split(), *source[start : start + size], str(n)]
        )
    windows = [
        [tuple(text[i : i + 51]) for i in range(len(text) - 50)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = {}
    for doc_id, doc_windows in enumerate(windows):
        if starts := [i for i, window in enumerate(doc_windows) if counts[window] > 1]:
            expected[doc_id] = sorted(
                {i + offset for i in starts for offset in range(51)}
            )

    result = find_repeated_passages(
        frame(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert {
        r.doc_id: [i for span in r.passages for i in range(*span)] for r in result
    } == expected
    assert all(row.n_passage_words == len(expected[row.doc_id]) for row in result)
