from collections import defaultdict
from itertools import combinations

import pytest
import regex

from tests.llm.samples import (
    frame,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import queries
from tidewatch.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)

BENCHMARK_ITEM_WORDS = [f"item{number}" for number in range(16)]


def items(spark, rows):
    return frame(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_contaminated_ids(rows, benchmark):
    """Yield ids of documents that match 13 of 16 aligned words of an item, using all word matches."""
    postings = defaultdict(list)
    for item_id, text in benchmark:
        for item_pos, word in enumerate(regex.findall(r"[\pL\pN\pM]+", text.lower())):
            postings[word].append((item_id, item_pos))
    for doc_id, text in rows:
        diagonals = defaultdict(list)
        for doc_pos, word in enumerate(regex.findall(r"[\pL\pN\pM]+", text.lower())):
            for item_id, item_pos in postings.get(word, ()):
                diagonals[item_id, doc_pos - item_pos].append(doc_pos)
        if any(
            b - a < 16 for hits in diagonals.values() for a, b in zip(hits, hits[12:])
        ):
            yield doc_id


def test_matches_with_three_substitutions_but_not_four(spark):
    substitutions = [*combinations(range(16), 3), *combinations(range(16), 4)]
    passages = [
        ["other" if n in positions else w for n, w in enumerate(BENCHMARK_ITEM_WORDS)]
        for positions in substitutions
    ]
    docs_df = frame(spark, enumerate(map(" ".join, passages)))
    overlaps = find_overlaps(
        docs_df, items(spark, [(1, " ".join(BENCHMARK_ITEM_WORDS))])
    ).collect()
    assert {row.doc_id for row in overlaps} == {
        n for n, positions in enumerate(substitutions) if len(positions) == 3
    }
    assert {row.matching_words for row in overlaps} == {13}


def test_ignores_case_and_punctuation_and_reports_match_position(spark):
    benchmark = [
        (7, " ".join(BENCHMARK_ITEM_WORDS)),
        (8, "a b c d e f g h"),
        (9, "x y z"),
        (10, "一二三四五六七"),
    ]
    rows = [
        (1, "Two words:" + ",\n".join(BENCHMARK_ITEM_WORDS).upper() + "... and more"),
        (2, " ".join(BENCHMARK_ITEM_WORDS[:8])),
        (3, " ".join(BENCHMARK_ITEM_WORDS[8:])),
        (4, "x y z a b c d e f g h"),
        (5, "a b c d e f g x"),
        (6, "〇一二三四五六七八"),
    ]
    overlaps_df = find_overlaps(frame(spark, rows).coalesce(1), items(spark, benchmark))
    assert sorted(overlaps_df.drop("row_hash").collect()) == [
        (1, 7, 16, 2, 17),
        (4, 8, 8, 3, 10),
        (6, 10, 7, 1, 7),
    ]


def test_matches_items_of_every_length_within_substitution_limit(spark):
    max_substitutions = dict(zip(range(1, 17), [0] * 8 + [1] * 4 + [2] * 3 + [3]))
    benchmark = {
        length: [f"w{length}x{n}" for n in range(length)]
        for length in max_substitutions
    }
    cases = [
        (length, positions)
        for length, limit in max_substitutions.items()
        for count in (limit, limit + 1)
        for positions in combinations(range(length), count)
    ]
    texts = (
        " ".join(
            "other" if n in positions else word
            for n, word in enumerate(benchmark[length])
        )
        for length, positions in cases
    )
    benchmark_df = items(
        spark, [(length, " ".join(words)) for length, words in benchmark.items()]
    )
    overlaps = find_overlaps(frame(spark, enumerate(texts)), benchmark_df).collect()
    expected = {
        (n, length)
        for n, (length, positions) in enumerate(cases)
        if len(positions) == max_substitutions[length]
    }
    assert {(row.doc_id, row.item_id) for row in overlaps} == expected


def test_matches_embedded_short_question_but_not_single_word(spark):
    benchmark_df = items(spark, [(1, "What is the capital of Australia?"), (2, "Yes")])
    texts = [
        f"{generate_text(1, 30)} Yes! What is the capital of {country}? Hm"
        for country in ("Australia", "Peru")
    ]
    overlaps = (
        find_overlaps(frame(spark, enumerate(texts)), benchmark_df)
        .drop("row_hash")
        .collect()
    )
    assert overlaps == [(0, 1, 6, 31, 36)]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(generate_text(25, 40_000).split()[-20:])
    benchmark_df = items(
        spark, [(None, suffix), (1, None), (2, ""), *[(3, generate_text(22, 90))] * 2]
    )
    docs_df = with_conflicting_columns(
        frame(spark, edge_case_rows()), "seed", "count", "n_items"
    )
    result = flag_contamination(
        docs_df, with_conflicting_columns(benchmark_df, "doc_id")
    ).collect()
    assert len(result) == len(edge_case_rows())
    flagged = {
        (row.doc_id, row.n_items, row.first_item_id)
        for row in result
        if row.contaminated
    }
    assert flagged == {(21, 1, 3), (2**63 - 1, 1, None)}
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (docs_df.columns, len(result) - 2)


def test_handles_empty_tables(spark):
    assert (
        flag_contamination(
            frame(spark, []), items(spark, [(1, generate_text(1, 30))])
        ).collect()
        == []
    )
    result_df = flag_contamination(
        frame(spark, [(1, generate_text(1, 30))]), items(spark, [])
    )
    assert [row.contaminated for row in result_df.collect()] == [False]


def test_rejects_masks_that_could_miss_matches():
    with pytest.raises(ValueError, match="No mask hits"):
        OverlapConfig(masks=("111111",))


def test_query_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = set(
        brute_force_contaminated_ids(
            rows, queries.read_table(spark, sf_dir, "benchmark").collect()
        )
    )
    result = queries.benchmark_contamination(spark, sf_dir).collect()
    assert expected and {row.doc_id for row in result if row.contaminated} == expected
