import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    frame,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import queries
from tidewatch.llm.lexical_search import search
from tidewatch.llm.query_sharing import SharingGraph
from tidewatch.llm.ragged import Ragged

TERM_SETS = st.lists(st.sets(st.integers(0, 11)), min_size=1, max_size=20)


def to_ragged(term_sets):
    return Ragged.of_lengths(
        np.array([term for terms in term_sets for term in terms], int),
        list(map(len, term_sets)),
    )


def items(spark, rows):
    return frame(spark, rows).withColumnRenamed("doc_id", "item_id")


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(rows, query_rows, top_k):
    """Score every query against every document with default BM25 settings and yield the top k."""
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    query_terms = defaultdict(set)
    for item_id, text in query_rows:
        query_terms[item_id].update(extract_terms(text))

    def bm25_score(term_freqs, terms):
        length_norm = 12 * (
            25 + 75 * term_freqs.total() * len(doc_term_freqs) // total_terms
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in terms & term_freqs.keys()
        )

    for item_id, terms in query_terms.items():
        ranked = sorted(
            (-bm25_score(term_freqs, terms), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )
        for rank, (neg_score, _, doc_id) in enumerate(ranked[:top_k], 1):
            if neg_score:
                yield item_id, rank, doc_id, -neg_score


@given(TERM_SETS, TERM_SETS)
def test_sharing_graph_sums_each_query_term_once(query_sets, doc_sets):
    doc_terms = to_ragged(doc_sets)
    scores = SharingGraph.mine(to_ragged(query_sets), 12).scores(
        doc_terms, 4**doc_terms.values
    )
    assert scores.tolist() == [
        [sum(4**n for n in q & d) for d in doc_sets] for q in query_sets
    ]


def test_terms_shared_by_all_queries_are_summed_once():
    graph = SharingGraph.mine(
        to_ragged([{*range(8), 8 + query_id} for query_id in range(100)]), 108
    )
    assert graph.shared_terms.tolist() == list(range(8))
    assert sum(map(len, graph.levels)) == 7
    assert graph.query_sets.values.tolist() == [graph.n_nodes - 1] * 100


@pytest.mark.parametrize("block_bytes", [100_000, 1 << 20])
def test_edge_case_documents_and_queries_match_brute_force_across_block_sizes(
    spark, block_bytes
):
    rows = edge_case_rows()
    query_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(23, 9)),
        (None, "DONE"),
        (30, generate_text(25, 40_000)),
    ]
    query_rows += [(31, generate_text(20, 30))] * 2
    docs_df = with_conflicting_columns(
        frame(spark, rows), "item_id", "terms", "score", "rank"
    )
    queries_df = with_conflicting_columns(
        items(spark, query_rows), "doc_id", "term", "block"
    )
    result_df = search(docs_df, queries_df, top=3, block_bytes=block_bytes)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_search(rows, query_rows, 3)
    )


def test_breaks_ties_among_many_duplicates_by_lowest_id_with_nulls_last(spark):
    rows = [
        (None, "same words"),
        *((n, "Same, words") for n in range(30_000, 0, -1)),
        (0, "other"),
    ]
    result_df = search(
        frame(spark, rows + [(-1, "x")] * 100), items(spark, [(1, "words")]), top=4
    )
    assert [
        (row["rank"], row.doc_id) for row in result_df.orderBy("rank").collect()
    ] == [(n, n) for n in (1, 2, 3, 4)]


def test_empty_tables_and_null_texts_return_no_rows(spark):
    for rows, query_rows in [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
    ]:
        assert search(frame(spark, rows), items(spark, query_rows)).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(sf_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(queries.RANKED_DOCUMENTS).fetchall()
    result_df = queries.ranked_documents(spark, str(sf_dir))
    assert dict(result_df.dtypes)["rank"] == "int"
    assert expected and sorted(map(tuple, result_df.collect())) == sorted(expected)
