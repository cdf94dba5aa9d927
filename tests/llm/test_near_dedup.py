import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.samples import (
    frame,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import queries
from tidewatch.llm.min_max_hash import Banding, build_shingle_sets, compute_signatures
from tidewatch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_dedup(rows, shingle_size):
    """Yield the expected result for each row using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    clusters = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]
    for (doc_id, _), doc_shingles, cluster in zip(rows, shingle_sets, clusters):
        member_ids = [
            row[0]
            for row, other in zip(rows, clusters)
            if other == cluster and row[0] is not None
        ]
        min_id = min(member_ids, default=None)
        yield doc_id, len(doc_shingles), min_id, min_id == doc_id


def make_near_duplicate_clusters():
    """Generate rows that exercise near-duplicate clustering.

    Includes a large cluster near the similarity threshold, a transitive chain, many exact
    duplicates, and documents that share boilerplate.
    """
    rng = random.Random(0)
    texts = [generate_text(3, 50)] * 40
    chain_words = generate_text(2, 100).split()
    for i in range(120):
        words = generate_text(1, 60).split()
        for _ in range(rng.randrange(7)):
            words[rng.randrange(60)] = rng.choice(["ONE", "one", "two"])
        texts.append(" ".join(words))
        texts.append(
            f"{generate_text(4, 70)} {generate_text(100 + i, rng.randrange(5, 30))}"
        )
    for step in range(25):
        chain_words[4 * step : 4 * step + 4] = generate_text(500 + step, 4).split()
        texts.append(" ".join(chain_words))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    words = [f"w{i}" for i in range(1000)]
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(words[:900]), " ".join(words[100:])]), 1
    )
    first, second = compute_signatures(shingle_sets, 4000)
    assert (first == second).mean(axis=0) == pytest.approx([0.8, 0.8], abs=0.02)
    first, second = Banding(4000, 3).buckets(shingle_sets)
    assert (first == second).mean() == pytest.approx(0.8**6, abs=0.02)
    assert Banding.for_similarity(0.8, 1e-6) == Banding(46, 3)


@pytest.mark.parametrize("size, block_shingles", [(2, 8_000), (5, 400_000)])
def test_edge_cases_and_clusters_match_brute_force(spark, size, block_shingles):
    rows = (
        edge_case_rows()
        + make_near_duplicate_clusters()
        + [(None, generate_text(3, 50))]
    )
    docs_df = with_conflicting_columns(frame(spark, rows), "digest", "kept")
    result_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(size, block_shingles=block_shingles)
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_near_dedup(rows, size)
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (2, "a b c d"),
        (2, "a b c d"),
        (3, "A b c d e"),
        (None, "a b c d"),
        (4, "a b c"),
    ]
    rows += [(5, "p q"), (5, "q  p"), (6, ""), (7, ""), (None, None)]
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(frame(spark, rows), "key"), SimilarityConfig(1)
    ).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter([2, 4, 5, 6, 7, None])
    assert {row.key for row in deduped_rows} == {"theirs"}


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(frame(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.near_duplicates(spark, sf_dir).collect()
    assert Counter(map(tuple, result)) == Counter(brute_force_near_dedup(rows, 2))
