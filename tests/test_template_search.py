"""Compare similarity search over near-duplicate sets with a brute-force all-pairs baseline."""

import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from tests.rows import frame
from tidewatch.operators import template_search
from tidewatch.operators.template_search import find_best_matches, assign_buckets

THRESHOLD = Fraction(3, 5)
PHRASE_SETS_SCHEMA = "is_query boolean, id long, size int, phrases array<long>"


def test_finds_all_best_matches_with_split_buckets_and_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(template_search, "PAIRED_CANDIDATES", 3)
    monkeypatch.setattr(template_search, "TILE_SETS", 8)
    rng, rows = random.Random(3), []
    for set_id in range(600):
        is_query, phrases = set_id % 2 == 0, []
        for slot in range(1, 5):
            weight = rng.randint(slot - 1, slot) if is_query else slot
            phrases += [100 * slot + rng.randrange(9)] * weight
        phrases += [999] * rng.choice([0, 4, 4])
        rows.append((is_query, set_id, len(phrases) + rng.randrange(3), phrases))
    rows += [(True, 600, 5, []), (False, 601, 5, [])]
    sets_by_id = {set_id: (size, Counter(phrases)) for _, set_id, size, phrases in rows}

    def jaccard_similarity(query_id, match_id):
        overlap = (sets_by_id[query_id][1] & sets_by_id[match_id][1]).total()
        return overlap / (sets_by_id[query_id][0] + sets_by_id[match_id][0] - overlap)

    best_scores = {
        q: max(jaccard_similarity(q, m) for m in range(1, 602, 2))
        for q in range(0, 602, 2)
    }
    expected = {
        query_id: score for query_id, score in best_scores.items() if score >= 0.6
    }
    matches = find_best_matches(
        frame(spark, rows, PHRASE_SETS_SCHEMA), THRESHOLD, row_cost=1
    ).collect()
    assert 50 < len(matches) == len(expected) < 300
    assert {row.query_id: row.similarity for row in matches} == expected
    assert all(
        jaccard_similarity(row.query_id, row.match_id) == row.similarity
        for row in matches
    )


def test_comparisons_scale_near_linearly_for_similar_templates(spark):
    def count_comparisons(num_templates):
        variable_phrases_sql = "transform(sequence(1, 6), slot -> 100 * slot + pmod(xxhash64(id, slot), 12))"
        templates_df = spark.range(num_templates).selectExpr(
            "id % 2 = 0 AS is_query",
            "id",
            "26 AS size",
            f"{variable_phrases_sql} || array_repeat(999L, 20) phrases",
        )
        bucketed_df = assign_buckets(templates_df, THRESHOLD, row_cost=4)
        return bucketed_df.where("is_query").agg(F.sum("n_candidates")).first()[0]

    num_comparisons = count_comparisons(10_000)
    assert num_comparisons < 15 * count_comparisons(1000)
    assert num_comparisons < 5000 * 5000 / 10
