"""Exact search for each query's most similar set among many near-duplicates.

Each set is a list of weighted phrases in a global order, rarest first. A bucket is keyed by a path
of phrases and holds the sets that contain that path, each reduced to the suffix that follows it. A
pair's similarity is exact in the bucket whose path is their first shared phrases and underestimated
in any other, so the maximum over all buckets is the true score. Three rules keep buckets small:

* A set is only assigned to a bucket if its suffix is large enough to reach the threshold.
* Candidates with the same suffix are deduplicated to the smallest, which scores highest. A bucket
  of pure boilerplate therefore has one candidate, regardless of the number of near-duplicates.
* Oversized buckets are repeatedly split on the next shared phrase while that lowers the cost.

Buckets that are still oversized are searched by brute force, in tiles of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tidewatch.plans.frames import first_per_key, last_per_key, union_all
from tidewatch.plans.scratch import materialize, materialize_and_count
from tidewatch.plans.skew import salted_join

# Maximum candidates per bucket for a pairwise join. Larger buckets are searched in tiles.
PAIRED_CANDIDATES = 32
# Approximate number of sets per side of a tile, and number of phrases compared per batch.
TILE_SETS = 1024
TILE_PHRASES = 2048
# Approximate cost of shuffling one row, measured in comparisons within a tile.
ROW_COST = 100


def find_best_matches(
    sets: DataFrame, threshold: Fraction, row_cost: int = ROW_COST
) -> DataFrame:
    """Return the best ``match_id`` per ``query_id``, if its ``similarity`` reaches the threshold.

    ``sets`` has the columns ``is_query``, ``id``, ``size`` and ``phrases``, which lists the phrase
    of each matchable element in the global order. A candidate that contains a phrase must contain
    all of its elements. ``row_cost`` controls when buckets are split and never affects similarity.
    """
    members = assign_buckets(sets, threshold, row_cost)
    is_small_bucket = col("n_candidates") <= PAIRED_CANDIDATES
    scored = _score_pairs(members.where(is_small_bucket))
    if not members.where(~is_small_bucket).isEmpty():
        scored = scored.unionByName(
            _best_matches_per_tile(members.where(~is_small_bucket))
        )
    matches = scored.where(col("similarity") >= float(threshold))
    return last_per_key(matches, ["query_id"], ["similarity", "match_id"])


def assign_buckets(
    sets: DataFrame, threshold: Fraction, row_cost: int = ROW_COST
) -> DataFrame:
    """Assign sets to search buckets, in which each query is compared with ``n_candidates`` sets."""
    cost = expr(
        f"{row_cost}D + IF(is_query, n_candidates, 0)"
        f" * IF(n_candidates > {PAIRED_CANDIDATES}, 1, {row_cost})"
    )
    # A split shuffles each member several times, which outweighs the savings in smaller buckets.
    is_oversized = least("n_queries", "n_candidates") > 4 * row_cost
    members, oversized_count = materialize_and_count(
        _split_buckets(_build_root_bucket(sets), threshold), is_oversized
    )
    finalized = []
    while oversized_count:
        parents = members.where(is_oversized)
        children = materialize(_split_buckets(parents, threshold))
        savings = parents.select("bucket", cost.alias("saved"))
        savings = savings.union(children.select("parent", -cost))
        to_split = (
            savings.groupBy("bucket")
            .agg(F.sum("saved").alias("saved"))
            .where("saved > 0")
        )
        to_split = materialize(to_split.select("bucket"))
        finalized.append(
            salted_join(members, to_split, ["bucket"], "left_anti", by=["id"])
        )
        next_members = salted_join(
            children, to_split.toDF("parent"), ["parent"], "left_semi", by=["id"]
        )
        members, oversized_count = materialize_and_count(next_members, is_oversized)
    return materialize(union_all([*finalized, members])) if finalized else members


def _build_root_bucket(sets: DataFrame) -> DataFrame:
    """Put all sets in a single bucket, with their phrases run-length encoded.

    Each entry holds the ``phrase``, its ``weight`` and the inclusive suffix weight ``onward``.
    """
    run_starts = "filter(sequence(0, size(phrases)), n -> NOT get(phrases, n) <=> get(phrases, n - 1))"
    # Every list ends with a zero-weight sentinel, so pairs with no further shared phrase still
    # end up in the same bucket.
    weighted_phrases = """transform(starts, (start, n) -> named_struct(
        'phrase', coalesce(get(phrases, start), 0L),
        'weight', coalesce(get(starts, n + 1), start) - start,
        'onward', size(phrases) - start))"""
    return sets.withColumn("starts", expr(run_starts)).selectExpr(
        "0L AS bucket",
        "is_query",
        "id",
        "size",
        "0L AS overlap",
        f"{weighted_phrases} AS rest",
    )


def _split_buckets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Split buckets by extending each member's path with every possible next shared phrase."""
    num = threshold.numerator
    den = threshold.denominator
    children = (
        members.select("*", posexplode("rest").alias("place", "taken"))
        .where(f"(overlap + taken.onward) * {den}L >= size * {num}L")
        .selectExpr(
            "bucket AS parent",
            "xxhash64(bucket, taken.phrase) AS bucket",
            "is_query",
            "id",
            "size",
            "overlap + taken.onward AS reach",
            "overlap + taken.weight AS overlap",
            "slice(rest, place + 2, size(rest)) AS rest",
        )
    )
    candidates = first_per_key(
        children.where("NOT is_query"), ["bucket", "rest"], ["size", "id"]
    )
    children = materialize(children.where("is_query").unionByName(candidates))
    bucket_stats = children.groupBy("bucket").agg(
        expr("count_if(is_query) AS n_queries"),
        expr("count_if(NOT is_query) AS n_candidates"),
        expr("min(IF(is_query, size, NULL)) AS least_query"),
        expr("min(IF(is_query, NULL, size)) AS least_candidate"),
    )
    bucket_stats = bucket_stats.where("n_queries > 0 AND n_candidates > 0")
    min_pair_size = "bigint(size) + IF(is_query, least_candidate, least_query)"
    return (
        salted_join(children, bucket_stats, ["bucket"], by=["id"])
        .where(f"reach * {num + den}L >= ({min_pair_size}) * {num}L")
        .drop("reach", "least_query", "least_candidate")
    )


def _score_pairs(members: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of every query-candidate pair within each small bucket."""
    members = members.withColumn(
        "weights", map_from_arrays("rest.phrase", "rest.weight")
    )
    queries = members.where("is_query").selectExpr(
        "bucket", "id AS query_id", "size AS query_size", "overlap", "weights AS asked"
    )
    candidates = members.where("NOT is_query").selectExpr(
        "bucket", "id AS match_id", "size", "weights"
    )
    shared_weights = "map_values(map_zip_with(asked, weights, (phrase, a, b) -> IF(b > 0, nvl(a, 0), 0)))"
    return (
        salted_join(queries, candidates, ["bucket"], by=["query_id"])
        .withColumn(
            "overlap",
            expr(f"aggregate({shared_weights}, overlap, (total, w) -> total + w)"),
        )
        .selectExpr(
            "query_id",
            "match_id",
            "overlap / (size + query_size - overlap) AS similarity",
        )
    )


def _best_matches_per_tile(members: DataFrame) -> DataFrame:
    """Return each query's most similar candidate in each of its tiles.

    A bucket's queries and candidates are hash-partitioned into blocks, and each pair of a query
    block and a candidate block is one tile.
    """

    # Nested so that it is pickled by value and runs on executors without this library installed.
    def search_tile(tile: pa.Table) -> pa.Table:
        column_names = ["query_id", "match_id", "similarity"]
        tile = tile.sort_by([("is_query", "descending"), ("id", "descending")])
        ids = tile["id"]
        n_queries = np.count_nonzero(tile["is_query"].to_numpy())
        if n_queries in (0, len(tile)):
            return pa.table([ids[:0], ids[:0], np.empty(0)], column_names)
        suffixes = tile["rest"].combine_chunks()
        sizes = tile["size"].to_numpy()
        row_idx = suffixes.value_parent_indices().to_numpy()
        phrases, weights = (
            suffixes.flatten().field(name).to_numpy() for name in ("phrase", "weight")
        )
        weights = np.where(row_idx < n_queries, weights, 1)
        shared = np.intersect1d(
            phrases[row_idx < n_queries], phrases[row_idx >= n_queries]
        )
        col_idx = np.where(
            np.isin(phrases, shared), np.searchsorted(shared, phrases), -1
        )
        overlap = (
            np.zeros((n_queries, len(tile) - n_queries))
            + tile["overlap"].to_numpy()[:n_queries, None]
        )
        for start in range(0, len(shared), TILE_PHRASES):
            matrix = np.zeros(
                (len(tile), min(TILE_PHRASES, len(shared) - start)), np.float32
            )
            in_batch = (start <= col_idx) & (col_idx < start + TILE_PHRASES)
            matrix[row_idx[in_batch], col_idx[in_batch] - start] = weights[in_batch]
            overlap += matrix[:n_queries] @ matrix[n_queries:].T
        similarity = overlap / (sizes[:n_queries, None] + sizes[n_queries:] - overlap)
        best_ids = ids.take(n_queries + similarity.argmax(axis=1))
        return pa.table(
            [ids[:n_queries], best_ids, similarity.max(axis=1)], column_names
        )

    def assign_blocks(count_col: str, is_partitioned_side: Column) -> Column:
        n_blocks = ceil(col(count_col) / TILE_SETS)
        hash_block = array(pmod(xxhash64("id"), n_blocks))
        return explode(
            when(is_partitioned_side, hash_block).otherwise(
                sequence(lit(0), n_blocks - 1)
            )
        )

    tile_key = ["bucket", "query_block", "candidate_block"]
    id_type = members.schema["id"].dataType.simpleString()
    # Tiles are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        members.withColumn("query_block", assign_blocks("n_queries", col("is_query")))
        .withColumn("candidate_block", assign_blocks("n_candidates", ~col("is_query")))
        .select(*tile_key, "is_query", "id", "size", "overlap", "rest")
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            search_tile, f"query_id {id_type}, match_id {id_type}, similarity double"
        )
    )
