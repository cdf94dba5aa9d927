"""Match each unresolved incident to the resolved incident with the most similar explanation.

The similarity search is exact, but prunes most candidate pairs:

* Identical shingle sets are deduplicated before searching.
* Prefix filtering: with shingles sorted by ascending document frequency, two sets can only reach
  the threshold if they share a shingle early in that order. Rare shingles have short posting
  lists, so all of their candidates are considered.
* If two texts share no rare shingle, their overlap comes only from their common shingles (their
  template). Each distinct template is searched once by :mod:`.template_search`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tidewatch.functions.text import word_ngrams, words
from tidewatch.operators import template_search
from tidewatch.plans.frames import first_per_key, last_per_key, ensure_parallelism
from tidewatch.plans.scratch import materialize
from tidewatch.plans.skew import salted_join
from tidewatch.schemas import INVESTIGATING, OPEN, RESOLVED

SHINGLE_WORDS = 3
MAX_RARE_DOC_FREQUENCY = 32


def similar_incident_texts(
    incidents: DataFrame,
    threshold: float = 0.6,
    rare_up_to: int = MAX_RARE_DOC_FREQUENCY,
) -> DataFrame:
    """Find each unresolved incident's best resolved match by Jaccard similarity of word shingles.

    ``rare_up_to`` is the maximum document frequency, among resolved texts, of a rare shingle. It
    balances the work between the rare-shingle search and the template search.
    """
    shingles = transform(
        word_ngrams(col("words"), SHINGLE_WORDS), lambda ngram: xxhash64(ngram)
    )
    texts = materialize(
        ensure_parallelism(incidents)
        .where(col("status").isin(OPEN, INVESTIGATING, RESOLVED))
        .withColumn("words", words("root_cause_explanation"))
        .withColumn("shingles", sort_array(array_distinct(shingles)))
        .select(
            "incident_id",
            (col("status") != RESOLVED).alias("is_query"),
            _hash128(col("shingles")).alias("set_id"),
            "shingles",
        )
    )
    sets = first_per_key(texts, ["is_query", "set_id"], ["incident_id"]).selectExpr(
        "is_query", "IF(is_query, set_id, incident_id) AS id", "shingles"
    )
    matches = _find_best_matches(
        _order_shingles_by_frequency(materialize(sets), rare_up_to),
        Fraction(str(threshold)),
    )
    notes = incidents.selectExpr("incident_id AS match_id", "resolution_notes")
    matches_with_notes = matches.join(notes, "match_id").withColumnRenamed(
        "query_id", "set_id"
    )
    queries = texts.where("is_query").select("incident_id", "set_id")
    return salted_join(queries, matches_with_notes, ["set_id"]).select(
        "incident_id", "match_id", "similarity", "resolution_notes"
    )


def _order_shingles_by_frequency(sets: DataFrame, rare_up_to: int) -> DataFrame:
    """Return each set's ``size``, ``shared`` shingles (rarest first) and ``common`` phrases.

    Shingles found only in queries or only in resolved texts count towards the size but can never
    match. Shingles that occur in exactly the same resolved texts form one phrase, which is
    repeated once per shingle.
    """
    postings = sets.withColumn("holder", xxhash64("shingles")).selectExpr(
        "is_query",
        "id",
        "holder",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(
            expr("count_if(NOT is_query) AS frequency"),
            expr("bit_xor(IF(is_query, 0, holder)) AS phrase"),
            bool_or("is_query").alias("asked"),
        )
        .where("asked AND frequency > 0")
    )
    sorted_shingles = sort_array(collect_list(struct("frequency", "phrase", "shingle")))
    return materialize(
        salted_join(postings.drop("holder"), frequencies, ["shingle"])
        .groupBy("is_query", "id", "size")
        .agg(sorted_shingles.alias("ranked"))
        .withColumn("shared", col("ranked.shingle"))
        .withColumn(
            "common",
            F.filter("ranked", lambda s: s["frequency"] > rare_up_to)["phrase"],
        )
        .withColumn(
            "template", _hash128(struct("common", expr("IF(is_query, size, 0)")))
        )
        .drop("ranked")
    )


def _find_best_matches(sets: DataFrame, threshold: Fraction) -> DataFrame:
    # Keep the smallest resolved text per template, since it has the fewest unmatched shingles.
    templates = first_per_key(
        sets.drop("shared"), ["is_query", "template"], ["size", "id"]
    )
    templates = templates.selectExpr(
        "is_query", "IF(is_query, template, id) AS id", "size", "common AS phrases"
    )
    template_matches = template_search.find_best_matches(templates, threshold)
    query_templates = sets.where("is_query").selectExpr("id", "template AS query_id")
    candidates = (
        salted_join(query_templates, template_matches, ["query_id"])
        .selectExpr("id AS query_id", "match_id")
        .unionByName(_find_rare_shingle_candidates(sets, threshold))
    )
    return _verify_candidates(candidates, sets, threshold)


def _find_rare_shingle_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs whose first shared shingle is rare and that can still reach the threshold."""
    num = threshold.numerator
    den = threshold.denominator
    postings = (
        sets.select("*", posexplode("shared").alias("place", "shingle"))
        .withColumn("left", (size("shared") - col("place")).cast("long"))
        .where(f"left > size(common) AND left * {den} >= size * {num}L")
        .withColumn("is_early", col("left") * (num + den) >= col("size") * 2 * num)
    )
    # The shingle must be in the smaller set's shorter prefix (``is_early``), so the join can
    # skip pairs in which neither posting is early.
    queries = postings.where("is_query").selectExpr(
        "shingle",
        "is_early AS lane",
        "id AS query_id",
        "size AS query_size",
        "left AS query_left",
    )
    prefix_flags = explode(array_distinct(array(lit(True), ~col("is_early"))))
    resolved = postings.where("NOT is_query").select(
        "shingle",
        prefix_flags.alias("lane"),
        col("id").alias("match_id"),
        "size",
        "left",
    )
    return (
        salted_join(queries, resolved, ["shingle", "lane"])
        .where(f"least(left, query_left) * {num + den} >= (size + query_size) * {num}L")
        .select("query_id", "match_id")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each query's most similar candidate, if it reaches the threshold."""
    queries = sets.where("is_query").selectExpr(
        "id AS query_id", "size AS query_size", "shared AS query_shared"
    )
    resolved = sets.where("NOT is_query").selectExpr("id AS match_id", "size", "shared")
    # Salt only the match_id join: a query has few candidates, but a match can be a hot key.
    scored = (
        salted_join(materialize(candidates.distinct()), resolved, ["match_id"])
        .join(queries, "query_id")
        .withColumn("overlap", size(array_intersect("shared", "query_shared")))
        .selectExpr(
            "query_id",
            "match_id",
            "overlap / (size + query_size - overlap) AS similarity",
        )
    )
    best_matches = last_per_key(scored, ["query_id"], ["similarity", "match_id"])
    return best_matches.where(col("similarity") >= float(threshold))


def _hash128(value: Column) -> Column:
    """Return a 128-bit hash of a value as a string."""
    return concat_ws(":", *[F.hex(xxhash64(lit(seed), value)) for seed in (1, 2)])
