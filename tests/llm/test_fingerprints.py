from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.samples import frame, edge_case_rows, with_conflicting_columns
from tidewatch.llm import fingerprints
from tidewatch.llm.fingerprints import (
    add,
    from_hex,
    fingerprint_similarity,
    subtract_fingerprints,
    to_hex,
    with_fingerprints,
)


def of(text, lanes=64):
    return fingerprints.fingerprint(lit(text), lanes)


def summed_vectors(text):
    """Compute the reference fingerprint before modular reduction.

    Spark's ``xxhash64`` seeds each argument's hash with the hash of the previous argument.
    """
    seeds = [xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(64)]
    digests = [sha256(line.encode()).digest() for line in text.split("\n") if line]
    hashes = np.array(
        [[xxh64_intdigest(digest, seed) for seed in seeds] for digest in digests], "u8"
    )
    return (hashes.view("i8") >> 48).sum(axis=0)


def test_fingerprint_and_similarity_match_python_reference(spark):
    texts = "a\né 🙂\n\nb\nb\nc", "b\nc\nd\na"
    first, second = map(summed_vectors, texts)
    row = (
        spark.range(1)
        .select(of(texts[0]), fingerprint_similarity(*map(of, texts)))
        .first()
    )
    assert row[0] == (first % 2**32).tolist()
    assert row[1] == pytest.approx(
        2 * first @ second / (first @ first + second @ second)
    )


def test_fingerprint_depends_on_paragraph_count_and_content_but_not_order(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC", "a b\nc"]
    original, reordered, *others = (
        spark.range(1).select(*[to_hex(of(text)) for text in texts]).first()
    )
    assert (
        original == reordered and len({original, *others}) == 4 and len(original) == 512
    )


def test_updates_fingerprint_incrementally_without_original_text(spark):
    stored = from_hex(to_hex(of("a\nb\nb\nc")))
    updated = add(subtract_fingerprints(stored, of("b\nc")), of("d"))
    row = (
        spark.range(1)
        .select(updated, of("d\na\nb"), subtract_fingerprints(stored, stored), of(""))
        .first()
    )
    assert row[0] == row[1] and row[2] == row[3] == [0] * 64


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    texts = ["\n".join(map(str, range(start, start + 20))) for start in (0, 5, 10, 20)]
    pairs = [(texts[0], text) for text in (*texts, "")] + [("", "")]
    row = (
        spark.range(1)
        .select(*[fingerprint_similarity(of(a, 2048), of(b, 2048)) for a, b in pairs])
        .first()
    )
    assert list(row) == pytest.approx([1, 0.75, 0.5, 0, 0, 1], abs=0.06)


def test_edge_case_fingerprints_match_iff_paragraphs_match(spark):
    rows = edge_case_rows()
    fingerprinted_df = with_fingerprints(
        with_conflicting_columns(frame(spark, rows), "fingerprint")
    )
    result = fingerprinted_df.collect()
    paragraph_counts = [
        Counter(filter(None, (row.text or "").split("\n"))) for row in result
    ]
    assert len(result) == len(rows)
    for row, row_counts in zip(result, paragraph_counts):
        assert [other.fingerprint == row.fingerprint for other in result] == [
            other == row_counts for other in paragraph_counts
        ]
    total = (
        fingerprints.aggregate_fingerprints(fingerprinted_df, ["row"])
        .first()
        .fingerprint
    )
    assert total == [
        sum(lane) % 2**32 for lane in zip(*(row.fingerprint for row in result))
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert with_fingerprints(frame(spark, [])).collect() == []
    texts_df = spark.range(3).selectExpr("string(id) AS text")
    plan = spark.sql(
        "EXPLAIN SELECT * FROM {rows}", rows=with_fingerprints(texts_df)
    ).first()[0]
    assert "xxhash64" in plan and "Python" not in plan and "Arrow" not in plan
