import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    frame,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.processes import LABEL_PROPERTY, run_in_subprocess, get_shuffle_bytes
from tidewatch.llm import queries
from tidewatch.llm.documents import row_key_columns
from tidewatch.llm.packets import PACKET_SCHEMA
from tidewatch.llm.phrases import PhraseSplitter
from tidewatch.llm.ragged import Ragged
from tidewatch.llm.suffix_array import INDEX_BITS, SYMBOLS, build_suffix_array
from tidewatch.llm.suffix_dedup import remove_repeated_strings, find_repeated_spans

CORPUS_BYTES = 2_000_000


def brute_force_suffix_dedup(rows, length):
    """Yield each row's ID, removed spans and kept bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


def outcomes(result):
    return Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept_bytes)) for r in result
    )


def make_overlapping_rows(length):
    """Build rows with shared substrings near the threshold, chained overlaps and periodic texts."""
    rng = random.Random(length)
    source = generate_text(1, 40 * length // 7).encode("ascii", "ignore").decode()
    texts = [source[: 20 * length]]
    for i in range(150):
        start = rng.randrange(len(source) - 3 * length)
        size = rng.choice([length - 1, length, length + 1, rng.randrange(3 * length)])
        prefix, suffix = (
            generate_text(1000 * k + i, rng.randrange(1, 30)) for k in (1, 2)
        )
        texts.append(
            prefix[: rng.randrange(99)] + source[start : start + size] + suffix[1:]
        )
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(2048))
    repeated = generate_text(2, length)
    texts += [
        "z" * length,
        "y" * (length + 1),
        "xw" * length,
        "period 17 of text" * length,
    ]
    texts += [
        thue_morse,
        thue_morse.translate({97: 98, 98: 97}),
        repeated + "|" + repeated,
    ]
    texts += [generate_text(3, length)] * 40 + [
        source[:length] + source[3 * length : 4 * length]
    ]
    return list(enumerate(texts, 100))


def test_suffixes_are_sorted_across_blocks_and_buckets(spark):
    rng = random.Random(0)
    strings = [rng.choices([1, 2, 2**63 + 5], k=rng.randrange(60)) for _ in range(60)]
    strings += [[1] * 70, [1, 2, 2] * 20] * 8
    blocks = {
        n: [s for string in strings[n::7] for s in (*string, 0)] for n in range(7)
    } | {9: [0]}
    packets = [
        (n, SYMBOLS.name, np.array(block, "u8").tobytes())
        for n, block in blocks.items()
    ]
    buckets = build_suffix_array(
        spark.createDataFrame(packets, PACKET_SCHEMA), 81, 300
    ).collect()
    assert len(buckets) > 5 and max(len(bucket.data) // 8 for bucket in buckets) < 700

    order = np.frombuffer(
        b"".join(bucket.data for bucket in sorted(buckets)), "i8"
    ).tolist()
    locations = [divmod(position, 1 << INDEX_BITS) for position in order]
    assert sorted(locations) == [
        (n, i) for n, block in blocks.items() for i in range(len(block))
    ]
    suffixes = [blocks[n][i : blocks[n].index(0, i)] for n, i in locations]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("length, bucket_records", [(400, 1500), (30, 20_000)])
def test_edge_case_and_overlapping_rows_match_brute_force(
    spark, length, bucket_records
):
    rows = edge_case_rows() + make_overlapping_rows(length)
    documents = with_conflicting_columns(frame(spark, rows), "removed", "N_BYTES")
    result = remove_repeated_strings(
        documents, length, 20_000, bucket_records
    ).collect()
    assert outcomes(result) == Counter(brute_force_suffix_dedup(rows, length))
    for row in result:
        assert (row.n_spans, row.n_bytes - row.n_removed) == (
            len(row.removed),
            len(row.kept_bytes),
        )
        assert row["odd.name"] == row.row == "theirs"


def test_partial_utf8_character_is_kept_in_bytes_but_dropped_from_text(spark):
    rows = [(1, "A shared stretché"), (2, "A shared stretchè!"), (3, None)]
    result = sorted(remove_repeated_strings(frame(spark, rows), 10).collect())
    assert [bytes(row.kept_bytes) for row in result] == [b"\xa9", b"\xa8!", b""]
    assert [row.text for row in result] == ["", "!", None]


def test_finds_repeat_with_no_long_phrase(spark):
    # Synthetic table whose separator starts a new phrase on each of its short lines.
    table = "".join(f"\0\0\0\0{number:x>20}" for number in range(100))
    texts = Ragged.of_lengths(np.frombuffer(table.encode(), np.uint8), [len(table)])
    assert not PhraseSplitter(400).is_long(PhraseSplitter(400).bounds(texts)).any()
    rows = [
        (1, table[:1200]),
        (1, table[720:1440]),
        (None, table[1440:]),
        (2, None),
        (3, ""),
    ]
    result = remove_repeated_strings(frame(spark, rows)).collect()
    assert outcomes(result) == Counter(brute_force_suffix_dedup(rows, 400))
    assert sum(row.n_spans for row in result) == 2


def search_made_up_corpora(spark, _):
    rng = random.Random(0)
    texts = [rng.randbytes(10_000).hex() for _ in range(CORPUS_BYTES // 20_000)]
    for name, corpus in {"unique": texts, "pairs": texts[::2] * 2}.items():
        spark.sparkContext.setLocalProperty(LABEL_PROPERTY, name)
        find_repeated_spans(
            frame(spark, enumerate(corpus)).select(*row_key_columns(), "text"), 400
        )


def test_short_phrases_and_non_matching_neighbours_are_not_shuffled(tmp_path):
    run_in_subprocess(search_made_up_corpora, tmp_path)
    shuffle_bytes = get_shuffle_bytes(tmp_path)
    assert 0 < shuffle_bytes["unique"] < 0.36 * CORPUS_BYTES
    assert 0 < shuffle_bytes["pairs"] < 6.5 * CORPUS_BYTES


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(frame(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: (len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, spans, kept_bytes in brute_force_suffix_dedup(rows, 400)
    }
    result = queries.repeated_strings(spark, data_dir).collect()
    assert {row.doc_id: (row.n_spans, row.kept_sha256) for row in result} == expected


def test_query_reports_repeated_passages_below_removal_threshold(spark, tmp_path):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{number}" for number in range(count))

    # Synthetic words, short enough that 51 of them total well under 400 bytes.
    passage = make_text("a", 51)
    too_short = make_text("b", 50)
    long_passage = make_text("c", 150)
    texts = [
        f"one two {passage}",
        f"{passage} three",
        f"x {too_short}",
        f"y {too_short}",
        None,
    ]
    rows = [*enumerate(texts), (None, long_passage), (None, long_passage)]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_strings(spark, str(tmp_path)).collect()
    actual = Counter(
        (
            row.doc_id,
            row.n_removed,
            row.text,
            row.n_passage_words,
            *map(tuple, row.passages),
        )
        for row in result
    )
    assert actual == {
        (0, 0, texts[0], 51, (2, 53)): 1,
        (1, 0, texts[1], 51, (0, 51)): 1,
        (2, 0, texts[2], 0): 1,
        (3, 0, texts[3], 0): 1,
        (4, 0, None, 0): 1,
        (None, len(long_passage), "", 150, (0, 150)): 2,
    }
