import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import frame, edge_case_rows, with_conflicting_columns
from tidewatch.llm import direct_codes, queries
from tidewatch.llm.direct_codes import DirectCodeReader, SectionReader
from tidewatch.llm.token_files import (
    TokenFile,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from tidewatch.llm.tokenizing import resolve_tokenizer_path

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode_token_bytes(text):
    return np.array(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2],
        "<u4",
    ).tobytes()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 900) | st.integers(0, 2**32 - 1)),
    st.data(),
)
def test_direct_codes_support_random_access_and_range_reads(values, data):
    reader = DirectCodeReader(
        SectionReader(direct_codes.encode(np.array(values, "<u4")))
    )
    assert reader.at(np.arange(len(values))[::-1]).tolist() == values[::-1]
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert reader.between(start, stop).tolist() == values[start:stop]


def test_skewed_values_compress_using_multiple_levels():
    rng = np.random.default_rng(0)
    values = (rng.zipf(1.3, 300_000) % 50_000).astype("<u4")
    encoded = direct_codes.encode(values)
    assert len(direct_codes.optimal_chunk_widths(values)) > 2
    assert len(encoded) < 1.2 * len(values)
    reader = DirectCodeReader(SectionReader(encoded))
    positions = rng.integers(0, len(values), 5000)
    assert np.array_equal(reader.at(positions), values[positions])
    with pytest.raises(IndexError):
        reader.at([len(values)])


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = edge_case_rows()
    output_dir = str(tmp_path / "with space")
    documents = with_conflicting_columns(frame(spark, rows), "ids", "part")
    index = write_token_files(
        documents, output_dir, TOKENIZER_PATH, 2, 300, partition_bytes=100_000
    )
    assert index.count() > 3
    # Simulate an orphaned file from a failed task, which is not listed in the index.
    (tmp_path / "with space" / "tokens-0000000-0000-lost.dac").write_bytes(b"cut off")

    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored) == Counter(
        (doc_id, encode_token_bytes(text)) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == sorted(doc_id for doc_id in doc_ids if doc_id is not None) + [
        None,
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]

    corpus = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    positions = spark.range(-7, len(corpus) + 20, 7).toDF("position")
    actual = dict(lookup_tokens(positions, output_dir).collect())
    assert actual == {
        position: corpus[position] for position in range(0, len(corpus), 7)
    }

    with pytest.raises(FileExistsError):
        write_token_files(documents, output_dir, TOKENIZER_PATH, 2)
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(f"{output_dir}/tokens-0000000-0000-lost.dac")


def test_empty_input_writes_empty_index(spark, tmp_path):
    assert (
        write_token_files(frame(spark, []), str(tmp_path), TOKENIZER_PATH, 2).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        token_bytes = encode_token_bytes(text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert sorted(queries.token_file_contents(spark, data_dir).collect()) == expected
