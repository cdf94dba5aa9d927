import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    frame,
    edge_case_rows,
    with_conflicting_columns,
)
from tidewatch.llm import queries, words
from tidewatch.llm.token_counts import MergeTable, TokenCounter, count_tokens
from tidewatch.llm.tokenizing import Encoder, resolve_tokenizer_path

BYTE_TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
WORD_TOKENIZER_PATH = resolve_tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path)
    for path in (BYTE_TOKENIZER_PATH, WORD_TOKENIZER_PATH)
}
ENCODERS = {path: Encoder(path) for path in REFERENCE_TOKENIZERS}
COUNTER = TokenCounter(BYTE_TOKENIZER_PATH)

FRAGMENTS = [*" \n\t.,'aAsé1ΣЀ́  　\x85\x1c", "  ", "'ll", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


def reference_token_ids(text, path=BYTE_TOKENIZER_PATH):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_counts_and_ids_match_reference_tokenizer(texts):
    array = pa.array(texts, pa.string())
    assert COUNTER.count(array).tolist() == [
        len(reference_token_ids(text)) for text in texts
    ]
    for path, encoder in ENCODERS.items():
        ids = encoder.encode(array, end_id=7)
        expected = [reference_token_ids(text, path) + [7] for text in texts]
        assert [ids[row].tolist() for row in range(len(ids))] == expected


@pytest.mark.parametrize("path", [BYTE_TOKENIZER_PATH, WORD_TOKENIZER_PATH])
@pytest.mark.parametrize("word", ["plain", "İstanbul", "\u0958ab", "zork", "azorkb"])
def test_words_split_by_tokenizer_keep_correct_ids(tmp_path, path, word):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_tokens(["zork"])
    tokenizer.save(extended_path := str(tmp_path / "extended.json"))
    texts = [f" bade {word} kilo muna", " muna", f" kilo {word}"]
    ids = Encoder(extended_path).encode(pa.array(texts), end_id=7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [ids[row].tolist() for row in range(len(ids))] == expected


def test_full_cache_does_not_affect_counts(monkeypatch):
    monkeypatch.setattr(words, "CACHE_BYTES", 100)
    for text in filter(None, EDGE_CASE_TEXTS * 2):
        assert COUNTER.count(pa.array([text])).tolist() == [
            len(reference_token_ids(text))
        ]


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_PATH)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    text = "One, two.\nThree"
    ids = Encoder(path).encode(pa.array([text]), end_id=0)
    assert ids[0].tolist() == tokenizer.encode(text).ids + [0]


def test_counts_tokens_for_each_edge_case_row(spark):
    rows = edge_case_rows()
    result = count_tokens(
        with_conflicting_columns(frame(spark, rows), "n_tokens"),
        BYTE_TOKENIZER_PATH,
        limit=1,
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.n_tokens == len(reference_token_ids(row.text))
        assert row.n_bytes == len((row.text or "").encode())
        assert row.over_limit == (row.n_tokens > 1)
        assert row["odd.name"] == "theirs"


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(frame(spark, []), BYTE_TOKENIZER_PATH).collect() == []


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(frame(spark, []), WORD_TOKENIZER_PATH)
    with pytest.raises(ValueError, match="rank after"):
        MergeTable({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


def test_query_matches_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, data_dir).collect()
    }
    assert counts == {doc_id: len(reference_token_ids(text)) for doc_id, text in rows}
