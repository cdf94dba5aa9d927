import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import frame, edge_case_rows, with_conflicting_columns
from tidewatch.llm import queries
from tidewatch.llm.level_packing import (
    Piece,
    SumOfSquaresPacker,
    pack_windows,
    pack_by_level,
    assemble_padded_sequences,
)
from tidewatch.llm.tokenizing import resolve_tokenizer_path

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
SIZES = st.lists(st.integers(1, 12))


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size, dtype="<u4").tobytes())
        for doc_id, size in enumerate(sizes)
    ]


def encode_token_ids(text):
    return np.array(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0],
        "<u4",
    )


def flatten_tokens(pieces):
    """Count the ``(doc_id, doc_tokens, position, token)`` tuples across all pieces."""
    return Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )


def check_contiguous_lengths(pieces):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@given(SIZES)
def test_placement_minimizes_sum_of_squared_level_counts(sizes):
    packer, level_counts = SumOfSquaresPacker(12), Counter()

    def simulate_placement(level, size):
        updated_counts = level_counts + Counter([level + size]) - Counter([level])
        return Counter(
            {level: count for level, count in updated_counts.items() if level < 12}
        )

    for piece in make_pieces(sizes):
        candidates = [
            level for level in (0, *level_counts) if level + piece.length <= 12
        ]
        costs = {
            level: sum(n * n for n in simulate_placement(level, piece.length).values())
            for level in candidates
        }
        best_level = min(candidates, key=lambda level: (costs[level], -level))
        assert bool(packer.place(piece)) == (best_level + piece.length == 12)
        level_counts = simulate_placement(best_level, piece.length)
        assert packer.counts.tolist() == [level_counts[level] for level in range(13)]


@given(SIZES, st.integers(1, 9), st.integers(1, 12))
def test_draining_preserves_tokens_and_respects_window_capacity(
    sizes, open_windows, min_gap
):
    windows = list(pack_windows(make_pieces(sizes), 12, open_windows, min_gap))
    assert flatten_tokens(sum(windows, [])) == flatten_tokens(make_pieces(sizes))
    assert all(0 < sum(piece.length for piece in window) <= 12 for window in windows)


def test_splits_pieces_that_cannot_share_a_window_unless_disabled():
    assert len(list(pack_windows(make_pieces([7] * 120), 12, 1000, min_gap=1))) == 70
    assert len(list(pack_windows(make_pieces([7] * 120), 12, 1000, min_gap=12))) == 120


def test_packing_is_near_optimal_without_splitting():
    sizes = np.random.default_rng(0).integers(1, 60, 20_000).tolist()
    windows = list(pack_windows(make_pieces(sizes), 100, 1000, min_gap=100))
    assert (
        sum(map(len, windows)) == len(sizes) and len(windows) < 1.002 * sum(sizes) / 100
    )


def test_packs_edge_cases_losslessly_regardless_of_input_order(spark):
    rows = edge_case_rows()
    first, second = (
        pack_by_level(
            with_conflicting_columns(frame(spark, input_rows), "ids"),
            TOKENIZER_PATH,
            0,
            64,
            3,
            2,
        ).collect()
        for input_rows in (rows, reversed(rows))
    )
    encoded_docs = [(doc_id, encode_token_ids(text)) for doc_id, text in rows]
    assert flatten_tokens(first) == flatten_tokens(
        Piece(doc_id, len(ids), 0, ids.tobytes()) for doc_id, ids in encoded_docs
    )
    assert max(check_contiguous_lengths(first)) == 64
    assert first == second


def test_pads_sequences_unless_length_is_power_of_two(spark):
    for text, expected_ids in [
        ("a a a", [64, 257, 257, 0]),
        ("a a", [64, 257, 0, 9, 9, 9, 9, 9]),
    ]:
        pieces_df = pack_by_level(
            frame(spark, [(1, text)]), TOKENIZER_PATH, end_id=0, max_tokens=8
        )
        [row] = assemble_padded_sequences(pieces_df, pad_id=9, max_tokens=8).collect()
        assert np.frombuffer(row.ids, "<u4").tolist() == expected_ids


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_padded_sequences(
            pack_by_level(frame(spark, []), TOKENIZER_PATH, 0), 9
        ).collect()
        == []
    )


def test_query_packs_every_token_once_with_low_padding(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    texts = dict(
        queries.read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {doc_id: encode_token_ids(text) for doc_id, text in texts.items()}
    doc_offsets = Counter()
    pieces = queries.level_packed_pieces(spark, sf_dir).orderBy("start").collect()
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = check_contiguous_lengths(pieces)
    assert max(lengths) == 1024 and 1024 * len(lengths) < 1.002 * sum(lengths)
