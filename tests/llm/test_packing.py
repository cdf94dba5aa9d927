import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import frame, edge_case_rows, with_conflicting_columns
from tidewatch.llm import queries
from tidewatch.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tidewatch.llm.tokenizing import resolve_tokenizer_path

TOKENIZER_PATH = resolve_tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def expected_pieces(rows, max_tokens):
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0],
            "<u4",
        )
        for start in range(0, len(ids), max_tokens):
            piece = ids[start : start + max_tokens]
            pieces[
                doc_id, start // max_tokens, start, len(piece), zlib.crc32(piece)
            ] += 1
    return pieces


def check_sequence_lengths(pieces, rows, max_tokens):
    """Assert that all pieces are present with no gaps or overflow, and return sequence lengths."""
    actual = Counter(
        (p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces
    )
    assert actual == expected_pieces(rows, max_tokens)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= max_tokens
    return sequence_lengths


def test_selects_best_fit_bin_and_closes_fullest():
    packer = BestFitPacker(capacity=10, open_bins=2)
    placements = [packer.place(size) for size in (6, 8, 1, 10, 7, 1, 4)]
    assert placements == [(0, 0), (1, 0), (1, 8), (2, 0), (3, 0), (3, 7), (0, 6)]


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_packer_matches_list_based_reference(sizes, open_bins):
    packer, free_capacities = BestFitPacker(20, open_bins), []
    for size in sizes:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size), default=20
        )
        assert packer.place(size)[1] == 20 - best_fit
        if best_fit < 20:
            free_capacities.remove(best_fit)
        if best_fit > size:
            free_capacities = sorted(free_capacities, reverse=True)[: open_bins - 1] + [
                best_fit - size
            ]


def test_packs_edge_cases_losslessly_across_shards(spark):
    rows = edge_case_rows()
    docs_df = with_conflicting_columns(
        frame(spark, rows), "length", "ids", "sequence_id"
    )
    packed_df = pack_documents(
        docs_df, TOKENIZER_PATH, 0, max_tokens=64, open_bins=3, shard_bytes=100_000
    )
    pieces = packed_df.collect()
    lengths = check_sequence_lengths(pieces, rows, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: row.length for sequence_id, row in sequences.items()
    } == lengths
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )


def test_does_not_split_document_that_fits_exactly(spark):
    rows = [(1, "a " * 7), (2, "a " * 8)]
    pieces = pack_documents(
        frame(spark, rows), TOKENIZER_PATH, 0, max_tokens=8
    ).collect()
    assert sorted((p.doc_id, p.length) for p in pieces) == [(1, 8), (2, 1), (2, 8)]


def test_packing_is_independent_of_input_order(spark):
    rows = edge_case_rows()
    first, second = (
        Counter(
            pack_documents(
                frame(spark, input_rows), TOKENIZER_PATH, 0, 256, with_ids=False
            ).collect()
        )
        for input_rows in (rows, reversed(rows))
    )
    assert first == second


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(frame(spark, []), TOKENIZER_PATH, 0).collect() == []


def test_query_packing_overhead_is_within_one_percent(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    lengths = check_sequence_lengths(
        queries.packed_pieces(spark, sf_dir).collect(), rows, 2048
    )
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths.values()) / 2048)
