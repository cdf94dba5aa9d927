import string
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    frame,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import create_labels_df, labelled_sentences
from tidewatch.llm import queries
from tidewatch.llm.packing import assemble_sequences
from tidewatch.llm.tokenizing import resolve_tokenizer_path
from tidewatch.plans.scratch import materialize

PASSAGE = generate_text(1001, 90)
LEAK = generate_text(1002, 30)
ORIGINAL = generate_text(1003, 300)
OPENING = generate_text(1004, 200)
CLOSING = generate_text(1005, 200)
PLANTED_DOCUMENTS = [
    (31, ORIGINAL),
    (32, ORIGINAL),
    (33, ORIGINAL + " More."),
    (34, f"{OPENING} {PASSAGE}"),
    (35, f"{PASSAGE} {CLOSING}"),
    (36, f"{generate_text(1006, 50)} {LEAK}"),
    (37, PASSAGE),
]


def write_tables(spark, folder, documents, labels, benchmark):
    documents = with_conflicting_columns(
        frame(spark, documents), "score", "key", "removed", "count"
    )
    documents.selectExpr("*", "-1L AS n_chars").write.parquet(
        f"{folder}/documents.parquet"
    )
    create_labels_df(spark, labels).write.parquet(f"{folder}/labels.parquet")
    frame(spark, benchmark).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_filters_target_rows_and_preserves_edge_cases(spark, tmp_path):
    labelled = [
        (100 + number, text, is_toxic)
        for number, text, is_toxic in labelled_sentences()
    ]
    rows = edge_case_rows() + PLANTED_DOCUMENTS + [row[:2] for row in labelled]
    write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, is_toxic) for doc_id, _, is_toxic in labelled],
        [(1, LEAK)],
    )

    toxic_ids = {doc_id for doc_id, _, is_toxic in labelled if is_toxic}
    non_toxic = [row for row in rows if row[0] not in toxic_ids]
    near_deduped = {row for row in non_toxic if row[0] not in (32, 33)}
    passage_deduped = [
        (doc_id, CLOSING if doc_id == 35 else text)
        for doc_id, text in near_deduped
        if doc_id != 37
    ]
    decontaminated = [row for row in passage_deduped if row[0] != 36]

    docs_df = input_df = queries.read_table(spark, str(tmp_path), "documents")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        (non_toxic, near_deduped, passage_deduped, decontaminated),
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        actual = map(tuple, docs_df.select("doc_id", "text").collect())
        assert sorted(actual, key=str) == sorted(expected, key=str)
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()

    packed_df = materialize(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    )
    pieces = packed_df.collect()
    assert sum(piece.piece == 0 for piece in pieces) == len(decontaminated)
    ids = (
        Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
        .encode(CLOSING)
        .ids
    )
    ids = np.array(ids + [0], "<u4").tobytes()
    assert [piece.ids_crc32 for piece in pieces if piece.doc_id == 35] == [
        zlib.crc32(ids)
    ]
    [sequence] = (
        assemble_sequences(packed_df).where("array_contains(doc_ids, 35)").collect()
    )
    assert sequence.ids[4 * sequence.offsets[sequence.doc_ids.index(35)] :].startswith(
        ids
    )


def test_removes_duplicate_passage_of_51_single_letter_words_but_not_50(
    spark, tmp_path
):
    passage = " ".join(string.ascii_letters[:51])
    texts_by_id = {
        1: f"{OPENING} {passage}",
        2: f"{passage} {CLOSING}",
        3: f"{passage[:-2]} {LEAK}",
    }
    deduped_df = corpus_pipeline.without_repeated_strings(
        spark, frame(spark, texts_by_id.items()), str(tmp_path)
    )
    assert dict(deduped_df.collect()) == {**texts_by_id, 2: CLOSING}


def test_empty_tables_return_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
