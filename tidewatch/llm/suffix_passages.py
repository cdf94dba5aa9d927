"""Word-level variant of :mod:`tidewatch.llm.suffix_dedup` that keeps the first occurrence.

Each word is encoded as a four-byte hash, so a given number of words has a fixed byte length
regardless of word length. The suffix array finds the repeated spans. Only the windows in those
spans are then grouped, to distinguish each window's earliest occurrence from its duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from tidewatch.llm.documents import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    flatten_with_results,
)
from tidewatch.llm.ragged import Ragged, covered, concat_ranges
from tidewatch.llm.suffix_dedup import find_repeated_spans
from tidewatch.llm.tasks import Columns, map_text_batches
from tidewatch.llm.words import combine_hashes, hash_strings
from tidewatch.plans.frames import join_null_safe
from tidewatch.plans.scratch import (
    materialize,
    materialize_with_cleanup,
    release_shuffle_files,
)

_CODE_BYTES = 4
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 << 20)}
# Range of UTF-8 lead bytes for Chinese and Japanese characters.
_FIRST_SIGN_BYTE, _LAST_SIGN_BYTE = 0xE3, 0xE9


def deduplicate_passages(documents: DataFrame, min_words: int = 51) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs at an earlier position.

    Occurrences are ordered by ``doc_id`` (nulls last), then text hash, then position. Words are
    delimited by ASCII whitespace, and each Chinese or Japanese character starts a new word. A word
    is removed with its trailing whitespace, and a document that loses all its words is dropped.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the
    same ID and text are treated as one document and get the same result. All columns are
    preserved, and empty input produces empty output.
    """
    _validate_min_words(min_words)

    @arrow_udf("string")
    def remove_duplicates(
        texts: pa.Array, stretches: pa.Array, earliest_starts: pa.Array
    ) -> pa.Array:
        rows = zip(
            texts.cast(pa.binary()).to_pylist(),
            stretches.to_pylist(),
            earliest_starts.to_pylist(),
        )
        return pa.array((row[0] and _cut(min_words, *row) for row in rows), pa.string())

    repeats_df = materialize_with_cleanup(
        partial(_find_repeats_by_document, documents, min_words)
    )
    release_shuffle_files(documents.sparkSession)
    text = col("row.text").cast("string")
    affected_text = when(isnotnull("stretches"), make_valid_utf8(text))
    rows = join_results(documents, repeats_df)
    rows = rows.withColumn(
        "kept",
        remove_duplicates.asNondeterministic()(affected_text, "stretches", "earliest"),
    )
    rows = rows.where(isnull("kept") | col("kept").rlike(r"\S"))
    return flatten_with_results(rows, text=coalesce("kept", text))


def find_repeated_passages(documents: DataFrame, min_words: int = 51) -> DataFrame:
    """Find the words covered by any sequence of ``min_words`` words that occurs more than once.

    For each document with such words, returns the row key, their count as ``n_passage_words``, and
    their maximal runs as ``passages``: half-open ranges ``first, stop`` of zero-based word indices.
    Tokenization matches :func:`deduplicate_passages`. All occurrences are reported, and a duplicate
    row counts as another occurrence.
    """
    _validate_min_words(min_words)
    spans_df = materialize_with_cleanup(
        lambda: _find_repeated_word_spans(_encode_documents(documents), min_words)
    )
    word_count = aggregate(
        "stretches", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.first
    )
    return spans_df.withColumn("n_passage_words", word_count).withColumnRenamed(
        "stretches", "passages"
    )


def _validate_min_words(min_words: int) -> None:
    if min_words < 1:
        raise ValueError(f"A passage has at least one word, not {min_words}")


def _encode_documents(documents: DataFrame) -> DataFrame:
    encoded_df = map_text_batches(
        select_keyed_texts(documents),
        _encode_batch,
        "doc_id long, row_hash long, text binary",
    )
    return materialize(encoded_df, **_SMALL_ROW_GROUP_OPTIONS)


def _find_repeated_word_spans(encoded_df: DataFrame, min_words: int) -> DataFrame:
    first = f"ceil(span.start / {_CODE_BYTES})"
    stop = f"floor(span.end / {_CODE_BYTES})"
    word_spans_expr = f"transform(removed, span -> struct({first} AS first, {stop} AS stop)) AS stretches"
    byte_spans_df = find_repeated_spans(
        encoded_df, _CODE_BYTES * min_words, code_bytes=_CODE_BYTES
    )
    return byte_spans_df.selectExpr(*ROW_KEY, word_spans_expr)


def _find_repeats_by_document(documents: DataFrame, min_words: int) -> DataFrame:
    """Return each document's repeated word spans and the first-occurrence windows within them.

    The spans are in the ``stretches`` column and the window start indices are in ``earliest``.
    """
    encoded_df = _encode_documents(documents)
    spans_df = _find_repeated_word_spans(encoded_df, min_words)

    codes_expr = f"substring(text, int({_CODE_BYTES} * first + 1), int({_CODE_BYTES} * (stop - first)))"
    span_codes_df = (
        join_null_safe(encoded_df, spans_df, ROW_KEY, "inner")
        .select(*ROW_KEY, "text", inline("stretches"))
        .selectExpr(*ROW_KEY, "first", f"{codes_expr} AS text")
    )
    schema = "doc_id long, row_hash long, at long, window long"
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY, "at")
    earliest_df = (
        map_text_batches(span_codes_df, partial(_hash_windows, min_words), schema)
        .groupBy("window")
        .agg(F.min(sort_key).alias("place"))
        .select("place.*")
        .groupBy(*ROW_KEY)
        .agg(collect_list("at").alias("earliest"))
    )
    return join_null_safe(spans_df, earliest_df, ROW_KEY, "left")


def _word_masks(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the bytes that belong to a word and the bytes that start one."""
    data = texts.values
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    may_start_word = np.append(True, ~in_word)
    may_start_word[texts.offsets] = True
    is_cjk_lead = (data >= _FIRST_SIGN_BYTE) & (data <= _LAST_SIGN_BYTE)
    return in_word, in_word & may_start_word[:-1] | is_cjk_lead


def _encode_batch(rows: pa.RecordBatch) -> Columns:
    texts = Ragged.of_bytes(rows["text"])
    in_word, is_word_start = _word_masks(texts)
    words = Ragged(
        texts.values[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    words = words.to_binaries().dictionary_encode()
    codes = hash_strings(words.dictionary).astype("<u4")[words.indices.to_numpy()]
    codes_by_text = Ragged(
        codes, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)
    )
    return {
        **{name: rows[name] for name in ROW_KEY},
        "text": codes_by_text.to_binaries(),
    }


def _hash_windows(min_words: int, stretches: pa.RecordBatch) -> Columns:
    """Hash every ``min_words`` window of each span by repeatedly combining narrower windows."""
    content = Ragged.of_bytes(stretches["text"])
    codes = Ragged(content.values.view("<u4"), content.offsets // _CODE_BYTES)
    hashes, width = codes.values.astype(np.uint64), 1
    while width < min_words:
        step = min(width, min_words - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    window_counts = np.maximum(codes.lengths - min_words + 1, 0)
    row_indices = np.repeat(np.arange(len(codes)), window_counts)
    return {
        **{name: stretches[name].take(row_indices) for name in ROW_KEY},
        "at": concat_ranges(stretches["first"].to_numpy(), window_counts),
        "window": hashes[concat_ranges(codes.offsets[:-1], window_counts)].view(
            np.int64
        ),
    }


def _cut(
    min_words: int,
    text: bytes,
    stretches: list[dict],
    earliest_starts: list[int] | None,
) -> bytes:
    data = np.frombuffer(text, np.uint8)
    word_offsets = np.flatnonzero(
        np.append(_word_masks(Ragged.of_lengths(data, [len(data)]))[1], True)
    )
    starts, stops = np.array([(span["first"], span["stop"]) for span in stretches]).T
    is_duplicate = covered(len(word_offsets), starts, stops - min_words + 1)
    is_duplicate[earliest_starts or []] = False
    duplicate_starts = np.flatnonzero(is_duplicate)
    return data[
        ~covered(
            len(data),
            word_offsets[duplicate_starts],
            word_offsets[duplicate_starts + min_words],
        )
    ].tobytes()
