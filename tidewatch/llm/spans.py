"""Remove spans from documents. A span is a half-open range of the text's UTF-8 bytes."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from tidewatch.llm.documents import ROW_KEY, join_results, flatten_with_results
from tidewatch.llm.tasks import prepare_session
from tidewatch.plans.frames import join_null_safe


def merge_adjacent_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and compute any extra ``aggregates``."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
    )


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Return one row per document, with its spans in the sorted array column ``removed``."""
    removed = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy(*ROW_KEY).agg(removed.alias("removed"))


def remove_spans_with_stats(
    documents: DataFrame,
    spans_by_document: DataFrame,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Remove the spans from :func:`collect_spans_by_document` and add removal statistics.

    Adds ``removed`` (the spans, as offsets into the original text), ``n_bytes`` (original size),
    ``n_removed``, ``n_spans`` and ``kept_bytes``. The new ``text`` is ``kept_bytes`` without any
    multi-byte character split by a span boundary; a null text stays null.

    ``metadata`` must have at most one row per row key. Its other columns are left-joined onto the
    result (null for unmatched documents) without shuffling the texts again.
    """
    joined = join_results(documents, spans_by_document)
    result_columns = _results(documents.sparkSession)
    if metadata is not None:
        joined = join_null_safe(joined, metadata, ROW_KEY, "left")
        result_columns |= {name: col(name) for name in metadata.drop(*ROW_KEY).columns}
    return flatten_with_results(joined, **result_columns)


def remove_spans(documents: DataFrame, spans_by_document: DataFrame) -> DataFrame:
    """Remove spans from ``text`` like :func:`remove_spans_with_stats`, without adding columns."""
    text = _results(documents.sparkSession)["text"]
    return flatten_with_results(join_results(documents, spans_by_document), text=text)


def _results(spark: SparkSession) -> dict[str, Column]:
    prepare_session(spark)
    text = make_valid_utf8(col("row.text").cast("string"))
    content = coalesce(text, lit("")).cast("binary")
    removed = coalesce("removed", array())
    return {
        "text": when(
            text.isNotNull(),
            arrow_udf(_remove_spans_from_texts, "string")(content, removed),
        ),
        "removed": removed,
        "n_bytes": octet_length(content).cast("long"),
        "n_removed": aggregate(
            removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        "n_spans": size(removed).cast("long"),
        "kept_bytes": arrow_udf(_remove_spans_from_bytes, "binary")(content, removed),
    }


def _remove_spans_from_bytes(contents: pa.Array, removed: pa.Array) -> pa.Array:
    return pa.array(
        map(b"".join, _iter_retained_segments(contents, removed)), pa.binary()
    )


def _remove_spans_from_texts(contents: pa.Array, removed: pa.Array) -> pa.Array:
    retained = _iter_retained_segments(contents, removed)
    texts = (
        b"".join(segment.decode(errors="ignore").encode() for segment in segments)
        for segments in retained
    )
    return pa.array(texts, pa.string())


def _iter_retained_segments(
    contents: pa.Array, removed: pa.Array
) -> Iterator[list[bytes]]:
    for content, spans in zip(contents, removed.to_pylist()):
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), None]
        content_bytes = content.as_py()
        yield [content_bytes[start:end] for start, end in zip(starts, ends)]
