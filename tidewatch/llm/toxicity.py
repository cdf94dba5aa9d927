"""Score documents for toxicity with the model in :mod:`tidewatch.llm.toxicity_model`."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, octet_length, xxhash64

from tidewatch.llm.documents import sanitized_text
from tidewatch.llm.tasks import make_text_udf
from tidewatch.llm.toxicity_model import ToxicityModel, TrainingConfig, fit
from tidewatch.plans.frames import ensure_parallelism
from tidewatch.plans.scratch import cached
from tidewatch.plans.skew import adaptive_skew_join


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 1000,
    bytes_per_class: int = 4 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents in ``labels`` (``doc_id``, ``toxic``).

    Texts are deduplicated and sampled by content hash, without truncation. Each class contributes
    at most ``rows_per_class`` texts and ``bytes_per_class`` bytes. Null ids and labels are ignored,
    and conflicting labels resolve to toxic. If either class is missing, the model predicts every
    text as clean.
    """
    labels_df = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels_df = labels_df.groupBy(col("doc_id").cast("long").alias("doc_id"))
    labels_df = labels_df.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    texts_df = texts_df.withColumn("draw", xxhash64("text"))
    sizes_df = texts_df.select("doc_id", "draw", octet_length("text").alias("size"))
    labelled_df = adaptive_skew_join(
        sizes_df.where(col("size") <= bytes_per_class), labels_df, "doc_id"
    )
    deduped_df = labelled_df.groupBy("draw", "size").agg(
        bool_or("toxic").alias("toxic")
    )

    label_by_hash = {}
    with cached(deduped_df):
        for label in (True, False):
            remaining_bytes, class_df = bytes_per_class, deduped_df.where(
                col("toxic") == label
            )
            for row in class_df.orderBy("draw").take(rows_per_class):
                if row.size <= remaining_bytes:
                    label_by_hash[row.draw], remaining_bytes = (
                        label,
                        remaining_bytes - row.size,
                    )

    sampled_df = texts_df.where(
        f"draw IN ({', '.join(map(str, label_by_hash)) or 'NULL'})"
    )
    sample = (
        sampled_df.select("draw", "text")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    is_toxic = np.array(
        [label_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()], bool
    )
    return fit(sample["text"].combine_chunks(), is_toxic, config)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0) columns.

    The score depends only on the text, which is never truncated. Null or empty text gets the same
    low score as a sentence with no words. Rows are scored independently, so ids may be null or
    duplicated. Other columns are preserved unless they share a name with an output column. Empty
    input gives empty output.
    """
    scored_df = ensure_parallelism(documents).withColumn(
        "score", _toxicity_score(documents, model)
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows for which :func:`score_toxicity` predicts 0, leaving the schema unchanged."""
    return documents.where(_toxicity_score(documents, model) < 0.5)


def _toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(documents.sparkSession, model.score, "double")(
        sanitized_text()
    )
