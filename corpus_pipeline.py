"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and
``benchmark`` tables. Its output is materialized as Parquet and read back as the next stage's input,
so recovering from a lost executor recomputes at most part of one stage.

Every stage processes long texts without truncation and returns empty output for empty input. All
but the last preserve their input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidewatch.llm.decontamination import drop_contaminated
from tidewatch.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from tidewatch.llm.queries import (
    pack_with_word_tokenizer,
    read_table,
    build_toxicity_model,
)
from tidewatch.llm.suffix_passages import deduplicate_passages
from tidewatch.llm.toxicity import drop_toxic
from tidewatch.plans.scratch import materialize_with_cleanup, release_shuffle_files

MIN_PASSAGE_WORDS = 51


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    A score of exactly 0.5 counts as toxic. Null and empty texts are kept. Ids are ignored, so
    duplicate rows get the same result.
    """
    return drop_toxic(
        docs, build_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles).

    The document with the lowest id is kept; null ids sort last, and a text hash breaks ties. Null
    and blank texts never match other documents, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage over 50 words and recompute ``n_chars``.

    When two documents overlap but are not near duplicates, the earlier one stays intact. A document
    that loses all its words is dropped. Null and empty texts are kept, ids are ordered as in the
    previous stage, and duplicate rows get the same result.
    """
    deduped_df = deduplicate_passages(docs, MIN_PASSAGE_WORDS)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item.

    Null and empty texts are kept. Matching uses only the text, so null ids and duplicate rows are
    allowed.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each document piece and its position in a 2048-token sequence.

    Use :func:`tidewatch.llm.packing.assemble_sequences` to concatenate the pieces. Every row is
    packed, including duplicates and rows with null ids. A null or empty text yields only the end
    token.
    """
    return pack_with_word_tokenizer(docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("suffix_dedup", without_repeated_strings),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, keeping only the final stage's files."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Run the first ``num_stages`` stages. Materializing each output frees the previous one."""
    if not num_stages:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    result = materialize_with_cleanup(
        lambda: stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir)
    )
    release_shuffle_files(spark)
    return result
