"""Queries that run each corpus operator with production settings on a data folder's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit, sha2

from tidewatch.llm.decontamination import flag_contamination
from tidewatch.llm.level_packing import pack_by_level
from tidewatch.llm.lexical_search import Bm25Params, search
from tidewatch.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.suffix_dedup import remove_repeated_strings
from tidewatch.llm.suffix_passages import find_repeated_passages
from tidewatch.llm.token_counts import count_tokens
from tidewatch.llm.token_files import read_token_files, write_token_files
from tidewatch.llm.tokenizing import resolve_tokenizer_path
from tidewatch.llm.toxicity import score_toxicity, train_toxicity_model
from tidewatch.llm.toxicity_model import ToxicityModel
from tidewatch.llm.unit_dedup import remove_repeated_units
from tidewatch.plans.scratch import create_scratch_folder
from tidewatch.sources.inputs import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# DuckDB SQL equivalent of ranked_documents.
RANKED_DOCUMENTS = r"""
WITH terms AS (
    SELECT item_id, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term),
impacts AS (
    SELECT doc_id, term,
        CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1))) AS BIGINT) * (
            1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms))) AS impact
    FROM postings, (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings))
SELECT item_id,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY sum(impact) DESC, doc_id) AS INT) AS rank,
    doc_id, CAST(sum(impact) AS BIGINT) AS score
FROM (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL) JOIN impacts USING (term)
GROUP BY item_id, doc_id
HAVING score > 0
QUALIFY rank <= 50
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(sf_dir, name))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return the text with removal stats.

    A repeated passage of over 50 words is often shorter than 400 bytes and so is not removed. All
    repeated passages of over 50 words in the input are therefore also located and counted.
    """
    documents = read_table(spark, sf_dir, "documents")
    passages = find_repeated_passages(documents, min_words=51)
    deduplicated = remove_repeated_strings(documents, min_bytes=400, notes=passages)
    kept_sha256 = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select(
        *["doc_id", "n_bytes", "n_removed", "n_spans", kept_sha256, "removed", "text"],
        coalesce("n_passage_words", lit(0)).alias("n_passage_words"),
        coalesce("passages", array()).alias("passages"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines, long sentences and passages, keeping the first occurrence."""
    deduplicated = remove_repeated_units(
        read_table(spark, sf_dir, "documents"), "sentence", min_words=25
    )
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "removed", "text"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking those that share at least 80 percent of their word bigrams."""
    documents = read_table(spark, sf_dir, "documents")
    return cluster_near_duplicates(
        documents, SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that match 13 of 16 consecutive words of any benchmark item."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return flag_contamination(*tables).select(
        "doc_id", "contaminated", "n_items", "first_item_id"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    documents = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(documents, build_toxicity_model(documents, sf_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def build_toxicity_model(documents: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out 20 percent for evaluation."""
    labels = read_table(documents.sparkSession, sf_dir, "labels")
    return train_toxicity_model(documents, labels.where(~_is_held_out()))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 512-token context length."""
    documents = read_table(spark, sf_dir, "documents")
    counts = count_tokens(documents, resolve_tokenizer_path(BYTE_TOKENIZER), limit=512)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return pack_with_word_tokenizer(
        read_table(spark, sf_dir, "documents"), with_ids=False
    )


def pack_with_word_tokenizer(documents: DataFrame, with_ids: bool) -> DataFrame:
    """Pack the given documents as in :func:`packed_pieces`, optionally including token ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    return pack_documents(
        documents, tokenizer_path, end_id=0, max_tokens=2048, with_ids=with_ids
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's position and checksum."""
    output_dir = create_scratch_folder(spark)
    documents = read_table(spark, sf_dir, "documents")
    write_token_files(
        documents, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return search(*tables, top=50, bm25=Bm25Params(k1_tenths=20, b_percent=50))


def level_packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into nearly full 1024-token sequences and return each piece's position."""
    documents = read_table(spark, sf_dir, "documents")
    pieces = pack_by_level(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0, max_tokens=1024
    )
    placement_columns = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_columns
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
