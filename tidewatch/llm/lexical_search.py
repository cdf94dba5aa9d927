"""Batched top-k BM25 retrieval with computation shared across queries.

Queries are split into blocks of bounded size, and documents are never shuffled. For each block:

1. Scan the texts once and materialize per-document term frequencies for the block's vocabulary.
2. Compute corpus statistics and IDF weights from these postings.
3. Score each partition using the block's :class:`.query_sharing.SharingGraph`, keeping only the
   top k documents per query. Merge the partial results in two stages.

Scores are integers, so they do not depend on the order in which shared sums are evaluated.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    translate,
    xxhash64,
)

from tidewatch.llm.documents import select_keyed_texts, sanitized_text
from tidewatch.llm.query_sharing import SharingGraph
from tidewatch.llm.ragged import Ragged, concat_ranges, run_offsets
from tidewatch.llm.tasks import Columns, map_partitions, map_text_batches
from tidewatch.plans.frames import top_n_per_key, union_all
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_cleanup,
)

# A term is a run of ASCII alphanumeric or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_BYTES = 2 << 20

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_CELLS_PER_PASS = 1 << 20
_MERGE_GROUPS = 256
_POSTINGS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (``k1``) and document length normalization (``b``)."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"{self} is out of range")


def search(
    documents: DataFrame,
    items: DataFrame,
    top: int = 10,
    bm25: Bm25Params = Bm25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``top`` documents with a positive score for each item (``item_id``, ``text``).

    Output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. The score is BM25
    over the item's distinct terms, scaled by 1e9 and without the constant factor ``k1 + 1``. Only
    A-Z is lowercased. Ties are broken by ascending ID, nulls last. ``block_bytes`` limits the size
    of the query terms searched at once, to within one item, and does not affect the result.

    Null or empty text has no terms: such documents are excluded from the corpus statistics, and
    such items return no rows. Neither documents nor items are truncated. Each document row is
    counted and ranked separately, including duplicates. Items that share an ID, including null,
    are merged into one query with the union of their terms. Other columns are ignored. If either
    input is empty, no rows are returned.
    """
    if top < 1:
        raise ValueError(f"At least one document must be asked for, not {top}")
    queries, num_blocks = _assign_query_blocks(items, block_bytes)
    texts = select_keyed_texts(documents).select("doc_id", "text")
    results = [
        documents.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, position int")
    ]
    for block in range(num_blocks):
        block_queries = (
            queries.where(col("block") == block).toArrow().sort_by("item_id")
        )
        if len(block_queries):
            results.append(
                materialize_with_cleanup(
                    partial(_search_block, texts, block_queries, top, bm25)
                )
            )
    return union_all(results).selectExpr(
        "item_id", "position AS rank", "doc_id", "score"
    )


def _assign_query_blocks(items: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return each item's distinct ``terms`` and assigned ``block``, plus the number of blocks."""
    lowercased = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term")
    item_terms, num_items = materialize_and_count(
        items.select(col("item_id").cast("long"), terms)
        .groupBy("item_id")
        .agg(sort_array(collect_set("term")).alias("terms"), lit(0).alias("all"))
    )
    query_bytes = octet_length(array_join("terms", " "))
    with_offsets = (
        OrderedGroups.of(item_terms, ["all"], ["item_id"], num_items)
        .running_sum(end=query_bytes)
        .rows()
    )
    block = floor((col("end") - query_bytes) / block_bytes).alias("block")
    queries = materialize(with_offsets.select("item_id", "terms", block))
    return queries, queries.agg(coalesce(F.max("block") + 1, lit(0))).first()[0]


def _search_block(
    texts: DataFrame, asked: pa.Table, top: int, bm25: Bm25Params
) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast
    term_lists = asked["terms"].combine_chunks()
    encoded_terms = term_lists.flatten().dictionary_encode()
    vocabulary = encoded_terms.dictionary
    postings = materialize(
        map_text_batches(
            texts, partial(_postings, broadcast(vocabulary)), _POSTINGS_SCHEMA
        )
    )

    queries = Ragged.of_lengths(
        encoded_terms.indices.to_numpy(), pc.list_value_length(term_lists)
    )
    block = _QueryBlock(
        asked["item_id"].combine_chunks(),
        SharingGraph.mine(queries, len(vocabulary)),
        _Weighting.of(postings, len(vocabulary), bm25),
    )
    hits = map_partitions(
        postings, partial(_partition_top_k, broadcast(block), top), _HITS_SCHEMA
    )
    rank_order = [desc("score"), asc_nulls_last("doc_id")]
    hits = hits.withColumn(
        "group", pmod(xxhash64("doc_id", "score"), lit(_MERGE_GROUPS))
    )
    hits = top_n_per_key(hits, ["item_id", "group"], rank_order, top).drop(
        "group", "position"
    )
    return top_n_per_key(hits, ["item_id"], rank_order, top)


def _postings(vocabulary: Broadcast, rows: pa.RecordBatch) -> Columns:
    """Compute each document's length in terms and its term frequencies over the vocabulary."""
    texts = Ragged.of_bytes(rows["text"])
    normalized = np.frombuffer(
        texts.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    tokens = pc.ascii_split_whitespace(
        Ragged(normalized, texts.offsets).to_binaries().view(pa.string())
    )
    term_ids = pc.index_in(tokens.flatten(), vocabulary.value).fill_null(-1).to_numpy()
    doc_terms = Ragged.of_lengths(term_ids, pc.list_value_length(tokens))
    is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0

    matched = doc_terms.where(term_ids >= 0)
    pairs, counts = np.unique(
        matched.row_numbers() << 32 | matched.values, return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return {
        "doc_id": rows["doc_id"],
        "n_terms": Ragged(is_term, doc_terms.offsets).reduce(np.add),
        "terms": Ragged(pairs.astype(np.int32), offsets).to_lists(),
        "counts": Ragged(counts.astype(np.int32), offsets).to_lists(),
    }


@dataclass(frozen=True)
class _Weighting:
    """Corpus statistics and IDF weights used to compute each term's score contribution."""

    bm25: Bm25Params
    n_documents: int
    n_terms: int
    weights: np.ndarray

    @classmethod
    def of(
        cls, postings: DataFrame, vocabulary_size: int, bm25: Bm25Params
    ) -> "_Weighting":
        n_documents, n_terms = postings.selectExpr(
            "count_if(n_terms > 0)", "sum(n_terms)"
        ).first()
        doc_freqs = (
            postings.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        weights = np.zeros(vocabulary_size, np.int64)
        weights[doc_freqs["term"].to_numpy()] = [
            math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
            for doc_freq in doc_freqs["count"].to_pylist()
        ]
        return cls(bm25, n_documents, n_terms or 1, weights)

    def impacts(
        self, doc_lengths: list[int], terms: Ragged, term_freqs: np.ndarray
    ) -> np.ndarray:
        b = self.bm25.b_percent
        length_norms = [
            100 - b + b * n * self.n_documents // self.n_terms for n in doc_lengths
        ]
        saturation = self.bm25.k1_tenths * np.repeat(length_norms, terms.lengths)
        return self.weights[terms.values] * (
            10**9 * term_freqs // (1000 * term_freqs + saturation)
        )


@dataclass(frozen=True)
class _QueryBlock:
    item_ids: pa.Array
    graph: SharingGraph
    weighting: _Weighting

    def scores(self, postings: pa.RecordBatch) -> np.ndarray:
        term_lists = postings["terms"]
        term_freqs = postings["counts"].flatten().to_numpy().astype(np.int64)
        terms = Ragged.of_lengths(
            term_lists.flatten().to_numpy(), pc.list_value_length(term_lists)
        )
        impacts = self.weighting.impacts(
            postings["n_terms"].to_pylist(), terms, term_freqs
        )
        return self.graph.scores(terms, impacts)


class _TopKAccumulator:
    """Tracks the top k documents per query, pruning scores below the last known k-th best."""

    _ORDER = [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]

    def __init__(self, num_queries: int, top: int):
        self._top = top
        self._floors = np.ones(num_queries, np.int64)
        self._hits = pa.schema(
            [(name, pa.int64()) for name, _ in self._ORDER]
        ).empty_table()

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        queries, rows = np.nonzero(scores >= self._floors[:, None])
        hits = {
            "query": queries,
            "score": scores[queries, rows],
            "doc_id": doc_ids.take(rows),
        }
        self._hits = pa.concat_tables([self._hits, pa.table(hits)]).combine_chunks()
        if len(self._hits) > 2 * self._top * len(self._floors):
            self._hits = self.best()

    def best(self) -> pa.Table:
        hits = self._hits.sort_by(self._ORDER)
        queries = hits["query"].to_numpy()
        scores = hits["score"].to_numpy()
        ranks = concat_ranges(1, np.diff(run_offsets(queries)))
        self._floors[queries[ranks == self._top]] = scores[ranks == self._top]
        return hits.filter(ranks <= self._top)


def _partition_top_k(
    shared: Broadcast, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    block = shared.value
    accumulator = _TopKAccumulator(len(block.item_ids), top)
    chunk_size = _CELLS_PER_PASS // block.graph.cells + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            postings = batch[start : start + chunk_size]
            accumulator.offer(block.scores(postings), postings["doc_id"])
    top_hits = accumulator.best()
    yield {
        "item_id": block.item_ids.take(top_hits["query"].to_numpy()),
        **{name: top_hits[name].combine_chunks() for name in ("doc_id", "score")},
    }
