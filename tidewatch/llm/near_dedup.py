"""Near-duplicate document clustering using min-max hash LSH and exact Jaccard verification.

Identical texts collapse into one node. Nodes that share an LSH bucket are candidates, and get an
edge if their full shingle sets meet the similarity threshold. Clusters are the connected
components of this graph, computed without enumerating all pairs in a bucket:

1. Compare each node with the smallest-ID node it shares a bucket with, and with some of the other
   nodes assigned to that leader. This connects a group of near duplicates in linear time.
2. Exhaustively search buckets that still span multiple components, checking only edges between
   different components. In large ones, first prune nodes that share too few shingles with other
   components, which eliminates texts that only have boilerplate in common.

Both steps operate on *neighbourhoods*: a ``centre`` component plus the outer nodes that share a
bucket with it. These are split into blocks of bounded size, and each task compares a *tile* (a
pair of blocks).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tidewatch.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    row_key_columns,
    flatten_with_results,
    sanitized_text,
)
from tidewatch.llm.min_max_hash import Banding, build_shingle_sets
from tidewatch.llm.ragged import Ragged
from tidewatch.llm.tasks import Columns, map_groups, map_text_batches
from tidewatch.plans.components import connected_components
from tidewatch.plans.frames import join_null_safe
from tidewatch.plans.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_cleanup,
    release_shuffle_files,
)
from tidewatch.plans.skew import adaptive_skew_join

# Fixed per-node overhead, measured in shingles, which bounds the number of nodes in a block.
_NODE_WEIGHT = 400


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``threshold``. ``miss_rate`` is the false negative rate for pairs exactly at the
    threshold; more similar pairs are missed far less often. ``block_shingles`` only controls the
    amount of work per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_shingles: int = 400_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    def is_reached(self, overlap, total):
        """Check whether ``overlap / total`` meets the threshold, for integer arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return overlap * ratio.denominator >= total * ratio.numerator


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ID in the cluster, and rows with that ID are marked ``kept``.
    Text is split on ASCII whitespace, with A-Z lowercased. Null, empty or blank text has no
    shingles and never matches. Long texts are not truncated. Null IDs sort last, so
    ``component_id`` is null only if the cluster has no other ID. Each input row, including
    duplicates, produces one output row. Other columns are ignored. Empty input returns no rows.
    """
    nodes = _cluster_nodes(documents, config)
    clusters = nodes.select(
        "digest", "n_shingles", col("keeper.doc_id").alias("least_id")
    )
    rows = documents.select(row_key_columns()[0], _digest(sanitized_text())).join(
        clusters, "digest", "left"
    )
    component_id = coalesce("least_id", "doc_id")
    return rows.select(
        "doc_id",
        coalesce("n_shingles", lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_near_duplicates` cluster, preserving all columns.

    Ties between rows with the same ID are broken by text hash. Duplicate rows are kept only once.
    """
    nodes = _cluster_nodes(documents, config).where("keeper.row_hash = row_hash")
    representatives = nodes.select(
        struct(*ROW_KEY).alias("key"), lit(True).alias("is_keeper")
    )
    is_blank = ~sanitized_text().rlike(r"[^\x20\x09-\x0D]")
    rows = documents.select(
        struct("*").alias("row"),
        struct(*row_key_columns()).alias("key"),
        is_blank.alias("is_blank"),
    )
    flagged = rows.dropDuplicates(["key"]).join(representatives, "key", "left")
    return flatten_with_results(flagged.where("is_blank OR is_keeper"))


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32)).alias("digest")


def _min_row_key() -> Column:
    return F.min(struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY))


def _cluster_nodes(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a node per distinct non-blank text, with its min row key and cluster ``keeper``."""

    def build_clusters() -> DataFrame:
        nodes = _SimilaritySearch(config).components(select_keyed_texts(documents))
        representatives = nodes.groupBy("component").agg(_min_row_key().alias("keeper"))
        return adaptive_skew_join(nodes, representatives, "component")

    clustered = materialize_with_cleanup(build_clusters)
    release_shuffle_files(documents.sparkSession)
    return clustered


@dataclass(frozen=True)
class _SimilaritySearch:
    similarity: SimilarityConfig

    def components(self, texts: DataFrame) -> DataFrame:
        """Return the nodes labelled with their connected ``component``."""
        nodes = materialize(self._nodes(texts))
        members = materialize(_shared_bucket_members(nodes))
        candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
        node_texts = join_null_safe(texts, candidates, ROW_KEY, "inner")
        node_texts = materialize(
            node_texts.select("node", "buckets", "text").dropDuplicates(["node"])
        )
        release_shuffle_files(texts.sparkSession)

        tiles = _assign_tiles(
            _neighbourhoods_by_min_node(members),
            self.similarity.block_shingles,
            complete=False,
        )
        initial_merges = self._connect(tiles, node_texts)
        unresolved = materialize(
            _neighbourhoods_by_largest_component(
                _relabel_components(_init_components(members), initial_merges)
            )
        )
        unresolved = self._without_hopeless(unresolved, node_texts)
        final_merges = self._connect(
            _assign_tiles(unresolved, self.similarity.block_shingles, True), node_texts
        )
        nodes = _init_components(nodes.drop("buckets"))
        return materialize(
            _relabel_components(
                _relabel_components(nodes, initial_merges), final_merges
            )
        )

    def _nodes(self, texts: DataFrame) -> DataFrame:
        schema = "doc_id long, row_hash long, digest binary, n_shingles long, buckets array<long>"
        sketches = map_text_batches(
            texts.select("*", _digest(col("text"))), self._sketch, schema
        )
        sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "buckets")]
        nodes = sketches.groupBy("digest").agg(
            _min_row_key().alias("first"), *sketch_aggs
        )
        node_id = monotonically_increasing_id().alias("node")
        return nodes.select(node_id, "first.doc_id", "first.row_hash", "*").drop(
            "first"
        )

    def _sketch(self, batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], self.similarity.shingle_words)
        non_empty = np.flatnonzero(sets.lengths)
        sets = Ragged.of_lengths(sets.values, sets.lengths[non_empty])
        banding = Banding.for_similarity(
            self.similarity.threshold, self.similarity.miss_rate
        )
        buckets = Ragged.of_lengths(
            banding.buckets(sets).ravel(), [banding.bands] * len(sets)
        )
        keys = {name: batch[name].take(non_empty) for name in (*ROW_KEY, "digest")}
        return {**keys, "n_shingles": sets.lengths, "buckets": buckets.to_lists()}

    def _connect(self, tiles: DataFrame, node_texts: DataFrame) -> DataFrame:
        """Verify candidate pairs in each tile and map each ``component`` to its ``merged`` ID."""
        tile_texts = adaptive_skew_join(tiles, node_texts, "node")
        edges = map_groups(
            tile_texts, ["centre", "tile"], self._confirm, "src long, dst long"
        )
        return materialize(_merge_star_components(edges))

    def _confirm(self, tile: pa.Table) -> Iterator[Columns]:
        """Emit an edge from each component to the smallest one it is connected to in the tile.

        Nodes that are already in the same component are not compared.
        """
        sets = build_shingle_sets(
            tile["text"].combine_chunks(), self.similarity.shingle_words
        )
        unique_shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        sets, sizes = Ragged(shingle_ids, sets.offsets), sets.lengths
        buckets = (
            tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
        )
        original = tile["component"].to_numpy()
        shared_counts = Ragged(
            np.bincount(shingle_ids)[shingle_ids] > 1, sets.offsets
        ).reduce(np.add)

        components = original.copy()
        in_node_set = np.zeros(len(unique_shingles), bool)
        for node in range(1, len(sets)):
            max_overlap = np.minimum(shared_counts[:node], shared_counts[node])
            may_match = self.similarity.is_reached(
                max_overlap, sizes[:node] + sizes[node] - max_overlap
            )
            candidates = np.flatnonzero(
                may_match & (components[:node] != components[node])
            )
            candidates = candidates[(buckets[candidates] == buckets[node]).any(axis=1)]
            in_node_set[sets[node]] = True
            batch_size = 4
            while len(candidates):
                batch = candidates[:batch_size]
                batch_sets = sets.take(candidates[:batch_size])
                overlap = Ragged(
                    in_node_set[batch_sets.values], batch_sets.offsets
                ).reduce(np.add)
                is_match = self.similarity.is_reached(
                    overlap, sizes[batch] + sizes[node] - overlap
                )
                if is_match.any():
                    to_merge = components[np.append(batch[is_match], node)]
                    components[np.isin(components, to_merge)] = to_merge.min()
                candidates = candidates[batch_size:][
                    components[candidates[batch_size:]] != components[node]
                ]
                batch_size *= 4
            in_node_set[sets[node]] = False
        yield {
            "src": original[components != original],
            "dst": components[components != original],
        }

    def _without_hopeless(
        self, neighbourhoods: DataFrame, node_texts: DataFrame
    ) -> DataFrame:
        """Prune nodes that provably cannot match another component from large neighbourhoods."""
        block_counts = _count_blocks(neighbourhoods, self.similarity.block_shingles)
        large_centres, num_large = materialize_and_count(
            block_counts.where("outer > 2").select("centre")
        )
        if not num_large:
            return neighbourhoods
        large_neighbourhoods = adaptive_skew_join(
            neighbourhoods, large_centres, "centre", "left_semi"
        )
        texts = adaptive_skew_join(
            large_neighbourhoods, node_texts.drop("buckets"), "node"
        )
        schema = f"{large_neighbourhoods.schema.toDDL()}, shingles array<long>"
        shingles = materialize(map_text_batches(texts, self._with_shingles, schema))
        shingles = shingles.select(
            *large_neighbourhoods.columns, explode("shingles").alias("shingle")
        )
        shingles = shingles.withColumn("shingle", xxhash64("centre", "shingle"))
        shingle_flags = shingles.groupBy("shingle").agg(
            expr("min(component) < max(component) AS spreads")
        )
        shared_shingles = adaptive_skew_join(
            shingles, shingle_flags.where("spreads"), "shingle", "left_semi"
        )
        candidates = shared_shingles.groupBy(*large_neighbourhoods.columns).count()
        candidates = candidates.where(
            self.similarity.is_reached(col("count"), col("n_shingles"))
        )
        small_neighbourhoods = adaptive_skew_join(
            neighbourhoods, large_centres, "centre", "left_anti"
        )
        return materialize(small_neighbourhoods.unionByName(candidates.drop("count")))

    def _with_shingles(self, batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], self.similarity.shingle_words)
        shingle_lists = Ragged(sets.values.view(np.int64), sets.offsets).to_lists()
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "shingles": shingle_lists,
        }


def _shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes, with the min node ID as ``leader``."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    bounds = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return adaptive_skew_join(
        members, bounds.where("leader < last").drop("last"), "bucket"
    )


def _merge_star_components(edges: DataFrame) -> DataFrame:
    """Map each ``component`` to its ``merged`` ID, given the leaf-to-hub edges of star graphs.

    Each leaf is assigned to its smallest hub, and connected components runs on the hubs only. This
    avoids skew: only the final join is keyed on the hub of a large cluster, and it can be split.
    """
    endpoints = edges.select(explode(array("src", "dst")).alias("end"), "dst")
    node_hubs = materialize(
        endpoints.groupBy("end").agg(collect_set("dst").alias("hubs"))
    )
    hub_edges = node_hubs.selectExpr(
        "array_min(hubs) AS src", "explode(hubs) AS dst"
    ).where("src <> dst")
    hub_components = connected_components(hub_edges, steps=4)
    labelled = adaptive_skew_join(
        node_hubs.selectExpr("end", "array_min(hubs) node"),
        hub_components,
        "node",
        "left",
    )
    return labelled.selectExpr(
        "end AS component", "coalesce(component, node) AS merged"
    )


def _init_components(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("component", col("node"))


def _relabel_components(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    joined = adaptive_skew_join(nodes, merges, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _neighbourhoods_by_min_node(members: DataFrame) -> DataFrame:
    """Build neighbourhoods by assigning each node to the smallest node it shares a bucket with."""
    outer_nodes = members.groupBy("node", "n_shingles").agg(
        F.min("leader").alias("centre")
    )
    outer_nodes = materialize(outer_nodes.where("centre < node"))
    centres = outer_nodes.selectExpr(
        "centre AS node", "0 AS n_shingles", "centre"
    ).distinct()
    return _init_components(outer_nodes.unionByName(centres))


def _neighbourhoods_by_largest_component(members: DataFrame) -> DataFrame:
    """Build neighbourhoods from multi-component buckets, each centred on its largest component."""
    component_sizes = members.groupBy("bucket", "component").count()
    centres = component_sizes.groupBy("bucket").agg(
        expr("max_by(component, (count, -component)) AS centre"),
        expr("count(*) > 1 AS mixed"),
    )
    assigned = adaptive_skew_join(members, centres.where("mixed"), "bucket")
    return assigned.select("centre", "node", "component", "n_shingles").distinct()


def _count_blocks(neighbourhoods: DataFrame, block_shingles: int) -> DataFrame:
    """Count the blocks needed for each centre's own nodes (``inner``) and the rest (``outer``)."""
    block_fraction = least(
        (col("n_shingles") + _NODE_WEIGHT) / block_shingles, lit(1.0)
    )
    is_inner = col("component") == col("centre")
    return neighbourhoods.groupBy("centre").agg(
        coalesce(ceil(F.sum(when(is_inner, block_fraction))), lit(1)).alias("inner"),
        ceil(F.sum(when(~is_inner, block_fraction))).alias("outer"),
    )


def _assign_tiles(
    neighbourhoods: DataFrame, block_shingles: int, complete: bool
) -> DataFrame:
    """Assign nodes to tiles. Outer blocks are numbered up from 0, and inner blocks down from -1.

    Each outer block is paired with every inner block and, if ``complete``, every other outer block.
    """
    block_counts = materialize(
        _count_blocks(neighbourhoods, block_shingles).where("outer > 0")
    )
    block_expr = "IF(component = centre, -1 - pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))"
    last_partner = "outer - 1" if complete else "-1"
    partners_expr = (
        f"IF(block < 0, sequence(0, outer - 1), sequence(-inner, {last_partner}))"
    )
    return (
        adaptive_skew_join(neighbourhoods, block_counts, "centre")
        .withColumn("block", expr(block_expr))
        .withColumn("partner", explode(expr(partners_expr)))
        .where("partner <> block")
        .selectExpr(
            "centre",
            "node",
            "component",
            "shiftleft(greatest(block, partner), 32) + least(block, partner) AS tile",
        )
    )
