"""Common subexpression elimination for keyword queries, using a DAG of shared term sets.

A query's score is a sum over its terms, so queries that share terms also share partial sums. Each
shared set is a node formed by the union of two smaller nodes. Its partial score is computed once
per document and reused by every query and larger set that depends on it.
"""

from dataclasses import dataclass

import numpy as np

from tidewatch.llm.ragged import Ragged

# These only limit the search for shared sets. Any terms it misses are summed per query.
_MAX_LEVELS = 32
_NEIGHBOURS = 4


@dataclass(frozen=True)
class SharingGraph:
    """DAG of the term sets shared between queries.

    Node ids are assigned to ``shared_terms`` first, then to the sets of each level in order. Each
    level stores the two child nodes of each of its sets. A query's terms are the disjoint union of
    its ``query_sets`` and the terms whose ``lone_users`` row lists the query.
    """

    shared_terms: np.ndarray
    levels: list[np.ndarray]
    query_sets: Ragged
    lone_users: Ragged

    @classmethod
    def mine(cls, queries: Ragged, n_terms: int) -> "SharingGraph":
        """Build the graph from queries given as rows of distinct term ids below ``n_terms``."""
        query_ids = queries.row_numbers()
        nodes = queries.values.astype(np.int64)
        levels, n_nodes = [], n_terms
        while len(levels) < _MAX_LEVELS:
            query_ids, nodes, pairs = _merge_common_pairs(query_ids, nodes, n_nodes)
            if not len(pairs):
                break
            levels.append(pairs)
            n_nodes += len(pairs)

        in_graph = np.arange(n_nodes) >= n_terms
        for pairs in levels:
            in_graph[pairs] = True
        compact_ids = np.cumsum(in_graph) - 1
        is_set = nodes >= n_terms
        return cls(
            np.flatnonzero(in_graph[:n_terms]),
            [compact_ids[pairs] for pairs in levels],
            _group_by_row(query_ids[is_set], compact_ids[nodes[is_set]], len(queries)),
            _group_by_row(nodes[~is_set], query_ids[~is_set], n_terms),
        )

    @property
    def n_nodes(self) -> int:
        return len(self.shared_terms) + sum(map(len, self.levels))

    @property
    def cells(self) -> int:
        """Number of array elements that :meth:`scores` holds in memory per document."""
        return self.n_nodes + len(self.query_sets.values) + len(self.query_sets)

    def scores(self, terms: Ragged, impacts: np.ndarray) -> np.ndarray:
        """Return a query-by-document score matrix from each document's distinct terms and impacts."""
        doc_indices = terms.row_numbers()
        node_scores = np.zeros((self.n_nodes, len(terms)), np.int64)
        is_shared = np.isin(terms.values, self.shared_terms, kind="table")
        leaves = np.searchsorted(self.shared_terms, terms.values[is_shared])
        node_scores[leaves, doc_indices[is_shared]] = impacts[is_shared]
        offset = len(self.shared_terms)
        for pairs in self.levels:
            node_scores[offset : offset + len(pairs)] = (
                node_scores[pairs[:, 0]] + node_scores[pairs[:, 1]]
            )
            offset += len(pairs)

        totals = np.zeros((len(self.query_sets), len(terms)), np.int64)
        queries_with_sets = np.flatnonzero(self.query_sets.lengths)
        set_scores = node_scores[self.query_sets.values]
        totals[queries_with_sets] = np.add.reduceat(
            set_scores, self.query_sets.offsets[queries_with_sets]
        )
        term_queries = self.lone_users.take(terms.values)
        flat_indices = term_queries.values * len(terms) + np.repeat(
            doc_indices, term_queries.lengths
        )
        np.add.at(
            totals.reshape(-1), flat_indices, np.repeat(impacts, term_queries.lengths)
        )
        return totals


def _merge_common_pairs(
    query_ids: np.ndarray, nodes: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace node pairs shared by multiple queries with new nodes.

    Each query's nodes are sorted by descending frequency, and each is paired with the next
    ``_NEIGHBOURS`` nodes. Pairs are selected greedily, most frequent first, and a node is merged
    into at most one pair per call. Returns the updated query ids and nodes, and the merged pairs.
    """
    order = np.lexsort(
        (nodes, -np.bincount(nodes, minlength=n_nodes)[nodes], query_ids)
    )
    query_ids, nodes = query_ids[order], nodes[order]
    gaps = range(1, _NEIGHBOURS + 1)
    lefts_by_gap = [np.flatnonzero(query_ids[gap:] == query_ids[:-gap]) for gap in gaps]
    lefts = np.concatenate(lefts_by_gap)
    rights = np.concatenate([indices + gap for indices, gap in zip(lefts_by_gap, gaps)])
    pair_keys, inverse, counts = np.unique(
        nodes[lefts] * n_nodes + nodes[rights], return_inverse=True, return_counts=True
    )

    selected, used_nodes = [], set()
    for pair_index in np.argsort(-counts, kind="stable")[
        : np.count_nonzero(counts > 1)
    ].tolist():
        if used_nodes.isdisjoint(pair := divmod(int(pair_keys[pair_index]), n_nodes)):
            used_nodes.update(pair)
            selected.append(pair_index)
    new_nodes = np.full(len(pair_keys), -1)
    new_nodes[selected] = n_nodes + np.arange(len(selected))
    is_merged = new_nodes[inverse] >= 0
    nodes[lefts[is_merged]] = new_nodes[inverse[is_merged]]
    pairs = np.column_stack(np.divmod(pair_keys[selected], n_nodes))
    return (
        np.delete(query_ids, rights[is_merged]),
        np.delete(nodes, rights[is_merged]),
        pairs,
    )


def _group_by_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> Ragged:
    lengths = np.bincount(rows, minlength=n_rows)
    return Ragged.of_lengths(values[np.argsort(rows, kind="stable")], lengths)
