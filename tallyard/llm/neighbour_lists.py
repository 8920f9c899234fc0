"""Per-task operations on a single block of a nearest-neighbour graph.

A neighbour list holds a node's current best `neighbours` and their `scores`, best first, and flags
those not yet expanded as `fresh`. The graph has one list per vector, and a search has one per query.

A neighbourhood is the set of nodes around one hub node. A block of neighbourhoods has one row per
member, with its vector and the `hubs` it belongs to, so each vector is shuffled to a block only once.
"""

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    list_lengths,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tallyard.llm.vectors import to_padded_matrix

CANDIDATES_SCHEMA = "node long, neighbours array<long>, scores array<double>"

_PAIRS_PER_BATCH = 2**18
_MAX_BUFFERED_CANDIDATES = 2**21

Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


def local_join(neighbourhoods: pa.Table, k: int) -> pa.Table:
    """Run the NN-descent local join, returning each node's top `k` candidates above its `floor` score.

    Pairs in which neither member is fresh have already been compared and are skipped.
    """
    neighbourhoods = neighbourhoods.sort_by("node")
    nodes = neighbourhoods["node"].to_numpy()
    _, members, fresh = _group_by_hub(neighbourhoods)
    members = members[fresh.any(axis=1)]
    fresh = fresh[fresh.any(axis=1)]
    vectors = to_padded_matrix(neighbourhoods["vector"])
    thresholds = neighbourhoods["floor"].to_numpy()

    buffered, n_buffered = [_empty_candidates()], 0
    batch_size = max(1, _PAIRS_PER_BATCH // members.shape[1] ** 2)
    for start in range(0, len(members), batch_size):
        rows = members[start : start + batch_size]
        is_fresh = fresh[start : start + batch_size]
        member_vectors = vectors[rows]
        scores = member_vectors @ member_vectors.transpose(0, 2, 1).copy()
        is_candidate = (
            scores > np.where(rows >= 0, thresholds[rows], np.inf)[:, :, None]
        )
        is_candidate &= (is_fresh[:, :, None] | is_fresh[:, None]) & (rows >= 0)[
            :, None
        ]
        pair_indices = np.flatnonzero(is_candidate)
        src_pos, dst_pos = np.divmod(pair_indices, rows.shape[1])
        src = rows.ravel()[src_pos]
        dst = rows[src_pos // rows.shape[1], dst_pos]
        is_not_self = src != dst
        buffered.append(
            (
                src[is_not_self],
                dst[is_not_self],
                scores.ravel()[pair_indices[is_not_self]],
            )
        )
        n_buffered += len(pair_indices)
        if n_buffered > _MAX_BUFFERED_CANDIDATES + len(buffered[0][0]):
            buffered = [_top_k_candidates(buffered, k)]
            n_buffered = 0
    src, dst, scores = _top_k_candidates(buffered, k)
    offsets = run_offsets(src)
    return _build_candidates_table(
        nodes[src[offsets[:-1]]], offsets, nodes[dst], scores
    )


def expand_search(probes: pa.Table, neighbourhoods: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` candidates above its `floor` score among the members of its `hubs`.

    An unknown hub id maps to a pseudo-random hub in the block, which gives searches their entry points.
    """
    if not len(probes) or not len(neighbourhoods):
        empty_ids, _, empty_scores = _empty_candidates()
        return _build_candidates_table(
            empty_ids, np.zeros(1, int), empty_ids, empty_scores
        )
    neighbourhoods = neighbourhoods.sort_by("node")
    hubs, members, _ = _group_by_hub(neighbourhoods)
    dimension = max(
        list_lengths(table["vector"]).max() for table in (probes, neighbourhoods)
    )
    queries, vectors = (
        to_padded_matrix(table["vector"], dimension)
        for table in (probes, neighbourhoods)
    )

    probed_hubs = flatten_lists(probes["hubs"])
    hub_indices = np.searchsorted(hubs[:-1], probed_hubs)
    hub_indices = np.where(
        hubs[hub_indices] == probed_hubs, hub_indices, probed_hubs % len(hubs)
    )
    top_candidates, scores = [], []
    hubs_per_query = np.split(
        hub_indices, lengths_to_offsets(list_lengths(probes["hubs"]))[1:-1]
    )
    for query, threshold, query_hubs in zip(
        queries, probes["floor"].to_numpy(), hubs_per_query
    ):
        candidates = np.sort(members[query_hubs], axis=None)
        candidates = candidates[np.diff(candidates, prepend=-1) > 0]
        inner_products = vectors[candidates] @ query
        above_threshold = np.flatnonzero(inner_products > threshold)
        top_k = above_threshold[
            np.argsort(-inner_products[above_threshold], kind="stable")[:k]
        ]
        top_candidates.append(candidates[top_k])
        scores.append(inner_products[top_k])
    neighbours = neighbourhoods["node"].to_numpy()[np.concatenate(top_candidates)]
    offsets = lengths_to_offsets(np.array(list(map(len, top_candidates))))
    return _build_candidates_table(
        probes["node"].to_numpy(), offsets, neighbours, np.concatenate(scores)
    )


def merge_candidates(lists: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Merge candidates into each neighbour list and keep the top `k`. Only new entries are fresh."""
    lists = lists.sort_by("node")
    nodes = lists["node"].to_numpy()
    candidate_src = np.searchsorted(nodes, candidates["node"].to_numpy())
    existing_src = parent_indices(list_lengths(lists["neighbours"]))
    src = np.concatenate(
        [existing_src, np.repeat(candidate_src, list_lengths(candidates["neighbours"]))]
    )
    neighbours, scores = (
        np.concatenate([flatten_lists(lists[col]), flatten_lists(candidates[col])])
        for col in ("neighbours", "scores")
    )
    # Drop search entry points, which have no score yet.
    scored = np.flatnonzero(scores > -np.inf)
    dense_ids = np.unique(neighbours[scored], return_inverse=True)[1]
    top_k = scored[_top_k_indices(src[scored], dense_ids, scores[scored], k)]
    offsets = np.searchsorted(src[top_k], np.arange(len(nodes) + 1))
    return pa.table(
        {
            "node": lists["node"],
            "vector": lists["vector"],
            "neighbours": to_list_array(offsets, neighbours[top_k]),
            "scores": to_list_array(offsets, scores[top_k]),
            "fresh": to_list_array(offsets, top_k >= len(existing_src)),
        }
    )


def _group_by_hub(
    neighbourhoods: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hubs, a row of member indices per hub (padded with -1), and the fresh mask."""
    hubs = flatten_lists(neighbourhoods["hubs"])
    order = np.argsort(hubs, kind="stable")
    offsets = run_offsets(hubs[order])
    is_member = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
    members = np.full(is_member.shape, -1)
    fresh = np.zeros(is_member.shape, bool)
    members[is_member] = parent_indices(list_lengths(neighbourhoods["hubs"]))[order]
    fresh[is_member] = flatten_lists(neighbourhoods["fresh"])[order]
    return hubs[order[offsets[:-1]]], members, fresh


def _top_k_indices(
    src: np.ndarray, dst: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top `k` distinct edges for each `src` node.

    Duplicate edges keep their first occurrence, and ties are broken by the smallest `dst`. Scores
    are ranked in single precision so that each sort can use a single packed integer key.
    """
    edge_keys = src << 32 | dst
    order = np.argsort(edge_keys)
    distinct = np.minimum.reduceat(order, run_offsets(edge_keys[order])[:-1])
    with np.errstate(over="ignore"):
        score_bits = (
            (scores[distinct].astype(np.float32) + 0).view(np.int32).astype(np.int64)
        )
    descending_key = np.where(
        score_bits < 0, score_bits + 2**32, 2**31 - 1 - score_bits
    )
    ranked = distinct[np.argsort(src[distinct] << 32 | descending_key, kind="stable")]
    return ranked[concat_ranges(0, np.diff(run_offsets(src[ranked]))) < k]


def _top_k_candidates(batches: list[Candidates], k: int) -> Candidates:
    src, dst, scores = map(np.concatenate, zip(*batches))
    top_k = _top_k_indices(src, dst, scores, k)
    return src[top_k], dst[top_k], scores[top_k]


def _empty_candidates() -> Candidates:
    return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)


def _build_candidates_table(
    nodes: np.ndarray, offsets: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
) -> pa.Table:
    list_columns = {
        "neighbours": to_list_array(offsets, neighbours),
        "scores": to_list_array(offsets, scores),
    }
    return pa.table({"node": nodes, **list_columns})
