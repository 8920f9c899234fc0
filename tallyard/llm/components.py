"""Distributed connected components, computed without collecting the graph to the driver.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond")
converge in a polylogarithmic number of iterations. Each task also contracts the edges in its
partition, which eliminates most of those iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from tallyard.llm.skew import with_salted_group_aggregates
from tallyard.operators.regions import find_connected_components
from tallyard.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_CONTRACTION = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node id in its component.

    `edges` has two long columns. Edges are undirected and may contain duplicates.
    """
    edges = materialize(edges.toDF("node", "root"), "links")
    while True:
        # Larger partitions allow more local contraction.
        n_partitions = 1 + edges.count() // edges_per_contraction
        edges = _contract_edges(
            edges.distinct().coalesce(n_partitions), edges_per_contraction
        )
        if _find_non_star_nodes(edges).coalesce(n_partitions).isEmpty():
            return edges
        edges = _small_star(_large_star(edges))


def compute_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest with an edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[find_connected_components(len(nodes), endpoints.reshape(2, -1).T)]
    return nodes[nodes != roots], roots[nodes != roots]


def _contract_edges(edges: DataFrame, batch_size: int) -> DataFrame:
    def build_stars(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.concat_batches(buffered).columns
        )
        return pa.record_batch(
            list(compute_spanning_stars(*endpoints)), names=["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, n_buffered = [], 0
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                buffered.append(batch[start : start + batch_size])
                n_buffered += len(buffered[-1])
                if n_buffered >= batch_size:
                    yield build_stars(buffered)
                    buffered, n_buffered = [], 0
        if buffered:
            yield build_stars(buffered)

    return materialize(edges.mapInArrow(contract_partition, EDGE_SCHEMA), "links")


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots or are both leaf and root. A star forest has none."""
    leaves = edges.select("node", lit(True).alias("is_leaf"))
    endpoints = leaves.union(edges.select("root", lit(False)))
    flagged = endpoints.groupBy("node").agg(
        (F.max("is_leaf") & (count("*") > 1)).alias("is_inner")
    )
    return flagged.filter("is_inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = _with_min_root(edges.union(edges.select("root", "node")))
    new_edges = neighbours.filter("root > node").select("root", least("node", "least"))
    return materialize(new_edges.toDF("node", "root"), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return materialize(
        _with_min_root(edges).select(src, "least").toDF("node", "root"), "links"
    )


def _with_min_root(edges: DataFrame) -> DataFrame:
    return with_salted_group_aggregates(edges, "node", "root", least=F.min("root"))
