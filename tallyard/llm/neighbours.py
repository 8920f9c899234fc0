"""Approximate nearest-neighbour search by inner product, using greedy search on an NN-descent graph.

NN-descent (Dong, Charikar and Li) refines a random graph by comparing each node's neighbours with
each other. A single graph covers all vectors and is hash-partitioned into blocks of bounded size.
Each build or search iteration is a join, which is materialized before the next one starts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallyard.llm.neighbour_lists import (
    CANDIDATES_SCHEMA,
    merge_candidates,
    expand_search,
    local_join,
)
from tallyard.llm.skew import lookup_join, salted_join
from tallyard.llm.vectors import deduplicate_vectors
from tallyard.operators.tables import union_all
from tallyard.scratch import materialize

# Approximate number of vector components per block. Its neighbourhoods hold up to 64 times as many.
BLOCK_COMPONENTS = 2**19
PROBES_PER_TASK = 100_000
_LEAF_NODES = 256
_LONG_RANGE_EDGES = 4
_ENTRY_POINTS = 8
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class NeighbourGraph:
    """A materialized graph with one node per distinct vector, identified by its smallest vec_id."""

    lists: DataFrame
    long_links: DataFrame
    copies: DataFrame
    max_results: int
    degree: int
    n_blocks: int
    block_nodes: int


def build_graph(
    embeddings: DataFrame,
    max_results: int = 20,
    degree: int = 32,
    convergence_threshold: float = 0.1,
    block_components: int = BLOCK_COMPONENTS,
) -> NeighbourGraph:
    """Index the valid rows of `embeddings` (vec_id, embedding) for up to `max_results` results per query.

    Each node keeps `degree` neighbours. NN-descent stops when the fraction of edges replaced in an
    iteration is at most `convergence_threshold`.

    Vectors that are null or zero, or contain null or non-finite components, are excluded, and
    shorter vectors are zero-padded. Rows with null ids are dropped, duplicate ids keep the greatest
    vector, and other columns are ignored.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    # Further duplicates of a vector lose every tie-break, even if the query's own id is among those kept.
    retained = (
        _get_valid_vectors(embeddings)
        .withColumn("nth", row_number)
        .where(col("nth") <= max_results + 1)
    )
    id_aggs = [F.min("vec_id").alias("node"), collect_list("vec_id").alias("ids")]
    nodes = materialize(retained.groupBy("vector").agg(*id_aggs), "nodes")
    n_nodes, dimension = nodes.agg(count("*"), F.max(size("vector"))).first()
    block_nodes = ceil(block_components / (dimension or 1))
    n_blocks = _choose_block_count(nodes, n_nodes, block_nodes)

    def run_descent_step(lists: DataFrame, members: DataFrame) -> DataFrame:
        blocks = _build_neighbourhoods(members, lists, n_blocks).groupBy("block")
        candidates = blocks.applyInArrow(
            lambda block: local_join(block, degree), CANDIDATES_SCHEMA
        )
        return _update_neighbour_lists(lists, candidates, degree, n_blocks)

    lists = run_descent_step(
        _init_neighbour_lists(nodes, array()), _assign_random_leaves(nodes, n_nodes)
    )
    long_range_edges = (
        _explode_edges(lists).where(col("place") < _LONG_RANGE_EDGES).drop("place")
    )
    while _count_fresh(lists) > convergence_threshold * degree * n_nodes:
        lists = run_descent_step(lists, _add_reverse_neighbours(lists, degree))
    duplicates = nodes.where(size("ids") > 1).select("node", "ids")
    return NeighbourGraph(
        lists, long_range_edges, duplicates, max_results, degree, n_blocks, block_nodes
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 192,
    visits_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Find `k` approximate nearest neighbours for each of `queries` (vec_id, embedding), excluding its own id.

    Each query starts from its own node, if it has one, and from a few pseudo-random entry points
    seeded by its id. It keeps the `beam_width` best nodes seen so far and expands them until no new
    nodes enter the beam. The search follows neighbours, reverse neighbours and a few long-range
    edges from the initial random graph, which connect clusters. A wider beam improves recall,
    especially on unclustered data.

    The result has `query_id`, a 1-based `rank`, `vec_id` and `score`, the inner product in double
    precision. Ties are broken by the smaller vec_id. Queries are validated as in `build_graph`.
    """
    if k > min(graph.max_results, beam_width - 1):
        raise ValueError("k must be below beam, and at most the graph's max_results")
    entry_points = array(
        "node", *[xxhash64("node", lit(i)) for i in range(_ENTRY_POINTS)]
    )
    valid_queries = _get_valid_vectors(queries).withColumnRenamed("vec_id", "node")
    beams = materialize(_init_neighbour_lists(valid_queries, entry_points), "beams")

    self_loops = graph.lists.select(
        col("node").alias("hub"), "node", lit(True).alias("fresh")
    )
    members = union_all(
        [
            _add_reverse_neighbours(graph.lists, graph.degree),
            graph.long_links,
            self_loops,
        ]
    )
    neighbourhoods = _build_neighbourhoods(
        members, graph.lists, graph.n_blocks
    ).persist()
    finished = [beams.limit(0)]
    is_active = array_contains("fresh", True)
    try:
        neighbourhoods.count()
        while n_active := beams.count():
            probes = _build_probes(beams, graph.n_blocks)
            cogroups = _cogroup_probes(
                probes, neighbourhoods, graph.n_blocks, n_active, visits_per_task
            )
            candidates = union_all(
                cogroup.applyInArrow(
                    lambda left, right: expand_search(left, right, beam_width),
                    CANDIDATES_SCHEMA,
                )
                for cogroup in cogroups
            )
            # A query can receive a full neighbourhood of candidates for each node in its beam.
            per_block = ceil(graph.block_nodes * graph.degree / beam_width / 4)
            beams = _update_neighbour_lists(
                beams,
                candidates,
                beam_width,
                _choose_block_count(beams, n_active, per_block),
            )
            finished.append(beams.where(~is_active))
            beams = beams.where(is_active)
    finally:
        neighbourhoods.unpersist()
    return _rank_results(union_all(finished), graph.copies, k)


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return deduplicate_vectors(embeddings).where("vector is not null")


def _choose_block_count(df: DataFrame, n_rows: int, rows_per_block: int) -> int:
    """Choose a block count that bounds the block size and balances the load across cores."""
    n_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, 1 + n_rows // _LEAF_NODES
    )
    return n_cores * max(1, ceil(n_rows / rows_per_block / n_cores))


def _block_id(node: Column | str, n_blocks: int) -> Column:
    return pmod(xxhash64(node), lit(n_blocks)).cast("int")


def _group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    return df.repartitionById(n_blocks, "block").groupBy("block")


def _score_threshold() -> Column:
    """Return the score a candidate must exceed: the list's minimum if it is full, otherwise -inf."""
    return (
        when(col("is_full"), array_min("scores"))
        .otherwise(float("-inf"))
        .alias("floor")
    )


def _init_neighbour_lists(nodes: DataFrame, entry_points: Column) -> DataFrame:
    return nodes.select(
        "node",
        "vector",
        entry_points.cast("array<long>").alias("neighbours"),
        array_repeat(lit(float("-inf")), size(entry_points)).alias("scores"),
        array_repeat(lit(True), size(entry_points)).alias("fresh"),
        lit(False).alias("is_full"),
    )


def _assign_random_leaves(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Seed the neighbourhoods with two independent hash partitionings that together connect all nodes."""
    n_leaves = max(1, ceil(n_nodes / _LEAF_NODES))
    replicated = nodes.select("node", explode(lit([0, 1])).alias("deal"))
    hub = 2 * pmod(xxhash64("node", "deal"), lit(n_leaves)) + col("deal")
    return replicated.select(hub.alias("hub"), "node", lit(True).alias("fresh"))


def _explode_edges(lists: DataFrame) -> DataFrame:
    exploded = posexplode("neighbours").alias("place", "node")
    edges = lists.select(col("node").alias("hub"), exploded, "fresh")
    return edges.withColumn("fresh", col("fresh")[col("place")])


def _add_reverse_neighbours(lists: DataFrame, degree: int) -> DataFrame:
    """Return each hub's neighbours plus the `degree` reverse neighbours that rank it highest."""
    edges = _explode_edges(lists)
    reverse_edges = edges.select(
        col("node").alias("hub"), "place", col("hub").alias("node"), "fresh"
    )
    row_number = F.row_number().over(
        Window.partitionBy("hub").orderBy("place", F.hash("hub", "node"))
    )
    sampled = (
        reverse_edges.withColumn("nth", row_number)
        .where(col("nth") <= degree)
        .drop("nth")
    )
    return edges.unionByName(sampled).drop("place")


def _build_neighbourhoods(
    members: DataFrame, lists: DataFrame, n_blocks: int
) -> DataFrame:
    """Shuffle each member's vector to the blocks that contain its hubs."""
    block_members = members.groupBy(
        "node", _block_id("hub", n_blocks).alias("block")
    ).agg(collect_list("hub").alias("hubs"), collect_list("fresh").alias("fresh"))
    with_vectors = block_members.join(
        lists.select("node", "vector", _score_threshold()), "node"
    )
    return with_vectors.repartitionById(n_blocks, "block")


def _build_probes(beams: DataFrame, n_blocks: int) -> DataFrame:
    """Return one row per query and block in which the query has fresh nodes to expand."""
    frontier = F.filter("neighbours", lambda _, i: col("fresh")[i]).alias("frontier")
    blocks = array_distinct(transform("frontier", lambda hub: _block_id(hub, n_blocks)))
    probes = beams.select("node", "vector", _score_threshold(), frontier)
    hubs = F.filter("frontier", lambda hub: _block_id(hub, n_blocks) == col("block"))
    return (
        probes.withColumn("block", explode(blocks))
        .withColumn("hubs", hubs)
        .drop("frontier")
    )


def _cogroup_probes(
    probes: DataFrame,
    neighbourhoods: DataFrame,
    n_blocks: int,
    n_queries: int,
    probes_per_task: int,
) -> Iterator[PandasCogroupedOps]:
    """Cogroup probes with their blocks. Skewed blocks are salted and replicated across several tasks."""
    if n_queries > probes_per_task:
        replica_counts = probes.groupBy("block").agg(
            F.ceil(count("*") / probes_per_task).alias("n_copies")
        )
        skewed_blocks = materialize(
            replica_counts.where("n_copies > 1"), "crowded-blocks"
        )
        probes = lookup_join(probes, skewed_blocks, ["block"], "node")
        salted_probes = probes.withColumn("copy", pmod(F.hash("node"), col("n_copies")))
        salts = explode(sequence(lit(0), col("n_copies") - 1))
        replicated = (
            neighbourhoods.join(skewed_blocks, "block")
            .withColumn("copy", salts)
            .drop("n_copies")
        )
        salted_probes = salted_probes.where("copy is not null").drop("n_copies")
        yield salted_probes.groupBy("block", "copy").cogroup(
            replicated.groupBy("block", "copy")
        )
        probes = probes.where("n_copies is null")
    yield _group_by_block(probes, n_blocks).cogroup(neighbourhoods.groupBy("block"))


def _update_neighbour_lists(
    lists: DataFrame, candidates: DataFrame, k: int, n_blocks: int
) -> DataFrame:
    list_groups, candidate_groups = (
        _group_by_block(df.withColumn("block", _block_id("node", n_blocks)), n_blocks)
        for df in (lists, candidates)
    )
    vector_type = lists.schema["vector"].dataType.simpleString()
    schema = f"{CANDIDATES_SCHEMA}, fresh array<boolean>, vector {vector_type}"
    merged = list_groups.cogroup(candidate_groups).applyInArrow(
        lambda old, new: merge_candidates(old, new, k), schema
    )
    return _materialize_step(merged.withColumn("is_full", size("scores") == k))


def _materialize_step(lists: DataFrame) -> DataFrame:
    """Materialize an iteration and delete its shuffle files, which Spark otherwise keeps until GC."""
    conf = lists.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(lists, "neighbours")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _count_fresh(lists: DataFrame) -> int:
    return lists.agg(F.sum(size(array_remove("fresh", False)))).first()[0] or 0


def _rank_results(beams: DataFrame, duplicates: DataFrame, k: int) -> DataFrame:
    # Lists are sorted in single precision, so re-rank more than k candidates.
    top_entries = F.slice(arrays_zip("neighbours", "scores"), 1, 2 * k + 1)
    candidates = beams.select(
        col("node").alias("query_id"), inline(top_entries).alias("node", "score")
    )
    candidates = salted_join(candidates, duplicates, ["node"], "query_id")
    candidates = candidates.withColumn(
        "vec_id", explode(coalesce("ids", array("node")))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = (
        candidates.where("vec_id != query_id")
        .withColumn("rank", rank)
        .where(col("rank") <= k)
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
