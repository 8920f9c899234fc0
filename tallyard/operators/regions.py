"""Connected-component labelling of same-label cells on a square grid.

The grid is partitioned into square tiles, each processed by one task. A region that does not
touch its tile's boundary is finished. The other regions are reduced to their boundary cells and
passed to the next level, where tiles are several times wider. A task's input is therefore bounded
by tile geometry rather than region size, and the number of shuffles is logarithmic in grid width.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from tallyard.scratch import materialize

# Tiles start 2^8 cells wide and grow by a factor of 2^3 at each level.
INITIAL_TILE_BITS = 8
TILE_GROWTH_BITS = 3

# Each row is a representative cell of a region, which is identified by (first_x, first_y).
# A region's total size and weight are the sums over its rows.
_REGION_SCHEMA = (
    "x bigint, y bigint, label int, first_x bigint, first_y bigint, "
    "size bigint, weight bigint, finished boolean"
)


def find_connected_regions(
    cells: DataFrame, first_tile_bits: int = INITIAL_TILE_BITS
) -> DataFrame:
    """Return one row per maximal 4-connected region of cells with the same `label`.

    `cells` must be unique on integer `x` and `y`, with an integer `label` and `weight`. The result
    has the region's first cell (ordered by x, then y), `label`, `size` and total `weight`.
    """
    cells = materialize(cells.select("x", "y", "label", "weight"), "cells")
    bounds = cells.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    min_x, min_y, max_x, max_y = (bound or 0 for bound in bounds)
    grid_bits = max(max_x - min_x, max_y - min_y).bit_length()

    x = col("x").cast("bigint") - min_x
    y = col("y").cast("bigint") - min_y
    pending = cells.withColumns(
        {
            "x": x,
            "y": y,
            "first_x": x,
            "first_y": y,
            "size": lit(1).cast("bigint"),
            "finished": lit(False),
        }
    )
    finished = pending.limit(0)
    tile_bits = first_tile_bits
    while tile_bits < grid_bits:
        merged = materialize(_merge_tiles(pending, tile_bits), "regions")
        finished = finished.unionByName(merged.where("finished"))
        pending = merged.where("not finished")
        tile_bits += TILE_GROWTH_BITS

    regions = finished.unionByName(_merge_tiles(pending, tile_bits)).where(
        col("size") > 0
    )
    return regions.select(
        (col("first_x") + min_x).cast("int").alias("x"),
        (col("first_y") + min_y).cast("int").alias("y"),
        "label",
        "size",
        "weight",
    )


def _merge_tiles(df: DataFrame, tile_bits: int) -> DataFrame:
    def merge_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _merge_regions_in_tile(tile, width=1 << tile_bits)

    tiles = df.groupBy(shiftright("x", tile_bits), shiftright("y", tile_bits))
    return tiles.applyInPandas(merge_tile, _REGION_SCHEMA)


def _merge_regions_in_tile(tile: pd.DataFrame, width: int) -> pd.DataFrame:
    """Merge adjacent same-label regions, keeping boundary cells and one representative each."""
    first_cells, node_ids = np.unique(
        tile[["first_x", "first_y"]].to_numpy(), axis=0, return_inverse=True
    )
    cells = tile[["x", "y", "label"]].assign(piece=node_ids)
    neighbours = pd.concat([cells.assign(x=cells.x + 1), cells.assign(y=cells.y + 1)])
    edges = cells.merge(neighbours, on=["x", "y", "label"])[
        ["piece_x", "piece_y"]
    ].to_numpy()
    region_ids = find_connected_components(len(first_cells), edges)[node_ids]

    is_representative = ~pd.Series(region_ids).duplicated()
    on_boundary = (tile.x % width).isin([0, width - 1]) | (tile.y % width).isin(
        [0, width - 1]
    )
    merged = tile.assign(
        first_x=first_cells[region_ids, 0],
        first_y=first_cells[region_ids, 1],
        size=tile["size"].groupby(region_ids).transform("sum") * is_representative,
        weight=tile["weight"].groupby(region_ids).transform("sum") * is_representative,
        finished=~on_boundary.groupby(region_ids).transform("any"),
    )
    return merged[is_representative | on_boundary]


def find_connected_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, using hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while (parent[edges[:, 0]] != parent[edges[:, 1]]).any():
        edge_roots = parent[edges]
        np.minimum.at(parent, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
