"""Exact 2D nearest-neighbour distances without a cross join.

Sites are packed into fixed-size tiles, which are recursively packed into larger ones to form an
R-tree (sort-tile-recursive packing, after Leutenegger, Lopez and Edgington). Dense areas get many
small tiles, which avoids skew. Points descend the tree with one equi-join per level. The distance
to any site is an upper bound on a point's result, so tiles beyond that distance are pruned. This
leaves two or three tiles per level, regardless of the number of sites.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    transform,
    when,
)

from tallyard.functions.numeric import floor_divide
from tallyard.scratch import materialize

SITES_PER_TILE = 32
TILE_FANOUT = 16


def compute_nearest_distance(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Replace each point's `x` and `y` with its `distance` to the nearest site.

    Both tables have coordinates `x` and `y`, and the other columns of `points` must form a unique
    key. The distance is null for a point without coordinates, or if there are no sites.
    """
    *_, leaf_pairs = iter_candidate_pairs(points, sites)
    return leaf_pairs.groupBy(*_get_key_columns(points)).agg(
        sqrt(F.min("to_site")).alias("distance")
    )


def iter_candidate_pairs(points: DataFrame, sites: DataFrame) -> Iterator[DataFrame]:
    """Yield the candidate (point, tile or site) pairs for each tree level, from the root down."""
    x, y = col("x"), col("y")
    squared_distances = {
        "to_site": _squared_distance(x - col("site.x"), y - col("site.y")),
        "to_box": _squared_distance(
            _offset_from_interval(x, "west", "east"),
            _offset_from_interval(y, "south", "north"),
        ),
    }
    upper_bound = F.min("to_site").over(Window.partitionBy(*_get_key_columns(points)))
    frontier = points.withColumn(
        "parent", when(isnotnull(x + y), lit(0).cast("bigint"))
    )
    for level in reversed(_build_tree_levels(sites)):
        pairs = frontier.join(level, "parent", "left").withColumns(squared_distances)
        yield pairs
        within_bound = pairs.withColumn("bound", upper_bound).filter(
            "to_box <= bound OR bound IS NULL"
        )
        frontier = within_bound.select(*points.columns, col("tile").alias("parent"))


def _build_tree_levels(sites: DataFrame) -> list[DataFrame]:
    """Build the levels, leaves first. Each node has a bounding box, one `site` and a `parent`."""
    x, y = col("x"), col("y")
    sites = materialize(sites.select(x, y).dropna().distinct(), "sites")
    box_cols = {"site": struct(x, y), "west": x, "east": x, "south": y, "north": y}
    boxes = sites.withColumns({"tile": lit(None).cast("bigint"), **box_cols}).drop(
        "x", "y"
    )
    levels, tile_size = [], SITES_PER_TILE
    while (n_boxes := boxes.count()) > tile_size:
        levels.append(materialize(_pack_tiles(boxes, n_boxes, tile_size), "tiles"))
        tile_size = TILE_FANOUT
        boxes = (
            levels[-1]
            .groupBy(col("parent").alias("tile"))
            .agg(*_bounding_box_aggregates())
        )
    return [
        *levels,
        materialize(boxes.withColumn("parent", lit(0).cast("bigint")), "tiles"),
    ]


def _pack_tiles(boxes: DataFrame, n_boxes: int, tile_size: int) -> DataFrame:
    """Range-partition boxes into vertical strips, then split each into tiles, south to north."""
    return (
        boxes.repartitionByRange(math.ceil(math.sqrt(n_boxes / tile_size)), "site")
        .sortWithinPartitions("site.y", "site.x")
        .withColumn("parent", floor_divide(monotonically_increasing_id(), tile_size))
    )


def _bounding_box_aggregates() -> list[Column]:
    """Aggregate a tile's bounding box and its most central site, which gives the best bounds."""
    west = F.min("west")
    east = F.max("east")
    south = F.min("south")
    north = F.max("north")

    def with_centre_offset(site: Column) -> Column:
        offset = _squared_distance(
            site["x"] - (west + east) / 2, site["y"] - (south + north) / 2
        )
        return struct(offset.alias("offset"), site.alias("site"))

    central_site = array_min(transform(collect_list("site"), with_centre_offset))[
        "site"
    ]
    box_cols = {
        "site": central_site,
        "west": west,
        "east": east,
        "south": south,
        "north": north,
    }
    return [expr.alias(name) for name, expr in box_cols.items()]


def _get_key_columns(points: DataFrame) -> list[str]:
    return [column for column in points.columns if column not in ("x", "y")]


def _offset_from_interval(value: Column, lower_col: str, upper_col: str) -> Column:
    return value - least(greatest(value, lower_col), upper_col)


def _squared_distance(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy
