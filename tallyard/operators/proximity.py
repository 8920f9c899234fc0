"""Grid-based spatial join of points to the sites within a fixed radius."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tallyard.operators.joins import join_null_safe
from tallyard.scratch import materialize

POINTS_PER_SLICE = 256

_CELL_KEYS = ["cell_x", "cell_y"]


def join_within_radius(
    points: DataFrame,
    sites: DataFrame,
    radius: float,
    points_per_slice: int = POINTS_PER_SLICE,
) -> DataFrame:
    """Return all pairs of `point` and `site` structs whose `distance` is less than `radius`.

    Both inputs need `x` and `y` columns. Grid cells are one radius wide, and each site is
    replicated to its 3x3 cell neighbourhood. To limit skew, the points in a dense cell are salted
    into slices and the sites are replicated to every slice.
    """
    cell_cols = [
        floor(col(axis) / radius).alias(name) for axis, name in zip("xy", _CELL_KEYS)
    ]
    binned_points = points.dropna(subset=["x", "y"]).select(
        struct("*").alias("point"), *cell_cols
    )
    n_slices = ceil(count("*") / points_per_slice).alias("n_slices")
    slice_counts = materialize(
        binned_points.groupBy(*_CELL_KEYS).agg(n_slices), "cells"
    )
    salted_points = join_null_safe(
        binned_points, slice_counts, _CELL_KEYS, "inner"
    ).withColumn("slice", pmod(xxhash64("point"), col("n_slices")))

    replicated_sites = sites.dropna(subset=["x", "y"]).select(
        struct("*").alias("site"), *cell_cols
    )
    for name in _CELL_KEYS:
        replicated_sites = replicated_sites.withColumn(
            name, explode(sequence(col(name) - 1, col(name) + 1))
        )
    replicated_sites = replicated_sites.join(slice_counts, _CELL_KEYS).withColumn(
        "slice", explode(sequence(lit(0), col("n_slices") - 1))
    )

    dx, dy = (col(f"point.{axis}") - col(f"site.{axis}") for axis in "xy")
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it could
    # otherwise broadcast the sites.
    pairs = salted_points.join(replicated_sites.hint("merge"), [*_CELL_KEYS, "slice"])
    distance = sqrt(dx * dx + dy * dy)
    return pairs.filter(distance < radius).select(
        "point", "site", distance.alias("distance")
    )
