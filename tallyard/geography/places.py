"""Geocode votes using the postcode in the polling station label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    flatten,
    inline_outer,
    isnotnull,
    min_by,
    posexplode_outer,
    size,
    struct,
    transform,
)

from tallyard.functions.columns import with_pushdown_barrier
from tallyard.functions.geometry import parse_polygons
from tallyard.functions.numeric import null_to_zero, sum_or_zero
from tallyard.functions.text import extract_station_postcode
from tallyard.warehouse.tables import compute_shape_metrics


def measure_postcodes(shapes_df: DataFrame) -> DataFrame:
    """Compute shape metrics per postcode, deduplicating features by keeping the lowest `fid`."""
    metrics_df = compute_shape_metrics(shapes_df.filter(isnotnull("postcode6")))
    metric_cols = [
        column for column in metrics_df.columns if column not in ("fid", "postcode")
    ]
    return metrics_df.groupBy("postcode").agg(
        *[min_by(c, "fid").alias(c) for c in metric_cols]
    )


def aggregate_postcode_votes(staged_df: DataFrame, key: str) -> DataFrame:
    """Sum votes by station postcode and `key`, pre-aggregating to avoid parsing labels per row."""
    return (
        staged_df.groupBy("bureau", key)
        .agg(F.sum("votes").alias("votes"))
        .withColumn(
            "postcode", with_pushdown_barrier(extract_station_postcode("bureau"))
        )
        .groupBy("postcode", key)
        .agg(sum_or_zero("votes").alias("votes"))
    )


def get_station_postcodes(staged_df: DataFrame) -> DataFrame:
    """Return the distinct postcodes that have a polling station."""
    labels_df = staged_df.select("bureau").distinct()
    return labels_df.select(
        with_pushdown_barrier(extract_station_postcode("bureau")).alias("postcode")
    ).distinct()


def geocode_votes(staged_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Sum votes by postcode and party, and left join the postcode's shape metrics."""
    return aggregate_postcode_votes(staged_df, "party_id").join(
        measure_postcodes(shapes_df), "postcode", "left"
    )


def explode_shape_points(shapes_df: DataFrame) -> DataFrame:
    """Explode geometries into one row per point, with 1-based polygon, ring and point indices.

    A feature without points yields one row with all three indices set to 0.
    """

    def index_rings(polygon: Column, polygon_idx: Column) -> Column:
        return transform(
            polygon,
            lambda points, ring_idx: struct(
                polygon_idx.alias("polygon_nr"),
                ring_idx.alias("ring_nr"),
                points.alias("points"),
            ),
        )

    attribute_cols = [column for column in shapes_df.columns if column != "geom"]
    rings = flatten(transform("polygons", index_rings))
    index_cols = [
        null_to_zero(col(c) + 1).alias(c) for c in ("polygon_nr", "ring_nr", "point_nr")
    ]
    return (
        shapes_df.select(*attribute_cols, parse_polygons("geom").alias("polygons"))
        .select(
            *attribute_cols,
            inline_outer(F.filter(rings, lambda r: size(r["points"]) > 0))
        )
        .select("*", posexplode_outer("points").alias("point_nr", "point"))
        .select(*attribute_cols, *index_cols, "point.x", "point.y")
    )
