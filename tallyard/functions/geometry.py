"""Coordinates, area and centroid of GeoPackage polygons in a planar coordinate system.

Spark cannot decode doubles from a binary column, so these are Arrow UDFs. Python only loops over
the headers; the points of each batch are processed as a single vectorized array.
"""

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Constants from the GeoPackage and well-known binary (WKB) formats: header size, envelope size by
# indicator, geometry type codes, and byte order by marker.
_HEADER_BYTES = 8
_ENVELOPE_BYTES = (0, 32, 48, 48, 64)
_POLYGON, _MULTIPOLYGON = 3, 6
_BYTE_ORDERS = (">", "<")

Polygon = list[np.ndarray]


def parse_polygons(geometry: Column | str) -> Column:
    """Parse a geometry into nested arrays of polygons, rings and points, in stored order.

    Null, empty and malformed geometries yield no polygons.
    """
    return arrow_udf(
        _decode_geometries, "array<array<array<struct<x:double,y:double>>>>"
    )(geometry)


def area_and_centroid(geometry: Column | str) -> Column:
    """Return a struct of `area` (excluding holes) and centroid `x`, `y` (null if the area is 0)."""
    return arrow_udf(_measure_geometries, "struct<area:double,x:double,y:double>")(
        geometry
    )


def _read_header(blob: bytes, offset: int) -> tuple[str, int, int]:
    byte_order = _BYTE_ORDERS[blob[offset]]
    return byte_order, *struct.unpack_from(byte_order + "II", blob, offset + 1)


def _read_polygon(blob: bytes, offset: int) -> tuple[Polygon, int]:
    byte_order, geometry_type, n_rings = _read_header(blob, offset)
    if geometry_type != _POLYGON:
        raise ValueError(
            f"geometry type {geometry_type} is not a two-dimensional polygon"
        )
    offset += 9
    rings = []
    for _ in range(n_rings):
        (n_points,) = struct.unpack_from(byte_order + "I", blob, offset)
        rings.append(np.frombuffer(blob, byte_order + "f8", 2 * n_points, offset + 4))
        offset += 4 + rings[-1].nbytes
    return rings, offset


def _read_geometry(blob: bytes | None) -> list[Polygon]:
    if blob is None or not blob.startswith(b"GP"):
        return []
    try:
        offset = _HEADER_BYTES + _ENVELOPE_BYTES[blob[3] >> 1 & 7]
        _, geometry_type, n_polygons = _read_header(blob, offset)
        if geometry_type != _MULTIPOLYGON:
            return [_read_polygon(blob, offset)[0]]
        polygons, offset = [], offset + 9
        for _ in range(n_polygons):
            polygon, offset = _read_polygon(blob, offset)
            polygons.append(polygon)
        return polygons
    except (IndexError, ValueError, struct.error):
        return []


def _to_list_array(values: pa.Array, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def _decode_geometries(blobs: pa.Array) -> pa.Array:
    geometries = [_read_geometry(blob) for blob in blobs.to_pylist()]
    polygons = [polygon for geometry in geometries for polygon in geometry]
    rings = [ring for polygon in polygons for ring in polygon]
    coords = np.concatenate([np.empty(0), *rings])
    points = pa.StructArray.from_arrays([coords[0::2], coords[1::2]], ["x", "y"])
    ring_array = _to_list_array(points, [len(ring) // 2 for ring in rings])
    return _to_list_array(
        _to_list_array(ring_array, list(map(len, polygons))), list(map(len, geometries))
    )


def _measure_geometries(blobs: pa.Array) -> pa.Array:
    geometries = _decode_geometries(blobs)
    polygons = geometries.values
    ring_area, ring_x, ring_y = _measure_rings(polygons.values)

    polygon_idx = polygons.value_parent_indices().to_numpy()
    geometry_idx = geometries.value_parent_indices().to_numpy()[polygon_idx]
    is_exterior = polygons.offsets.to_numpy()[polygon_idx] == np.arange(
        len(polygon_idx)
    )
    signed_area = np.where(is_exterior, ring_area, -ring_area)

    def sum_by_geometry(values: np.ndarray) -> np.ndarray:
        return np.bincount(geometry_idx, values, len(geometries)).astype(float)

    def compute_centroid(ring_centroids: np.ndarray) -> pa.Array:
        # Work relative to the first ring so the centroid of a polygon without holes stays exact.
        origin = sum_by_geometry(
            np.where(np.diff(geometry_idx, prepend=-1) > 0, ring_centroids, 0)
        )
        moment = sum_by_geometry(signed_area * (ring_centroids - origin[geometry_idx]))
        return pa.array(origin + moment / np.where(area == 0, 1, area), mask=area == 0)

    area = sum_by_geometry(signed_area)
    area[~np.isfinite(area)] = 0
    return pa.StructArray.from_arrays(
        [area, compute_centroid(ring_x), compute_centroid(ring_y)], ["area", "x", "y"]
    )


def _measure_rings(rings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the unsigned area and centroid of each closed ring with the shoelace formula.

    Points are translated relative to their ring's first point. This avoids precision loss on large
    coordinates and makes the cross product between consecutive rings zero.
    """
    ring_idx = rings.value_parent_indices().to_numpy()
    points = np.array([rings.values.field(axis).to_numpy() for axis in "xy"])
    origin = np.zeros((2, len(rings)))
    origin[:, ring_idx] = points[:, rings.offsets.to_numpy()[ring_idx]]
    vertices = points - origin[:, ring_idx]
    next_vertices = np.roll(vertices, -1, axis=1)
    cross = vertices[0] * next_vertices[1] - next_vertices[0] * vertices[1]
    twice_area = np.bincount(ring_idx, cross, len(rings))
    moments = np.array(
        [
            np.bincount(ring_idx, axis * cross, len(rings))
            for axis in vertices + next_vertices
        ]
    )
    x, y = origin + moments / np.where(twice_area == 0, 1, 3 * twice_area)
    return np.abs(twice_area) / 2, x, y
