"""Builders for GeoPackage geometries and files."""

import sqlite3
import struct
from contextlib import closing
from pathlib import Path


def box(west, south, east, north) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def encode_geometry(*polygons, order: str = "<", envelope: int = 0) -> bytes:
    """Encode a GeoPackage geometry: a Polygon for one list of rings, otherwise a MultiPolygon."""

    def pack_wkb_header(geometry_type: int, count: int) -> bytes:
        return struct.pack(f"{order}BII", order == "<", geometry_type, count)

    def pack_ring(points) -> bytes:
        coords = [coord for point in points for coord in point]
        return struct.pack(f"{order}I{len(coords)}d", len(points), *coords)

    body = b"".join(
        pack_wkb_header(3, len(rings)) + b"".join(map(pack_ring, rings))
        for rings in polygons
    )
    flags = envelope << 1 | (order == "<")
    gpkg_header = b"GP" + bytes([0, flags]) + bytes(4 + (0, 32, 48, 48, 64)[envelope])
    return gpkg_header + (
        body if len(polygons) == 1 else pack_wkb_header(6, len(polygons)) + body
    )


def write_geopackage(path: Path, features) -> str:
    """Write (fid, postcode, inhabitants, geometry) rows to a table that also has an unused column."""
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            "CREATE TABLE postcode6 (fid INTEGER PRIMARY KEY, geom BLOB, aantal_woningen INTEGER,"
            " postcode6 TEXT, aantal_inwoners INTEGER)"
        )
        connection.executemany(
            "INSERT INTO postcode6 (fid, postcode6, aantal_inwoners, geom) VALUES (?, ?, ?, ?)",
            features,
        )
    return str(path)
