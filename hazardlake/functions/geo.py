"""Great-circle distance and the 3-D grid cells that block radius joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres for all distances.
EARTH_RADIUS_M = 6_371_008.8
# Largest possible great-circle distance (half the circumference).
MAX_DISTANCE_M = math.pi * EARTH_RADIUS_M


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two WGS84 points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def unit_xyz(lat: Column, lon: Column) -> list[Column]:
    """Cartesian coordinates of the point on the sphere, in metres."""
    p, lmb = F.radians(lat), F.radians(lon)
    return [F.lit(EARTH_RADIUS_M) * F.cos(p) * F.cos(lmb),
            F.lit(EARTH_RADIUS_M) * F.cos(p) * F.sin(lmb),
            F.lit(EARTH_RADIUS_M) * F.sin(p)]


def grid_cell(lat: Column, lon: Column, side_m: float) -> Column:
    """Cube of side ``side_m`` holding the point, as struct(cx, cy, cz).

    A chord is never longer than its arc, so two points within ``side_m`` along the sphere lie in the same
    or adjacent cubes - also across the antimeridian and at the poles.
    """
    x, y, z = unit_xyz(lat, lon)
    return F.struct(F.floor(x / side_m).alias("cx"), F.floor(y / side_m).alias("cy"),
                    F.floor(z / side_m).alias("cz"))


# The cube itself and the 13 neighbour offsets lexicographically after (0, 0, 0): for any two distinct
# neighbouring cubes, exactly one lies in the other's half neighbourhood.
HALF_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1) if (dx, dy, dz) >= (0, 0, 0)]


def half_neighbour_cells(cell: Column) -> Column:
    """``cell`` and the 13 neighbouring cubes after it (14 structs), for symmetric self-joins."""
    return F.array(*[F.struct((cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"),
                              (cell["cz"] + dz).alias("cz")) for dx, dy, dz in HALF_OFFSETS])


def holds_ground(cell: Column, side_m: float) -> Column:
    """Whether the sphere passes through the cube of side ``side_m``. Cubes wholly above or below the ground hold no points."""
    centre = [cell[c] + 0.5 for c in ("cx", "cy", "cz")]
    # In squared sides, the corners nearest to and furthest from the Earth's centre are at middle - spread and middle + spread.
    middle = centre[0] * centre[0] + centre[1] * centre[1] + centre[2] * centre[2] + 0.75
    spread = F.abs(centre[0]) + F.abs(centre[1]) + F.abs(centre[2])
    a_metre = 2 * EARTH_RADIUS_M / side_m ** 2  # outweighs rounding
    return F.abs(middle - (EARTH_RADIUS_M / side_m) ** 2) <= spread + a_metre


def neighbour_cells(cell: Column) -> Column:
    """The 27 cubes around and including ``cell``, as an array of structs."""
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return F.flatten(F.transform(offsets, lambda dx: F.flatten(F.transform(offsets, lambda dy: F.transform(
        offsets, lambda dz: F.struct((cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"),
                                     (cell["cz"] + dz).alias("cz")))))))


# Cubes along the side of a tile. A wider tile has fewer cubes at its border, but more that must be compared inside it.
TILE_CUBES = 8


def _tile(cell: Column, offset: tuple[int, int, int] = (0, 0, 0)) -> Column:
    return F.struct(*[F.floor((cell[c] + d) / TILE_CUBES).alias(c) for c, d in zip(("cx", "cy", "cz"), offset)])


def grid_tile(cell: Column) -> Column:
    """The tile, a block of cubes, that holds the cube."""
    return _tile(cell)


def tiles_around(cell: Column) -> Column:
    """The tiles that hold the 27 cubes around and including ``cell``: one for most cubes, up to 8 in a tile's corner."""
    corners = [(dx, dy, dz) for dx in (-1, 1) for dy in (-1, 1) for dz in (-1, 1)]
    return F.array_distinct(F.array(*[_tile(cell, corner) for corner in corners]))


def are_neighbours(a: Column, b: Column) -> Column:
    """Whether two cubes touch or are the same."""
    return (F.abs(a["cx"] - b["cx"]) <= 1) & (F.abs(a["cy"] - b["cy"]) <= 1) & (F.abs(a["cz"] - b["cz"]) <= 1)
