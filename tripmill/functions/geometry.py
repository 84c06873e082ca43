"""Distances and grid cells for points given as (latitude, longitude) in degrees."""

from collections.abc import Sequence

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(start: Sequence[str], end: Sequence[str]) -> str:
    """Compute the haversine distance between two points, in miles."""
    (start_lat, start_lon), (end_lat, end_lon) = start, end
    lat_term = f"pow(sin(radians({end_lat} - {start_lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({end_lon} - {start_lon}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({start_lat})) * cos(radians({end_lat})) * {lon_term}"
    )
    return f"(2 * {EARTH_RADIUS_MILES}d * asin(sqrt({haversine})))"


def grid_index(degrees: str, cells_per_degree: int) -> str:
    """Return the grid row index for a latitude, or the column index for a longitude."""
    return f"CAST(floor({degrees} * {cells_per_degree}) AS INT)"
