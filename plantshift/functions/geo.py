"""Great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3956


def haversine_miles(
    from_lat: Column | str,
    from_lon: Column | str,
    to_lat: Column | str,
    to_lon: Column | str,
) -> Column:
    """Return the distance in miles between two points given in degrees; null if any coordinate is null."""
    sin_half_dlat = F.sin((F.radians(to_lat) - F.radians(from_lat)) / 2)
    sin_half_dlon = F.sin((F.radians(to_lon) - F.radians(from_lon)) / 2)
    half_chord = F.sqrt(
        sin_half_dlat**2
        + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * sin_half_dlon**2
    )
    # For antipodal points, floating-point error can push the value just outside the domain of asin.
    return 2 * EARTH_RADIUS_MILES * F.nanvl(F.asin(half_chord), F.pi() / 2)
