"""Coordinate and distance expressions on the WGS84 ellipsoid."""

from geodispatch.functions.scalars import double, let

# WGS84 ellipsoid parameters.
SEMI_MAJOR_M = 6378137.0
FLATTENING = 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
MEAN_RADIUS_M = 6371008.8

# Within this many degrees, converting the chord to an arc on the mean radius has an error below 1 mm.
_SHORT_RANGE_DEGREES = 0.25
_VINCENTY_ITERATIONS = 16
# Bits per coordinate, giving a resolution of about 200 m.
_Z_ORDER_BITS = 18


def is_valid_position(lat: str = "lat", lon: str = "lon") -> str:
    """Check whether both coordinates are non-null, not NaN and in range. Never evaluates to null."""
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL"
        f" AND {lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180)"
    )


def _ecef_coordinates(lat: str, lon: str) -> dict[str, str]:
    sin_lat = f"sin(radians({lat}))"
    cos_lat = f"cos(radians({lat}))"
    prime_vertical_radius = f"({double(SEMI_MAJOR_M)} / sqrt(1 - {double(ECCENTRICITY_SQUARED)} * pow({sin_lat}, 2)))"
    return {
        "x": f"{prime_vertical_radius} * {cos_lat} * cos(radians({lon}))",
        "y": f"{prime_vertical_radius} * {cos_lat} * sin(radians({lon}))",
        "z": f"{prime_vertical_radius} * {double(1 - ECCENTRICITY_SQUARED)} * {sin_lat}",
    }


def ecef_point(lat: str = "lat", lon: str = "lon") -> str:
    """Convert a position to an Earth-centred, Earth-fixed (ECEF) ``struct<x, y, z>`` in metres.

    Joins convert each side once, which keeps the per-pair arithmetic cheap and avoids special cases at the
    poles and the antimeridian.
    """
    return f"struct({', '.join(f'{value} AS {axis}' for axis, value in _ecef_coordinates(lat, lon).items())})"


def squared_chord(a: str, b: str) -> str:
    """Return the squared Euclidean distance between two :func:`ecef_point` values."""
    return f"(pow({a}.x - {b}.x, 2) + pow({a}.y - {b}.y, 2) + pow({a}.z - {b}.z, 2))"


def squared_chord_to_arc_m(chord_squared: str) -> str:
    """Convert a squared chord length to a surface distance in metres."""
    diameter = double(2 * MEAN_RADIUS_M)
    return f"({diameter} * asin(sqrt({chord_squared}) / {diameter}))"


def arc_to_squared_chord(arc_m: float) -> str:
    """Convert a constant surface distance to a squared chord length; the inverse of :func:`squared_chord_to_arc_m`."""
    diameter = double(2 * MEAN_RADIUS_M)
    return f"pow({diameter} * sin({double(arc_m)} / {diameter}), 2)"


def distance_m(a: str, b: str) -> str:
    """Approximate the geodesic distance between two nearby :func:`ecef_point` values.

    The error is 0.01 mm at 10 km and 1 cm at 100 km.
    """
    return squared_chord_to_arc_m(squared_chord(a, b))


def is_within_radius(a: str, b: str, radius_m: float) -> str:
    """Check whether two :func:`ecef_point` values are at most ``radius_m`` apart."""
    return f"({squared_chord(a, b)} <= {arc_to_squared_chord(radius_m)})"


def short_distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute :func:`distance_m` directly from coordinates, for positions that are each used only once."""
    coordinate_pairs = zip(
        _ecef_coordinates(lat1, lon1).values(), _ecef_coordinates(lat2, lon2).values()
    )
    return squared_chord_to_arc_m(
        " + ".join(f"pow({a} - {b}, 2)" for a, b in coordinate_pairs)
    )


def geodesic_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the geodesic distance between two positions at any range."""
    is_short_range = f"abs({lat2} - {lat1}) + abs({lon_offset(lon1, lon2)}) <= {double(_SHORT_RANGE_DEGREES)}"
    return f"if({is_short_range}, {short_distance_m(lat1, lon1, lat2, lon2)}, {_vincenty_m(lat1, lon1, lat2, lon2)})"


def _vincenty_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Apply Vincenty's inverse formula (1975). The error can reach 0.3% for nearly antipodal positions."""
    f = double(FLATTENING)
    u1, u2 = (f"atan((1 - {f}) * tan(radians({lat})))" for lat in (lat1, lat2))
    reduced_terms = (
        f"named_struct('s1', sin({u1}), 'c1', cos({u1}), 's2', sin({u2}), 'c2', cos({u2}),"
        f" 'gap', radians({lon_offset(lon1, lon2)}))"
    )

    def bind_auxiliary_sphere(body: str) -> str:
        sigma = (
            "atan2(hypot(u.c2 * sin(lam), u.c1 * u.s2 - u.s1 * u.c2 * cos(lam)),"
            " u.s1 * u.s2 + u.c1 * u.c2 * cos(lam))"
        )
        sin_az = "coalesce(try_divide(u.c1 * u.c2 * sin(lam), sin(sigma)), 0)"
        cos_mid = (
            "coalesce(cos(sigma) - try_divide(2 * u.s1 * u.s2, 1 - sin_az * sin_az), 0)"
        )
        return let("sigma", sigma, let("sin_az", sin_az, let("cos_mid", cos_mid, body)))

    cos2_az = "(1 - sin_az * sin_az)"
    second_order_term = "cos(sigma) * (2 * cos_mid * cos_mid - 1)"
    c = f"({f} / 16 * {cos2_az} * (4 + {f} * (4 - 3 * {cos2_az})))"
    next_lambda = f"u.gap + (1 - {c}) * {f} * sin_az * (sigma + {c} * sin(sigma) * (cos_mid + {c} * {second_order_term}))"

    a = "(1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k))))"
    b = "(k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))))"
    third_order_term = (
        "cos_mid * (4 * pow(sin(sigma), 2) - 3) * (4 * cos_mid * cos_mid - 3)"
    )
    delta_sigma = f"{b} * sin(sigma) * (cos_mid + {b} / 4 * ({second_order_term} - {b} / 6 * {third_order_term}))"
    distance = let(
        "k",
        f"{cos2_az} * {double(ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED))}",
        f"{double(SEMI_MAJOR_M * (1 - FLATTENING))} * {a} * (sigma - {delta_sigma})",
    )
    return let(
        "u",
        reduced_terms,
        f"aggregate(sequence(1, {_VINCENTY_ITERATIONS}), u.gap,"
        f" (lam, iteration) -> {bind_auxiliary_sphere(next_lambda)}, lam -> {bind_auxiliary_sphere(distance)})",
    )


def lon_offset(from_lon: str, to_lon: str) -> str:
    """Return the signed longitude difference in degrees (east is positive), wrapped to [-180, 180]."""
    return f"(({to_lon} - {from_lon}) - 360 * rint(({to_lon} - {from_lon}) / 360))"


def tile_index(degrees: str, tiles_per_degree: int) -> str:
    """Return the index of the map tile containing a coordinate, rounding towards negative infinity."""
    return f"int(floor({degrees} * {tiles_per_degree}))"


def tile_centre(index: str, tiles_per_degree: int) -> str:
    """Return the centre coordinate of the tile with the given :func:`tile_index`."""
    return f"(({index} + 0.5D) / {tiles_per_degree})"


def z_order(lat: str, lon: str) -> str:
    """Return the Z-order (Morton) code of a valid position. Sorting by it preserves spatial locality."""
    row, column = (
        f"bigint(({degrees} + 180) * {2**_Z_ORDER_BITS // 512})"
        for degrees in (lat, lon)
    )
    # Parsing binary digits as base 4 inserts a zero between bits, so the two indices can be interleaved.
    return f"(2 * bigint(conv(bin({row}), 4, 10)) + bigint(conv(bin({column}), 4, 10)))"


def decode_z_order(z_code: str) -> tuple[str, str]:
    """Decode a :func:`z_order` code to the latitude and longitude of its cell's south-west corner."""
    row, column = (
        " + ".join(
            f"shiftleft(int(getbit({z_code}, {2 * bit + offset})), {bit})"
            for bit in range(_Z_ORDER_BITS)
        )
        for offset in (1, 0)
    )
    return tuple(
        f"(({index}) / {2**_Z_ORDER_BITS // 512} - 180)" for index in (row, column)
    )


def to_ewkt_point(lat: str = "lat", lon: str = "lon") -> str:
    """Format a position as extended well-known text (EWKT) for spatial databases; null if the position is invalid."""
    ewkt = f"concat('SRID=4326;POINT(', string({lon}), ' ', string({lat}), ')')"
    return f"if({is_valid_position(lat, lon)}, {ewkt}, NULL)"
