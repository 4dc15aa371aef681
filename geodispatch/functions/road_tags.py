"""Expressions that derive driving attributes from OpenStreetMap way tags."""

from geodispatch.functions.scalars import double, literal, is_in, translate

# Drivable road classes and their default speeds in km/h, used when no speed limit is tagged.
CLASS_SPEEDS_KMH = {
    "motorway": 90,
    "trunk": 85,
    "primary": 65,
    "secondary": 55,
    "tertiary": 40,
    "motorway_link": 45,
    "trunk_link": 40,
    "primary_link": 30,
    "secondary_link": 25,
    "tertiary_link": 20,
    "residential": 25,
    "unclassified": 25,
}
DRIVABLE_CLASSES = tuple(CLASS_SPEEDS_KMH)

# Tags included in road exports, with the default used when a tag is missing.
EXPORTED_TAGS = {
    "highway": "",
    "name": "Unknown Road",
    "maxspeed": "",
    "oneway": "no",
    "lanes": "",
}

# Values of the oneway tag that restrict travel to the way's forward or reverse direction.
ONEWAY_FORWARD_VALUES = ("yes", "true", "1")
ONEWAY_REVERSE_VALUES = ("-1",)

KM_PER_MILE = 1.609344


def exported_tag(key: str) -> str:
    """Return the value of a tag in :data:`EXPORTED_TAGS`, or its default if missing. Empty strings are preserved."""
    return f"coalesce(tags[{literal(key)}], {literal(EXPORTED_TAGS[key])})"


def is_oneway(oneway: str = "oneway") -> str:
    """Check whether the tag restricts travel to one direction."""
    return is_in(oneway, ONEWAY_FORWARD_VALUES + ONEWAY_REVERSE_VALUES)


def allowed_directions(oneway: str = "oneway") -> str:
    """Return an array of the allowed travel directions: true for forward, false for reverse."""
    return (
        f"CASE WHEN {is_in(oneway, ONEWAY_FORWARD_VALUES)} THEN array(true)"
        f" WHEN {is_in(oneway, ONEWAY_REVERSE_VALUES)} THEN array(false) ELSE array(true, false) END"
    )


def speed_kmh(highway: str = "highway", maxspeed: str = "maxspeed") -> str:
    """Return the speed limit in km/h if tagged as a positive integer (km/h or mph), else the road class default."""
    speed_limit = rf"try_cast(regexp_extract({maxspeed}, r'\A0*([1-9][0-9]*)( mph)?\z', 1) AS double)"
    unit_factor = f"if(endswith({maxspeed}, ' mph'), {double(KM_PER_MILE)}, 1D)"
    default_speed = translate(
        highway, CLASS_SPEEDS_KMH, CLASS_SPEEDS_KMH["unclassified"]
    )
    return f"coalesce({speed_limit} * {unit_factor}, {default_speed})"
