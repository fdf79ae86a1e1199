"""SQL expressions over the ``tags`` map and tag columns, including predicates for the traffic rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calmroads.functions.sql import is_in, text
from calmroads.rules import Rules

HAS_TAGS = "coalesce(size(tags) > 0, false)"

SLOW_SPEED_CATEGORIES = ("slow_code", "slow_number")


def tag(key: str) -> str:
    """Return SQL for the value of a tag; null if absent."""
    return f"try_element_at(tags, {text(key)})"


def sorted_tags(tags: str = "tags") -> str:
    """Return SQL for the tags as a key-sorted array, which is comparable unlike a map. Null gives an empty array."""
    return f"sort_array(map_entries(coalesce({tags}, map())))"


def tag_text(tags: str = "tags") -> str:
    """Return SQL that serialises the tags as ``key=value`` pairs, sorted by key and joined by ``|``."""
    return f"array_join(transform({sorted_tags(tags)}, t -> concat(t.key, '=', t.value)), '|')"


def promote_tags(elements_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the tags in ``keys`` to top-level columns and leave the rest in ``tags``."""
    return elements_df.selectExpr(
        *(name for name in elements_df.columns if name != "tags"),
        *(f"{tag(key)} AS `{key}`" for key in keys),
        f"map_filter(coalesce(tags, map()), (k, v) -> NOT {is_in('k', keys)}) AS tags",
    )


def classify_maxspeed(maxspeed: str, rules: Rules) -> str:
    """Return SQL that classifies a maxspeed value as untagged, slow_code, slow_number, fast_number or unparsed.

    Only values made of ASCII digits count as numbers. A number that overflows an integer is classified as fast.
    """
    return (
        f"CASE WHEN {maxspeed} IS NULL THEN 'untagged'"
        f" WHEN {is_in(maxspeed, rules.slow_codes)} THEN 'slow_code'"
        f" WHEN {maxspeed} = '' OR {maxspeed} RLIKE '[^0-9]' THEN 'unparsed'"
        f" WHEN try_cast({maxspeed} AS int) <= {rules.slow_limit} THEN 'slow_number'"
        " ELSE 'fast_number' END"
    )


def is_slow(rules: Rules, maxspeed: str = tag("maxspeed")) -> str:
    """Return SQL testing whether a road already has a slow speed limit. Never evaluates to null."""
    return is_in(classify_maxspeed(maxspeed, rules), SLOW_SPEED_CATEGORIES)


def is_eligible(rules: Rules, highway: str = "highway") -> str:
    """Return SQL testing whether a line has a road class eligible for a zone and is not already slow."""
    return f"({is_in(highway, rules.road_classes)} AND NOT {is_slow(rules)})"


def is_facility(rules: Rules) -> str:
    """Return SQL testing whether a point or polygon is a school, care facility or playground."""
    matches_audience = is_in(tag("social_facility:for"), rules.facility_audiences)
    return (
        f"({is_in('amenity', rules.facility_amenities)} OR (amenity = 'social_facility' AND {matches_audience})"
        f" OR {is_in('leisure', rules.facility_leisure)})"
    )


def is_zebra(rules: Rules) -> str:
    """Return SQL testing whether a point or line is a zebra crossing."""
    is_marked = " OR ".join(
        is_in(tag(key), rules.crossing_kinds) for key in ("crossing", "crossing_ref")
    )
    return f"(highway = 'crossing' AND ({is_marked}))"


def is_home(rules: Rules) -> str:
    """Return SQL testing whether a point or polygon is a residential building."""
    return is_in("building", rules.home_buildings)
