"""Traffic rules for the analysis: OSM tag filters and distance thresholds."""

import math
from dataclasses import dataclass, replace

# Zone justifications. SOCIAL and NOISE are also the trigger types.
RESIDENTIAL = "residential"
SOCIAL = "social_facilities"
NOISE = "noise_protection"
GAP_FILL = "Gap filling / Zone expansion"

DISTANCE_FIELDS = ("social_m", "noise_m", "expansion_m", "closing_m", "touch_m")


@dataclass(frozen=True)
class Rules:
    """Rule configuration for one analysis. The defaults follow German practice; all tag values are matched exactly."""

    # Maximum distance at which a facility or zebra crossing (social_m) or a home (noise_m) triggers a road.
    social_m: float = 50.0
    noise_m: float = 5.0
    # Buffer distance around triggered segments.
    expansion_m: float = 150.0
    # Morphological closing radius: zones are dilated and then eroded, which fills gaps up to twice this wide.
    closing_m: float = 250.0
    # A road within this distance of a triggered segment belongs to its zone regardless of its name.
    touch_m: float = 1.0

    # Values of highway that are eligible for a zone, highest class first, and those that homes can trigger.
    road_classes: tuple[str, ...] = ("primary", "secondary", "tertiary", "residential")
    noisy_classes: tuple[str, ...] = ("primary",)
    # Values of maxspeed that mean a road already has a low speed limit.
    slow_limit: int = 30
    slow_codes: tuple[str, ...] = ("DE:zone:30", "DE:zone:20", "DE:zone:10", "walk")
    # Values of amenity, social_facility:for, leisure, crossing and building that mark a feature as a trigger.
    facility_amenities: tuple[str, ...] = (
        "school",
        "kindergarten",
        "childcare",
        "nursing_home",
        "hospital",
    )
    facility_audiences: tuple[str, ...] = ("senior",)
    facility_leisure: tuple[str, ...] = ("playground",)
    crossing_kinds: tuple[str, ...] = ("zebra",)
    home_buildings: tuple[str, ...] = ("residential", "apartments", "house", "terrace")

    def __post_init__(self) -> None:
        for name in DISTANCE_FIELDS:
            if not 0 < getattr(self, name) < math.inf:
                raise ValueError(
                    f"{name} must be a positive distance in metres, got {getattr(self, name)}"
                )

    def with_distances(self, **distances: float) -> "Rules":
        """Return a copy of these rules with the given distances overridden."""
        if unknown_fields := set(distances) - set(DISTANCE_FIELDS):
            raise ValueError(f"not distances: {', '.join(sorted(unknown_fields))}")
        return replace(self, **distances)

    @property
    def reach_m(self) -> float:
        """Maximum distance at which a trigger creates a segment, or a segment affects whether a road is kept."""
        return max(self.social_m, self.noise_m, self.touch_m)

    @property
    def influence_m(self) -> float:
        """Maximum distance at which a trigger or road can change the zone of another road."""
        return self.reach_m + max(self.reach_m, self.expansion_m + 2 * self.closing_m)


DEFAULT_RULES = Rules()
