"""The main analysis: derive 30 km/h zones and their justifications from roads and triggers."""

from functools import cached_property

from pyspark.sql import DataFrame

from calmroads.functions.projection import METRIC_SRID
from calmroads.functions.shapes import geometry
from calmroads.functions.sql import with_derived_columns, double, text
from calmroads.model import Layers, union_tables
from calmroads.operators.keys import FEATURE_KEY
from calmroads.operators.pieces import to_measured_pieces, to_multilines
from calmroads.operators.region import Region, clip_to_region, close_gaps
from calmroads.operators.spans import MIN_STRETCH_M
from calmroads.plans.roads import ROAD_COLUMNS, relevant_roads
from calmroads.plans.segments import (
    IS_NOISE,
    IS_SOCIAL,
    SegmentCheck,
    build_segment_pieces,
    segments_to_spans,
    build_triggered_pieces,
    compute_triggered_spans,
    add_own_segment_flags,
    add_check_flags,
)
from calmroads.plans.triggers import build_triggers
from calmroads.rules import GAP_FILL, NOISE, RESIDENTIAL, SOCIAL, DEFAULT_RULES, Rules
from calmroads.runtime import materialize, materialize_all

IS_RESIDENTIAL = f"highway = {text(RESIDENTIAL)}"

_CANDIDATE_COLUMNS = (*ROAD_COLUMNS, "line_m", "length_m", "runs", "geom")


def build_zone_seeds(
    segments: DataFrame, pieces: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build zone seeds as capsules: segments buffered by ``expansion_m``, plus unbuffered residential roads."""
    buffered_segments = with_derived_columns(
        segments, radius_m=double(rules.expansion_m)
    )
    return union_tables(
        [
            buffered_segments,
            with_derived_columns(pieces.filter(IS_RESIDENTIAL), radius_m="0D"),
        ]
    )


def build_pieces_with_residential(roads: DataFrame) -> DataFrame:
    """Split roads into pieces like ``build_road_pieces``, adding a ``whole`` column.

    Residential roads are never clipped, so the first piece of each carries the road's full geometry in ``whole``.
    """
    deduplicated_parts_expr = "transform(geom.parts, part -> filter(part, (v, i) -> i = 0 OR v != part[i - 1]))"
    annotated_roads = with_derived_columns(
        roads, whole=f"IF({IS_RESIDENTIAL}, {deduplicated_parts_expr}, NULL)"
    )
    return to_measured_pieces(
        annotated_roads, FEATURE_KEY, ["highway", "name"], once=["whole"]
    )


def clip_main_roads(pieces: DataFrame, mask: Region) -> DataFrame:
    """Clip non-residential roads to the mask, returning one multi-line per road that intersects it."""
    return to_multilines(
        clip_to_region(pieces.filter(f"NOT {IS_RESIDENTIAL}"), FEATURE_KEY, mask),
        [*ROAD_COLUMNS, "line_m"],
    )


def classify_candidates(
    candidates: DataFrame, segments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``justification`` and ``kept_as`` (null for unrelated roads) to main road candidates.

    Expects the flags from ``add_own_segment_flags``. Each check runs only where the road's own segments do not already
    determine the result.
    """
    has_no_own_segment = "NOT (own_social OR own_noise)"
    return add_check_flags(
        candidates,
        segments,
        social=SegmentCheck("NOT own_social", IS_SOCIAL, rules.social_m),
        noise=SegmentCheck(has_no_own_segment, IS_NOISE, rules.noise_m),
        touches=SegmentCheck(has_no_own_segment, reach_m=rules.touch_m),
        named=SegmentCheck(has_no_own_segment, same_name=True),
    ).selectExpr(
        *_CANDIDATE_COLUMNS,
        f"CASE WHEN own_social OR social THEN {text(SOCIAL)} WHEN own_noise OR noise THEN {text(NOISE)}"
        f" ELSE {text(GAP_FILL)} END AS justification",
        "CASE WHEN own_social OR own_noise OR touches THEN 'touches_segment'"
        " WHEN named THEN 'same_name' END AS kept_as",
    )


class Analysis:
    """The stages of one analysis run. Stages are computed lazily, and those that are reused are checkpointed."""

    def __init__(
        self,
        roads: DataFrame,
        triggers: DataFrame,
        rules: Rules = DEFAULT_RULES,
        pieces: DataFrame | None = None,
    ) -> None:
        """Set up an analysis of ``roads`` and ``triggers``, both in metric coordinates.

        Runs that share their input can pass checkpointed triggers and, as ``pieces``, the checkpointed output of
        ``build_pieces_with_residential``.
        """
        self._given_pieces = pieces
        self.roads = roads
        self.triggers = triggers
        self.rules = rules

    @classmethod
    def of(cls, layers: Layers, rules: Rules = DEFAULT_RULES) -> "Analysis":
        """Create an analysis from the eligible roads and the triggers in ``layers``."""
        return cls(
            relevant_roads(layers.lines, rules), build_triggers(layers, rules), rules
        )

    @cached_property
    def _inputs(self) -> list[DataFrame]:
        if self._given_pieces is None:
            return materialize_all(
                build_pieces_with_residential(self.roads), self.triggers
            )
        return [self._given_pieces, self.triggers]

    @cached_property
    def pieces(self) -> DataFrame:
        """The roads split into measured pieces."""
        return self._inputs[0].drop("whole")

    @property
    def stored_triggers(self) -> DataFrame:
        """The checkpointed triggers."""
        return self._inputs[1]

    @cached_property
    def spans(self) -> DataFrame:
        """The unmerged spans of road pieces within each trigger's buffer."""
        return compute_triggered_spans(self.pieces, self.stored_triggers, self.rules)

    @cached_property
    def segments(self) -> DataFrame:
        """The road pieces within each trigger's buffer."""
        return materialize(build_segment_pieces(self.spans))

    @cached_property
    def triggered(self) -> DataFrame:
        """The road pieces within any trigger's buffer. Reuses ``segments`` only if it is already cached."""
        return build_triggered_pieces(
            segments_to_spans(self.segments) if "segments" in vars(self) else self.spans
        )

    @cached_property
    def seeds(self) -> DataFrame:
        """The raw zones of each segment and residential road, before gaps are filled."""
        return build_zone_seeds(self.segments, self.pieces, self.rules)

    @cached_property
    def mask(self) -> Region:
        """The raw zones with the gaps between them closed."""
        return close_gaps(
            build_zone_seeds(self.triggered, self.pieces, self.rules),
            self.rules.closing_m,
        )

    @cached_property
    def _residential(self) -> DataFrame:
        return (
            self._inputs[0]
            .filter(f"whole IS NOT NULL AND line_m >= {double(MIN_STRETCH_M)}")
            .selectExpr(
                *ROAD_COLUMNS,
                "line_m",
                "line_m AS length_m",
                "array(struct(0D AS from_m, line_m AS to_m)) AS runs",
                f"{geometry('line', METRIC_SRID, 'whole')} AS geom",
            )
        )

    @cached_property
    def _main_candidates(self) -> DataFrame:
        main_road_segments = self.segments.filter(f"NOT {IS_RESIDENTIAL}")
        return materialize(
            add_own_segment_flags(
                clip_main_roads(self.pieces, self.mask), main_road_segments
            )
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The roads clipped to the mask. Residential roads always lie entirely inside it."""
        return self._residential.unionByName(
            self._main_candidates.select(*_CANDIDATE_COLUMNS)
        )

    @cached_property
    def judged(self) -> DataFrame:
        """The classified candidates, with ``justification`` and ``kept_as`` (the reason for keeping each, or null)."""
        residential = with_derived_columns(
            self._residential,
            justification=text(RESIDENTIAL),
            kept_as=text(RESIDENTIAL),
        )
        return residential.unionByName(
            materialize(
                classify_candidates(self._main_candidates, self.segments, self.rules)
            )
        )

    @cached_property
    def zones(self) -> DataFrame:
        """The final zones, one row per road that has a zone.

        ``geom`` holds the zone's runs in metric coordinates and ``runs`` their offsets along the road. ``length_m`` is
        the zone length and ``line_m`` is the full road length.
        """
        return self.judged.filter("kept_as IS NOT NULL").drop("kept_as")
