"""History of each road's class and speed tag, stored as validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame

from calmroads.functions.sql import with_derived_columns, is_in
from calmroads.functions.tags import is_slow, tag
from calmroads.operators.keys import diff_by_key
from calmroads.plans.workspace import Workspace
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.runtime import materialize_distinct_keys

_VERSION_KEY = ["id", "version"]
_PERIOD_KEY = ["id", "from_version"]


def build_speed_periods(versions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Collapse consecutive road versions with the same ``highway`` and ``maxspeed`` into one validity period.

    ``versions`` has one row per ``id, version``, with both tags null for versions that are not a road.
    """
    window = "OVER (PARTITION BY id ORDER BY version)"
    flagged = with_derived_columns(
        versions,
        same=f"highway <=> lag(highway) {window} AND maxspeed <=> lag(maxspeed) {window}",
    )
    periods = flagged.filter("NOT same").selectExpr(
        "id",
        "version AS from_version",
        f"lead(version) {window} AS until_version",
        "edited_at AS valid_from",
        f"lead(edited_at) {window} AS valid_until",
        "highway",
        "maxspeed",
        f"{is_slow(rules, 'maxspeed')} AS is_slow",
    )
    return periods.filter("highway IS NOT NULL")


class SpeedHistory:
    """Stores the validity periods and the log of way versions used to recompute them when a version arrives late."""

    def __init__(self, workspace: Workspace, rules: Rules = DEFAULT_RULES) -> None:
        self.rules = rules
        self.log = workspace.table("way_versions", *_VERSION_KEY)
        self.periods = workspace.table("speed_limit_history", *_PERIOD_KEY)

    def record(self, ways: DataFrame, deleted: str = "false") -> None:
        """Log way versions in any order and recompute those ways' periods. Logged versions are never overwritten."""
        is_road = f"NOT {deleted} AND {is_in(tag('highway'), self.rules.road_classes)}"
        tag_exprs = (
            f"IF({is_road}, {tag(key)}, NULL) AS {key}"
            for key in ("highway", "maxspeed")
        )
        incoming = ways.selectExpr(
            *_VERSION_KEY, "edited_at", *tag_exprs
        ).dropDuplicates(_VERSION_KEY)
        if not self.log.exists():
            self.periods.replace(
                build_speed_periods(self.log.replace(incoming), self.rules)
            )
            return
        affected_ids = materialize_distinct_keys(ways.select("id"))
        self.log.upsert(
            incoming.join(
                self.log.read().join(affected_ids, "id", "left_semi"),
                _VERSION_KEY,
                "left_anti",
            )
        )
        if not self.periods.exists():
            self.periods.replace(build_speed_periods(self.log.read(), self.rules))
            return
        recomputed = build_speed_periods(
            self.log.read().join(affected_ids, "id", "left_semi"), self.rules
        )
        changes = diff_by_key(
            self.periods.read().join(affected_ids, "id", "left_semi"),
            recomputed,
            _PERIOD_KEY,
        )
        self.periods.upsert(changes.select("*", "after.*"), "after IS NULL")
