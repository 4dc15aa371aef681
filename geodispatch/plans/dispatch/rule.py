"""The dispatch rule: among the nearest hospitals, select the fastest to reach that has enough ICU beds.

Decisions are computed with two left joins, to nearby hospitals and to travel times from the incident's origin,
followed by array functions. Each incident yields exactly one row with no aggregation, so the same
code works for both streaming and batch input.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from geodispatch.functions.beds import BEDS_BY_SEVERITY, required_beds
from geodispatch.functions.scalars import double
from geodispatch.operators.nearest_index import NearestIndex
from geodispatch.plans.dispatch.travel import METRIC_COLUMNS, ZoneTravel
from geodispatch.plans.hospitals.estimate import load_hospital_sites
from geodispatch.session import run_concurrently
from geodispatch.sources.tables import read_table

SEARCH_RADIUS_M = 10_000.0
MAX_CANDIDATES = 5
# Sentinel value for a duration or distance that routing did not provide.
UNROUTED_SENTINEL = -1.0

_HOSPITAL_FIELDS = ("facility_id", "name", "lat", "lon", "icu_beds")
# Output column names for the fields of the selected candidate.
TARGET_COLUMNS = (
    "facility_id",
    "target_hospital_name",
    "target_hospital_lat",
    "target_hospital_lon",
    "available_icu_beds",
    "travel_duration_seconds",
    "travel_distance_meters",
)


@dataclass(frozen=True)
class DispatchRule:
    """Dispatch rule settings, with builders for the SQL expressions that rank an array of candidates.

    The standard order is the one that consumers of the decision feed expect: ascending duration, which sorts
    unrouted candidates first, except that a zero duration is treated as unreliable and sorts last. With
    ``reachable_first``, zero sorts first and unrouted candidates last. Ties always go to the nearer hospital.
    """

    radius_m: float = SEARCH_RADIUS_M
    max_candidates: int = MAX_CANDIDATES
    reachable_first: bool = False
    beds_by_severity: Mapping[int, int] = field(default_factory=BEDS_BY_SEVERITY.copy)

    def in_travel_order(self, candidates: str = "candidates") -> str:
        """Return a SQL expression that sorts the candidates in the rule's travel order."""
        return f"sort_array(transform({candidates}, c -> struct({self._travel_order}, c))).c"

    def choice(self, candidates: str = "candidates") -> str:
        """Return a SQL expression that selects the first candidate in travel order with ``required_beds``.

        Falls back to the first candidate if none qualifies, and evaluates to null if there are no candidates.
        """
        return (
            f"array_min(transform({candidates}, c -> struct({self.preference}, c))).c"
        )

    @property
    def preference(self) -> str:
        """SQL sort keys over a candidate struct ``c`` that rank the preferred candidate first."""
        return f"c.icu_beds < required_beds, {self._travel_order}"

    @property
    def _travel_order(self) -> str:
        if self.reachable_first:
            return "c.duration_sec < 0, greatest(c.duration_sec, 0), c.near_rank"
        return "c.duration_sec = 0, c.duration_sec, c.near_rank"


STANDARD_RULE = DispatchRule()
REACHABLE_FIRST_RULE = DispatchRule(reachable_first=True)


@dataclass(frozen=True)
class Dispatcher:
    """Applies a dispatch rule to incidents using hospital and travel time lookup tables."""

    rule: DispatchRule
    hospitals: NearestIndex
    travel: ZoneTravel | None

    @classmethod
    def of(
        cls,
        hospitals: DataFrame,
        rule: DispatchRule = STANDARD_RULE,
        travel_times: DataFrame | None = None,
    ) -> "Dispatcher":
        """Build a dispatcher from hospitals with columns ``facility_id, name, lat, lon, icu_beds``.

        Without ``travel_times``, all candidates are treated as unrouted.
        """
        index, travel = run_concurrently(
            hospitals.sparkSession,
            lambda: NearestIndex.build(
                hospitals.select(*_HOSPITAL_FIELDS), rule.max_candidates, rule.radius_m
            ),
            lambda: None if travel_times is None else ZoneTravel.of(travel_times),
        )
        return cls(rule, index, travel)

    def staged(self, spark: SparkSession) -> "Dispatcher":
        """Return a copy with its lookup tables written to storage, as a snapshot to take before starting a stream."""
        hospitals, travel = run_concurrently(
            spark, self.hospitals.staged, lambda: self.travel and self.travel.staged()
        )
        return replace(self, hospitals=hospitals, travel=travel)

    def near(self, incidents: DataFrame) -> "Dispatcher":
        """Return a copy with the snapshot pruned to what ``incidents`` needs, so that cost scales with batch size."""
        travel = self.travel and self.travel.near(incidents)
        return replace(self, hospitals=self.hospitals.near(incidents), travel=travel)

    def candidates(self, incidents: DataFrame) -> DataFrame:
        """Add ``required_beds`` and a ``candidates`` array (nearest first) to incidents with ``severity, lat, lon``."""
        enriched = self.hospitals.attach(incidents, "_nearest")
        if self.travel is not None:
            destinations = [
                f"get(_nearest, {i}).site.facility_id"
                for i in range(self.rule.max_candidates)
            ]
            enriched = self.travel.attach(enriched, destinations)
        return enriched.selectExpr(
            *incidents.columns,
            f"{required_beds(table=self.rule.beds_by_severity)} AS required_beds",
            f"transform(_nearest, (near, place) -> {self._candidate()}) AS candidates",
        )

    def decide(self, incidents: DataFrame) -> DataFrame:
        """Add the target hospital columns, ``required_beds`` and ``outcome`` (qualified, fallback or none)."""
        target_expr = f"inline(array({self.rule.choice()})) AS ({', '.join(TARGET_COLUMNS)}, near_rank)"
        outcome_expr = """
            CASE WHEN available_icu_beds >= required_beds THEN 'qualified'
                 WHEN facility_id IS NOT NULL THEN 'fallback' ELSE 'none' END AS outcome"""
        return (
            self.candidates(incidents)
            .selectExpr("* EXCEPT (candidates)", target_expr)
            .selectExpr("*", outcome_expr)
        )

    def _candidate(self) -> str:
        def metric_expr(name: str) -> str:
            routed_value = "NULL" if self.travel is None else f"routes.{name}[place]"
            return f"coalesce({routed_value}, {double(UNROUTED_SENTINEL)}) AS {name}"

        hospital_fields = ", ".join(
            f"near.site.{name} AS {name}" for name in _HOSPITAL_FIELDS
        )
        return f"struct({hospital_fields}, {', '.join(map(metric_expr, METRIC_COLUMNS))}, place + 1 AS near_rank)"


def build_zone_dispatcher(
    spark: SparkSession, data_dir: str, rule: DispatchRule = STANDARD_RULE
) -> Dispatcher:
    """Build a dispatcher from the hospitals and routing service travel times in ``data_dir``."""
    return Dispatcher.of(
        load_hospital_sites(spark, data_dir),
        rule,
        read_table(spark, data_dir, "travel_times"),
    )
