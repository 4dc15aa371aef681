"""Zone-to-hospital travel time matrix from a routing service, structured for dispatch lookups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.functions.geo import tile_index, tile_centre, is_valid_position
from geodispatch.functions.scalars import nan_as_null
from geodispatch.operators.grid import MAX_METRES_PER_DEGREE
from geodispatch.operators.lookup import find_hot_keys, lookup_join
from geodispatch.sources.tiles import partition_by_tile, near
from geodispatch.workspace import materialize

ZONES_PER_DEGREE = 50
# Join key for an incident's origin zone in the routing service's matrix.
ZONE_EXPRS = {
    f"zone_{axis}": f"if({is_valid_position()}, {tile_index(axis, ZONES_PER_DEGREE)}, NULL)"
    for axis in ("lat", "lon")
}
METRIC_COLUMNS = ("duration_sec", "distance_meters")


def with_zone(incidents: DataFrame) -> DataFrame:
    """Add ``zone_lat, zone_lon``, which are null for an invalid position."""
    return incidents.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in ZONE_EXPRS.items())
    )


def nullify_distances(travel_times: DataFrame) -> DataFrame:
    """Set ``distance_meters`` to null so that jobs that never read it avoid shuffling its values."""
    return travel_times.withColumn("distance_meters", F.lit(None).cast("double"))


def materialize_by_zone(df: DataFrame) -> DataFrame:
    """Materialize rows with ``zone_lat, zone_lon``, partitioned by tile for :func:`prune_to_incident_zones`."""
    return partition_by_tile(
        materialize(df), *(tile_centre(name, ZONES_PER_DEGREE) for name in ZONE_EXPRS)
    )


def prune_to_incident_zones(
    partitioned_df: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Prune a tile-partitioned table to the incidents' zones. Rows from other zones may remain."""
    return near(partitioned_df, incidents, MAX_METRES_PER_DEGREE / ZONES_PER_DEGREE)


@dataclass(frozen=True)
class ZoneTravel:
    """Travel time matrix with one row of parallel arrays per zone, so one join covers all of an incident's candidates.

    If any zone has too many routes for one row, the matrix stays flat and each candidate is joined separately.
    """

    table: DataFrame
    nested: bool

    @classmethod
    def of(cls, travel_times: DataFrame) -> "ZoneTravel":
        """Build the matrix from ``facility_id, zone_lat, zone_lon`` and :data:`METRIC_COLUMNS`, treating NaN as null."""
        if not find_hot_keys(travel_times, list(ZONE_EXPRS)).isEmpty():
            route_expr = f"struct({', '.join(METRIC_COLUMNS)}) AS _route"
            return cls(
                travel_times.selectExpr(*ZONE_EXPRS, "facility_id AS _to", route_expr),
                nested=False,
            )
        # collect_list skips nulls, so replace them with NaN to keep the parallel arrays aligned.
        metric_aggs = (
            F.expr(f"collect_list(coalesce({name}, double('NaN'))) AS _{name}")
            for name in METRIC_COLUMNS
        )
        # Repartition first: partial aggregation saves nothing here, and plain rows shuffle much faster than partial lists.
        by_zone = (
            travel_times.where("facility_id IS NOT NULL")
            .repartition(*ZONE_EXPRS)
            .groupBy(*ZONE_EXPRS)
        )
        return cls(
            by_zone.agg(F.expr("collect_list(facility_id) AS _to"), *metric_aggs),
            nested=True,
        )

    def staged(self) -> "ZoneTravel":
        """Return a copy backed by a materialized, tile-partitioned table."""
        return replace(self, table=materialize_by_zone(self.table))

    def near(self, incidents: DataFrame) -> "ZoneTravel":
        """Prune a staged matrix to the partitions needed for the given incidents."""
        return replace(self, table=prune_to_incident_zones(self.table, incidents))

    def timed(
        self, incidents: DataFrame, build_pairs: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Expand incidents into rows with a ``facility_id`` using ``build_pairs``, and add ``duration_sec`` if known.

        Zone travel times are joined to the incidents first, to avoid shuffling the much larger set of pairs.
        """
        if not self.nested:
            duration_expr = f"{nan_as_null('_route.duration_sec')} AS duration_sec"
            durations = self.table.selectExpr(
                *ZONE_EXPRS, "_to AS facility_id", duration_expr
            )
            return build_pairs(with_zone(incidents)).join(
                durations, ["facility_id", *ZONE_EXPRS], "left"
            )
        pairs = build_pairs(
            lookup_join(
                with_zone(incidents),
                self.table.select(*ZONE_EXPRS, "_to", "_duration_sec"),
                list(ZONE_EXPRS),
            )
        )
        duration_expr = nan_as_null(
            "get(_duration_sec, int(array_position(_to, facility_id)) - 1)"
        )
        return pairs.selectExpr(
            "* EXCEPT (_to, _duration_sec)", f"{duration_expr} AS duration_sec"
        )

    def attach(self, incidents: DataFrame, destinations: Sequence[str]) -> DataFrame:
        """Add a ``routes`` struct with one array per metric, aligned with ``destinations``. Unknown values are null."""
        df = with_zone(incidents)
        indices = range(len(destinations))
        if self.nested:
            position_exprs = (
                f"int(array_position(_to, {destinations[i]})) - 1 AS _place_{i}"
                for i in indices
            )
            df = lookup_join(df, self.table, list(ZONE_EXPRS)).selectExpr(
                "*", *position_exprs
            )
            metric_exprs = {
                name: [f"get(_{name}, _place_{i})" for i in indices]
                for name in METRIC_COLUMNS
            }
        else:
            for i in indices:
                keyed_df = df.withColumn("_to", F.expr(destinations[i]))
                df = keyed_df.join(
                    self.table.withColumnRenamed("_route", f"_route_{i}"),
                    [*ZONE_EXPRS, "_to"],
                    "left",
                )
            metric_exprs = {
                name: [f"_route_{i}.{name}" for i in indices] for name in METRIC_COLUMNS
            }
        route_fields = ", ".join(
            f"array({', '.join(map(nan_as_null, metric_exprs[name]))}) AS {name}"
            for name in METRIC_COLUMNS
        )
        return df.selectExpr(*incidents.columns, f"struct({route_fields}) AS routes")
