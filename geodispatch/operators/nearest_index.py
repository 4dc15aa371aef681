"""Exact k-nearest-neighbour join for batch and streaming queries, with no point id, re-aggregation or state.

Each grid cell stores the candidate sites that can be among the ``k`` nearest to some point in it. A point is joined
to its own cell and ranks the candidates with array functions. A cell with too many candidates is subdivided, and each
subcell prunes the sites that are dominated by ``k`` others throughout it. Regardless of site density, no candidate
list exceeds ``spark.geodispatch.maxGroupRows`` unless cells have shrunk to a few centimetres.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.functions import geo
from geodispatch.functions.scalars import double
from geodispatch.operators.grid import Grid
from geodispatch.operators.lookup import find_hot_keys, lookup_join
from geodispatch.operators.ranking import top_n_per_key
from geodispatch.session import MAX_GROUP_ROWS, get_parallelism, get_setting
from geodispatch.sources.tiles import partition_by_tile, near
from geodispatch.workspace import materialize

# For fast sorting, a site's rank is packed into one bigint: its distance in nanometre-scale steps, then its list index.
_POSITION_BITS = 22
_STEPS_PER_RADIUS = 1 << 40
# Every point ranks all of its cell's candidates, so cap the number of candidates per requested neighbour.
_MAX_CANDIDATES_PER_NEIGHBOUR = 64


@dataclass(frozen=True)
class NearestIndex:
    """Candidate sites per cell. ``levels`` holds (grid, cells) pairs, coarse to fine; a point matches at most one cell."""

    levels: tuple[tuple[Grid, DataFrame], ...]
    k: int
    radius_m: float

    @classmethod
    def build(cls, sites: DataFrame, k: int, radius_m: float) -> "NearestIndex":
        """Build an index of sites with ``lat, lon``. The first column must be a unique id, which breaks ties."""
        if k < 1:
            raise ValueError(f"At least one nearest site must be asked for, not {k}.")
        grid, levels = Grid(radius_m), []
        valid_sites = sites.where(geo.is_valid_position())
        entries = grid.cover(
            valid_sites.selectExpr(
                "lat", "lon", "struct(*) AS site", f"{geo.ecef_point()} AS point"
            ),
            radius_m,
        )
        max_candidates = max(
            min(
                get_setting(sites.sparkSession, MAX_GROUP_ROWS),
                _MAX_CANDIDATES_PER_NEIGHBOUR * k,
            ),
            2 * k,
        )
        while (
            grid.can_be_refined
            and not (
                dense_cells := find_hot_keys(entries, ["cell"], max_candidates)
            ).isEmpty()
        ):
            dense_cells = materialize(dense_cells)
            levels.append(
                (
                    grid,
                    _collect_sites_per_cell(
                        entries.join(dense_cells, "cell", "left_anti")
                    ),
                )
            )
            # Among sites at the same position, only the first k by id can ever be selected.
            entries = top_n_per_key(
                entries, ["cell", "point"], f"site.{sites.columns[0]}", k, "_copy"
            )
            entries = _subdivide_dense_cells(entries, dense_cells, grid, radius_m)
            grid = grid.finer
            entries = materialize(
                _prune_dominated_sites(entries, k, grid.half_diagonal_m)
            )
        return cls((*levels, (grid, _collect_sites_per_cell(entries))), k, radius_m)

    def staged(self) -> "NearestIndex":
        """Materialize the index, partitioned by tile, so that a stream does not rebuild it for every micro-batch."""
        levels = (
            (grid, partition_by_tile(materialize(cells), *grid.centre()))
            for grid, cells in self.levels
        )
        return replace(self, levels=tuple(levels))

    def near(self, points: DataFrame) -> "NearestIndex":
        """Prune a staged index to the part that ``points`` can match."""
        levels = (
            (grid, near(cells, points, grid.half_diagonal_m))
            for grid, cells in self.levels
        )
        return replace(self, levels=tuple(levels))

    def attach(self, points: DataFrame, column: str) -> DataFrame:
        """Add ``column``, a possibly empty array of up to ``k`` ``struct<distance_m, site>``, nearest first."""
        df = points.selectExpr("*", f"{geo.ecef_point()} AS _point")
        for level, (grid, cells) in enumerate(self.levels):
            probes = df.selectExpr("*", f"{grid.cell()} AS cell")
            df = lookup_join(
                probes, cells.selectExpr("cell", f"list AS _list_{level}"), ["cell"]
            ).drop("cell")
        list_columns = ", ".join(f"_list_{level}" for level in range(len(self.levels)))
        df = df.selectExpr("*", f"coalesce({list_columns}) AS _list")
        return df.selectExpr(*points.columns, f"{self._nearest_listed()} AS {column}")

    def _nearest_listed(self) -> str:
        """Return SQL for the sites in ``_list`` nearest to ``_point``: pack the ranks, sort, and unpack the top ``k``."""
        max_squared_chord = geo.arc_to_squared_chord(self.radius_m)
        relative_distance = f"least(sqrt({geo.squared_chord('p', '_point')} / {max_squared_chord}), 1.5D)"
        rank = f"shiftleft(ceil({relative_distance} * {_STEPS_PER_RADIUS}), {_POSITION_BITS}) + place"
        top_k = f"slice(sort_array(transform(_list.points, (p, place) -> {rank})), 1, {self.k})"
        in_range = f"coalesce(filter({top_k}, rank -> rank < {(_STEPS_PER_RADIUS + 1) << _POSITION_BITS}), array())"

        distance_m = geo.squared_chord_to_arc_m(
            f"pow(shiftright(rank, {_POSITION_BITS}) / {_STEPS_PER_RADIUS}, 2) * {max_squared_chord}"
        )
        site = f"_list.sites[int(rank & {(1 << _POSITION_BITS) - 1})]"
        return f"transform({in_range}, rank -> struct({distance_m} AS distance_m, {site} AS site))"


def _collect_sites_per_cell(entries: DataFrame) -> DataFrame:
    """Return one row per cell, with its sites and their ECEF points sorted by site id."""
    cells = entries.groupBy("cell").agg(
        F.expr("sort_array(collect_list(struct(site, point))) AS by_id")
    )
    return cells.selectExpr(
        "cell", "struct(by_id.site AS sites, by_id.point AS points) AS list"
    )


def _subdivide_dense_cells(
    entries: DataFrame, dense_cells: DataFrame, grid: Grid, radius_m: float
) -> DataFrame:
    """Replicate each dense cell's entries to its subcells in range, adding ``remoteness`` (squared metres to the centre)."""
    subcells = grid.refine(dense_cells.selectExpr("cell AS whole", "cell"))
    centres = subcells.selectExpr("whole", "cell", *grid.finer.centre()).toDF(
        "whole", "cell", "lat", "lon"
    )
    return (
        entries.selectExpr("cell AS whole", "site", "point")
        .repartition(get_parallelism(entries.sparkSession), "point")
        .join(
            centres.selectExpr("whole", "cell", f"{geo.ecef_point()} AS centre"),
            "whole",
        )
        .selectExpr(
            "cell",
            "site",
            "point",
            f"{geo.squared_chord('point', 'centre')} AS remoteness",
        )
        .where(
            f"remoteness <= {geo.arc_to_squared_chord(radius_m + grid.finer.half_diagonal_m)}"
        )
    )


def _prune_dominated_sites(
    entries: DataFrame, k: int, half_diagonal_m: float
) -> DataFrame:
    """Drop entries that are dominated throughout their cell by the ``k`` sites nearest to its centre.

    Moving a point by d changes the difference between its squared distances to two sites by at most 2 d times
    the distance between the sites. A site that is closer by more than that margin at the centre is closer everywhere
    in the cell.
    """
    nearest_to_centre = (
        top_n_per_key(entries.drop("site"), ["cell"], "remoteness", k, "place")
        .groupBy("cell")
        .agg(F.expr("collect_list(struct(point, remoteness)) AS leaders"))
    )
    margin = f"{double(2 * half_diagonal_m)} * sqrt({geo.squared_chord('point', 'leader.point')})"
    is_dominated = f"size(leaders) = {k} AND forall(leaders, leader -> remoteness - leader.remoteness > {margin})"
    return (
        lookup_join(entries, nearest_to_centre, ["cell"], "inner")
        .where(f"NOT ({is_dominated})")
        .select("cell", "site", "point")
    )
