"""Spatial joins by geodesic distance."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.functions import geo
from geodispatch.operators.grid import Grid
from geodispatch.operators.lookup import salt_hot_keys
from geodispatch.operators.ranking import first_per_key
from geodispatch.session import MAX_GROUP_ROWS, get_setting
from geodispatch.workspace import materialize

# Each step of an expanding search multiplies the radius by this factor.
_RADIUS_GROWTH_FACTOR = 4
_MIN_SEARCH_RADIUS_M = 1.0


def radius_join(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    *,
    on: Sequence[str] = (),
    condition: str = "true",
    how: str = "inner",
    salt: bool = False,
    crowd: int | None = None,
    coarse: bool = False,
) -> DataFrame:
    """Join points (``lat, lon``) to the sites (``site_lat, site_lon``) within ``radius_m``.

    Each site is replicated to the roughly nine grid cells within range and each point is joined on its own
    cell, so every pair is compared exactly once. Pairs must also match on the join keys ``on`` and satisfy
    ``condition``. Invalid positions never match. Inner and left joins add ``distance_m``. Set ``salt`` to apply
    :func:`salt_hot_keys` when many points and more than ``crowd`` sites may share a location. A ``coarse``
    join replicates each site to only four larger cells, but compares nearly twice as many pairs.
    """
    grid = Grid(2 * radius_m if coarse else radius_m)
    keys, site_coords = ["cell", *on], ("site_lat", "site_lon")
    probes = points.selectExpr("*", f"{grid.cell()} AS cell")
    site_cells = grid.cover(sites, radius_m, *site_coords)
    if salt:
        probes, site_cells, keys = salt_hot_keys(probes, site_cells, keys, crowd)
    # Add the ECEF columns after the salted shuffle to keep the shuffled rows narrow.
    probes = probes.selectExpr("*", f"{geo.ecef_point()} AS _point")
    site_cells = site_cells.selectExpr("*", f"{geo.ecef_point(*site_coords)} AS _site")
    site_cells = site_cells.withColumnsRenamed({key: f"_site_{key}" for key in keys})
    predicates = [
        *(f"{key} = _site_{key}" for key in keys),
        f"({condition})",
        geo.is_within_radius("_point", "_site", radius_m),
    ]
    pairs = probes.join(site_cells, F.expr(" AND ".join(predicates)), how)
    if how in ("inner", "left"):
        pairs = pairs.selectExpr(
            "*", f"{geo.distance_m('_point', '_site')} AS distance_m"
        )
    return pairs.drop(
        "cell", "_salt", "_point", "_site", *(f"_site_{key}" for key in keys)
    )


@dataclass(frozen=True)
class NearestSite:
    """Nearest-neighbour search over sites that are too numerous to index, such as road nodes.

    The search starts with a radius that contains few sites even in the densest area, and expands only for
    unmatched points. If sites are sparse, it is a single join.
    """

    sites: DataFrame
    radii_m: tuple[float, ...]

    @classmethod
    def among(cls, sites: DataFrame, radius_m: float) -> "NearestSite":
        """Choose the search radii for a materialized table with ``site_lat, site_lon``. Its first column breaks ties."""
        cells = sites.selectExpr(
            f"{Grid(radius_m).cell('site_lat', 'site_lon')} AS cell"
        ).dropna()
        densest_cell = cells.groupBy("cell").count().orderBy(F.desc("count")).first()
        radii_m = [radius_m]
        sites_in_range = densest_cell["count"] if densest_cell else 0
        while (
            sites_in_range > get_setting(sites.sparkSession, MAX_GROUP_ROWS)
            and radii_m[-1] > _MIN_SEARCH_RADIUS_M
        ):
            radii_m.append(radii_m[-1] / _RADIUS_GROWTH_FACTOR)
            sites_in_range /= _RADIUS_GROWTH_FACTOR**2
        return cls(sites, tuple(reversed(radii_m)))

    def attach(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the nearest site's columns and ``distance_m`` to each point, or nulls if no site is in range.

        ``points`` must be unique by ``keys``. It is read twice, so pass a table that is cheap to scan.
        """
        matched_dfs = []
        for radius_m in self.radii_m[:-1]:
            nearest_df = materialize(self._nearest_within(points, keys, radius_m))
            matched_dfs.append(nearest_df.where("distance_m IS NOT NULL"))
            points = nearest_df.where("distance_m IS NULL").select(*points.columns)
        return reduce(
            DataFrame.unionByName,
            matched_dfs,
            self._nearest_within(points, keys, self.radii_m[-1]),
        )

    def _nearest_within(
        self, points: DataFrame, keys: Sequence[str], radius_m: float
    ) -> DataFrame:
        """Find each point's nearest site in range, replicating points to four cells each and reducing pairs map-side.

        An inner join lets a stream's small batch of points be broadcast, which avoids shuffling the sites.
        """
        grid = Grid(2 * radius_m)
        site_coords = ("site_lat", "site_lon")
        probes = grid.cover(
            points.selectExpr("*", f"{geo.ecef_point()} AS _point"), radius_m
        )
        site_cells = self.sites.selectExpr(
            "*",
            f"{grid.cell(*site_coords)} AS cell",
            f"{geo.ecef_point(*site_coords)} AS _site",
        )
        pairs = (
            probes.join(site_cells, "cell")
            .where(geo.is_within_radius("_point", "_site", radius_m))
            .selectExpr(
                "* EXCEPT (cell, _point, _site)",
                f"{geo.distance_m('_point', '_site')} AS distance_m",
            )
        )
        candidates = points.unionByName(pairs, allowMissingColumns=True)
        return first_per_key(
            candidates, keys, f"distance_m NULLS LAST, {self.sites.columns[0]}"
        )
