"""Find gaps in hospital coverage and select the new sites that would reduce them most."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions import geo
from geodispatch.functions.beds import required_beds
from geodispatch.operators.spatial import radius_join
from geodispatch.plans.dispatch.rule import SEARCH_RADIUS_M
from geodispatch.plans.hospitals.estimate import (
    get_max_beds_by_position,
    load_hospital_sites,
)
from geodispatch.plans.incidents.silver import load_clean_incidents
from geodispatch.workspace import materialize, materialize_with_aggregates

TILES_PER_DEGREE = 10
MAX_NEW_SITES = 10

_CELL_EXPRS = [
    f"{geo.tile_index(axis, TILES_PER_DEGREE)} AS cell_{axis}"
    for axis in ("lat", "lon")
]
_SELECTED_SITES_SCHEMA = pa.schema(
    dict.fromkeys(("pick_no", "cell_lat", "cell_lon"), pa.int32())
    | dict.fromkeys(("n_gained", "n_remaining"), pa.int64())
)


def find_coverage_gaps(
    incidents: DataFrame, hospitals: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Return the tiles with incidents that have no hospital in range, or none with enough beds.

    Each position expands into three probe rows for a single anti-join, which stops at the first match: one for any
    hospital, one for an adequate hospital, and one with a null position that never matches and so gives the total.
    """
    demand = incidents.groupBy("lat", "lon", F.expr(f"{required_beds()} AS need")).agg(
        F.expr("count(*) AS n")
    )
    probes = demand.selectExpr("*", *_CELL_EXPRS).selectExpr(
        "* EXCEPT (lat, lon, need)",
        """stack(3, 'any', lat, lon, 0,
                    'adequate', lat, lon, need,
                    'nothing', NULL, NULL, NULL) AS (wanted, lat, lon, need)""",
    )
    sites = get_max_beds_by_position(hospitals)
    return (
        radius_join(probes, sites, radius_m, condition="beds >= need", how="left_anti")
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.expr("sum(if(wanted = 'nothing', n, 0)) AS n_incidents"),
            F.expr("sum(if(wanted = 'any', n, 0)) AS n_uncovered"),
            F.expr(
                "sum(if(wanted = 'adequate', n, 0)) - sum(if(wanted = 'any', n, 0)) AS n_underserved"
            ),
        )
        .where("n_uncovered + n_underserved > 0")
        .selectExpr("*", "(n_uncovered + n_underserved) / n_incidents AS gap_share")
    )


def select_new_sites(
    incidents: DataFrame,
    hospitals: DataFrame,
    max_sites: int = MAX_NEW_SITES,
    radius_m: float = SEARCH_RADIUS_M,
) -> DataFrame:
    """Greedily select tile centres, each time taking the one that brings the most uncovered incidents into range.

    Incidents covered by the same set of candidate sites are interchangeable, so they are pre-aggregated once, and
    each iteration only aggregates that small table.
    """
    positions = incidents.groupBy("lat", "lon").agg(F.expr("count(*) AS n"))
    demand = materialize(
        radius_join(
            positions, get_max_beds_by_position(hospitals), radius_m, how="left_anti"
        )
    )
    centre_exprs = [
        f"{geo.tile_centre(f'cell_{axis}', TILES_PER_DEGREE)} AS site_{axis}"
        for axis in ("lat", "lon")
    ]
    candidates = (
        demand.selectExpr(*_CELL_EXPRS)
        .distinct()
        .selectExpr("struct(cell_lat, cell_lon) AS site", *centre_exprs)
    )
    # Tiles that start exactly at a pole or the antimeridian have out-of-range centres, so wrap the coordinates.
    candidates = candidates.selectExpr(
        "site",
        "if(site_lat > 90, 180 - site_lat, site_lat) AS site_lat",
        f"{geo.lon_offset('if(site_lat > 90, 180, 0)', 'site_lon')} AS site_lon",
    )
    uncovered, n_remaining = materialize_with_aggregates(
        radius_join(demand, candidates, radius_m, how="left")
        .groupBy("lat", "lon", "n")
        .agg(F.expr("sort_array(collect_list(site)) AS sites"))
        .groupBy("sites")
        .agg(F.expr("sum(n) AS n")),
        "sum(n)",
    )

    selected_sites = []
    for pick_no in range(1, max_sites + 1):
        by_site = uncovered.selectExpr("inline(sites)", "n").groupBy(
            "cell_lat", "cell_lon"
        )
        best = (
            by_site.agg(F.expr("sum(n) AS n_gained"))
            .orderBy(F.desc("n_gained"), "cell_lat", "cell_lon")
            .first()
        )
        if best is None:
            break
        n_remaining -= best.n_gained
        selected_sites.append(
            {"pick_no": pick_no, **best.asDict(), "n_remaining": n_remaining}
        )
        site_expr = f"struct({best.cell_lat} AS cell_lat, {best.cell_lon} AS cell_lon)"
        uncovered = uncovered.where(f"NOT array_contains(sites, {site_expr})")
    return incidents.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_sites, _SELECTED_SITES_SCHEMA)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas where incidents have no hospital, or no adequate one, within 10 km.

    Returns one row per 0.1-degree tile with such an incident. All hospitals in range count, not only the nearest five.
    """
    return find_coverage_gaps(
        load_clean_incidents(spark, data_dir), load_hospital_sites(spark, data_dir)
    )


def new_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten sites for new facilities to bring the most uncovered incidents into range.

    Candidates are the centres of 0.1-degree tiles that contain incidents with no hospital within 10 km. Returns one
    row per selected site, with the counts of newly covered and still uncovered incidents.
    """
    return select_new_sites(
        load_clean_incidents(spark, data_dir), load_hospital_sites(spark, data_dir)
    )
