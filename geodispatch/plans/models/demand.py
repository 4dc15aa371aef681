"""Forecast monthly incident counts per area.

A single area has too few incidents to estimate trend and seasonality, so these are fitted to the monthly totals
of all areas, and the total forecast is allocated by each area's historical share. All earlier months are used, with
exponentially decaying weights.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import tile_index
from geodispatch.functions.scalars import double
from geodispatch.functions.times import utc_date
from geodispatch.plans.incidents.silver import load_clean_incidents
from geodispatch.workspace import materialize

HOLDOUT_YEAR = 2024
HALF_LIFE_MONTHS = 36

# With a shorter history, seasonality cannot be separated from trend, so the forecast is flat.
_MIN_SEASONAL_MONTHS = 24


def forecast_year(
    incidents: DataFrame, year: int, half_life_months: float = HALF_LIFE_MONTHS
) -> DataFrame:
    """Return forecast and actual counts for each month of ``year`` and each one-degree tile with earlier incidents."""
    start_date = utc_date("start_time")
    cell_columns = [
        F.expr(f"{tile_index(axis, 1)} AS cell_{axis}") for axis in ("lat", "lon")
    ]
    month_offset = F.expr(
        f"(year({start_date}) - {year}) * 12 + month({start_date}) - 1 AS month"
    )
    counts = materialize(
        incidents.groupBy(*cell_columns, month_offset).agg(F.expr("count(*) AS n"))
    )

    monthly_totals = dict(
        counts.where("month < 0").groupBy("month").agg(F.expr("sum(n)")).collect()
    )
    monthly_factors = _forecast_monthly_factors(monthly_totals, half_life_months)
    decayed_sum = (
        f"sum(if(month < 0, n * pow(2, month / {double(half_life_months)}), 0))"
    )
    month_structs = ", ".join(
        f"struct(make_date({year}, {month_index + 1}, 1) AS month_start, sum(if(month = {month_index}, n, 0)) AS n_actual,"
        f" round({decayed_sum} * {double(factor)}, 9) AS forecast)"
        for month_index, factor in enumerate(monthly_factors)
    )
    return (
        counts.groupBy("cell_lat", "cell_lon")
        .agg(
            F.expr("min(month) AS first_month"),
            F.expr(f"array({month_structs}) AS months"),
        )
        .where("first_month < 0")
        .selectExpr("cell_lat", "cell_lon", "inline(months)")
    )


def _forecast_monthly_factors(
    monthly_totals: dict[int, int], half_life_months: float
) -> np.ndarray:
    """Forecast months 0 to 11 as multiples of the decayed sum of ``monthly_totals``, keyed by offsets -1, -2 and so on.

    A month with no incidents in any area is treated as missing data, and one with very few is down-weighted as incomplete.
    """
    month_offsets, counts = (
        np.array(sorted(monthly_totals.items()), float).reshape(-1, 2).T
    )
    decay = 2 ** (month_offsets / half_life_months)
    if not decay @ counts > 1e-100:
        return np.zeros(12)
    if len(month_offsets) < _MIN_SEASONAL_MONTHS:
        return np.full(12, counts.mean() / (decay @ counts))

    def build_design_matrix(months: np.ndarray) -> np.ndarray:
        angle = months * np.pi / 6
        annual_terms = [np.ones(len(months)), np.cos(angle), np.sin(angle)]
        return np.column_stack(
            [
                *annual_terms,
                *(months * term for term in annual_terms),
                np.cos(2 * angle),
                np.sin(2 * angle),
            ]
        )

    sqrt_weights = np.sqrt(decay * np.minimum(2 * counts / np.median(counts), 1))
    coefficients = np.linalg.lstsq(
        build_design_matrix(month_offsets) * sqrt_weights[:, None],
        counts * sqrt_weights,
    )[0]
    return np.maximum(build_design_matrix(np.arange(12)) @ coefficients, 0) / (
        decay @ counts
    )


def incident_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly incidents per area for 2024 from earlier years, alongside the actual counts.

    Returns one row per one-degree tile and month. No data from the holdout year leaks into the forecast.
    """
    return forecast_year(load_clean_incidents(spark, data_dir), HOLDOUT_YEAR)
