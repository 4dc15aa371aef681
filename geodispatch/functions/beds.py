"""Expressions for a hospital's estimated ICU beds and the ICU beds an incident requires."""

import math
from collections.abc import Mapping, Sequence

from geodispatch.functions.scalars import double, translate

# Ratio of ICU beds to total beds by hospital size, as (exclusive upper bound on total beds, ratio).
ICU_BED_RATIOS = ((100, 0.05), (500, 0.10), (math.inf, 0.15))

# ICU beds a hospital needs in order to accept an incident, by severity.
BEDS_BY_SEVERITY = {1: 1, 2: 3, 3: 5, 4: 10}
DEFAULT_REQUIRED_BEDS = 1

_INT32_MAX = 2**31 - 1


def has_valid_bed_count(beds: str = "beds") -> str:
    """Check whether a bed count is positive and not NaN."""
    return f"({beds} > 0 AND NOT isnan({beds}))"


def estimated_icu_beds(
    beds: str = "beds", ratios: Sequence[tuple[float, float]] = ICU_BED_RATIOS
) -> str:
    """Multiply ``beds`` by its size tier's ratio, rounding half to even with a minimum of 1; 0 for invalid counts."""
    when_clauses = " ".join(
        f"WHEN {beds} < {double(upper_bound)} THEN {double(ratio)}"
        for upper_bound, ratio in ratios
    )
    estimate = f"{beds} * CASE {when_clauses} ELSE {double(ratios[-1][1])} END"
    return f"if({has_valid_bed_count(beds)}, int(least(greatest(rint({estimate}), 1), {_INT32_MAX})), 0)"


def required_beds(
    severity: str = "severity", table: Mapping[int, int] = BEDS_BY_SEVERITY
) -> str:
    """Return the number of ICU beds required for an incident of the given severity."""
    return f"int({translate(severity, table, DEFAULT_REQUIRED_BEDS)})"


def is_severe(severity: str = "severity") -> str:
    """Check whether the severity is one of the two highest levels."""
    return f"{severity} IN (3, 4)"
