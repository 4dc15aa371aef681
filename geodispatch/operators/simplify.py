"""Trajectory simplification: reduce tracks to a near-minimal set of points from which the rest can be interpolated.

A shortcut from one point to a later one is valid if every point in between is within tolerance of the position
interpolated for its timestamp. The minimal set is a shortest path over the valid shortcuts (Imai and Iri, 1988).
Each skipped point narrows the range of feasible velocities, so tracking that range per start point validates
a shortcut in constant time and shows when a start point can be discarded.

Tracks are split across tasks only at points that every simplification must keep, so the result does not depend
on partitioning.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geodispatch.functions.geo import lon_offset
from geodispatch.functions.scalars import double
from geodispatch.functions.times import seconds_between
from geodispatch.operators.grid import MAX_METRES_PER_DEGREE, MIN_METRES_PER_DEGREE
from geodispatch.operators.runs import run_starts, whole_runs

# Simplifying many spans in one batch amortizes the overhead of NumPy calls.
_POINTS_PER_BATCH = 40_000
_SHORTCUT_BATCH_SIZE = 50_000
# Among points at the same BFS depth, those farthest along the track almost always reach farthest. The search expands
# this many of them, plus exponentially spaced points behind them.
_LEADING_STARTS = 16

# The tolerance circle is approximated by an inscribed regular polygon whose sides are perpendicular to these axes.
_AXIS_ANGLES = np.arange(8) * np.pi / 8
_INRADIUS = np.cos(np.pi / 16)


def exceeds_tolerance(tolerance_m: float) -> str:
    """Return a SQL predicate: no straight segment fits ``ts, lat, lon`` and its neighbours ``last`` and ``next``."""
    time_fraction = (
        f"{seconds_between('last.ts', 'ts')} / {seconds_between('last.ts', 'next.ts')}"
    )
    lat_error = f"lat - last.lat - {time_fraction} * (next.lat - last.lat)"
    lon_error = f"{lon_offset('last.lon', 'lon')} - {time_fraction} * {lon_offset('last.lon', 'next.lon')}"
    min_lon_scale = "cos(radians(least(greatest(abs(last.lat), abs(lat), abs(next.lat)) + 0.01D, 90)))"
    return f"hypot({lat_error}, ({lon_error}) * {min_lon_scale}) > {double(2 * tolerance_m / MIN_METRES_PER_DEGREE)}"


def simplify_tracks(
    points: DataFrame, track_keys: Sequence[str], tolerance_m: float
) -> DataFrame:
    """Simplify the ``ts, lat, lon`` tracks identified by ``track_keys`` and return the retained rows.

    ``fixed`` marks the points that must be kept: track endpoints and points matching :func:`exceeds_tolerance`.
    ``span`` is their running count. The points from one fixed point to the next are simplified together.
    """
    span_points = points.selectExpr(
        "*", "explode(if(fixed, array(span, span - 1), array(span))) AS _part"
    )
    keys = [*track_keys, "_part"]
    sorted_df = span_points.repartition(*keys).sortWithinPartitions(*keys, "ts")
    return (
        sorted_df.mapInArrow(
            partial(_simplify_batches, keys, tolerance_m), sorted_df.schema
        )
        .where("span = _part")
        .drop("_part")
    )


def _simplify_batches(
    keys: Sequence[str], tolerance_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in whole_runs(batches, keys, _POINTS_PER_BATCH):
        is_start = run_starts(batch, keys)
        projections = _project_onto_axes(
            batch["lat"].to_numpy(), batch["lon"].to_numpy(), is_start
        )
        times = batch["ts"].cast(pa.int64()).to_numpy()
        yield batch.filter(
            _compute_keep_mask(times, projections, is_start, tolerance_m * _INRADIUS)
        )


def _project_onto_axes(
    lat: np.ndarray, lon: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Project points onto the polygon's axes in metres, using a per-span scale that never underestimates distances."""
    start_indices = np.flatnonzero(is_start)
    span = np.cumsum(is_start) - 1
    max_lon_scale = np.maximum.reduceat(
        np.cos(np.radians(np.maximum(np.abs(lat) - 0.001, 0))), start_indices
    )
    lon_wraps = np.cumsum(np.rint(np.diff(lon, prepend=0) / 360))
    east = (lon - 360 * (lon_wraps - lon_wraps[start_indices][span])) * max_lon_scale[
        span
    ]
    return MAX_METRES_PER_DEGREE * (
        np.outer(east, np.cos(_AXIS_ANGLES)) + np.outer(lat, np.sin(_AXIS_ANGLES))
    )


def _compute_keep_mask(
    times: np.ndarray, projections: np.ndarray, is_start: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the points to keep, using a breadth-first search vectorized across all spans."""
    frontier = np.flatnonzero(is_start)
    end_indices = np.append(frontier[1:], len(times)) - 1
    span_end = end_indices[np.cumsum(is_start) - 1]
    visited = is_start.copy()
    predecessor = np.zeros(len(times), np.int64)
    while (frontier := frontier[~visited[span_end[frontier]]]).size:
        discovered = []
        for origins, targets in _iter_valid_shortcuts(
            times, projections, frontier, span_end, tolerance_m
        ):
            is_new = ~visited[targets]
            np.maximum.at(predecessor, targets[is_new], origins[is_new])
            discovered.append(np.unique(targets[is_new]))
        frontier = np.unique(np.concatenate(discovered))
        visited[frontier] = True
        rank_from_end = (
            np.searchsorted(frontier, span_end[frontier], "right")
            - 1
            - np.arange(len(frontier))
        )
        frontier = frontier[
            (rank_from_end < _LEADING_STARTS) | (np.bitwise_count(rank_from_end) == 1)
        ]

    keep, current = is_start.copy(), end_indices
    while (current := current[~keep[current]]).size:
        keep[current] = True
        current = predecessor[current]
    return keep


def _iter_valid_shortcuts(
    times: np.ndarray,
    projections: np.ndarray,
    origins: np.ndarray,
    span_end: np.ndarray,
    tolerance_m: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield origin and target indices of all valid shortcuts from ``origins``, scanning ahead while any are feasible."""
    min_velocity = -np.inf
    max_velocity = np.inf
    offset = 0
    width = 2
    while origins.size:
        width = min(2 * width, _SHORTCUT_BATCH_SIZE // origins.size + 1)
        targets = np.minimum(
            origins[:, None] + offset + 1 + np.arange(width), span_end[origins, None]
        )
        elapsed = (times[targets] - times[origins, None])[..., None]
        velocity = (projections[targets] - projections[origins, None]) / elapsed
        min_velocity = np.maximum(
            np.maximum.accumulate(velocity - tolerance_m / elapsed, axis=1),
            min_velocity,
        )
        max_velocity = np.minimum(
            np.minimum.accumulate(velocity + tolerance_m / elapsed, axis=1),
            max_velocity,
        )
        rows, cols = np.nonzero(
            ((min_velocity <= velocity) & (velocity <= max_velocity)).all(axis=2)
        )
        yield origins[rows], targets[rows, cols]
        active = (min_velocity[:, -1] <= max_velocity[:, -1]).all(axis=1) & (
            targets[:, -1] < span_end[origins]
        )
        origins = origins[active]
        min_velocity = min_velocity[active, -1:]
        max_velocity = max_velocity[active, -1:]
        offset = offset + width
