"""Simple, unoptimized reference implementations of the geometry and graph algorithms."""

import heapq
from collections import defaultdict
from math import atan, atan2, cos, degrees, hypot, radians, sin, tan

import numpy as np

_A, _F = 6378137.0, 1 / 298.257223563


def geodesic_distance(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the WGS84 distance in metres by integrating along the great circle of Bessel's auxiliary sphere."""
    u1, u2 = (atan((1 - _F) * tan(radians(lat))) for lat in (lat1, lat2))
    delta_lon = aux_delta_lon = radians((lon2 - lon1 + 180) % 360 - 180)
    for _ in range(8):
        east = cos(u2) * sin(aux_delta_lon)
        north = cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(aux_delta_lon)
        arc, azimuth = atan2(
            hypot(east, north),
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(aux_delta_lon),
        ), atan2(east, north)
        sin_alpha0, arc_start = sin(azimuth) * cos(u1), atan2(
            sin(u1), cos(azimuth) * cos(u1)
        )
        k_squared = (1 / (1 - _F) ** 2 - 1) * (1 - sin_alpha0**2)
        samples = [
            ((1 + k_squared * sin(arc_start + arc * fraction) ** 2) ** 0.5, weight)
            for fraction, weight in _QUADRATURE
        ]
        aux_delta_lon = delta_lon + _F * sin_alpha0 * arc * sum(
            weight * (2 - _F) / (1 + (1 - _F) * s) for s, weight in samples
        )
    return _A * (1 - _F) * arc * sum(weight * s for s, weight in samples)


_QUADRATURE = [
    (float(x + 1) / 2, float(weight) / 2)
    for x, weight in zip(*np.polynomial.legendre.leggauss(8))
]


def offset_position(
    lat: float, lon: float, north_m: float, east_m: float
) -> tuple[float, float]:
    """Shift a position by approximately the given offsets in metres. Works across the poles and the antimeridian."""
    phi = radians(lat)
    lam = radians(lon)
    north = north_m / 6371000
    east = east_m / 6371000
    radial = cos(phi) - north * sin(phi)
    x = radial * cos(lam) - east * sin(lam)
    y = radial * sin(lam) + east * cos(lam)
    z = sin(phi) + north * cos(phi)
    return round(degrees(atan2(z, hypot(x, y))), 7), round(degrees(atan2(y, x)), 7)


def shortest_paths(
    edges: list[tuple], target: int, max_cost: float
) -> dict[int, tuple]:
    """Return (cost, length, path) for each node that reaches ``target`` within ``max_cost``, using Dijkstra's algorithm.

    Edges are (src, dst, cost, length) tuples. Costs and lengths are summed as fixed-point integers in units of 1e-9.
    """
    in_edges = defaultdict(list)
    for src, dst, cost, length in edges:
        in_edges[dst].append((src, round(cost * 1e9), round(length * 1e9)))
    best_paths, queue = {}, [(0, 0, 1, (target,))]
    while queue:
        cost, length, n_nodes, path = heapq.heappop(queue)
        if path[0] not in best_paths and cost <= max_cost * 1e9:
            best_paths[path[0]] = (cost / 1e9, length / 1e9, path)
            for src, edge_cost, edge_length in in_edges[path[0]]:
                heapq.heappush(
                    queue,
                    (cost + edge_cost, length + edge_length, n_nodes + 1, (src, *path)),
                )
    return best_paths


def mutual_reach(edges: list[tuple]) -> dict[int, int]:
    """Map each node to the smallest node id in its strongly connected component."""

    def find_reachable(start: int, adjacency: dict) -> set:
        visited, frontier = {start}, {start}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in adjacency[node]
            }
            - visited
        ):
            visited |= frontier
        return visited

    forward = defaultdict(list)
    backward = defaultdict(list)
    labels = {}
    for src, dst in edges:
        forward[src].append(dst)
        backward[dst].append(src)
    for node in sorted({*forward, *backward}):
        if node not in labels:
            labels |= dict.fromkeys(
                find_reachable(node, forward) & find_reachable(node, backward), node
            )
    return labels


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups
