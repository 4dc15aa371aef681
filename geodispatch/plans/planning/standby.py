"""Place ambulance standby posts by running k-means in each one-degree area.

Spark first pre-aggregates the incidents into blocks of about 55 m. The number of blocks per area is bounded regardless
of its incident count, so an area fits in one task, where k-means runs to convergence. Treating a block as one point
puts an incident at most two block diagonals, 160 m, farther from its assigned post than from its nearest one.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import ECCENTRICITY_SQUARED, SEMI_MAJOR_M, tile_index
from geodispatch.operators.lookup import lookup_join
from geodispatch.operators.ranking import top_n_per_key
from geodispatch.plans.incidents.silver import load_clean_incidents
from geodispatch.workspace import materialize

POSTS_PER_AREA = 8

_BLOCKS_PER_DEGREE = 2000
# A block is reassigned only if its distance improves by more than this, which lets k-means converge.
_CONVERGENCE_TOLERANCE_M = 5.0
_MAX_ITERATIONS = 2000

_AREA_KEY = ["cell_lat", "cell_lon"]
_BLOCK_KEY = ["block_lat", "block_lon", "is_point"]
_ASSIGNMENT_SCHEMA = (
    "cell_lat int, cell_lon int, block_lat double, block_lon double, is_point boolean,"
    " post_no int, post_lat double, post_lon double"
)


def assign_standby_posts(
    incidents: DataFrame, n_posts: int = POSTS_PER_AREA
) -> DataFrame:
    """Assign each incident to a post. An area with fewer than ``n_posts`` distinct positions gets one per position."""
    cell_exprs = (f"{tile_index(axis, 1)} AS cell_{axis}" for axis in ("lat", "lon"))
    incidents = materialize(
        incidents.selectExpr("incident_id", "lat", "lon", *cell_exprs)
    )

    # An area's first n_posts positions each form their own block, so that it has enough blocks even if all its
    # incidents lie within a few metres. The cutoffs are safe to broadcast: at most one row per one-degree tile.
    first_positions = top_n_per_key(
        incidents.select(*_AREA_KEY, "lat", "lon").distinct(),
        _AREA_KEY,
        "lat, lon",
        n_posts,
        "place",
    )
    cutoffs = first_positions.groupBy(*_AREA_KEY).agg(
        F.expr("max(struct(lat, lon)) AS last_point")
    )
    binned_incidents = (
        incidents.join(F.broadcast(cutoffs), _AREA_KEY)
        .selectExpr("*", "struct(lat, lon) <= last_point AS is_point")
        .selectExpr(
            "*",
            *(
                f"if(is_point, {axis}, {tile_index(axis, _BLOCKS_PER_DEGREE)}) AS block_{axis}"
                for axis in ("lat", "lon")
            ),
        )
    )
    blocks = binned_incidents.groupBy(*_AREA_KEY, *_BLOCK_KEY).agg(
        F.expr("count(*) AS n"), F.expr("avg(lat) AS lat"), F.expr("avg(lon) AS lon")
    )

    def cluster_blocks(area_blocks: pd.DataFrame) -> pd.DataFrame:
        return _cluster_area(n_posts, area_blocks)

    assignments = blocks.groupBy(*_AREA_KEY).applyInPandas(
        cluster_blocks, _ASSIGNMENT_SCHEMA
    )
    return lookup_join(binned_incidents, assignments, [*_AREA_KEY, *_BLOCK_KEY]).select(
        "incident_id", *_AREA_KEY, "post_no", "post_lat", "post_lon"
    )


def _cluster_area(n_posts: int, blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values(_BLOCK_KEY)
    weights = blocks["n"].to_numpy(float)
    positions = blocks[["lat", "lon"]].to_numpy()
    points = _to_ecef(positions)
    k = min(n_posts, len(blocks))
    row_indices = np.arange(len(blocks))
    labels = _pairwise_distances(
        points, points[_init_kmeans_plus_plus(points, weights, k)]
    ).argmin(axis=1)
    block_inertia = np.zeros(len(blocks))
    for _ in range(_MAX_ITERATIONS):
        for empty_cluster in np.setdiff1d(np.arange(k), labels):
            labels[
                np.where(np.bincount(labels)[labels] > 1, block_inertia, -1).argmax()
            ] = empty_cluster
        cluster_weights = np.bincount(labels, weights)
        centroids = np.column_stack(
            [
                np.bincount(labels, weights * coords) / cluster_weights
                for coords in positions.T
            ]
        )
        distances = _pairwise_distances(points, _to_ecef(centroids))
        block_inertia = weights * distances.min(axis=1) ** 2
        reassign_mask = (
            distances[row_indices, labels] - distances.min(axis=1)
            > _CONVERGENCE_TOLERANCE_M
        )
        if not reassign_mask.any():
            post_columns = {
                "post_no": labels + 1,
                "post_lat": centroids[labels, 0],
                "post_lon": centroids[labels, 1],
            }
            return blocks[_AREA_KEY + _BLOCK_KEY].assign(**post_columns)
        labels[reassign_mask] = distances[reassign_mask].argmin(axis=1)
    raise RuntimeError(f"The posts did not settle in {_MAX_ITERATIONS} sweeps.")


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int
) -> list[int]:
    """Return the indices of the initial centroids by greedy k-means++, keeping the best of several samples per step."""
    rng = np.random.default_rng(0)
    seed_indices = [int(weights.argmax())]
    min_sq_distances = _pairwise_distances(points, points[seed_indices])[:, 0] ** 2
    while len(seed_indices) < k and min_sq_distances.any():
        candidates = rng.choice(
            len(points),
            size=8,
            p=weights * min_sq_distances / (weights @ min_sq_distances),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances[:, None],
            _pairwise_distances(points, points[candidates]) ** 2,
        )
        best = (weights @ candidate_sq_distances).argmin()
        seed_indices.append(int(candidates[best]))
        min_sq_distances = candidate_sq_distances[:, best]
    return seed_indices


def _to_ecef(positions: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(positions).T
    prime_vertical_radius = SEMI_MAJOR_M / np.sqrt(
        1 - ECCENTRICITY_SQUARED * np.sin(lat) ** 2
    )
    directions = [
        np.cos(lat) * np.cos(lon),
        np.cos(lat) * np.sin(lon),
        (1 - ECCENTRICITY_SQUARED) * np.sin(lat),
    ]
    return prime_vertical_radius[:, None] * np.column_stack(directions)


def _pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
    )


def standby_post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place eight standby posts in each one-degree area and assign each incident to its nearest post.

    Returns one row per incident. Each post is the centroid of its incidents.
    """
    return assign_standby_posts(load_clean_incidents(spark, data_dir))
