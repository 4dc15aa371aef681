"""Spark session setup for the CLI, and configuration settings that control task sizing."""

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Keys with fewer rows than this are never split across tasks.
MIN_SLICE_ROWS = "spark.geodispatch.minSliceRows"
# Maximum rows collected per lookup table key. Larger groups are subdivided, salted or joined without grouping.
MAX_GROUP_ROWS = "spark.geodispatch.maxGroupRows"
# Target number of graph edges per task.
REGION_EDGES = "spark.geodispatch.regionEdges"
# Number of hash partitions for a new keyed table. Zero means half the number of shuffle partitions.
TABLE_BUCKETS = "spark.geodispatch.tableBuckets"

_DEFAULTS = {
    MIN_SLICE_ROWS: 20_000,
    MAX_GROUP_ROWS: 512,
    REGION_EDGES: 250_000,
    TABLE_BUCKETS: 0,
}


def build_session(app_name: str) -> SparkSession:
    """Return a session for one job. Master, memory and the shared directory are set through spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )
    spark.conf.set(SHUFFLE_PARTITIONS, get_parallelism(spark))
    return spark


def get_setting(spark: SparkSession, key: str) -> int:
    """Read one of this module's settings from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use. Defaults to one per core in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local(spark):
        return get_total_cores(spark)
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
