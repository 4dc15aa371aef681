"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geodispatch.session import run_concurrently, is_local
from geodispatch.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_scope_exit_stack: ContextVar[ExitStack | None] = ContextVar("scope_exit", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    shared_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geodispatch-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return shared_dir.rstrip("/")


def _get_work_root(spark: SparkSession) -> str:
    return _scope_dir.get() or f"{get_shared_dir(spark)}/geodispatch"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's outputs and checkpoints."""
    return f"{_get_work_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a block's intermediate results in a temporary directory that is deleted on exit.

    DataFrames built inside the block may depend on those results, so write them out before exiting.
    """
    with files.temporary_folder(
        spark, _get_work_root(spark)
    ) as scratch_dir, ExitStack() as exit_stack:
        exit_stack.callback(_scope_dir.reset, _scope_dir.set(scratch_dir))
        exit_stack.callback(_scope_exit_stack.reset, _scope_exit_stack.set(exit_stack))
        yield


def persist_on_executors(rows: DataFrame) -> DataFrame:
    """Persist partitioned ``rows`` to executor disk so that joins on the partition key avoid another shuffle.

    The cache has the same lifetime as other intermediate results. Spark recomputes lost partitions.
    """
    rows.persist(StorageLevel.DISK_ONLY).count()
    if exit_stack := _scope_exit_stack.get():
        exit_stack.callback(rows.unpersist)
    return rows


def materialize(rows: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, truncating their lineage.

    The result is compressed, supports predicate pushdown and has a known size. In a join, Spark broadcasts it
    only if that size is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
    """
    path = new_work_dir(rows.sparkSession, "step")
    # IDs and coordinates have high cardinality, and attempting dictionary encoding on them doubles the write time.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on independent DataFrames."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_with_aggregates(rows: DataFrame, *aggregates: str) -> tuple[Any, ...]:
    """Materialize ``rows`` and return the result followed by the ``aggregates``, computed in the same pass."""
    observation = Observation()
    metrics = {
        f"measure_{index}": F.expr(aggregate)
        for index, aggregate in enumerate(aggregates)
    }
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    metric_values = observation.get
    return materialized, *(metric_values[name] for name in metrics)
