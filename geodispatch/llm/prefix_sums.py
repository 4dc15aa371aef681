"""Distributed prefix sums over groups of any size, up to the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from geodispatch.workspace import materialize, materialize_with_aggregates

MAX_ROWS_PER_TASK = 20_000


def exclusive_prefix_sum(value_col: str, window: WindowSpec) -> Column:
    """Return the sum of ``value_col`` over the preceding rows of an ordered window."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(value_col)


def with_prefix_sums(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` grouped by ``keys``, and the group's ``total``.

    Rows are ordered by ``order_by`` and then ``tiebreakers``, which may be wide columns. The table is
    range-partitioned and each partition sums its own rows, so only one subtotal per partition and key is combined
    across partitions. ``df`` is evaluated twice, once to sample the range boundaries.
    """
    segment = F.struct(
        F.spark_partition_id().alias("number"), F.struct(F.lit(0), *keys).alias("key")
    )
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_stretch", segment)
    )
    key_window = Window.partitionBy("_stretch.key")
    subtotals = partitioned.groupBy("_stretch").agg(F.sum(value_col).alias("subtotal"))
    segment_offsets = subtotals.select(
        "_stretch",
        exclusive_prefix_sum("subtotal", key_window.orderBy("_stretch.number")).alias(
            "before"
        ),
        F.sum("subtotal").over(key_window).alias("total"),
    )
    local_sum = exclusive_prefix_sum(
        value_col, Window.partitionBy("_stretch").orderBy(*order_by, *tiebreakers)
    )
    return (
        partitioned.join(segment_offsets, "_stretch")
        .withColumn("before", F.col("before") + local_sum)
        .drop("_stretch")
    )


def prefix_sums_per_key(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    key: str,
    tiebreakers: Sequence[str] = (),
    task_rows: int = MAX_ROWS_PER_TASK,
) -> list[DataFrame]:
    """Like :func:`with_prefix_sums`, but optimized for a ``key`` whose groups are mostly small.

    Returns one or two DataFrames. The first holds the keys with at most ``task_rows`` rows, each summed in a single
    task, and stays partitioned by ``key``. The second holds the skewed keys, if any; only these are range-partitioned.
    """
    key_counts = df.groupBy(F.col(key).alias("_crowded")).count()
    skewed_keys, n_skewed_keys = materialize_with_aggregates(
        key_counts.where(f"count > {task_rows}"), "count(*)"
    )
    join_condition = F.col(key).eqNullSafe(F.col("_crowded"))
    key_window = Window.partitionBy(key).orderBy(*order_by, *tiebreakers)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = {
        "before": exclusive_prefix_sum(value_col, key_window),
        "total": F.sum(value_col).over(full_window),
    }
    if not n_skewed_keys:
        return [df.withColumns(sum_cols)]
    unskewed_df, skewed_df = (
        df.join(skewed_keys, join_condition, how) for how in ("left_anti", "left_semi")
    )
    return [
        unskewed_df.withColumns(sum_cols),
        with_prefix_sums(skewed_df, value_col, order_by, [key], tiebreakers),
    ]
