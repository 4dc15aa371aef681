"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows per key by the SQL ordering ``order_by``, numbered from 1 in ``rank_column``.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits at most
    ``limit`` rows per key, so a hot key does not overload a single task.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number} AS {rank_column}").where(
        f"{rank_column} <= {limit}"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by the SQL ordering ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
