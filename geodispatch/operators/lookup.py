"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geodispatch.session import MAX_GROUP_ROWS, get_parallelism, get_setting
from geodispatch.workspace import materialize, materialize_with_aggregates

_MAX_IN_LIST_KEYS = 1000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. A table
    that was just grouped by ``keys`` would not be shuffled again, leaving the hot key in a single task.
    Adding a hash of the keys as an extra join key forces that shuffle without changing the result.
    """
    # Cast the keys to matching types, because equal numbers of different types hash differently.
    dtypes = dict(df.dtypes)
    cast_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    probes = df.selectExpr("*", f"hash({', '.join(keys)}) AS _digest")
    return probes.join(
        lookup_df.selectExpr("*", f"hash({cast_keys}) AS _digest"),
        [*keys, "_digest"],
        how,
    ).drop("_digest")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df``, a single-column table that should be cheap to scan.

    A small key set, as in a streaming micro-batch, becomes an IN filter pushed down to Parquet. Larger sets use a semi-join.
    """
    [key], distinct_keys = keys_df.columns, keys_df.dropna().distinct()
    key_values = [
        value for [value] in distinct_keys.limit(_MAX_IN_LIST_KEYS + 1).collect()
    ]
    if len(key_values) > _MAX_IN_LIST_KEYS:
        return lookup_join(df, distinct_keys, [key], "left_semi").select(*df.columns)
    return df.where(df[key].isin(key_values))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> DataFrame:
    """Return the keys with more than ``threshold`` rows (default ``spark.geodispatch.maxGroupRows``) and their ``count``."""
    threshold = (
        get_setting(df.sparkSession, MAX_GROUP_ROWS) if threshold is None else threshold
    )
    return df.groupBy(*keys).count().where(f"count > {threshold}")


def salt_hot_keys(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    threshold: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt a many-to-many join to spread hot keys across tasks, returning both sides and the new join keys.

    AQE detects skew by partition size in bytes, so it misses a key whose few thousand rows on each side produce
    millions of pairs. The probe rows of such a key are hashed into salt buckets, and its build rows are replicated to
    each bucket. Both sides are counted first, so pass tables that are cheap to scan. A key is salted only if it has
    more than ``threshold`` rows in ``build_df`` (default ``spark.geodispatch.maxGroupRows``).
    """
    hot_build_keys, n_hot_keys = materialize_with_aggregates(
        find_hot_keys(build_df, keys, threshold), "count(*)"
    )
    if not n_hot_keys:
        return probe_df, build_df, list(keys)
    n_partitions = get_parallelism(probe_df.sparkSession)
    rows_per_bucket = get_setting(probe_df.sparkSession, MAX_GROUP_ROWS)
    hot_keys = find_hot_keys(
        probe_df.join(hot_build_keys, list(keys), "left_semi"), keys
    )
    bucket_counts = materialize(
        hot_keys.selectExpr(
            *keys, f"least(ceil(count / {rows_per_bucket}), {n_partitions}) AS _shares"
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        # Repartition both sides, since Spark may broadcast either one.
        salted_df = df.join(bucket_counts, list(keys), "left").selectExpr(
            *df.columns, f"{salt_expr} AS _salt"
        )
        return salted_df.repartition(n_partitions, *keys, "_salt")

    salted_probe_df = with_salt(probe_df, "pmod(xxhash64(*), coalesce(_shares, 1))")
    return (
        salted_probe_df,
        with_salt(build_df, "explode(sequence(0, coalesce(_shares, 1) - 1))"),
        [*keys, "_salt"],
    )
