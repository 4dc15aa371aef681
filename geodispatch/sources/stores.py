"""Three strategies for incrementally updating a plain Parquet table, all idempotent when a batch is replayed."""

import math
import random
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.scalars import is_in
from geodispatch.operators.lookup import filter_by_keys
from geodispatch.operators.ranking import first_per_key
from geodispatch.session import TABLE_BUCKETS, get_parallelism, get_setting
from geodispatch.sources import files
from geodispatch.sources.tables import stream_files
from geodispatch.workspace import materialize_with_aggregates

_COMPACTED_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with one partition per batch or delivery. Committed batches are never rewritten."""

    path: str
    schema: str
    batch_column: str = "batch_id"

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist."""
        files.make_dirs(spark, self.path)

    def holds(self, spark: SparkSession, batch_id: object) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(spark, f"{self._folder(batch_id)}/_SUCCESS")

    def batches(self, spark: SparkSession) -> list[str]:
        """Return the IDs of the committed batches in lexicographic order."""
        markers = files.glob_paths(spark, f"{self._folder('*')}/_SUCCESS")
        return [marker.split("/")[-2].partition("=")[2] for marker in markers]

    def append(self, df: DataFrame, batch_id: object) -> None:
        """Write a batch atomically, skipping it if it is already committed."""
        spark = df.sparkSession
        batch_dir = self._folder(batch_id)
        writer = df.drop(self.batch_column).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if not files.exists(spark, batch_dir):
            with files.appearing_whole(spark, batch_dir) as staging_dir:
                writer.parquet(staging_dir)
        elif not self.holds(spark, batch_id):
            # Object stores rename a directory file by file, so a crash can leave a partial batch.
            writer.parquet(batch_dir, mode="overwrite")

    def stream(
        self, spark: SparkSession, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read all existing and future batches as a stream."""
        schema = f"{self.schema}, {self.batch_column} bigint"
        return stream_files(spark, self.path, schema, max_files_per_trigger).drop(
            self.batch_column
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches."""
        return spark.read.schema(self.schema).parquet(self.path)

    def read_batch(self, spark: SparkSession, batch_id: object) -> DataFrame:
        """Read a single batch without listing the other partitions."""
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(self._folder(batch_id))
        )

    def _folder(self, batch_id: object) -> str:
        return f"{self.path}/{self.batch_column}={batch_id}"


@dataclass(frozen=True)
class ChangeLogTable:
    """A single-writer, merge-on-read table with one row per key, for unbounded data such as all incidents.

    A merge only appends the batch. Reads deduplicate to the first row per key by ``precedence``, an ORDER BY list,
    so out-of-order or replayed batches do not affect the result. Batches are appended to tier 0 of ``<path>/rows``.
    A tier with many small files is compacted into the next, so a row is rewritten only once per tier, and the
    number of tiers grows logarithmically with the number of batches.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    precedence: str

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist."""
        files.make_dirs(spark, f"{self.path}/rows")

    def logged(self, spark: SparkSession) -> DataFrame:
        """Read the raw log, which may include superseded rows. Unlike :meth:`read`, any filter can be pushed down."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/rows").drop("tier")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        return self._winners(self.logged(spark))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a value in ``keys_df``, which contains one of the key columns."""
        return self._winners(filter_by_keys(self.logged(keys_df.sparkSession), keys_df))

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, updating an existing key only if the incoming row takes precedence."""
        spark = batch_df.sparkSession
        self._winners(batch_df).write.parquet(self._tier(0), mode="append")
        for tier in count():
            if not files.is_fragmented(spark, self._tier(tier)):
                return
            tier_df = spark.read.schema(self.schema).parquet(self._tier(tier))
            n_files = (
                sum(files.iter_file_sizes(spark, self._tier(tier)))
                // _COMPACTED_FILE_BYTES
                + 1
            )
            # A crash between these two writes leaves duplicates, which are removed on read.
            self._winners(tier_df).coalesce(n_files).write.parquet(
                self._tier(tier + 1), mode="append"
            )
            spark.createDataFrame([], self.schema).write.parquet(
                self._tier(tier), mode="overwrite"
            )

    def _tier(self, tier: int) -> str:
        return f"{self.path}/rows/tier={tier}"

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, self.precedence)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, copy-on-write table with one row per key, stored in ``<path>/rows``.

    Of all rows ever merged for a key, the table keeps the first by ``precedence``, an ORDER BY list, so
    out-of-order or replayed batches do not affect the result. A merge touches only the partitions that contain
    its keys: hash buckets of the first key column, or the values of ``partition``, a bigint expression over the keys.
    This suits bounded or time-partitioned tables. Use :class:`ChangeLogTable` for others.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    precedence: str
    partition: str | None = None

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist. Its partitioning cannot change afterwards."""
        if not files.read_marker(spark, f"{self.path}/partitioning"):
            n_buckets = get_setting(spark, TABLE_BUCKETS) or math.ceil(
                get_parallelism(spark) / 2
            )
            bucket_expr = f"pmod(xxhash64({self.keys[0]}), {n_buckets})"
            files.make_dirs(spark, f"{self.path}/rows")
            files.write_marker(
                spark, f"{self.path}/partitioning", self.partition or bucket_expr
            )

    def read(
        self, spark: SparkSession, partitions: list[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        return self._read(spark, "rows", partitions).drop("part")

    def merge(self, batch_df: DataFrame, mostly_new_keys: bool = False) -> None:
        """Upsert a batch, updating an existing key only if the incoming row takes precedence.

        With ``mostly_new_keys``, an extra join finds the partitions in which no existing row changes. New rows
        are appended to those partitions, until one has enough small files to be worth compacting.
        """
        spark = batch_df.sparkSession
        self.create(spark)
        self._finish_rewrite(spark)
        incoming_df = self._with_partition(batch_df)
        if not files.has_glob_match(spark, f"{self.path}/rows/part=*"):
            self._write(self._winners(incoming_df), "overwrite")
        elif mostly_new_keys:
            self._append_or_rewrite(
                *materialize_with_aggregates(
                    self._winners(incoming_df), "collect_set(part)"
                )
            )
        else:
            self._rewrite(incoming_df, _collect_partition_ids(incoming_df))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "part",
            F.expr(files.read_marker(df.sparkSession, f"{self.path}/partitioning")),
        )

    def _append_or_rewrite(self, incoming_df: DataFrame, partitions: list[int]) -> None:
        spark = incoming_df.sparkSession
        existing_df = self._read(spark, "rows", partitions)
        join_condition = [
            existing_df[key].eqNullSafe(incoming_df[key]) for key in self.keys
        ]
        matched_df = existing_df.join(
            incoming_df, join_condition, "left_semi"
        ).withColumn("stored", F.lit(True))
        partition_clause = f"PARTITION BY {', '.join(self.keys)}"
        ranked_df = matched_df.unionByName(
            incoming_df.withColumn("stored", F.lit(False))
        ).selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY {self.precedence}, stored DESC) = 1 AS wins",
            f"max(stored) OVER ({partition_clause}) AS displaces",
        )
        changes_df = ranked_df.where("wins AND NOT stored").drop("wins", "stored")
        changes_df, rewrite_partitions = materialize_with_aggregates(
            changes_df, "collect_set(if(displaces, part, NULL))"
        )
        rewrite_partitions += [
            part
            for part in partitions
            if files.is_fragmented(spark, f"{self.path}/rows/part={part}")
        ]
        changes_df = changes_df.drop("displaces")
        needs_rewrite = is_in("part", rewrite_partitions)
        self._write(changes_df.where(f"NOT {needs_rewrite}"), "append")
        self._rewrite(changes_df.where(needs_rewrite), rewrite_partitions)

    def _rewrite(self, incoming_df: DataFrame, partitions: list[int]) -> None:
        """Rewrite partitions via a staged copy, since a crash during an overwrite could lose a partition."""
        if partitions:
            spark = incoming_df.sparkSession
            merged_df = self._winners(
                self._read(spark, "rows", partitions).unionByName(incoming_df)
            )
            merged_df.write.parquet(f"{self.path}/rewrite", mode="overwrite")
            files.write_marker(spark, f"{self.path}/state", "rewriting")
            self._finish_rewrite(spark)

    def _finish_rewrite(self, spark: SparkSession) -> None:
        if files.read_marker(spark, f"{self.path}/state") == "rewriting":
            self._write(self._read(spark, "rewrite"), "overwrite")
            files.write_marker(spark, f"{self.path}/state", "settled")

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, self.precedence)

    def _read(
        self, spark: SparkSession, subdir: str, partitions: list[int] | None = None
    ) -> DataFrame:
        df = spark.read.schema(f"{self.schema}, part bigint").parquet(
            f"{self.path}/{subdir}"
        )
        return df if partitions is None else df.where(is_in("part", partitions))

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.hint("rebalance", "part").write.partitionBy("part").mode(mode)
        writer.option("partitionOverwriteMode", "dynamic")
        # A unique attempt ID prevents this write from committing files left behind by a crashed write.
        writer.option(
            "mapreduce.job.application.attempt.id", random.randrange(1, 2**31)
        )
        writer.parquet(f"{self.path}/rows")


def _collect_partition_ids(df: DataFrame) -> list[int]:
    return [row.part for row in df.select("part").distinct().collect()]
