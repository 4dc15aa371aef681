"""Deduplicate a stream by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geodispatch.operators.ranking import first_per_key
from geodispatch.sources.stores import ChangeLogTable
from geodispatch.sources.topics import publish_batch
from geodispatch.streaming.runs import StreamRun
from geodispatch.workspace import materialize


def publish_first_occurrences(
    stream: DataFrame, keys: Sequence[str], order_by: str, sink: str, run: StreamRun
) -> StreamingQuery:
    """Publish one row per non-null key: the first by ``order_by`` in the earliest batch that contains the key.

    ``dropDuplicates`` would keep an arbitrary row from that batch and shuffle all rows of a hot key to one task.
    Instead, a state table in the checkpoint directory records the batch in which each key first appeared, so
    deduplication does not depend on time and a replayed batch identifies the same keys as new.
    """
    schema = f"{stream.select(*keys).schema.toDDL()}, batch_id bigint"
    state_table = ChangeLogTable(
        f"{run.checkpoint}/seen", schema, tuple(keys), "batch_id"
    )
    state_table.create(stream.sparkSession)

    def publish_new_keys(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = materialize(first_per_key(batch_df, keys, order_by))
        seen_keys = state_table.read_matching(deduplicated.select(keys[0])).where(
            f"batch_id < {batch_id}"
        )
        publish_batch(
            deduplicated.join(seen_keys, list(keys), "left_anti").select(
                batch_df.columns
            ),
            sink,
            batch_id,
        )
        state_table.merge(deduplicated.selectExpr(*keys, f"{batch_id}L AS batch_id"))

    return run.for_each_batch(stream, publish_new_keys, owning=sink)
