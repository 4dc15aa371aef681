"""Message topics, identified by a location: ``kafka://host:port[,host:port]/topic`` or a Parquet directory.

Kafka locations require Spark's Kafka connector on the classpath.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geodispatch.sources.change_events import decode_change_events
from geodispatch.sources.files import exists
from geodispatch.sources.stores import AppendOnlyTable
from geodispatch.sources.tables import SCHEMAS, repartition_if_needed, stream_files

BROKER_BATCH_MESSAGES = 100
# Published JSON omits null fields and uses UTC timestamps.
JSON_OPTIONS = "map('timeZone', 'UTC', 'ignoreNullFields', 'true')"

_BROKER_SCHEME = "kafka://"
_PARTITION_BITS = 16


@dataclass(frozen=True)
class BrokerTopic:
    """A topic on a Kafka-compatible broker."""

    servers: str
    name: str

    @classmethod
    def parse(cls, location: str) -> "BrokerTopic | None":
        """Parse a Kafka location, or return None if ``location`` is a filesystem path."""
        if not location.startswith(_BROKER_SCHEME):
            return None
        servers, _, name = location.removeprefix(_BROKER_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(
                f"Expected {_BROKER_SCHEME}host:port/topic, got {location!r}"
            )
        return cls(servers, name)

    def read_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}

    def stream_options(self, batch_limit: int | None) -> dict[str, str]:
        """Return streaming options. A new query starts at the latest offsets; a restart resumes from its checkpoint."""
        max_offsets = str(batch_limit or BROKER_BATCH_MESSAGES)
        return self.read_options() | {
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": max_offsets,
        }

    def stream(self, spark: SparkSession, batch_limit: int | None) -> DataFrame:
        """Subscribe to the topic's records, including their headers."""
        return spark.readStream.load(
            format="kafka", includeHeaders=True, **self.stream_options(batch_limit)
        )

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


def from_broker_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_id`` is unique and increases with the offset within a partition.

    Kafka does not guarantee ordering across partitions, so an incident's first and latest messages reflect
    arrival order only if the topic has a single partition or producers key their messages by incident.
    """
    return records_df.selectExpr(
        f"shiftleft(offset, {_PARTITION_BITS}) + partition AS msg_id",
        "timestamp AS broker_ts",
        "value AS payload",
    )


def stream_messages(
    spark: SparkSession, source: str, batch_limit: int | None = None
) -> DataFrame:
    """Subscribe to a topic as a stream of ``msg_id, broker_ts, payload``.

    ``batch_limit`` caps the micro-batch size: in messages for Kafka (100 by default), in files for a directory.
    """
    if topic := BrokerTopic.parse(source):
        return from_broker_records(topic.stream(spark, batch_limit))
    return repartition_if_needed(
        stream_files(spark, source, SCHEMAS["incident_messages"], batch_limit),
        source,
        "msg_id",
    )


def stream_records(
    spark: SparkSession, source: str, table_name: str, batch_limit: int | None = None
) -> DataFrame:
    """Subscribe to a raw table's feed. On Kafka, each message is a JSON-encoded row or a change event."""
    if not BrokerTopic.parse(source):
        return stream_files(spark, source, SCHEMAS[table_name], batch_limit)
    return to_table_rows(stream_messages(spark, source, batch_limit), table_name)


def to_table_rows(messages_df: DataFrame, table_name: str) -> DataFrame:
    """Convert Kafka messages to rows of the given raw table."""
    if table_name == "icu_changes":
        return decode_change_events(messages_df)
    return (
        messages_df
        if table_name == "incident_messages"
        else decode_records(messages_df, table_name)
    )


def decode_records(messages_df: DataFrame, table_name: str) -> DataFrame:
    """Parse JSON messages into rows of a raw table. ``received_at`` is always the broker timestamp."""
    parsed_df = messages_df.selectExpr(
        f"from_json(string(payload), '{SCHEMAS[table_name]}') AS record", "broker_ts"
    )
    field_names = parsed_df.schema["record"].dataType.names
    return parsed_df.selectExpr(
        *(
            "broker_ts AS received_at" if name == "received_at" else f"record.{name}"
            for name in field_names
        )
    )


def to_broker_records(messages_df: DataFrame, header_cols: Sequence[str]) -> DataFrame:
    """Convert ``message_key, message_value`` to Kafka records, with ``header_cols`` as string headers."""
    header_structs = ", ".join(
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in header_cols
    )
    return messages_df.selectExpr(
        "message_key AS key",
        "message_value AS value",
        f"array({header_structs}) AS headers",
    )


def header_expr(name: str) -> str:
    """Return a SQL expression for a Kafka header's string value, which is null if the header is missing."""
    return f"string(get(filter(headers, entry -> entry.key = '{name}'), 0).value)"


def to_messages(df: DataFrame) -> DataFrame:
    """Add a JSON ``message_value`` if absent, keyed by the ``incident_id`` column or, without one, by ``msg_id``."""
    if "message_value" in df.columns:
        return df
    key_expr = "incident_id" if "incident_id" in df.columns else "string(msg_id)"
    return df.selectExpr(
        "*",
        f"{key_expr} AS message_key",
        f"to_json(struct(*), {JSON_OPTIONS}) AS message_value",
    )


def publish_batch(
    batch_df: DataFrame,
    sink: str,
    batch_id: int,
    header_cols: Sequence[str] = ("msg_id",),
) -> None:
    """Append a micro-batch to a topic.

    A directory sink keeps all columns and is exactly-once. A Kafka sink is at-least-once and receives the rows
    serialized by :func:`to_messages`, with ``header_cols`` as headers.
    """
    if topic := BrokerTopic.parse(sink):
        records_df = to_broker_records(to_messages(batch_df), header_cols)
        records_df.write.save(format="kafka", mode="append", **topic.write_options())
    else:
        AppendOnlyTable(sink, batch_df.schema.toDDL()).append(batch_df, batch_id)


def publish(payloads_df: DataFrame, sink: str) -> None:
    """Append the string column ``payload`` to a topic as unkeyed UTF-8 messages.

    A directory sink has no broker to assign IDs and timestamps, so they are generated here, with IDs starting
    after the highest existing ``msg_id``.
    """
    spark = payloads_df.sparkSession
    if topic := BrokerTopic.parse(sink):
        payloads_df.selectExpr("payload AS value").write.save(
            format="kafka", **topic.write_options()
        )
        return
    max_msg_id = (
        read_messages(spark, sink).selectExpr("max(msg_id)").first()[0]
        if exists(spark, sink)
        else None
    )
    payloads_df.selectExpr(
        f"{0 if max_msg_id is None else max_msg_id + 1}L + monotonically_increasing_id() AS msg_id",
        "current_timestamp() AS broker_ts",
        "binary(payload) AS payload",
    ).write.parquet(sink, mode="append")


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read all messages currently in a topic as ``msg_id, broker_ts, payload``."""
    if topic := BrokerTopic.parse(source):
        return from_broker_records(
            spark.read.load(format="kafka", **topic.read_options())
        )
    return spark.read.schema(SCHEMAS["incident_messages"]).parquet(source)
