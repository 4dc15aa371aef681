"""Parse ICU change data capture (CDC) events published as JSON in the Debezium envelope format."""

from pyspark.sql import DataFrame, SparkSession

from geodispatch.sources.tables import read_table

ICU_TABLE = "icu_capacity"

_ROW_SCHEMA = "struct<facility_id: bigint, icu_beds: int, staffed_beds: int>"
_SOURCE_SCHEMA = "struct<table: string, lsn: bigint, ts_ms: bigint, ts_us: bigint>"
_ENVELOPE_FIELDS = (
    f"before: {_ROW_SCHEMA}, after: {_ROW_SCHEMA}, source: {_SOURCE_SCHEMA}, op: string"
)
# Connectors with schemas enabled nest the envelope under "payload".
_MESSAGE_SCHEMA = f"struct<{_ENVELOPE_FIELDS}, payload: struct<{_ENVELOPE_FIELDS}>>"


def decode_change_events(messages: DataFrame) -> DataFrame:
    """Decode the ``payload`` of batch or streaming messages into the ``icu_changes`` schema.

    Rows from the connector's initial snapshot are treated as inserts. Messages that change no row are dropped:
    delete tombstones, heartbeats, events for other tables, and anything missing a facility ID, a log sequence
    number (LSN) or a timestamp.
    """

    def bed_counts_expr(row_image: str) -> str:
        return f"nvl2({row_image}, struct({row_image}.icu_beds, {row_image}.staffed_beds), NULL) AS {row_image}_row"

    return (
        messages.selectExpr(f"from_json(string(payload), '{_MESSAGE_SCHEMA}') AS m")
        .selectExpr(
            "inline(array(coalesce(m.payload, struct(m.before, m.after, m.source, m.op))))"
        )
        .where(
            f"op IN ('r', 'c', 'u', 'd') AND coalesce(source.table = '{ICU_TABLE}', true)"
        )
        .selectExpr(
            "source.lsn",
            "if(op = 'r', 'c', op) AS op",
            "coalesce(after.facility_id, before.facility_id) AS facility_id",
            "timestamp_micros(coalesce(source.ts_us, try_multiply(source.ts_ms, 1000))) AS changed_at",
            bed_counts_expr("before"),
            bed_counts_expr("after"),
        )
        .dropna(subset=["lsn", "facility_id", "changed_at"])
    )


def parse_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw ICU topic messages into the change records that the capacity jobs read.

    One row per insert, update or delete of a hospital's bed counts; redeliveries are not deduplicated. Initial snapshot
    rows are treated as inserts. Tombstones, heartbeats, events for other tables and malformed messages are dropped.
    """
    return decode_change_events(
        read_table(spark, data_dir, "icu_change_messages", spread_by=["msg_id"])
    )
