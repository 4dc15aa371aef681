"""Ingest live topics into the bronze layer as raw, append-only copies for reprocessing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geodispatch.functions.times import utc_date
from geodispatch.sources import files
from geodispatch.sources.tables import SCHEMAS, stream_files, table_path
from geodispatch.sources.topics import BrokerTopic, to_table_rows, stream_records
from geodispatch.streaming.runs import StreamRun
from geodispatch.workspace import new_work_dir

# Timestamp column that determines each topic's date partition.
TOPIC_TIME_COLUMNS = {
    "incident_messages": "broker_ts",
    "ambulance_gps": "received_at",
    "icu_changes": "changed_at",
}
_FEED_TIME_COLUMNS = TOPIC_TIME_COLUMNS | {
    "incident_closures": "closed_at",
    "traffic_readings": "observed_at",
}


def start_landing(
    spark: SparkSession, topic: str, source: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Copy a topic unchanged to ``<output>/<topic>``, partitioned by date, with its own query and checkpoint.

    Broker messages are stored as raw bytes because decoding could lose malformed records.
    """
    schema_name = "incident_messages" if BrokerTopic.parse(source) else topic
    df = stream_records(spark, source, schema_name, run.batch_limit)
    dated_df = df.selectExpr(
        "*", f"{utc_date(_FEED_TIME_COLUMNS[schema_name])} AS landed_on"
    )
    writer = (
        dated_df.writeStream.format("parquet")
        .partitionBy("landed_on")
        .option("path", f"{output}/{topic}")
    )
    run.for_topic(topic).claim(spark, f"{output}/{topic}")
    if not files.read_marker(spark, f"{output}/{topic}/_shape"):
        files.write_marker(spark, f"{output}/{topic}/_shape", schema_name)
    return run.for_topic(topic).start(writer)


def read_landed(spark: SparkSession, topic: str, output: str) -> DataFrame:
    """Read a topic's bronze records in the form they were ingested."""
    return (
        spark.read.schema(SCHEMAS[_get_landed_table_name(spark, topic, output)])
        .parquet(f"{output}/{topic}")
        .drop("landed_on")
    )


def stream_landed(spark: SparkSession, topic: str, output: str) -> DataFrame:
    """Stream a topic's existing and future bronze records with the schema of its raw table."""
    schema_name = _get_landed_table_name(spark, topic, output)
    df = stream_files(
        spark, f"{output}/{topic}", f"{SCHEMAS[schema_name]}, landed_on date"
    ).drop("landed_on")
    return df if schema_name == topic else to_table_rows(df, topic)


def _get_landed_table_name(spark: SparkSession, topic: str, output: str) -> str:
    """Return the name of the raw table whose schema was used to ingest the topic."""
    return files.read_marker(spark, f"{output}/{topic}/_shape") or topic


def _count_daily_rows(spark: SparkSession, output: str, topic: str) -> DataFrame:
    time_col = TOPIC_TIME_COLUMNS[topic]
    return (
        spark.read.schema(f"{SCHEMAS[topic]}, landed_on date")
        .parquet(f"{output}/{topic}")
        .groupBy(F.lit(topic).alias("topic"), "landed_on")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"min({time_col}) AS first_at"),
            F.expr(f"max({time_col}) AS last_at"),
        )
    )


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three live topics concurrently and return row counts per topic and day.

    No rows are cleaned, dropped or merged, so every downstream table can be rebuilt from these copies.
    """
    work_dir = new_work_dir(spark, "bronze")
    output = f"{work_dir}/topics"
    run = StreamRun(f"{work_dir}/progress")
    for query in [
        start_landing(spark, topic, table_path(data_dir, topic), output, run)
        for topic in TOPIC_TIME_COLUMNS
    ]:
        query.awaitTermination()
    return reduce(
        DataFrame.union,
        (_count_daily_rows(spark, output, topic) for topic in TOPIC_TIME_COLUMNS),
    )
