"""Publish the incident archive as messages for replay through the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geodispatch.sources.csv_files import ACCIDENTS_LAYOUT, read_csv
from geodispatch.sources.tables import read_table, repartition_if_needed
from geodispatch.sources.topics import publish, read_messages
from geodispatch.workspace import new_work_dir


def encode_incidents(accidents: DataFrame) -> DataFrame:
    """Serialize each archive row to a JSON ``payload`` with all six fields. Missing values become empty strings."""
    numeric_columns = [
        column for column, dtype in ACCIDENTS_LAYOUT.values() if dtype != "string"
    ]

    def payload_expr(number: Callable[[str], str]) -> str:
        field_exprs = {
            name: number(c) if c in numeric_columns else f"coalesce({c}, '')"
            for name, (c, _) in ACCIDENTS_LAYOUT.items()
        }
        return f"to_json(struct({', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())}))"

    def number_or_empty_expr(column: str) -> str:
        return f"if({_is_not_null_or_nan(column)}, CAST({column} AS variant), CAST('' AS variant))"

    # Only a variant can hold either a number or a string, but it is slow, so rows with no missing numbers skip the cast.
    is_complete = " AND ".join(map(_is_not_null_or_nan, numeric_columns))
    return accidents.selectExpr(
        f"if({is_complete}, {payload_expr(str)}, {payload_expr(number_or_empty_expr)}) AS payload"
    )


def _is_not_null_or_nan(number: str) -> str:
    return f"({number} IS NOT NULL AND NOT isnan({number}))"


def publish_archive(spark: SparkSession, data_dir: str, sink: str) -> None:
    """Append the whole archive to a topic or directory, without rate limiting or validation."""
    publish(encode_incidents(read_table(spark, data_dir, "accidents")), sink)


def publish_csv(
    spark: SparkSession, source: str, sink: str, single_lines: bool = False
) -> None:
    """Append the incidents of a CSV archive to a topic or directory, without rate limiting or validation."""
    accidents = read_csv(spark, source, ACCIDENTS_LAYOUT, single_lines)
    publish(
        encode_incidents(
            repartition_if_needed(accidents, source, splittable=single_lines)
        ),
        sink,
    )


def incident_bulk_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive and return each message's payload with the fields parsed back from it.

    Sends one message per archive row, without rate limiting or validation, to replay history through the streaming jobs.
    """
    topic = new_work_dir(spark, "incident-topic")
    publish_archive(spark, data_dir, topic)
    schema = ", ".join(
        f"{field} {dtype}" for field, (_, dtype) in ACCIDENTS_LAYOUT.items()
    )
    return (
        read_messages(spark, topic)
        .selectExpr(
            "string(payload) AS payload",
            f"from_json(string(payload), '{schema}') AS fields",
        )
        .selectExpr(
            *(
                f"fields.{field} AS {column}"
                for field, (column, _) in ACCIDENTS_LAYOUT.items()
            ),
            "payload",
        )
    )
