"""Backfill of dispatch decisions from the historical incident archive."""

from pyspark.sql import DataFrame, SparkSession

from geodispatch.plans.dispatch.messages import rename_to_public_columns
from geodispatch.plans.dispatch.rule import (
    STANDARD_RULE,
    TARGET_COLUMNS,
    Dispatcher,
    DispatchRule,
    build_zone_dispatcher,
)
from geodispatch.plans.incidents.silver import normalize_archived_incidents
from geodispatch.session import run_concurrently
from geodispatch.sources.csv_files import ACCIDENTS_LAYOUT, read_csv
from geodispatch.sources.tables import replace_table, repartition_if_needed


def backfill_decisions(accidents: DataFrame, dispatcher: Dispatcher) -> DataFrame:
    """Return one decision per archive row, including duplicate and invalid rows."""
    incidents = normalize_archived_incidents(accidents)
    return rename_to_public_columns(
        dispatcher.decide(incidents).select(*incidents.columns, *TARGET_COLUMNS)
    )


def backfill_csv(
    spark: SparkSession,
    source: str,
    data_dir: str,
    output: str,
    rule: DispatchRule = STANDARD_RULE,
    single_lines: bool = False,
) -> DataFrame:
    """Compute a decision for every incident in a CSV archive and overwrite the ``output`` table.

    Set ``single_lines`` only if no description contains a line break. It lets Spark split a large file across tasks.
    """
    accidents, dispatcher = run_concurrently(
        spark,
        lambda: repartition_if_needed(
            read_csv(spark, source, ACCIDENTS_LAYOUT, single_lines),
            source,
            splittable=single_lines,
        ),
        lambda: build_zone_dispatcher(spark, data_dir, rule),
    )
    return replace_table(backfill_decisions(accidents, dispatcher), output)
