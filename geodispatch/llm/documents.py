"""Helpers for reading, deduplicating, filtering and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodispatch.functions.scalars import translate
from geodispatch.llm.bitmaps import FILTER_WORDS, mark_probable_members
from geodispatch.operators.ranking import first_per_key
from geodispatch.sources.tables import table_path
from geodispatch.workspace import materialize

TEXT = "coalesce(string(text), '')"
# Use when the text will be decoded: invalid UTF-8 bytes become the Unicode replacement character.
VALID_TEXT = f"make_valid_utf8({TEXT})"
_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
WORD_COUNT = f"bigint(regexp_count({TEXT}, {_WORD_PATTERN}))"
HAS_WORD = f"{TEXT} RLIKE {_WORD_PATTERN}"

MAX_SAMPLE_GROUPS = 2000

# Sampling prefers texts that use at most this share of the budget, and adds a fixed overhead to each row's length.
_MAX_DOCUMENT_SHARE = 1 / 32
_ROW_OVERHEAD_CHARS = 64
_OVERSAMPLING_FACTOR = 3


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def assign_fold(n_folds: int) -> Column:
    """Assign each row a zero-based fold by hashing ``doc_id``. The result is stable across runs and engines."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output is keyed by id.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept, with ties broken by
    the other columns. Only the ids are shuffled unless there are duplicates.
    """
    with_id = documents.where("doc_id IS NOT NULL")
    if with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return with_id
    versions = with_id.selectExpr("doc_id", "struct(*) AS document")
    return first_per_key(
        versions, ["doc_id"], "document.text DESC, to_json(document) DESC"
    ).select("document.*")


def exclude_documents(
    documents: DataFrame, excluded: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on ``doc_id``, shuffling only the rows that match a bitmap filter."""
    excluded_ids = materialize(excluded.select("doc_id"))
    flagged = mark_probable_members(
        documents.selectExpr("doc_id", "struct(*) AS document"),
        excluded_ids,
        ["bigint(doc_id)"],
        filter_words,
    )
    false_positives = flagged.where("marked").join(excluded_ids, "doc_id", "left_anti")
    return flagged.where("NOT marked").unionByName(false_positives).select("document.*")


def sample_training_documents(
    documents: DataFrame, max_chars: int, seed: int, group: str = "0"
) -> DataFrame:
    """Draw a reproducible training sample with at most ``max_chars`` of text for each value of ``group``.

    Texts that exceed ``_MAX_DOCUMENT_SHARE`` of the budget are taken last, and the text that crosses the limit is
    truncated. Rows are downsampled map-side, so only a small multiple of the sample size is shuffled.
    """
    candidates = documents.selectExpr(
        "struct(*) AS document",
        f"{VALID_TEXT} AS text",
        f"string({group}) AS stratum",
        f"shiftrightunsigned(xxhash64(doc_id, {seed}), 11) / pow(2, 53) AS draw",
    )
    max_doc_chars = max_chars * _MAX_DOCUMENT_SHARE
    row_chars = F.length("text") + _ROW_OVERHEAD_CHARS
    rate = (
        _OVERSAMPLING_FACTOR
        * max_chars
        / F.sum(F.least(row_chars, F.lit(max_doc_chars)))
    )
    rates = (
        candidates.groupBy("stratum")
        .agg(rate.alias("rate"))
        .dropna()
        .limit(MAX_SAMPLE_GROUPS + 1)
        .collect()
    )
    if len(rates) > MAX_SAMPLE_GROUPS:
        raise ValueError(f"{group} has more than {MAX_SAMPLE_GROUPS} values.")
    sampled = candidates.where(
        f"draw < {translate('stratum', dict(rates), 0.0)}" if rates else "false"
    )
    stratum_window = Window.partitionBy("stratum").orderBy(
        row_chars > max_doc_chars, "draw", "text"
    )
    remaining_chars = (
        max_chars
        - F.sum(row_chars).over(
            stratum_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        + row_chars
    )
    within_budget = sampled.withColumn("room", remaining_chars).where("room > 0")
    truncated = F.col("document").withField("text", F.expr("left(text, int(room))"))
    return within_budget.select(truncated.alias("document")).select("document.*")
