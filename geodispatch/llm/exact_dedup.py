"""Exact deduplication using progressively finer keys, so most texts are never fully normalised or hashed."""

import string
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.llm.bitmaps import FILTER_WORDS, mark_probable_members
from geodispatch.llm.documents import (
    TEXT,
    deduplicate_by_doc_id,
    read_corpus,
    exclude_documents,
)
from geodispatch.operators.lookup import lookup_join
from geodispatch.workspace import materialize

PREFIX_CHARS = 256


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the retained copy's id, the duplicate group size and the normalised text's SHA-256."""
    documents = deduplicate_by_doc_id(read_corpus(spark, data_dir))
    digests = documents.selectExpr(
        "doc_id", f"sha2({normalise_case(TEXT)}, 256) AS text_sha256"
    )
    return _group_exact_duplicates(documents).join(digests, "doc_id")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, preserving all columns."""
    documents = deduplicate_by_doc_id(documents)
    return exclude_documents(
        documents, _group_exact_duplicates(documents).where("NOT kept")
    )


def find_exact_duplicates(
    documents: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` for each document, keeping the largest id in each duplicate group.

    Texts are compared ignoring ASCII case, and null is treated as empty. Null and duplicate ids are removed first
    by :func:`deduplicate_by_doc_id`.

    Candidates are narrowed by length and then by prefix hash, and only the remaining ones are compared by the SHA-256
    of their full text. No text is shuffled, and group counts use map-side partial aggregation.
    """
    return _group_exact_duplicates(
        deduplicate_by_doc_id(documents), prefix_chars, filter_words
    )


def _group_exact_duplicates(
    documents: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    with_keys = documents.selectExpr(
        "doc_id",
        "text",
        f"octet_length({TEXT}) AS n_bytes",
        f"xxhash64({normalise_case(f'left({TEXT}, {prefix_chars})')}) AS prefix",
    )
    blocking_keys = materialize(with_keys.drop("text"))
    same_length = _mark_duplicate_keys(
        blocking_keys, blocking_keys, ["n_bytes"], filter_words
    ).where("marked")
    flagged = _mark_duplicate_keys(
        with_keys, same_length, ["n_bytes", "prefix"], filter_words
    )
    digest = f"if(marked, unhex(sha2({normalise_case(TEXT)}, 256)), NULL) AS digest"
    hashed = materialize(flagged.selectExpr("doc_id", digest))

    candidates = hashed.where("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = hashed.where("digest IS NULL").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size"
    )
    members = (
        lookup_join(candidates, groups, ["digest"])
        .select(singletons.columns)
        .union(singletons)
    )
    return members.selectExpr("*", "doc_id = keep_id AS kept")


def normalise_case(text: str) -> str:
    """Build a SQL expression that lowercases only A-Z. Spark's faster ``lower`` is equivalent only for ASCII text."""
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"


def _mark_duplicate_keys(
    df: DataFrame, candidates: DataFrame, keys: list[str], filter_words: int
) -> DataFrame:
    """Mark rows whose ``keys`` are duplicated in ``candidates``. False positives are left to the next, finer key."""
    return mark_probable_members(
        df, candidates.groupBy(*keys).count().where("count > 1"), keys, filter_words
    )
