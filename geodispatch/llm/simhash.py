"""Near-duplicate detection with SimHash: find documents whose fingerprints are within a small Hamming distance."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    offsets_to_segment_ids,
    segment_sum,
    iter_text_slices,
    split_words,
)
from geodispatch.llm.components import connected_components
from geodispatch.llm.documents import (
    TEXT,
    deduplicate_by_doc_id,
    read_corpus,
    exclude_documents,
)
from geodispatch.llm.vantage_points import SHARD_ROWS, find_spanning_edges
from geodispatch.operators.lookup import lookup_join
from geodispatch.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`find_near_duplicates` group, with all its columns."""
    documents = deduplicate_by_doc_id(documents)
    groups = _group_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(documents, groups.where("doc_id != component_id"))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, :func:`simhash` ``fingerprint`` and ``component_id`` (its group's minimum id).

    Texts with no words have fingerprint zero, which is matched like any other value. Rows with a null ``doc_id`` are
    dropped and rows with the same ``doc_id`` are deduplicated; see :func:`deduplicate_by_doc_id`.
    """
    return _group_near_duplicates(
        deduplicate_by_doc_id(documents), shingle_words, max_distance
    )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(F.expr(TEXT), shingle_words).alias("fingerprint")
    return hamming_components(
        materialize(documents.select("doc_id", fingerprint)), max_distance
    )


def hamming_components(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Add ``component_id``: the minimum ``doc_id`` reachable through edges of Hamming distance at most ``max_distance``.

    ``fingerprints`` should be materialized. Identical fingerprints are deduplicated before the search, so a group of
    exact duplicates costs a single point.
    """
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("bigint").alias("node")
        )
    )
    roots = connected_components(
        materialize(find_spanning_edges(points, max_distance, shard_rows).distinct())
    )
    components = points.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text column.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, counting duplicates.
    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A text with fewer
    words forms a single shingle.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.uint64)
        for chunk in iter_text_slices(texts):
            fingerprints[chunk] = _majority_bits(
                *_hash_shingles(texts[chunk], shingle_words)
            )
        return pa.array(fingerprints.view(np.int64))

    return compute_fingerprints(text)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    shingle_offsets = lengths_to_offsets(
        np.maximum(n_words - shingle_words + 1, n_words > 0)
    )
    text_idx = offsets_to_segment_ids(shingle_offsets)
    starts = np.arange(len(text_idx)) + (word_offsets - shingle_offsets)[text_idx]
    text_ends = word_offsets[1:][text_idx]
    columns = [
        words.take(pa.array(starts + i, mask=starts + i >= text_ends))
        for i in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *columns, pa.scalar(" ", words.type), null_handling="skip"
    )
    return hash_strings(shingles), shingle_offsets


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    majority = np.zeros(len(offsets) - 1, np.uint64)
    threshold = (np.diff(offsets) // 2).astype(np.uint64)
    # Count two bit positions per pass, one in each 32-bit half of the uint64.
    for bit in range(32):
        bit_counts = segment_sum((hashes >> bit) & np.uint64(1 << 32 | 1), offsets)
        majority |= ((bit_counts & 0xFFFFFFFF) > threshold).astype(np.uint64) << bit
        majority |= ((bit_counts >> 32) > threshold).astype(np.uint64) << (bit + 32)
    return majority
