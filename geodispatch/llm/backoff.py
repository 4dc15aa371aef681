"""Language-model scores by stupid backoff (Brants et al., 2007), from n-gram counts over a whole corpus.

No task holds the model. The work is a grouping and two joins:

1. Each chunk of documents explodes its n-grams and counts the distinct ones, so a very frequent n-gram costs one
   entry per chunk.
2. The entries are partitioned by the n-gram's hash. Each partition sums them into its part of the count table of
   that order, and joins the table back to the entries.
3. The joined counts return to their chunk, where every word takes its score and each document sums its words.

There are about two entries per word, and a Spark row for each would be many times the size of the corpus. So the
entries between one chunk and one partition travel as one row of sorted, compressed columns.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from geodispatch.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    offsets_to_segment_ids,
    splitmix64,
    segment_sum,
    iter_text_slices,
    split_words,
)
from geodispatch.llm.documents import TEXT, read_corpus
from geodispatch.session import get_parallelism

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

# Keys have so many bits more than it takes to number the corpus's bytes, and at most 64. Up to 8 TB, fewer than one
# n-gram in four million then shares its key with another.
_SPARE_KEY_BITS = 21
# Chunks grow with the root of the corpus, between these bounds, so that the rows between them stay well filled.
_MIN_CHUNK_BYTES = 8 << 20
_MAX_CHUNK_BYTES = 256 << 20
_MIN_TASK_BYTES = 256 << 10
_ENTRY_SCHEMA = "n int, part int, chunk int, keys binary, counts binary"
_JOINED_SCHEMA = "n int, part int, chunk int, counts binary"
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, log10_score double, n_backed_off bigint, n_unknown bigint"


@dataclass(frozen=True)
class _NgramKeyLayout:
    """How n-grams are keyed and dealt out."""

    order: int
    n_parts: int
    key_bits: int


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the trigrams of all other documents predict each document."""
    return score_documents(read_corpus(spark, data_dir))


def score_documents(
    documents: DataFrame,
    training: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    discount: float = BACKOFF_FACTOR,
) -> DataFrame:
    """Score every row by the n-grams of all of ``training``, or by default by those of all the other rows.

    Words are separated by ASCII white space, with A to Z in lower case. A word's score is the relative frequency of
    the longest known n-gram that ends in it, times ``discount`` for each longer one that is unknown. An unknown word
    counts as seen once. Leaving a document's own n-grams out is what lets the model tell common text from rare.

    Returns ``doc_id, n_words``; ``log10_score``, summed over the words; ``n_backed_off`` and ``n_unknown``, the
    words whose longest n-gram or which themselves are unknown; and ``perplexity``. A text without words has the
    score 0 and the perplexity 1. Ids are only passed through, so rows with a null or repeated id are all scored.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "The order must be positive, and the discount above 0 and at most 1."
        )
    tables = [documents] if training is None else [documents, training]
    n_bytes = sum(
        table.selectExpr("coalesce(sum(octet_length(text)), 0) + count(*)").first()[0]
        for table in tables
    )
    chunk_bytes = min(
        max(math.isqrt(1024 * n_bytes), _MIN_CHUNK_BYTES), _MAX_CHUNK_BYTES
    )
    n_tasks = min(
        get_parallelism(documents.sparkSession), n_bytes // _MIN_TASK_BYTES + 1
    )
    layout = _NgramKeyLayout(
        order,
        max(n_bytes // chunk_bytes + 1, n_tasks),
        min(n_bytes.bit_length() + _SPARE_KEY_BITS, 64),
    )

    def one_task_per(key: str, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(layout.n_parts, key)

    def chunks(table: DataFrame) -> GroupedData:
        chunk = f"int(pmod(xxhash64(doc_id, octet_length(text)), {layout.n_parts})) AS chunk"
        texts = table.selectExpr(chunk, "bigint(doc_id) AS doc_id", f"{TEXT} AS text")
        return one_task_per("chunk", texts).groupBy("chunk")

    def entries_of(table: DataFrame, counted: bool, scored: bool) -> DataFrame:
        return chunks(table).applyInArrow(
            lambda chunk: _count_chunk_ngrams(chunk, layout, counted, scored),
            _ENTRY_SCHEMA,
        )

    own_counts = training is None
    entries = entries_of(documents, counted=own_counts, scored=True)
    if not own_counts:
        entries = entries.union(entries_of(training, counted=True, scored=False))
    joined = (
        one_task_per("part", entries)
        .groupBy("n", "part")
        .applyInArrow(_join_counts, _JOINED_SCHEMA)
    )
    both = chunks(documents).cogroup(one_task_per("chunk", joined).groupBy("chunk"))
    scores = both.applyInArrow(
        lambda chunk, counts: _score_chunk(chunk, counts, layout, discount, own_counts),
        _SCORE_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, -log10_score / greatest(n_words, 1))")
    )


def _hash_words(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a chunk, and the bounds of each document."""
    hashes, lengths = [], []
    for texts in chunk["text"].chunks:
        for part in iter_text_slices(texts):
            words, bounds = split_words(pc.ascii_lower(texts[part]))
            words = words.dictionary_encode()
            hashes.append(hash_strings(words.dictionary)[words.indices.to_numpy()])
            lengths.append(np.diff(bounds))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def _iter_ngram_keys(
    words: np.ndarray, bounds: np.ndarray, layout: _NgramKeyLayout
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each order: which words end an n-gram, and its key. Every word ends the empty one, which so counts words."""
    hashes = np.zeros_like(words)
    ends_one = np.ones(len(words), bool)
    for n in range(layout.order + 1):
        if n:
            hashes = splitmix64(np.roll(hashes, 1)) + words
        if n > 1:
            too_early = bounds[:-1] + n - 2
            ends_one[too_early[too_early < bounds[1:]]] = False
        yield n, ends_one, hashes[ends_one] >> (64 - layout.key_bits)


def _count_chunk_ngrams(
    chunk: pa.Table, layout: _NgramKeyLayout, counted: bool, scored: bool
) -> pa.Table:
    """A chunk's distinct n-grams and their counts, cut into ranges of keys. Only a scored chunk signs them."""
    sender = chunk["chunk"][0].as_py() if scored else None
    edges = np.array(
        [(part << layout.key_bits) // layout.n_parts for part in range(layout.n_parts)],
        np.uint64,
    )
    rows, codec = [], _ByteShuffleCodec()
    for n, _, keys in _iter_ngram_keys(*_hash_words(chunk), layout):
        keys, counts = np.unique(keys, return_counts=True)
        cuts = np.append(np.searchsorted(keys, edges), len(keys))
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            run = slice(cuts[part], cuts[part + 1])
            gaps = codec.pack(np.diff(keys[run], prepend=np.uint64(0)))
            amounts = codec.pack(counts[run] * counted)
            rows.append(
                {"n": n, "part": part, "chunk": sender, "keys": gaps, "counts": amounts}
            )
    numbers = [(name, pa.int32()) for name in ("n", "part", "chunk")]
    return pa.Table.from_pylist(
        rows, pa.schema([*numbers, ("keys", pa.binary()), ("counts", pa.binary())])
    )


def _join_counts(entries: pa.Table) -> pa.Table:
    """Sum one partition's count table, and give each entry of a scored chunk the corpus's count of its n-gram."""
    codec = _ByteShuffleCodec()
    keys = [np.cumsum(codec.unpack(gaps)) for gaps in entries["keys"].to_pylist()]
    _, table_row = np.unique(np.concatenate(keys), return_inverse=True)
    count_table = np.bincount(table_row, codec.unpack_all(entries["counts"])).astype(
        np.uint64
    )
    joined = np.split(
        count_table[table_row], lengths_to_offsets(list(map(len, keys)))[1:-1]
    )
    answers = entries.select(["n", "part", "chunk"]).append_column(
        "counts", pa.array(list(map(codec.pack, joined)))
    )
    return answers.drop_null()


def _score_chunk(
    chunk: pa.Table,
    joined: pa.Table,
    layout: _NgramKeyLayout,
    discount: float,
    own_counts: bool,
) -> pa.Table:
    words, bounds = _hash_words(chunk)
    joined = joined.sort_by("part")
    codec = _ByteShuffleCodec()
    document = offsets_to_segment_ids(bounds)
    scores = np.zeros(len(words))
    missed = np.zeros(len(words), bool)
    counts = None
    for n, ends_one, keys in _iter_ngram_keys(words, bounds, layout):
        distinct, entry = np.unique(keys, return_inverse=True)
        found = codec.unpack_all(
            joined["counts"].filter(pc.equal(joined["n"], n))
        ).astype(np.int64)[entry]
        if own_counts:
            found -= _count_occurrences(document[ends_one] * len(distinct) + entry)
        shorter, counts = counts, np.zeros(len(words))
        counts[ends_one] = found
        missed[ends_one] = found == 0
        if n == 1:
            scores = np.maximum(counts, 1) / np.maximum(shorter, 1)
            unknown = missed.copy()
        elif n > 1:
            scores[ends_one] *= discount
            np.divide(
                counts,
                np.maximum(np.roll(shorter, 1), counts),
                out=scores,
                where=counts > 0,
            )
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(bounds),
            "log10_score": segment_sum(np.log10(scores), bounds),
            "n_backed_off": segment_sum(missed.astype(np.int64), bounds),
            "n_unknown": segment_sum(unknown.astype(np.int64), bounds),
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[place]


class _ByteShuffleCodec:
    """Compresses columns of unsigned numbers with their bytes grouped by significance, as the high ones are zero."""

    def __init__(self):
        self.compressor = zstandard.ZstdCompressor(1)
        self.decompressor = zstandard.ZstdDecompressor()

    def pack(self, numbers: np.ndarray) -> bytes:
        stream = self.compressor.compressobj(8 * len(numbers))
        parts = []
        for plane in numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T:
            parts += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        return b"".join([*parts, stream.flush()])

    def unpack(self, packed: bytes) -> np.ndarray:
        planes = np.frombuffer(self.decompressor.decompress(packed), np.uint8).reshape(
            8, -1
        )
        return planes.T.copy().view("<u8").ravel()

    def unpack_all(self, column: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate(
            [np.empty(0, np.uint64), *map(self.unpack, column.to_pylist())]
        )
