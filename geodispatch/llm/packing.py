"""Pack documents, in order, into training sequences that end on document or sentence boundaries."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.scalars import let
from geodispatch.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_text_slices,
)
from geodispatch.llm.documents import VALID_TEXT, read_corpus
from geodispatch.llm.prefix_sums import (
    MAX_ROWS_PER_TASK,
    prefix_sums_per_key,
    with_prefix_sums,
)
from geodispatch.llm.tokens import Encoder, Vocabulary, ids_crc32
from geodispatch.workspace import materialize

_TOKENS_SCHEMA = "doc_id bigint, version bigint, ids binary, doc_tokens bigint, sentence_ends array<int>"
_PLAN_SCHEMA = (
    "row bigint, copy int, block bigint, n_opened bigint,"
    " pieces array<struct<start: bigint, length: bigint, sequence: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Constraints and penalties for sequence packing. Penalties are measured in padding tokens."""

    window: int = 2048
    # Penalty for ending a sequence at a sentence boundary within a document. Document boundaries have no penalty.
    sentence_penalty: int = 8
    # Sentences longer than run_on_tokens may also be cut every run_on_tokens tokens, at a higher penalty.
    run_on_tokens: int = 128
    run_on_penalty: int = 96
    # Block size in windows. Documents that start in the same block are planned together; sequences never span blocks.
    block_windows: int = 512
    # Skew threshold: when more rows than this share a doc_id, their copies are numbered across multiple tasks.
    task_copies: int = MAX_ROWS_PER_TASK

    def __post_init__(self):
        if min(self.window, self.run_on_tokens, self.block_windows) < 1:
            raise ValueError(
                "window, run_on_tokens and block_windows must be positive."
            )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's position and token id checksum."""
    return pack_with_checksums(read_corpus(spark, data_dir), Vocabulary.load()).drop(
        "ids"
    )


def pack_with_checksums(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`pack_documents` with the default config and add an ``ids_crc32`` checksum to each piece."""
    checksum = ids_crc32("ids", vocabulary).alias("ids_crc32")
    pieces = pack_documents(documents, vocabulary)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Split the token stream of all documents into sequences, minimizing padding plus penalties in each block.

    Returns one row per piece: ``doc_id, copy, doc_tokens``, its ``start`` and ``length`` in the document, its
    ``sequence_id`` (zero-based, in stream order), its ``offset`` in that sequence, and its serialized ``ids``.

    Every row is packed, including rows with a null ``doc_id``, which sort first. An empty text yields only the end
    token. Rows with the same ``doc_id``, as in an upsampled mix, are distinguished by ``copy``. The stream is ordered
    by ``copy`` and then ``doc_id``, so duplicates are an epoch apart. The result is independent of input partitioning.

    Texts are tokenized once. Cuts are planned from sentence lengths alone, and the token ids are shuffled only once,
    to join them with the plan.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", f"{VALID_TEXT} AS text"
    )
    encoded = texts.mapInArrow(partial(_tokenize_batches, vocabulary), _TOKENS_SCHEMA)
    tokens = materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), "zstd"
    )

    with_unit_count = tokens.selectExpr("* EXCEPT (ids)", "1 AS one")
    numbered_dfs = prefix_sums_per_key(
        with_unit_count,
        "one",
        ["version", "row"],
        "doc_id",
        task_rows=config.task_copies,
    )
    metadata_cols = (
        "row",
        "doc_id",
        "int(before) AS copy",
        "doc_tokens",
        "sentence_ends",
    )
    doc_metadata = reduce(DataFrame.unionByName, numbered_dfs).selectExpr(
        *metadata_cols
    )
    stream = with_prefix_sums(doc_metadata, "doc_tokens", ["copy", "doc_id"])
    blocks = stream.withColumn(
        "block", F.expr(f"before DIV {config.window * config.block_windows}")
    ).groupBy("block")
    plan = materialize(
        blocks.applyInArrow(lambda block: _plan_block(block, config), _PLAN_SCHEMA)
    )
    block_offsets = with_prefix_sums(
        plan.groupBy("block").agg(F.sum("n_opened").alias("n")), "n", ["block"]
    )

    id_bytes = vocabulary.id_bytes
    piece_expr = (
        "named_struct('start', p.start, 'length', p.length, 'sequence_id', before + p.sequence, 'offset', p.offset,"
        f" 'ids', substring(whole, int(p.start * {id_bytes} + 1), int(p.length * {id_bytes})))"
    )
    pieces_expr = let("whole", "ids", f"transform(pieces, p -> {piece_expr})")
    tokens_with_plan = tokens.join(
        plan.join(block_offsets.select("block", "before"), "block"), "row"
    )
    return tokens_with_plan.selectExpr(
        "doc_id", "copy", "doc_tokens", f"inline({pieces_expr})"
    )


def build_padded_sequences(
    pieces: DataFrame, vocabulary: Vocabulary, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training rows: ``sequence_id, n_tokens, piece_offsets`` and the serialized ``ids``.

    A sequence is padded to ``window`` unless its length is a power of two, which can be batched without padding.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("array_sort(collect_list(struct(offset, ids))) AS parts"),
    )
    n_bytes_expr = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {window}) * {vocabulary.id_bytes})"
    )
    pad_hex = np.array(pad_id, vocabulary.dtype).tobytes().hex()
    ids_expr = f"rpad(aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)), {n_bytes_expr}, X'{pad_hex}')"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "parts.offset AS piece_offsets", f"{ids_expr} AS ids"
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the minimum-cost cuts among the sorted ``positions``, from first to last and at most ``window`` apart.

    A sequence from i to j costs ``window - (positions[j] - positions[i]) + penalties[j]``. The best predecessor of j
    is therefore the i within the window that minimizes cumulative cost plus position. A monotonic queue tracks this
    sliding-window minimum, so each candidate is pushed and popped at most once.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for idx in range(1, len(positions)):
        position = positions[idx]
        while queue[0][1] < position - window:
            queue.popleft()
        min_value, _, predecessors[idx] = queue[0]
        value = min_value + window + penalties[idx]
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, idx))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[idx] for idx in reversed(path)]


def _tokenize_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        for chunk in iter_text_slices(batch["text"]):
            columns = [
                batch["doc_id"][chunk],
                batch["version"][chunk],
                *encoder.encode(batch["text"][chunk]),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "version", "ids", "doc_tokens", "sentence_ends"]
            )


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: pa.Array, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the sorted positions in a block where a sequence may end, and the penalty for each."""
    sentence_cuts = sentence_ends.flatten().to_numpy() + np.repeat(
        doc_offsets[:-1], sentence_ends.value_lengths()
    )
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_cuts]))
    stride = min(config.run_on_tokens, config.window)
    run_on_offsets = lengths_to_offsets((np.diff(boundaries) - 1) // stride)
    sentence_idx = offsets_to_segment_ids(run_on_offsets)
    run_on_cuts = boundaries[sentence_idx] + stride * (
        np.arange(len(sentence_idx)) - run_on_offsets[sentence_idx] + 1
    )
    positions = np.concatenate([doc_offsets, sentence_cuts, run_on_cuts])
    penalties = np.repeat(
        [0, config.sentence_penalty, config.run_on_penalty],
        [len(doc_offsets), len(sentence_cuts), len(run_on_cuts)],
    )
    order = np.argsort(positions)
    return positions[order].tolist(), penalties[order].tolist()


def _plan_block(block: pa.Table, config: PackingConfig) -> pa.Table:
    block = block.sort_by("before")
    doc_offsets = lengths_to_offsets(block["doc_tokens"])
    cuts = np.array(
        find_optimal_cuts(
            *_find_candidate_cuts(
                doc_offsets, block["sentence_ends"].combine_chunks(), config
            ),
            config.window,
        )
    )
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(cuts, starts, "right") - 1
    pieces = pa.StructArray.from_arrays(
        [
            starts - doc_offsets[doc_idx],
            np.diff(piece_offsets),
            sequence_idx,
            starts - cuts[sequence_idx],
        ],
        ["start", "length", "sequence", "offset"],
    )
    return (
        block.select(["row", "copy", "block"])
        .append_column(
            "n_opened", pa.array(np.diff(np.searchsorted(cuts, doc_offsets)))
        )
        .append_column(
            "pieces",
            pa.ListArray.from_arrays(
                np.searchsorted(starts, doc_offsets).astype(np.int32), pieces
            ),
        )
    )
