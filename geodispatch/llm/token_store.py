"""A compressed token id store with random access to individual documents.

A store is a directory with this layout:

- ``dictionary.zstd``: the Zstandard dictionary shared by all documents, trained on their serialized token ids;
- ``shards/*.bin``: a header with the dictionary's SHA-256, then one frame per document, sorted by ``doc_id``;
- ``index/``: a Parquet table of ``doc_id, start, n_tokens, file, offset, n_bytes``;
- ``manifest.json``: the token id width and the dictionary and vocabulary hashes. Written last, as a commit marker.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.llm.batches import (
    SLICE_BYTES,
    from_byte_buffer,
    lengths_to_offsets,
    iter_text_slices,
)
from geodispatch.llm.documents import VALID_TEXT, read_corpus, sample_training_documents
from geodispatch.llm.prefix_sums import with_prefix_sums
from geodispatch.llm.tokens import Encoder, EncoderCache, Vocabulary
from geodispatch.sources import files
from geodispatch.workspace import materialize, scratch_scope, new_work_dir

_MAGIC = b"TOKENS01"
_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, n_bytes bigint"


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through a token store and return each document's start offset, length and checksum."""
    vocabulary = Vocabulary.load()
    folder = new_work_dir(spark, "tokens")
    write_token_store(read_corpus(spark, data_dir), folder, vocabulary)
    stored = read_token_store(spark, folder, id_bytes=4)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    dictionary_bytes: int = 110 << 10,
    sample_chars: int = 4_000_000,
    level: int = 6,
) -> None:
    """Tokenize every row and write it to ``folder``, which must not exist yet and must be accessible to all executors.

    The dictionary is trained on a sample of at most ``sample_chars`` characters, and is empty if there is too little
    training data. Rows with a null ``doc_id`` sort first. Rows with the same ``doc_id`` are all stored, ordered by text.
    Each task attempt writes a uniquely named shard, and the index references only those from successful attempts,
    so a lost executor leaves at most an orphaned file.
    """
    spark = documents.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_TEXT} AS text")
    dictionary = _train_dictionary(
        sample_training_documents(texts, sample_chars, seed=0),
        vocabulary,
        dictionary_bytes,
        level,
    )
    files.make_dirs(spark, f"{folder}/shards")
    files.write_bytes(spark, f"{folder}/dictionary.zstd", dictionary)

    write_partition = partial(
        _write_shard,
        files.qualified(spark, folder),
        EncoderCache(spark, vocabulary),
        dictionary,
        level,
    )
    with scratch_scope(spark):
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        entries = materialize(sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA))
        shard_offsets = with_prefix_sums(
            entries.groupBy("file").agg(F.sum("n_tokens").alias("n")), "n", ["file"]
        )
        index = (
            entries.join(shard_offsets, "file")
            .withColumn("start", F.expr("before + start"))
            .select(entries.columns)
        )
        index.repartitionByRange("start").sortWithinPartitions("start").write.parquet(
            f"{folder}/index"
        )
    manifest = {
        "id_bytes": vocabulary.id_bytes,
        "end_id": vocabulary.end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "vocabulary_sha256": hashlib.sha256(vocabulary.definition.encode()).hexdigest(),
    }
    files.write_marker(spark, f"{folder}/manifest.json", json.dumps(manifest))


def read_token_store(
    spark: SparkSession,
    folder: str,
    condition: Column | str = "true",
    id_bytes: int = 2,
) -> DataFrame:
    """Read ``doc_id, start, n_tokens`` and the serialized ``ids`` of documents whose index row matches ``condition``.

    Only the matching byte ranges are read. Token ids stored in fewer than ``id_bytes`` bytes are widened. Raises an
    error if the store is incomplete or corrupt, or was written with a different dictionary.
    """
    manifest = json.loads(files.read_marker(spark, f"{folder}/manifest.json") or "null")
    if manifest is None:
        raise FileNotFoundError(f"{folder} is not a finished token store.")
    dictionary = files.read_bytes(spark, f"{folder}/dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that the store was written with."
        )
    id_bytes = max(id_bytes, manifest["id_bytes"])
    read_partition = partial(
        _read_frames,
        files.qualified(spark, folder),
        dictionary,
        manifest["id_bytes"],
        id_bytes,
    )
    entries = (
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index").where(condition)
    )
    decoded = entries.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )
    return decoded.selectExpr(
        "doc_id", "start", f"length(ids) DIV {id_bytes} AS n_tokens", "ids"
    )


def _train_dictionary(
    sample: DataFrame, vocabulary: Vocabulary, dictionary_bytes: int, level: int
) -> bytes:
    def train(table: pa.Table) -> pa.Table:
        texts = table["text"].combine_chunks().sort()
        encoder = Encoder(vocabulary)
        serialized_ids = [
            ids
            for chunk in iter_text_slices(texts)
            for ids in encoder.encode(texts[chunk]).ids.to_pylist()
        ]
        try:
            dictionary = zstandard.train_dictionary(
                dictionary_bytes, serialized_ids, k=200, d=8, level=level
            ).as_bytes()
        except zstandard.ZstdError:
            dictionary = b""
        return pa.table({"dictionary": [dictionary]})

    rows = (
        sample.groupBy(F.lit("sample"))
        .applyInArrow(train, "dictionary binary")
        .collect()
    )
    return bytes(rows[0].dictionary) if rows else b""


def _build_header(dictionary: bytes) -> bytes:
    return _MAGIC + hashlib.sha256(dictionary).digest()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _write_shard(
    folder: str,
    encoders: EncoderCache,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to a shard and yield their index rows, with ``start`` relative to the shard."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.bin"
    filesystem, path = files.resolve_arrow_path(f"{folder}/shards/{shard_name}")
    encoder, tokens_written = encoders.own(), 0
    compressor = zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True, write_dict_id=False
    )
    with filesystem.open_output_stream(path, compression=None) as shard:
        shard.write(_build_header(dictionary))
        for batch in chain([first_batch], batches):
            for chunk in iter_text_slices(batch["text"]):
                encoded = encoder.encode(batch["text"][chunk])
                frames = [compressor.compress(ids) for ids in encoded.ids.to_pylist()]
                byte_offsets = shard.tell() + lengths_to_offsets(list(map(len, frames)))
                token_offsets = tokens_written + lengths_to_offsets(encoded.n_tokens)
                shard.write(b"".join(frames))
                tokens_written = token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "start": token_offsets[:-1],
                        "n_tokens": encoded.n_tokens,
                        "file": pa.repeat(shard_name, len(frames)),
                        "offset": byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                    }
                )


def _read_frames(
    folder: str,
    dictionary: bytes,
    stored_bytes: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    header = _build_header(dictionary)
    for shard_name, runs in groupby(
        chain.from_iterable(map(_iter_contiguous_runs, batches)), itemgetter(0)
    ):
        filesystem, path = files.resolve_arrow_path(f"{folder}/shards/{shard_name}")
        with filesystem.open_input_file(path) as shard:
            if shard.read_at(len(header), 0) != header:
                raise ValueError(
                    f"The shard {shard_name} was not written with this store's dictionary."
                )
            for _, run in runs:
                frame_offsets = lengths_to_offsets(run["n_bytes"]).tolist()
                data = memoryview(
                    shard.read_at(frame_offsets[-1], run["offset"][0].as_py())
                )
                serialized_ids = [
                    decompressor.decompress(data[start:end])
                    for start, end in pairwise(frame_offsets)
                ]
                ids = np.frombuffer(
                    b"".join(serialized_ids), f"<u{stored_bytes}"
                ).astype(f"<u{id_bytes}")
                id_offsets = (
                    lengths_to_offsets(list(map(len, serialized_ids)))
                    // stored_bytes
                    * id_bytes
                )
                yield run.select(["doc_id", "start"]).append_column(
                    "ids", from_byte_buffer(ids, id_offsets)
                )


def _iter_contiguous_runs(
    entries: pa.RecordBatch,
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split index rows into size-bounded runs of contiguous frames in one file, so each run needs a single read."""
    shard_names = entries["file"].to_numpy(zero_copy_only=False)
    offsets = entries["offset"].to_numpy()
    ends = offsets + entries["n_bytes"].to_numpy()
    is_new_run = (
        (shard_names[1:] != shard_names[:-1])
        | (offsets[1:] != ends[:-1])
        | (np.diff(offsets // SLICE_BYTES) != 0)
    )
    run_offsets = [0, *(np.flatnonzero(is_new_run) + 1).tolist(), len(shard_names)]
    return (
        (shard_names[start], entries[start:end])
        for start, end in zip(run_offsets, run_offsets[1:])
        if end > start
    )
