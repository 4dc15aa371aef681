"""Reader for OpenStreetMap extracts in the binary PBF format.

A file is a sequence of independently compressed blocks. A cheap first pass scans the headers to list the blocks.
Spark then distributes them across tasks, so even a single planet-sized file is decoded by the whole cluster.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geodispatch.session import get_parallelism
from geodispatch.sources.files import resolve_arrow_path
from geodispatch.sources.osm import ELEMENT_SCHEMA, MapExtract
from geodispatch.sources.protobuf import (
    Message,
    decode_packed,
    decode_packed_deltas,
    parse,
    scalar,
    decode_zigzag,
)
from geodispatch.workspace import materialize

_SUPPORTED_FEATURES = {b"OsmSchema-V0.6", b"DenseNodes"}
_MAX_HEADER_BYTES = 64 * 1024
_MEMBER_TYPES = ("node", "way", "relation")

# Protobuf field numbers of the PBF messages.
_HEADER_TYPE, _HEADER_SIZE = 1, 3
_BLOB_RAW, _BLOB_ZLIB = 1, 3
_REQUIRED_FEATURES_FIELD = 4
_STRINGS = 1
_GROUPS = 2
_GRANULARITY = 17
_LAT_OFFSET = 19
_LON_OFFSET = 20
_NODES = 1
_DENSE_NODES = 2
_WAYS = 3
_RELATIONS = 4
_ID, _KEYS, _VALUES = 1, 2, 3
_LAT, _LON, _KEYS_AND_VALUES = 8, 9, 10
_WAY_NODES_FIELD = 8
_ROLES, _MEMBER_IDS, _MEMBER_KINDS = 8, 9, 10

_OPTIONAL_COLUMNS = {
    "lat": pa.float64(),
    "lon": pa.float64(),
    "node_ids": pa.list_(pa.int64()),
    "members": pa.list_(
        pa.struct({"type": pa.string(), "ref": pa.int64(), "role": pa.string()})
    ),
}


class CorruptExtract(ValueError):
    """Raised when a file is corrupt or requires an unsupported PBF feature."""


def list_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path, start, size`` for every data block in a file or directory."""
    files_df = spark.read.format("binaryFile").load(path).select("path")
    return files_df.mapInArrow(_list_blocks, "path string, start bigint, size bigint")


def read_pbf(spark: SparkSession, path: str) -> MapExtract:
    """Read a PBF file or directory, decoding each block once. A corrupt block fails the read."""
    blocks_df = list_blocks(spark, path).repartition(
        get_parallelism(spark), "path", "start"
    )
    return MapExtract.of_elements(
        materialize(blocks_df.mapInArrow(_decode_blocks, ELEMENT_SCHEMA))
    )


def import_pbf(spark: SparkSession, source: str, output: str) -> MapExtract:
    """Import a PBF extract as node, way and relation tables in the data directory ``output``."""
    return read_pbf(spark, source).write(output)


def _open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_arrow_path(path)
    return filesystem.open_input_file(fs_path)


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_file(path) as file:
            try:
                blocks = [
                    {"path": path, "start": start, "size": size}
                    for start, size in _iter_data_blocks(file)
                ]
            except (LookupError, TypeError, ValueError, zlib.error) as error:
                raise CorruptExtract(f"Cannot read {path}: {error}") from error
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)


def _iter_data_blocks(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    pos, file_size = 0, file.size()
    while pos < file_size:
        header_size = int.from_bytes(file.read_at(4, pos), "big")
        if header_size > min(_MAX_HEADER_BYTES, file_size - pos - 4):
            raise ValueError(f"no block starts at byte {pos}")
        header = parse(file.read_at(header_size, pos + 4))
        block_type = header[_HEADER_TYPE][0]
        start = pos + 4 + header_size
        size = header[_HEADER_SIZE][0]
        if not 0 <= size <= file_size - start:
            raise ValueError(f"the block at byte {pos} is cut off")
        if block_type == b"OSMData":
            yield start, size
        elif block_type != b"OSMHeader":
            raise ValueError(
                f"the block at byte {pos} has the unknown type {block_type!r}"
            )
        elif (
            unsupported := set(
                _decode_blob(file.read_at(size, start))[_REQUIRED_FEATURES_FIELD]
            )
            - _SUPPORTED_FEATURES
        ):
            raise ValueError(f"it needs the features {sorted(unsupported)}")
        pos = start + size


def _decode_blob(data: bytes) -> Message:
    blob = parse(data)
    if not (blob[_BLOB_RAW] or blob[_BLOB_ZLIB]):
        raise ValueError("only plain and zlib-compressed blocks are supported")
    return parse(
        blob[_BLOB_RAW][0] if blob[_BLOB_RAW] else zlib.decompress(blob[_BLOB_ZLIB][0])
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        with _open_file(block["path"]) as file:
            data = file.read_at(block["size"], block["start"])
        try:
            yield from _elements(_decode_blob(data))
        except (LookupError, TypeError, ValueError, zlib.error) as error:
            raise CorruptExtract(
                f"Cannot read {block['path']} at byte {block['start']}: {error}"
            ) from error


def _elements(block: Message) -> Iterator[pa.RecordBatch]:
    string_table = pa.array(parse(block[_STRINGS][0])[_STRINGS], pa.binary()).cast(
        pa.string()
    )

    def to_degrees(raw_coords: np.ndarray, offset_field: int) -> np.ndarray:
        return (
            scalar(block, offset_field) + scalar(block, _GRANULARITY, 100) * raw_coords
        ) / 1e9

    for group in map(parse, block[_GROUPS]):
        for dense_nodes in ([parse(data)] for data in group[_DENSE_NODES]):
            ids, lat, lon = (
                decode_packed_deltas(dense_nodes, field)[0]
                for field in (_ID, _LAT, _LON)
            )
            tags = _decode_dense_tags(
                decode_packed(dense_nodes, _KEYS_AND_VALUES)[0], len(ids), string_table
            )
            yield _build_record_batch(
                "node",
                ids,
                tags,
                lat=to_degrees(lat, _LAT_OFFSET),
                lon=to_degrees(lon, _LON_OFFSET),
            )
        if nodes := [parse(data) for data in group[_NODES]]:
            ids, lat, lon = (
                decode_zigzag(_extract_int_field(nodes, field))
                for field in (_ID, _LAT, _LON)
            )
            tags = _decode_tags(nodes, string_table)
            yield _build_record_batch(
                "node",
                ids,
                tags,
                lat=to_degrees(lat, _LAT_OFFSET),
                lon=to_degrees(lon, _LON_OFFSET),
            )
        if ways := [parse(data) for data in group[_WAYS]]:
            refs, offsets = decode_packed_deltas(ways, _WAY_NODES_FIELD)
            yield _build_record_batch(
                "way",
                _extract_int_field(ways, _ID),
                _decode_tags(ways, string_table),
                node_ids=pa.ListArray.from_arrays(offsets, refs),
            )
        if relations := [parse(data) for data in group[_RELATIONS]]:
            members = _decode_members(relations, string_table)
            yield _build_record_batch(
                "relation",
                _extract_int_field(relations, _ID),
                _decode_tags(relations, string_table),
                members=members,
            )


def _extract_int_field(messages: list[Message], field: int) -> np.ndarray:
    return np.array([message[field][0] for message in messages], np.int64)


def _decode_tags(messages: list[Message], string_table: pa.Array) -> pa.Array:
    (keys, offsets), (values, _) = decode_packed(messages, _KEYS), decode_packed(
        messages, _VALUES
    )
    return pa.MapArray.from_arrays(
        offsets, string_table.take(keys), string_table.take(values)
    )


def _decode_dense_tags(
    string_ids: np.ndarray, n_nodes: int, string_table: pa.Array
) -> pa.Array:
    """Decode interleaved key and value string IDs into one map per node. A zero key terminates a node's tags."""
    key_positions = []
    offsets = [0]
    pos = 0
    id_list = string_ids.tolist() or [0] * n_nodes
    for _ in range(n_nodes):
        while id_list[pos]:
            key_positions.append(pos)
            pos += 2
        offsets.append(len(key_positions))
        pos += 1
    key_indices = np.array(key_positions, np.int64)
    return pa.MapArray.from_arrays(
        offsets,
        string_table.take(string_ids[key_indices]),
        string_table.take(string_ids[key_indices + 1]),
    )


def _decode_members(relations: list[Message], string_table: pa.Array) -> pa.Array:
    refs, offsets = decode_packed_deltas(relations, _MEMBER_IDS)
    member_types = pa.array(_MEMBER_TYPES).take(
        decode_packed(relations, _MEMBER_KINDS)[0]
    )
    roles = string_table.take(decode_packed(relations, _ROLES)[0])
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(
            [member_types, refs, roles], ["type", "ref", "role"]
        ),
    )


def _build_record_batch(
    kind: str, ids: np.ndarray, tags: pa.Array, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    optional_columns = {
        name: columns.get(name, pa.nulls(len(ids), type_))
        for name, type_ in _OPTIONAL_COLUMNS.items()
    }
    return pa.record_batch(
        {"kind": pa.repeat(kind, len(ids)), "id": ids, **optional_columns, "tags": tags}
    )
