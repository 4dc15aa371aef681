"""Reader for OpenStreetMap extracts in the XML format.

A file is split into byte ranges, and each task parses the elements that start in its range, so a large file is
read once, in parallel across the cluster. Compressed files are not splittable and are streamed by a single task.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geodispatch.session import get_parallelism
from geodispatch.sources.files import resolve_arrow_path
from geodispatch.sources.osm import ELEMENT_SCHEMA, MapExtract
from geodispatch.workspace import materialize

RANGE_BYTES = 32 << 20

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)$"
_READ_CHUNK_BYTES = 1 << 20
# Splitting inside an XML comment longer than this leaves the comment unclosed, which fails the read.
_LOOK_BACK_BYTES = 1 << 16
# XML values cannot contain an unescaped '<', so outside comments this only matches the start of an element.
_COMMENT_OR_ELEMENT_PATTERN = re.compile(
    rb"<!--.*?(?:-->|\Z)|<(node|way|relation)[\s/>]", re.DOTALL
)


def list_ranges(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return ``path, start, end`` for every byte range in a file or directory."""
    start_expr = f"explode(sequence(0L, if(path RLIKE r'{_COMPRESSED_SUFFIX_PATTERN}', 0, length), {range_bytes}L)) AS start"
    ranges_df = (
        spark.read.format("binaryFile").load(path).selectExpr("path", start_expr)
    )
    return ranges_df.selectExpr("*", f"start + {range_bytes} AS end")


def read_xml(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> MapExtract:
    """Read an XML file or directory, preserving whitespace in tag values. Malformed or truncated files fail."""
    ranges_df = list_ranges(spark, path, range_bytes).repartition(
        get_parallelism(spark)
    )
    parse_fn = partial(
        _parse_ranges, to_arrow_schema(StructType.fromDDL(ELEMENT_SCHEMA))
    )
    return MapExtract.of_elements(
        materialize(ranges_df.mapInArrow(parse_fn, ELEMENT_SCHEMA))
    )


def import_xml(spark: SparkSession, source: str, output: str) -> MapExtract:
    """Import an XML extract as node, way and relation tables in the data directory ``output``."""
    return read_xml(spark, source).write(output)


def _parse_ranges(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        for elements in _elements(_iter_document_chunks(**byte_range)):
            yield pa.RecordBatch.from_pylist(elements, schema)


def _iter_document_chunks(path: str, start: int, end: int) -> Iterator[bytes]:
    """Yield chunks of a standalone XML document containing the elements that start in a byte range."""
    filesystem, fs_path = resolve_arrow_path(path)
    if re.search(_COMPRESSED_SUFFIX_PATTERN, fs_path):
        with filesystem.open_input_stream(fs_path) as stream:
            yield from iter(partial(stream.read, _READ_CHUNK_BYTES), b"")
        return
    with filesystem.open_input_file(fs_path) as file:
        start, end = start and _find_next_element_offset(
            file, start
        ), _find_next_element_offset(file, end)
        if 0 < start < end:
            yield b"<osm>"
        for pos in range(start, end, _READ_CHUNK_BYTES):
            yield file.read_at(min(_READ_CHUNK_BYTES, end - pos), pos)
        if start < end < file.size():
            yield b"</osm>"


def _find_next_element_offset(file: pa.NativeFile, offset: int) -> int:
    """Return the byte offset of the first element at or after ``offset``, or the file size if there is none."""
    window_start = max(min(offset, file.size()) - _LOOK_BACK_BYTES, 0)
    for doublings in count(1):
        window = file.read_at(
            min(_LOOK_BACK_BYTES << doublings, file.size() - window_start), window_start
        )
        for match in _COMMENT_OR_ELEMENT_PATTERN.finditer(window):
            if match[1] and window_start + match.start() >= offset:
                return window_start + match.start()
        if window_start + len(window) == file.size():
            return file.size()


def _elements(chunks: Iterable[bytes]) -> Iterator[list[dict]]:
    """Parse a document incrementally, yielding the completed element rows after each chunk."""
    rows, parent, parser, chunk = [], None, expat.ParserCreate(), None

    def handle_start_element(name: str, attrs: dict[str, str]) -> None:
        nonlocal parent
        if name in ("node", "way", "relation"):
            coords = {
                axis: float(attrs[axis]) for axis in ("lat", "lon") if axis in attrs
            }
            parent = {
                "kind": name,
                "id": int(attrs["id"]),
                "node_ids": [],
                "members": [],
                "tags": {},
                **coords,
            }
            rows.append(parent)
        elif name in ("changeset", "area"):
            parent = None
        elif parent and name == "tag":
            parent["tags"][attrs["k"]] = attrs.get("v", "")
        elif parent and name == "nd" and parent["kind"] == "way":
            parent["node_ids"].append(int(attrs["ref"]))
        elif parent and name == "member":
            parent["members"].append(
                (attrs.get("type"), int(attrs["ref"]), attrs.get("role", ""))
            )

    parser.StartElementHandler = handle_start_element
    for chunk in chunks:
        parser.Parse(chunk)
        yield rows[:-1]
        del rows[:-1]
    if chunk is not None:
        parser.Parse(b"", True)
        yield rows
