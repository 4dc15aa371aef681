"""Tests for file format readers and writers and for Kafka topic I/O."""

import gzip
import json
import math
import zlib

import pyarrow.parquet as pq
import pytest

from geodispatch.plans.dispatch.messages import (
    DECISION_ID_COLUMNS,
    DECISION_SCHEMA,
    decode_decisions,
    with_message_columns,
)
from geodispatch.plans.hospitals.estimate import estimate_csv
from geodispatch.sources.change_events import (
    decode_change_events,
    parse_change_messages,
)
from geodispatch.sources.csv_files import (
    ACCIDENTS_LAYOUT,
    HOSPITALS_LAYOUT,
    read_csv,
    write_csv,
)
from geodispatch.sources.geojson import (
    read_hospital_points,
    read_road_points,
    write_feature_collections,
)
from geodispatch.sources.osm_pbf import import_pbf, list_blocks, read_pbf
from geodispatch.sources.osm_xml import import_xml, list_ranges, read_xml
from geodispatch.sources.topics import (
    BrokerTopic,
    to_messages,
    decode_records,
    from_broker_records,
    to_broker_records,
)
from tests.building import timestamp_at, make_dataframe
from tests.comparison import collect_sorted_tuples

EDGE_CASE_TEXTS = [
    " padded\t",
    'a, "b"',
    "back\\slash\\",
    '\\"',
    '"',
    "one\ntwo\n",
    "cr\r\nlf\r",
    "#",
    "霧🚑",
    "null",
    " ",
]


def test_csv_round_trip_preserves_text_and_converts_empty_strings_to_null(
    spark, tmp_path
):
    rows = [(text, n, text, -0.1, 1e-9, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    blank_rows = [("", None, "", math.inf, None, ""), (None,) * 6]
    write_csv(
        make_dataframe(spark, "accidents", rows + blank_rows),
        str(tmp_path),
        ACCIDENTS_LAYOUT,
    )
    expected = [(None,) * 6, (None, None, None, math.inf, None, None), *sorted(rows)]
    assert (
        collect_sorted_tuples(read_csv(spark, str(tmp_path), ACCIDENTS_LAYOUT))
        == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_hospital_csv_without_ids_is_read_by_column_name(spark, tmp_path, line_end):
    lines = [
        "BEDS,Y,X,NAME,NOTE,STATE,STATUS",
        '365.0,41.5,-74.25,"A, B",x,NY,OPEN',
        "-999.0,1,2,C,,NY,OPEN",
        "",
    ]
    (tmp_path / "hospitals.csv").write_bytes(line_end.join(lines).encode())
    [(facility_id, *other_values)] = collect_sorted_tuples(
        estimate_csv(spark, f"{tmp_path}/hospitals.csv", f"{tmp_path}/out")
    )
    assert other_values == ["A, B", -74.25, 41.5, "NY", "OPEN", 365.0, 36]
    [output_file] = tmp_path.glob("out/*.csv")
    assert output_file.read_text().splitlines() == [
        "FACILITY_ID,NAME,X,Y,STATE,STATUS,BEDS,ICU_Beds",
        f'{facility_id},"A, B",-74.25,41.5,NY,OPEN,365.0,36',
    ]


@pytest.fixture
def splitting_spark(spark):
    """Return a session that splits input files into partitions of at most 2 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    return session


def test_single_line_csv_is_split_into_multiple_partitions(splitting_spark, tmp_path):
    rows = [(f"A-{n}", n, "now", 1.0, 2.0, "a, b") for n in range(500)]
    lines = [
        ",".join(ACCIDENTS_LAYOUT),
        *(f'A-{n},{n},now,1,2,"a, b"' for n in range(500)),
    ]
    (tmp_path / "accidents.csv").write_text("\n".join(lines))
    accidents_df = read_csv(
        splitting_spark, str(tmp_path), ACCIDENTS_LAYOUT, single_lines=True
    )
    assert collect_sorted_tuples(accidents_df) == sorted(rows)
    assert accidents_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_line_delimited_geojson_is_split_into_multiple_partitions(
    splitting_spark, tmp_path
):
    def make_feature(n):
        return {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [n, 1]},
            "properties": {"beds": n},
        }

    objects = [
        *map(make_feature, range(98)),
        {"type": "FeatureCollection", "features": [make_feature(98), make_feature(99)]},
    ]
    (tmp_path / "hospitals.geojsonl").write_text("\n".join(map(json.dumps, objects)))
    hospitals_df = read_hospital_points(
        splitting_spark, str(tmp_path), single_lines=True
    )
    assert collect_sorted_tuples(hospitals_df.select("x", "beds")) == [
        (n, n) for n in range(100)
    ]
    assert hospitals_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_read_csv_raises_on_missing_columns(spark, tmp_path):
    (tmp_path / "hospitals.csv").write_text("NAME,X,Y\nA,1,2\n")
    with pytest.raises(ValueError, match="STATE, STATUS, BEDS"):
        read_csv(spark, str(tmp_path), HOSPITALS_LAYOUT)


def test_reads_multiline_geojson_and_raises_on_truncated_file(spark, tmp_path):
    def make_road_feature(way_id, coordinates):
        properties = {
            "@id": f"way/{way_id}",
            "highway": "primary",
            "name": "Ö",
            "oneway": "",
            "ref": 5,
        }
        geometry = {"type": "LineString", "coordinates": coordinates}
        return {"type": "Feature", "geometry": geometry, "properties": properties}

    collection = {
        "type": "FeatureCollection",
        "features": [
            make_road_feature(2**40, [[1, 2.5, 99], [1, 2.5]]),
            make_road_feature(2, []),
        ],
    }
    (tmp_path / "roads.geojson").write_text(json.dumps(collection, indent=2))
    expected = [(2**40, n, 1.0, 2.5, "primary", "Ö", "") for n in (0, 1)]
    assert collect_sorted_tuples(read_road_points(spark, str(tmp_path))) == expected
    (tmp_path / "cut.geojson").write_text(json.dumps(collection)[:-9])
    with pytest.raises(Exception, match="cut.geojson"):
        read_road_points(spark, str(tmp_path)).collect()


def test_geojson_output_is_split_into_valid_feature_collections(spark, tmp_path):
    point_expr = "named_struct('type', 'Point', 'coordinates', array(id / 10, 1D))"
    feature_expr = f"to_json(named_struct('type', 'Feature', 'geometry', {point_expr}, 'properties', struct(id AS facility_id)))"
    assert (
        write_feature_collections(
            spark.range(100).selectExpr("id", f"{feature_expr} AS feature"),
            "id",
            str(tmp_path),
            10,
        )
        == 100
    )
    feature_counts = [
        len(json.loads(file.read_text())["features"])
        for file in tmp_path.glob("part-*")
    ]
    assert len(feature_counts) == 10 and max(feature_counts) < 25
    hospitals_df = read_hospital_points(spark, str(tmp_path))
    assert collect_sorted_tuples(hospitals_df.select("facility_id", "x", "y")) == [
        (n, n / 10, 1.0) for n in range(100)
    ]


EXPECTED_OSM_ELEMENTS = [
    ("node", -1, 0.000003, -0.000001, "", "name= 007 "),
    ("node", 300, 0.000004, 0.000001, "", ""),
    ("node", 301, 0.000001, -0.000001, "", "name=|note=<é&>"),
    ("relation", 1, None, None, "way:7:note,node:5:", ""),
    ("way", 7, None, None, "300,-1,300", "name=<é&>"),
    ("way", 8, None, None, "", ""),
]


def test_reads_xml_elements_with_any_number_of_children(spark, tmp_path):
    (tmp_path / "map.osm").write_text(
        """<?xml version="1.0" encoding="UTF-8"?>
        <osm version="0.6"><bounds minlat="0"/>
          <node id="-1" lat="0.000003" lon="-0.000001" version="2"><tag k="name" v=" 007 "/></node>
          <node id="300" lat="0.000004" lon="0.000001"/>
          <!-- <node id="9" lat="0" lon="0"/> -->
          <node id='301' lat='0.000001' lon='-0.000001'>
            <tag k="note" v="&lt;é&amp;>"/> <tag k="name" v=""/>
          </node>
          <way id="7"><nd ref="300"/><nd ref="-1"/><tag k="name" v="&lt;&#233;&amp;&gt;"/><nd ref="300"/></way>
          <way id="8"/>
          <relation id="1"><member type="way" ref="7" role="note"/><member type="node" ref="5"/></relation>
        </osm>""",
        encoding="utf-8",
    )
    assert (
        collect_sorted_tuples(
            import_xml(spark, f"{tmp_path}/map.osm", f"{tmp_path}/tables").listing()
        )
        == EXPECTED_OSM_ELEMENTS
    )


def test_reads_xml_across_arbitrary_split_boundaries(spark, tmp_path):
    node_template = '<node id="{0}" lat="1" lon="2"><tag k="é" v="&lt;way {0}>"/></node><!-- <way id="0"/> -->'
    nodes = map(node_template.format, range(99))
    way = '<way id="5">' + '<nd ref="1"/>' * 200 + "</way>"
    document = f'<?xml version="1.0"?>\n<osm>{"".join(nodes)}{way}</osm>\n'.encode()
    # The last of these synthetic files is intentionally truncated.
    file_contents = {
        "map.osm": document,
        "map.osm.gz": gzip.compress(document),
        "cut.osm": document[:-99],
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_bytes(content)
    expected = [("node", n, 1, 2, "", f"é=<way {n}>") for n in range(99)]
    expected.append(("way", 5, None, None, "1" + ",1" * 199, ""))
    assert list_ranges(spark, f"{tmp_path}/map.osm", 101).count() > 100
    for name in ("map.osm", "map.osm.gz"):
        assert (
            collect_sorted_tuples(read_xml(spark, f"{tmp_path}/{name}", 101).listing())
            == expected
        )
    with pytest.raises(Exception, match="ExpatError"):
        read_xml(spark, f"{tmp_path}/cut.osm", 101)


def encode_field(field_number, *parts):
    """Encode a length-delimited protobuf field from byte values or encoded fields totaling under 128 bytes."""
    data = b"".join(
        part if isinstance(part, bytes) else bytes([part]) for part in parts
    )
    assert len(data) < 128
    return bytes([field_number << 3 | 2, len(data)]) + data


def encode_block(block_type, message, compressed=True):
    blob = (
        encode_field(3, zlib.compress(message))
        if compressed
        else encode_field(1, message)
    )
    header = encode_field(1, block_type) + bytes([3 << 3, len(blob)])
    return len(header).to_bytes(4, "big") + header + blob


def make_pbf_blocks():
    """Return the PBF blocks for EXPECTED_OSM_ELEMENTS, hand-encoded from the format specification."""
    string_table = encode_field(
        1,
        *(
            encode_field(1, text.encode())
            for text in ("", "name", " 007 ", "note", "<é&>")
        ),
    )
    # The granularity and the latitude offset are both 1000 nanodegrees.
    scale_fields = bytes([0x88, 0x01, 0xE8, 0x07, 0x98, 0x01, 0xE8, 0x07])
    dense_nodes = encode_field(
        2,
        encode_field(1, 1, 0xDA, 0x04),
        encode_field(8, 4, 2),
        encode_field(9, 1, 4),
        encode_field(10, 1, 2, 0, 0),
    )
    plain_node = encode_field(
        1,
        0x08,
        0xDA,
        0x04,
        encode_field(2, 3, 1),
        encode_field(3, 4, 0),
        0x40,
        0,
        0x48,
        1,
    )
    ways = encode_field(
        3,
        0x08,
        7,
        encode_field(2, 1),
        encode_field(3, 4),
        encode_field(8, 0xD8, 0x04, 0xD9, 0x04, 0xDA, 0x04),
    ) + encode_field(3, 0x08, 8)
    relation = encode_field(
        4,
        0x08,
        1,
        encode_field(8, 3, 0),
        encode_field(9, 14, 3),
        encode_field(10, 1, 0),
    )
    return [
        encode_block(
            b"OSMHeader",
            encode_field(4, b"OsmSchema-V0.6") + encode_field(4, b"DenseNodes"),
        ),
        encode_block(
            b"OSMData",
            string_table
            + encode_field(2, dense_nodes)
            + encode_field(2, plain_node)
            + scale_fields,
        ),
        encode_block(
            b"OSMData", string_table + encode_field(2, ways), compressed=False
        ),
        encode_block(b"OSMData", string_table + encode_field(2, relation)),
    ]


def test_reads_pbf_file_block_by_block(spark, tmp_path):
    file = tmp_path / "a map.osm.pbf"
    file.write_bytes(b"".join(make_pbf_blocks()))
    assert list_blocks(spark, str(file)).count() == 3
    assert (
        collect_sorted_tuples(
            import_pbf(spark, str(file), f"{tmp_path}/tables").listing()
        )
        == EXPECTED_OSM_ELEMENTS
    )


@pytest.mark.parametrize("damage", ["flipped", "cut", "history", "text"])
def test_read_pbf_raises_on_corrupt_file(spark, tmp_path, damage):
    valid_pbf = b"".join(make_pbf_blocks())
    # Each of these files is intentionally corrupt or unsupported.
    invalid_files = {
        "flipped": valid_pbf[:-9] + bytes([valid_pbf[-9] ^ 0xFF]) + valid_pbf[-8:],
        "cut": valid_pbf[:-3],
        "history": encode_block(
            b"OSMHeader", encode_field(4, b"HistoricalInformation")
        ),
        "text": b"<osm></osm>",
    }
    (tmp_path / "map.osm.pbf").write_bytes(invalid_files[damage])
    with pytest.raises(Exception, match="CorruptExtract: Cannot read .*map.osm.pbf"):
        read_pbf(spark, str(tmp_path))


def test_parses_kafka_url_into_connector_options():
    topic = BrokerTopic.parse("kafka://one:9092,two:9092/incidents")
    server_options = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    read_options = {
        "subscribe": "incidents",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
    }
    assert topic.stream_options(None) == server_options | read_options
    assert topic.stream_options(5000)["maxOffsetsPerTrigger"] == "5000"
    assert topic.write_options() == server_options | {"topic": "incidents"}
    assert BrokerTopic.parse("/some/folder") is None
    with pytest.raises(ValueError):
        BrokerTopic.parse("kafka://one:9092")


def test_kafka_records_get_unique_increasing_ids_and_decode_to_table_rows(spark):
    gps_payload = (
        b'{"ambulance_id": 7, "ts": "2025-03-03T22:00:01.5Z", "lat": 1, "lon": "east"}'
    )
    records = [
        (0, 5, timestamp_at(2), gps_payload),
        (1, 5, timestamp_at(3), b"?"),
        (0, 6, timestamp_at(4), None),
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = from_broker_records(make_dataframe(spark, schema, records))
    assert [row[1:] for row in collect_sorted_tuples(messages_df)] == [
        record[2:] for record in records
    ]
    assert collect_sorted_tuples(decode_records(messages_df, "ambulance_gps"))[-2:] == [
        (None, None, None, None, None, timestamp_at(4)),
        (7, None, timestamp_at(1.5), 1.0, None, timestamp_at(2)),
    ]


def test_decisions_round_trip_through_kafka_records(spark):
    valid_row = (
        2**40,
        "A-é",
        3,
        timestamp_at(0.25),
        1.5,
        -2.5,
        "",
        timestamp_at(9),
        7,
        'St "Ann"',
        1.0,
        -2.0,
        4,
        -1.0,
        1e7,
    )
    malformed_row = (-1, *[None] * 6, timestamp_at(10), *[None] * 7)
    records_df = to_broker_records(
        with_message_columns(
            make_dataframe(spark, DECISION_SCHEMA, [valid_row, malformed_row])
        ),
        DECISION_ID_COLUMNS,
    )
    assert (
        dict(records_df.dtypes)["headers"] == "array<struct<key:string,value:binary>>"
    )
    assert collect_sorted_tuples(decode_decisions(records_df)) == [
        malformed_row,
        valid_row,
    ]


def test_decodes_cdc_events_with_or_without_schema_and_skips_other_messages(spark):
    # These messages are synthetic test data.
    source = {"lsn": 5, "ts_ms": 1741039200000}
    row = {"facility_id": 7, "icu_beds": 2, "staffed_beds": None}
    events = [
        {"op": "r", "before": None, "after": row, "source": source},
        {
            "schema": {},
            "payload": {
                "op": "d",
                "before": row,
                "source": source | {"lsn": 6, "ts_us": 1741039200000001},
            },
        },
        {"op": "t", "source": source},
        {"op": "u", "after": row},
        {"ts_ms": 1},
    ]
    payloads = [None, b"?", *(json.dumps(event).encode() for event in events)]
    changes_df = decode_change_events(
        make_dataframe(spark, "payload binary", [(payload,) for payload in payloads])
    )
    beds = {"icu_beds": 2, "staffed_beds": None}
    assert changes_df.dtypes == make_dataframe(spark, "icu_changes", []).dtypes
    assert collect_sorted_tuples(changes_df) == [
        (5, "c", 7, timestamp_at(0), None, beds),
        (6, "d", 7, timestamp_at(0.000001), beds, None),
    ]


def test_parses_all_valid_icu_cdc_events_from_raw_topic(spark, data_root):
    expected = []
    for payload in pq.read_table(f"{data_root}/sf0.001/icu_change_messages.parquet")[
        "payload"
    ].to_pylist():
        try:
            event = json.loads(payload)
            event = event.get("payload", event)
            source, row = event["source"], event.get("after") or event["before"]
            required_values = (source["lsn"], row["facility_id"], source["ts_ms"])
        except (AttributeError, KeyError, TypeError, ValueError):
            continue
        is_icu_change = (
            event.get("op") in tuple("rcud")
            and source.get("table", "icu_capacity") == "icu_capacity"
        )
        if is_icu_change and all(
            isinstance(value, int) and abs(value) < 2**53 for value in required_values
        ):
            expected.append(required_values[:2])
    actual_df = parse_change_messages(spark, f"{data_root}/sf0.001").select(
        "lsn", "facility_id"
    )
    assert len(expected) > 100 and collect_sorted_tuples(actual_df) == sorted(expected)


def test_rows_without_message_columns_are_serialized_as_json_keyed_by_incident_id(
    spark,
):
    alerts_df = make_dataframe(
        spark,
        "incident_id string, eta timestamp, severity int",
        [("A", timestamp_at(0), None)],
    )
    assert to_messages(alerts_df).first()[-2:] == (
        "A",
        '{"incident_id":"A","eta":"2025-03-03T22:00:00.000Z"}',
    )
