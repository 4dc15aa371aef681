"""Synthetic test dataset that consists mostly of edge cases.

Towns are located at a pole, on the antimeridian and at (0, 0). Timestamps fall on a coarse grid, so ties and exact
boundary values are common. Most tables are skewed, with about a third of the rows on one hot key, and every nullable
column contains nulls.
"""

import datetime
import math
import random
from itertools import pairwise
from pathlib import Path

from tests.brute_force import offset_position
from tests.building import (
    timestamp_at,
    make_incident_payload,
    make_turn_restriction,
    write_tables,
)

TOWN_CENTRES = [(41.2, -74.0), (-21.2, 179.998), (89.995, 10.0), (0.0, 0.0)]
HOTSPOT_POSITION = offset_position(*TOWN_CENTRES[0], 5, 12)
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (1.0, math.nan),
    (91.0, 0.0),
    (0.0, 181.0),
    (-999.0, 0.0),
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'Say "hi", \\ bye',
    "two\nlines",
    "霧鳩野 🚑",
    "<A&B>",
    "007",
    "#1",
    "null",
]

_GRID, _BLOCK_M = 6, 350
_FIRST_ID = 2**53 + 1


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    generator = _EdgeCaseGenerator(seed)
    write_tables(
        data_dir,
        hospitals=generator.hospitals,
        osm_nodes=generator.nodes(),
        osm_ways=generator.ways,
        osm_relations=generator.relations(),
        incident_messages=generator.messages(),
        accidents=generator.accidents(),
        incident_closures=generator.closures(),
        providers=generator.providers(),
        travel_times=generator.travel_times(),
        icu_changes=generator.icu_changes(),
        ambulance_gps=generator.gps(),
        traffic_readings=generator.traffic(),
    )


def _node_id(town: int, row: int, column: int) -> int:
    return _FIRST_ID + 100 * town + 10 * row + column


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.positions = {
            _node_id(town, row, column): self.near(
                offset_position(*centre, (row - 2) * _BLOCK_M, (column - 2) * _BLOCK_M),
                30,
            )
            for town, centre in enumerate(TOWN_CENTRES)
            for row in range(_GRID)
            for column in range(_GRID)
        }
        self.positions[_node_id(0, 3, 3)] = self.positions[_node_id(0, 3, 2)]
        self.hospitals, self.ways = self._hospitals(), self._ways()
        self.scenes = [self._scene() for _ in range(500)]

    def pick(self, *options):
        return self.random.choice(options)

    def rarely(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.08 else default

    def hot(self, options):
        return options[0] if self.random.random() < 0.35 else self.pick(*options)

    def near(self, centre, max_offset_m):
        return offset_position(
            *centre,
            self.random.uniform(-max_offset_m, max_offset_m),
            self.random.uniform(-max_offset_m, max_offset_m),
        )

    def time(self):
        return timestamp_at(
            self.random.randrange(48) * 300 + self.rarely(0, 0.000001, 0.25, -1)
        )

    def facility(self):
        return self.rarely(self.hot(self.hospitals)[0], -5)

    def incident_id(self):
        return self.rarely(
            f"A-{self.random.randrange(600)}",
            None,
            "",
            "a-1",
            "A-1 ",
            "A-1",
            "Ä-1",
            "-4",
        )

    def _scene(self):
        random_position = self.near(
            self.pick(*TOWN_CENTRES), self.pick(150, 400, 1200, 9000, 30000)
        )
        boundary_positions = (
            (90.0, 0.0),
            (-21.2, 180.0),
            (-21.2, -180.0),
            (0.0, 0.0),
            (50.0, 180.0),
            (-90.0, 7.0),
        )
        return self.rarely(
            self.pick(HOTSPOT_POSITION, random_position, random_position),
            *boundary_positions,
        )

    def _hospitals(self):
        positions = [
            self.near(centre, max_offset_m)
            for centre in TOWN_CENTRES
            for max_offset_m in (100, 700, 900, 3000, 6000, 9000, 9000)
        ]
        positions += [self.positions[_node_id(0, 1, 1)]] * 7 + INVALID_POSITIONS
        names = [
            "St. Orla's",
            "ST ORLAS",
            "St Órla",
            "Orla",
            "Nevil Cross",
            "Nevil Cross East",
            "...",
            "Ab",
            *EDGE_CASE_STRINGS,
        ]
        sizes = [30.0, 50.0, 70.0, 99.5, 100.0, 365.0, 500.0, 0.4, 2.0]
        return [
            (
                _FIRST_ID + i,
                self.pick(*names),
                lon,
                lat,
                self.rarely(self.pick("NY", "NY", "ny"), None, ""),
                self.rarely("OPEN", None, "", "CLOSED"),
                (
                    self.rarely(self.pick(*sizes), None, math.nan, 0.0, -999.0)
                    if i
                    else 70.0
                ),
            )
            for i, (lat, lon) in enumerate(positions)
        ]

    def nodes(self):
        invalid_nodes = {
            _FIRST_ID + 900 + i: position
            for i, position in enumerate(INVALID_POSITIONS)
        }
        all_nodes = self.positions | invalid_nodes | {-3: (-90.0, -180.0)}
        return [
            (
                node_id,
                *position,
                self.rarely({}, {"name": self.pick(*EDGE_CASE_STRINGS)}),
            )
            for node_id, position in all_nodes.items()
        ]

    def _ways(self):
        node_lists = []
        for town in range(len(TOWN_CENTRES)):
            for grid_line in range(_GRID):
                for span in (range(3), range(2, _GRID)):
                    node_lists += [
                        [_node_id(town, grid_line, n) for n in span],
                        [_node_id(town, n, grid_line) for n in span],
                    ]
        a, b, c = (_node_id(0, *cell) for cell in ((0, 0), (0, 1), (1, 1)))
        node_lists += [
            [],
            [a],
            [a, a],
            [a, a, b, b, c],
            [a, b, c, a],
            [a, b],
            [a, 5, b],
            [a, _FIRST_ID + 900, 5, 5],
        ]
        ways = []
        for i, node_ids in enumerate(node_lists):
            road_class = self.pick(
                "residential",
                "primary",
                "trunk_link",
                "motorway",
                "unclassified",
                "tertiary",
            )
            tags = {
                "highway": self.rarely(
                    road_class, "footway", "Primary", "service", "primary "
                ),
                "oneway": self.pick(
                    None, None, "yes", "-1", "1", "true", "no", "Yes", "reversible"
                ),
                "maxspeed": self.pick(
                    None,
                    None,
                    "50",
                    "3",
                    "25 mph",
                    "0",
                    "030",
                    "20mph",
                    "",
                    "32.5",
                    "50\n",
                    "5000",
                ),
                "name": self.pick(*EDGE_CASE_STRINGS),
                "lanes": self.pick(None, "2", ""),
            }
            ways.append(
                (
                    _FIRST_ID + i,
                    node_ids,
                    {key: value for key, value in tags.items() if value is not None},
                )
            )
        return ways

    def relations(self):
        relations = [
            (1, [], {}),
            (2, [("relation", 1, None)], {"type": "route", "note": None}),
        ]
        for relation_id in range(3, 160):
            via_node = self.pick(*self.positions)
            adjacent_ways = [
                way_id for way_id, node_ids, _ in self.ways if via_node in node_ids
            ]
            restriction = self.rarely(
                self.pick("no_left_turn", "only_straight_on"), "No_u_turn", "give_way"
            )
            _, members, tags = make_turn_restriction(
                relation_id,
                restriction,
                self.pick(*adjacent_ways),
                via_node,
                self.rarely(self.pick(*adjacent_ways), 5),
            )
            members = self.rarely(
                members,
                members[:2],
                members * 2,
                [*members[::2], ("way", via_node, "via")],
            )
            relations.append(
                (
                    relation_id,
                    members,
                    self.rarely(tags, tags | {"type": "Restriction"}),
                )
            )
        return relations

    def messages(self):
        rows = []
        for i, (lat, lon) in enumerate(self.scenes):
            payload = make_incident_payload(
                self.rarely(self.incident_id(), -4, 1.5, True),
                self.rarely(self.random.randint(1, 4), None, 0, 5, "2", 2.0, 2**31),
                self.rarely(
                    self.time(),
                    "unknown",
                    "2023-02-30 10:00:00",
                    "2025-03-03T22:00:00",
                    f"{timestamp_at(0)}.123456789",
                ),
                self.rarely(lat, None, "41.2", 999, 41),
                lon,
                self.rarely(self.pick(*EDGE_CASE_STRINGS), 5, {"a": 1}),
                Needed_Specialty=self.pick(None, "trauma", " Burns ", "a,b", "a"),
            )
            maybe_malformed = self.rarely(
                payload,
                None,
                b"",
                b"[]",
                b"{}",
                b"\xff\xfe",
                payload[:40],
                payload + b" x",
                b"[%s]" % payload,
            )
            rows.append((_FIRST_ID + i, self.time(), maybe_malformed))
        return rows

    def accidents(self):
        rows = [
            (
                self.rarely(f"H-{self.random.randrange(500)}", None, "", "A-7"),
                self.rarely(self.random.randint(1, 4), None, -1, 5),
                self.rarely(
                    str(timestamp_at(-86400 * self.random.randrange(1500))),
                    None,
                    "",
                    "2024-01-01 24:00:00",
                ),
                *self.rarely(self._scene(), *INVALID_POSITIONS),
                self.pick(*EDGE_CASE_STRINGS),
            )
            for _ in range(500)
        ]
        return rows + rows[:30]

    def closures(self):
        return [
            (
                self.incident_id(),
                self.rarely(self.time(), None),
                self.rarely(self.time(), None),
                ambulance_id,
                self.facility(),
            )
            for ambulance_id in [
                9999,
                9999,
                9999,
                _FIRST_ID,
                _FIRST_ID + 1,
                -1,
                1,
                None,
            ]
            * 50
        ]

    def providers(self):
        return [
            (
                i,
                self.pick(None, self.facility(), self.facility()),
                self.pick(
                    "Saint Orla's",
                    "st-orla",
                    "Nevil Cros",
                    "Cross Nevil",
                    "x",
                    *EDGE_CASE_STRINGS,
                ),
                self.rarely("NY", None, "", "ny"),
                self.pick(
                    "trauma",
                    " TRAUMA ",
                    "Burns",
                    "\tburns",
                    "a,b",
                    "éye",
                    "",
                    " ",
                    None,
                ),
                self.pick(
                    "12",
                    " 7.5 ",
                    "0",
                    "0.5",
                    "-1",
                    "n/a",
                    "12 min",
                    "5.",
                    "1e2",
                    "",
                    None,
                ),
                self.rarely(
                    timestamp_at(86400 * (i % 4) + self.pick(0, 0, -86400, -3600)), None
                ),
                datetime.date(2025, 3, 1 + i % 4),
            )
            for i in range(300)
        ]

    def travel_times(self):
        zones = {
            (math.floor(lat * 50), math.floor(lon * 50)) for lat, lon in self.scenes
        }
        edge_cases = (None, math.nan, 0.0, -1.0, -7.0)
        return [
            (
                facility_id,
                *zone,
                self.pick(*edge_cases, 0.5, 60.0, 60.0, 120.5, 300.0, 900.0),
                self.rarely(2500.0, *edge_cases),
            )
            for facility_id, _, _, lat, *_ in self.hospitals
            for zone in sorted(zones)
            if lat is not None
            and abs(lat - zone[0] / 50) < 0.15
            and self.random.random() < 0.9
        ]

    def icu_changes(self):
        def make_row_image():
            return self.rarely(
                (self.pick(0, 0, 0, 3, 10, -1, None), self.pick(10, 10, 12, None)), None
            )

        rows = [
            (
                lsn,
                self.pick(*"cuuuud"),
                self.facility(),
                self.time(),
                make_row_image(),
                make_row_image(),
            )
            for lsn in range(500)
        ]
        return self.random.sample(rows + rows[::7], len(rows + rows[::7]))

    def gps(self):
        rows = []
        for _ in range(45):
            ambulance_id = self.hot([9999, *range(_FIRST_ID, _FIRST_ID + 12), -1])
            event_time = self.time()
            town, row = self.hot(range(len(TOWN_CENTRES))), self.pick(1, 2, 2, 4)
            waypoints = [
                self.positions[_node_id(town, row, column)] for column in range(_GRID)
            ][:: self.pick(1, -1)]
            for start, end in pairwise(waypoints):
                for lat, lon in [
                    self.near(start, 12) for _ in range(self.pick(1, 2, 6))
                ] + [end]:
                    event_time += datetime.timedelta(
                        seconds=self.rarely(
                            self.pick(2, 10, 30, 30, 60), 0, 300, 300.001, 600
                        )
                    )
                    received_at = event_time + datetime.timedelta(
                        seconds=self.rarely(0, 0.5, 7200)
                    )
                    position = self.rarely((lat, lon), (0.0, 0.0), *INVALID_POSITIONS)
                    tracker_fields = (
                        self.rarely(ambulance_id, None),
                        self.pick(None, 1, 2),
                        self.rarely(event_time, None),
                    )
                    rows += [(*tracker_fields, *position, received_at)] * self.rarely(
                        1, 3
                    )
        return rows

    def traffic(self):
        factors = (0.5, 1.0, 1.5, 4.0, 1e300, None, math.nan, math.inf, 0.0, -2.0)
        return [
            (
                self.rarely(self.hot(self.ways)[0], 5),
                timestamp_at(self.pick(0, 60)),
                self.pick(*factors),
            )
            for _ in range(200)
        ]
