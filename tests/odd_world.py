"""Generate a small, random, fully synthetic map dataset covering the edge cases the table schemas allow.

Coordinates lie on a coarse power-of-two grid, so points fall exactly on boundaries and distances tie.
A few names, some deliberately corrupted, are reused throughout. The data also includes duplicate rows,
dangling references and cyclic edges.
"""

import itertools
import random
from datetime import timedelta

from terranest.levels import ANCESTOR_COLUMNS, LEVELS, UNIT_COLUMNS
from tests import pbf_writer
from tests.support import NOON, area, rectangle_ring, line, normal, point, get_rings

STEP = 1 / 1024
SIDE = 128
NAMES = [
    *[
        None,
        "",
        "  ",
        "Gombe",
        " GOMBE ",
        "gombe\t",
        "Gombé",
        "Gombé",
        "Gombe Nord",
        "Gombe Norde",
        "Gobme",
    ],
    *[
        "Lemba",
        "Lemba ",
        "null",
        'Rue "A", B',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "ab",
        "aaaa",
        "aaa",
    ],
    *["金沙萨", "\U0001f30d x", "～", "Ɛkɔ", "long " * 51],
]
PLACES = [
    "village",
    " Village ",
    "hamlet",
    "town",
    "CITY",
    "suburb",
    "neighbourhood",
    "yes",
    "",
]
CLASSES = ["primary", " Primary", "track", "road", "residential", ""]
INVALID_LEVELS = [
    None,
    "",
    "4.5",
    "8;9",
    "0x9",
    "4d",
    "NaN",
    "\t4",
    "4\n",
    "3000000000",
    "1e-1",
    ".",
]

# Outlines in eighths of a unit's bounding box: with a hole, with an island, U-shaped, diamond, two-part, out of bounds.
_FULL_SQUARE = rectangle_ring(0, 0, 8, 8)
_EDGE_CASE_OUTLINES = [
    [[_FULL_SQUARE, rectangle_ring(2, 2, 5, 6)]],
    [[_FULL_SQUARE, rectangle_ring(1, 1, 7, 7)], [rectangle_ring(2, 2, 6, 6)]],
    [[[(0, 0), (8, 0), (8, 8), (6, 8), (6, 2), (2, 2), (2, 8), (0, 8)]]],
    [[[(4, 0), (8, 4), (4, 8), (0, 4)]]],
    [[rectangle_ring(0, 0, 2, 8)], [rectangle_ring(4, 0, 8, 8)]],
    [[rectangle_ring(2, 0, 10, 8)]],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    generator = _TableGenerator(seed)
    elements = generator.elements()
    units = generator.units()
    return {
        **elements,
        "osm_pbf_blocks": generator.blocks(elements),
        "osm_changes": generator.changes(elements),
        **generator.features(),
        "admin_units": units,
        "admin_roads": generator.stored_roads(units),
        "address_requests": generator.requests(units),
        "graph_csv_records": generator.csv_records(),
    }


class _TableGenerator(random.Random):
    def maybe(self, value, probability: float = 0.8):
        return value if self.random() < probability else None

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def position(self) -> tuple[float, float]:
        return (
            self.randrange(-4, SIDE + 8, 2) * STEP,
            self.randrange(-4, SIDE + 8, 2) * STEP,
        )

    def trace(self) -> list[tuple[float, float]]:
        vertices = [self.position()]
        for _ in range(self.randint(1, 4)):
            dx, dy = self.choice(
                [(0, 0), (8, 0), (-16, 0), (0, 8), (0, -32), (12, 16), (-8, 6)]
            )
            vertices.append((vertices[-1][0] + dx * STEP, vertices[-1][1] + dy * STEP))
        return vertices

    def outline(self, west: float, south: float, east: float, north: float) -> dict:
        polygons = self.choice([[[_FULL_SQUARE]]] * 8 + _EDGE_CASE_OUTLINES)

        def transform_ring(ring) -> list:
            ring = [
                (
                    (west + (east - west) * x / 8) * STEP,
                    (south + (north - south) * y / 8) * STEP,
                )
                for x, y in ring
            ]
            start = self.randrange(len(ring))
            return (ring[start:] + ring[:start])[:: self.choice([1, -1])]

        return area(
            *([transform_ring(ring) for ring in polygon] for polygon in polygons)
        )

    def territories(self) -> list[dict]:
        """Generate nested admin areas with their ancestor ids. Some areas are omitted and some are duplicated."""
        ids = iter(self.sample(range(1, 900), 899))
        units = []

        def subdivide(
            depth: int,
            west: float,
            south: float,
            east: float,
            north: float,
            ancestor_ids: dict,
        ) -> None:
            level = LEVELS[depth]
            geom = self.outline(west, south, east, north)
            for _ in range(self.choices([0, 1, 2], [depth > 1, 16, 3])[0]):
                name = self.choice(
                    [" Kinshasa", "KINSHASA", "Lemba"]
                    if level.number == 4
                    else NAMES[: 6 + 4 * depth]
                )
                level_number = (
                    level.number if self.random() < 0.96 else level.number + 1
                )
                units.append(
                    {
                        "id": -next(ids) - 10**17,
                        "hierarchy_level": level_number,
                        "name": name,
                        "geom": geom,
                        **ancestor_ids,
                    }
                )
            if depth + 1 < len(LEVELS):
                x = (west + east) / 2
                y = (south + north) / 2
                ancestor_ids = {**ancestor_ids, level.id_column: units[-1]["id"]}
                west_east_halves = [(west, south, x, north), (x, south, east, north)]
                south_north_halves = [(west, south, east, y), (west, y, east, north)]
                for half in south_north_halves if depth % 2 else west_east_halves:
                    subdivide(depth + 1, *half, ancestor_ids)

        subdivide(0, 0, 0, SIDE, SIDE // 2, {})
        subdivide(0, 0, SIDE // 2, SIDE, SIDE, {})
        return units

    def tags(self, **tags) -> dict:
        return {key: value for key, value in tags.items() if value is not None}

    def features(self) -> dict[str, list[dict]]:
        polylines = [self.trace() for _ in range(120)]
        polylines += [
            polyline[:: self.choice([1, -1])]
            for polyline in self.choices(polylines[:10], k=20)
        ]
        geometries = [point(*self.position()) for _ in range(220)] + [
            line(*self.trace()) for _ in range(10)
        ]
        geometries += geometries[:15] + [
            self.outline(x, x, x + 16, x + 16) for x in range(0, SIDE, 16)
        ]
        roads = [
            {
                "highway": self.choice(CLASSES),
                "name": self.maybe(self.choice(NAMES)),
                "ref": self.maybe(" N1", 0.3),
            }
            | {"id": n, "tags": {}, "geom": line(*polyline)}
            for n, polyline in enumerate(polylines)
        ]
        places = [
            {
                "id": n - 9,
                "place": self.choice(PLACES),
                "name": self.choice(NAMES[:12]),
                "tags": {"k": ""},
                "geom": geom,
            }
            for n, geom in enumerate(self.sample(geometries, len(geometries)))
        ]
        boundaries = [unit | {"tags": {}} for unit in self.territories()]
        return {
            "osm_boundaries": boundaries,
            "traced_boundaries": boundaries,
            "osm_roads": roads,
            "osm_places": places,
        }

    def way_tags(self) -> dict:
        highway = self.maybe(self.choice(CLASSES))
        place = self.maybe(self.choice(PLACES), 0.2)
        return self.tags(
            highway=highway,
            place=place,
            name=self.choice(NAMES[:7]),
            ref=self.maybe("N1", 0.2),
        )

    def node_tags(self) -> dict:
        return self.tags(
            place=self.maybe(self.choice(PLACES), 0.15),
            name=self.maybe(self.choice(NAMES), 0.2),
        )

    def boundary_tags(self, level: int, name: str | None) -> dict:
        raw_level = self.choice(
            [f"{level}", f" {level} ", f"{level}.0", f"+0{level}", f"{level}0e-1"]
        )
        raw_level = (
            raw_level
            if level < 6 or self.random() < 0.92
            else self.choice(INVALID_LEVELS)
        )
        return self.tags(
            boundary=self.choices(["administrative", "Administrative"], [60, 1])[0],
            admin_level=raw_level,
            name=name,
        )

    def elements(self) -> dict[str, list[dict]]:
        node_id_by_vertex = {}
        way_id_by_refs = {}
        relations = []

        def assign_node_ids(vertices) -> list[int]:
            return [
                node_id_by_vertex.setdefault(vertex, len(node_id_by_vertex) + 1)
                for vertex in vertices
            ]

        units = self.territories()
        for unit in units:
            members = []
            for refs in map(assign_node_ids, get_rings(unit["geom"])):
                split_points = sorted(
                    {0, len(refs) - 1, *self.sample(range(len(refs)), 2)}
                )
                for start, end in itertools.pairwise(split_points):
                    segment = tuple(refs[start : end + 1])
                    way_id = way_id_by_refs.setdefault(
                        min(segment, segment[::-1]), len(way_id_by_refs) + 1
                    )
                    repeat_count = self.choices(
                        [0, 1, 2], [unit["hierarchy_level"] > 7, 30, 2]
                    )[0]
                    members += [
                        {
                            "type": "way",
                            "ref": way_id,
                            "role": self.choice(["outer", "inner", ""]),
                        }
                    ] * repeat_count
            children = [other for other in units if unit["id"] in other.values()]
            children += [self.choice(units), {"id": -(10**17) - 999}]
            for child in self.sample(children, 2):
                member_type = self.choice(["relation", "relation", "node"])
                members.append(
                    {
                        "type": member_type,
                        "ref": -child["id"] - 10**17,
                        "role": self.choice(["subarea"] * 5 + ["Subarea"]),
                    }
                )
            members = self.sample(members, len(members) if self.random() < 0.98 else 0)
            tags = self.boundary_tags(unit["hierarchy_level"], unit["name"])
            relations.append(
                {"id": -unit["id"] - 10**17, "members": members, "tags": tags}
            )

        ways = [
            {
                "id": n,
                "refs": list(refs),
                "tags": self.maybe(self.way_tags(), 0.1) or {},
            }
            for refs, n in way_id_by_refs.items()
        ]
        junctions = [
            *assign_node_ids(self.position() for _ in range(200)),
            5000,
            5001,
            9998,
            9999,
        ]
        for n in range(len(ways) + 1, len(ways) + 120):
            refs = [
                node
                for node in self.choices(junctions, k=self.randint(0, 4))
                for _ in range(self.choice([1, 1, 2]))
            ]
            ways.append(
                {
                    "id": n,
                    "refs": refs + refs[: self.randint(0, 1)],
                    "tags": self.way_tags(),
                }
            )
        coincident_nodes = zip(self.sample(sorted(node_id_by_vertex), 2), (5000, 5001))
        nodes = [
            {"id": n, "lon": x, "lat": y, "tags": self.node_tags()}
            for (x, y), n in [*node_id_by_vertex.items(), *coincident_nodes]
        ]
        nodes += [
            {"id": 6000 + n, "lon": 180.0 * n, "lat": 90.0 * n, "tags": {}}
            for n in (-1, 1)
        ]

        def add_metadata_and_duplicates(rows: list[dict]) -> list[dict]:
            for row in rows:
                row["edited_at"] = NOON - timedelta(
                    hours=self.choice([0, 12, 13, 365 * 24, 365 * 24 + 1, 20000])
                )
                row |= {
                    "version_no": self.randint(1, 3),
                    "uid": self.maybe(self.randint(1, 6)),
                }
            return self.with_copies(rows)

        return {
            "osm_nodes": add_metadata_and_duplicates(nodes),
            "osm_ways": add_metadata_and_duplicates(ways),
            "osm_relations": add_metadata_and_duplicates(relations),
        }

    def blocks(self, elements: dict[str, list[dict]]) -> list[dict]:
        payloads = [
            (name, pbf_writer.header_block()) for name in ("a.osm.pbf", "b.osm.pbf")
        ]
        for table, rows in elements.items():
            for chunk in itertools.batched(rows, 100):
                encoding_options = {
                    option: self.random() < 0.6
                    for option in ("dense", "compress", "metadata")
                }
                payload = pbf_writer.data_block(
                    **{table.removeprefix("osm_"): chunk},
                    granularity=1,
                    offset=-77,
                    **encoding_options,
                )
                payloads.append((self.choice(payloads)[0], payload))
        return [
            {"block_id": n, "file_name": name, "payload": payload}
            for n, (name, payload) in enumerate(payloads)
        ]

    def changes(self, elements: dict[str, list[dict]]) -> list[dict]:
        changes = []
        for table, rows in elements.items():
            targets = self.sample(rows, 30) + [
                self.choice(rows) | {"id": n} for n in (999, 9998, 9999)
            ]
            for element in self.choices(targets, k=60):
                state = {
                    key: element[key]
                    for key in ("lon", "lat", "refs", "members")
                    if key in element
                }
                if "lon" in state:
                    state |= {
                        "lon": state["lon"] - self.choice([0, STEP]),
                        "tags": self.node_tags(),
                    }
                elif "refs" in state:
                    state |= {
                        "refs": state["refs"][self.randint(0, 1) :][::-1],
                        "tags": self.way_tags(),
                    }
                else:
                    renamed_tags = element["tags"] | {"name": "Renamed"}
                    state["tags"] = self.choice(
                        [
                            renamed_tags,
                            renamed_tags,
                            self.boundary_tags(self.randint(7, 10), None),
                        ]
                    )
                change_kind = self.choice(["create", "modify", "modify", "delete"])
                timestamps = {
                    column: NOON + timedelta(hours=self.randint(0, 99))
                    for column in ("edited_at", "received_at")
                }
                change = {
                    "element_type": table[4:-1],
                    "element_id": element["id"],
                    "change_kind": change_kind,
                    **timestamps,
                }
                changes.append(
                    change
                    | {"version_no": self.randint(1, 5)}
                    | ({"tags": {}} if change_kind == "delete" else state)
                )
        return self.with_copies(
            [change | {"change_id": n} for n, change in enumerate(changes)]
        )

    def tampered(self, row: dict, columns: list[str], units: list[dict]) -> dict:
        column = self.choice(columns)
        return row | {
            column: self.choice(
                [
                    None,
                    -1,
                    self.choice(units).get(column),
                    self.choice(units).get(column),
                ]
            )
        }

    def units(self) -> list[dict]:
        levels = {level.number: level for level in LEVELS}
        units = [
            u | {"name": normal(u["name"])}
            for u in self.territories()
            if u["hierarchy_level"] in levels
        ]
        units += [
            u | {"hierarchy_level": 6, "province_id": u["id"]}
            for u in units
            if u["name"] == "kinshasa"
        ][:1]
        rows = []
        for unit in units:
            ancestor_columns = [
                ancestor.id_column
                for ancestor in levels[unit["hierarchy_level"]].ancestors
            ]
            unit = unit | {
                column: None
                for column in ANCESTOR_COLUMNS
                if column not in ancestor_columns
            }
            variants = [
                unit,
                *(
                    self.tampered(unit, ancestor_columns, units)
                    for _ in range(2 if ancestor_columns else 0)
                ),
            ]
            rows += self.choice(
                [variants[:1], variants[:1], variants[:2], variants[-1:], variants[-2:]]
            )
        return self.with_copies(rows)

    def stored_roads(self, units: list[dict]) -> list[dict]:
        rows = []
        for n, unit in enumerate(self.choices(units, k=300)):
            id_column = next(
                level.id_column
                for level in LEVELS
                if level.number == unit["hierarchy_level"]
            )
            unit_ids = (
                self.maybe(
                    {column: unit.get(column) for column in UNIT_COLUMNS}
                    | {id_column: unit["id"]},
                    0.95,
                )
                or {}
            )
            text_fields = {
                "name": normal(self.choice(NAMES + NAMES[:6] * 9)),
                "ref": self.choice([None, "", "n1"]),
            }
            road = {
                "id": n,
                "highway": normal(self.choice(CLASSES)),
                "geom": line(*self.trace()),
                **text_fields,
                **unit_ids,
            }
            rows += [road, self.tampered(road, UNIT_COLUMNS, units)][
                : self.choice([1, 1, 2])
            ]
        return self.with_copies(rows)

    def requests(self, units: list[dict]) -> list[dict]:
        name_by_id = {unit["id"]: unit["name"] for unit in units}
        rows = []
        for n, unit in enumerate(
            self.choices([u for u in units if u["hierarchy_level"] == 9], k=500)
        ):
            names = {
                field: name_by_id.get(unit.get(f"{field}_id"))
                for field in ("neighborhood", "city", "province")
            }
            names["locality"] = unit["name"] and f" {unit['name'].upper()}"
            address_fields = {
                field: self.choices([name, None, self.choice(NAMES)], [6, 1, 1])[0]
                for field, name in names.items()
            }
            terms = [
                term or ""
                for term in [
                    *address_fields.values(),
                    *self.choices(NAMES, k=self.choice([0, 1, 8])),
                ]
            ]
            geom = unit["geom"]
            point_in_bbox = (
                geom["xmin"] + self.choice([0, STEP]),
                (geom["ymin"] + geom["ymax"]) / 2,
            )
            lon, lat = self.choice(
                [
                    point_in_bbox,
                    point_in_bbox,
                    self.position(),
                    (0.17, 0.1),
                    (None, 0.0),
                    (181.0, 0.0),
                    (-180.0, 90.0),
                ]
            )
            requested_at = NOON + timedelta(minutes=30 * self.randint(20, 30))
            rows.append(
                address_fields
                | {
                    "request_id": n,
                    "app_id": self.maybe(self.randint(1, 4)),
                    "street": self.choice(NAMES[:8]),
                }
                | {
                    "requested_at": self.maybe(requested_at),
                    "received_at": requested_at
                    + timedelta(seconds=self.choice([1, 3600, 3601])),
                }
                | {
                    "free_text": self.maybe(",".join(self.sample(terms, len(terms)))),
                    "lon": lon,
                    "lat": lat,
                }
                | {
                    "confirmed_locality_id": self.choice(
                        [None, unit["id"], unit["id"], -1]
                    )
                }
            )
        return self.with_copies(rows)

    def csv_records(self) -> list[dict]:
        def random_id() -> str:
            edge_case_ids = [
                "",
                "x",
                "+1",
                " 1",
                "1.0",
                "٣",
                "9" * 20,
                '"7"',
                "007",
                "1\n",
            ]
            return (
                self.choice(edge_case_ids)
                if self.random() < 0.08
                else str(self.randint(-25, 25))
            )

        def random_text() -> str:
            value = self.choice(NAMES) or ""
            quoted = '"' + value.replace('"', '""') + '"'
            return self.choices(
                [quoted, value, f'"{value}', f'"{value}"x'], [20, 6, 1, 1]
            )[0]

        def random_level() -> str:
            return self.choice(["2", "4", "6", random_id()])

        def random_edge_type() -> str:
            return self.choice(["A", "B", '""', " "])

        field_generators = {
            "admin_nodes.csv": {
                "id": random_id,
                "name": random_text,
                "hierarchy_level": random_level,
                "type": random_text,
            },
            "admin_edges.csv": {
                "parent_id": random_id,
                "child_id": random_id,
                "rel_type": random_edge_type,
            },
            "roads.csv": {
                "id": random_id,
                "name": random_text,
                "ref": random_text,
                "highway": random_text,
            },
            "road_admin_edges.csv": {"road_id": random_id, "admin_osm_id": random_id},
        }
        rows = []
        for n, file_name in enumerate(self.choices(list(field_generators), k=560)):
            fields = [generate() for generate in field_generators[file_name].values()]
            fields = self.choices(
                [
                    fields,
                    fields[:-1],
                    [*fields, ""],
                    list(field_generators[file_name]),
                    [],
                ],
                [40, 1, 1, 1, 1],
            )[0]
            rows.append(
                {
                    "record_id": n,
                    "file_name": file_name,
                    "record_text": ",".join(fields),
                }
            )
        return self.sample(rows, len(rows))
