"""Generate a small landing folder of edge-case rows.

All data is synthetic, including the credentials and the malformed JSON.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 3, 4, 22, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_EXPORT_FIELDS = {
    "record_id": _LONG,
    "export_no": _INT,
    "fetched_at": _TIME,
    "doc": _TEXT,
}
TABLE_SCHEMAS = {
    "scan_requests": {
        "scan_id": _LONG,
        "dataset": _TEXT,
        "submitted_at": _TIME,
        "load_options": pa.list_(pa.struct({"name": _TEXT, "value": _TEXT})),
    },
    "result_pages": {
        "fetch_id": _LONG,
        "scan_id": _LONG,
        "page_no": _INT,
        "request_token": _TEXT,
        "fetched_at": _TIME,
        "status": _INT,
        "reason": _TEXT,
        "body": _TEXT,
    },
    "resumed_fetches": {
        "fetch_id": _LONG,
        "scan_id": _LONG,
        "request_token": _TEXT,
        "fetched_at": _TIME,
        "status": _INT,
        "reason": _TEXT,
        "body": _TEXT,
    },
    "twin_records": _EXPORT_FIELDS,
    "relationship_records": _EXPORT_FIELDS,
    "reading_records": {
        "record_id": _LONG,
        "twin_id": _TEXT,
        "fetched_at": _TIME,
        "doc": _TEXT,
    },
    "twin_models": {
        "model_id": _TEXT,
        "display_name": _TEXT,
        "parents": pa.list_(_TEXT),
    },
    "model_fields": {"model_id": _TEXT, "path": _TEXT, "kind": _TEXT},
}

EDGE_CASE_VALUES = [
    *(0, 1, -7, 2.5, 1e21, 2**53 + 1, 10**30, True, False, None, [], [{"a": 1}], {}),
    *(
        "",
        "12",
        "NaN",
        "true",
        "null",
        "fault",
        "FAULT",
        " two\nlines ",
        "é",
        "é",
        "😀",
    ),
    *(
        "2024-03-05T10:00:00Z",
        "2024-03-05t11:00+01:00[Europe/Paris]",
        "1969-12-31T23:59:59.9999999",
    ),
    *(
        "2024-03-05",
        "2024-02-30T00:00:00Z",
        "2024-03-05T24:00:00Z",
        "2024-03-05T10:00:00+0100",
    ),
]
EDGE_CASE_KEYS = [
    *(
        "",
        "Name",
        "name__1",
        "name__3",
        "a.b",
        "a/b",
        "~0",
        'it\'s "x"',
        "`",
        "\\",
        "${env:HOME}",
    ),
    *(
        "twin_id",
        "model",
        "pos",
        "record_id",
        "path",
        "_row",
        "größe",
        "😀",
        "￮",
        "$odd",
    ),
]
PROPERTIES = {
    "name": "Hall",
    "area": 20.5,
    "floor": 2,
    "serial": "SN-1",
    "state": "fault",
    "online": False,
    "bookable": True,
    "threshold": 600,
    "installed": "2021-01-09T02:00:00Z",
    "flow kg/h": 3.5,
    "pm2.5": True,
    "address": {"town": "Ulm", "geo": {"lat": 48.4}},
    "setpoint": {"value": 21, "unit": "C", "range": {"low": 18, "high": 24}},
}
ASSET, SENSOR, ROOM = (
    f"dtmi:example:estate:{name}" for name in ("Asset", "ClimateSensor", "Room")
)
MODELS = [
    f"{ASSET};1",
    f"{SENSOR};1",
    f"{SENSOR};2",
    f"{SENSOR};10",
    f"{ROOM};1",
    f"{ROOM};01",
]
SENSORS = ["sensor-main", "Sensor-Main", " sensor-main", "", "😀", "￮"]
TWINS = [
    "building-main",
    "room-main",
    "gateway-main",
    *SENSORS,
    *(f"t{n:02}" for n in range(40)),
]
DATASETS = ["twins", "relationships", "readings", "placements", "directory"]


def write_table(folder, name, rows, part="0"):
    """Write row tuples to a Parquet part file in the table's directory."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])),
        table_dir / f"{part}.parquet",
    )


def write_landing(folder, tables):
    for name in TABLE_SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return str(folder)


class EdgeCaseTables:
    """Generate edge-case rows from a seed so that test runs are reproducible."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def build(self):
        tables = {
            "result_pages": self.pages(),
            "twin_records": self.exported(
                [self.twin_versions(twin_id) for twin_id in TWINS]
            ),
            "relationship_records": self.exported(self.link_versions()),
            "reading_records": self.readings(),
        }
        for rows in tables.values():
            rows += self.random.choices(rows, k=len(rows) // 10)
            self.random.shuffle(rows)
        case_collision_doc = (
            '{"$dtId": "cased", "name": "a", "Name": 1, "NAME": {"x": 1, "X": 2}}'
        )
        tables["twin_records"].append((9_999, 8, START, case_collision_doc))
        tables |= {"scan_requests": self.requests(), **self.catalogue()}
        resumed_fetches = [(*fetch[:2], *fetch[3:]) for fetch in self.pages()]
        return tables | {"resumed_fetches": resumed_fetches + resumed_fetches[::9]}

    def chance(self, probability):
        return self.random.random() < probability

    def vary(self, value, odds=0.1):
        """Simulate schema drift by randomly dropping keys, adding keys and replacing values."""
        if self.chance(odds):
            return self.random.choice(EDGE_CASE_VALUES)
        if not isinstance(value, dict):
            return value
        mutated = {
            key: self.vary(v, odds) for key, v in value.items() if not self.chance(odds)
        }
        if self.chance(odds):
            mutated[self.random.choice(EDGE_CASE_KEYS)] = self.random.choice(
                EDGE_CASE_VALUES
            )
        return mutated

    def text(self, value):
        """Serialize a value to JSON with random formatting, occasionally corrupting it."""
        json_options = {"ensure_ascii": self.chance(0.5), "sort_keys": self.chance(0.2)}
        text = json.dumps(
            value, indent=self.random.choice([None, None, 1]), **json_options
        )
        if self.chance(0.2):
            text = text.replace("-main", "-m\\u0061in")
        if not self.chance(0.05):
            return text
        corrupted = [
            text[:-1],
            text + "}",
            f"{text},{text}",
            text + "]",
            '{"a":1,"a":2}',
            '{"a":NaN}',
        ]
        return self.random.choice([None, "", "null", "{}", f"[{text}]", *corrupted])

    def twin(self, twin_id):
        properties = dict(
            self.random.sample(sorted(PROPERTIES.items()), self.random.randint(0, 7))
        )
        properties = {key: self.vary(value) for key, value in properties.items()}
        if self.chance(0.3):
            properties[self.random.choice(EDGE_CASE_KEYS)] = self.random.choice(
                [1, "x"]
            )
        if self.chance(0.03):
            properties["deep"] = json.loads(
                '{"a/b":' * 11 + '{"end": 1, "none": null}' + "}" * 11
            )
        ages = [timedelta(days=days) for days in (1, 1, 83, 90, 400)]
        updates = {
            key: {"lastUpdateTime": (START - self.random.choice(ages)).isoformat()}
            for key in ("name", "area", "flow kg/h")
        }
        model = self.random.choice([*MODELS, MODELS[0].upper(), "", "unlisted/ü;x"])
        metadata = self.vary({"$model": model, **updates}, odds=0.04)
        etag = self.random.choice(["a", "b", None])
        return {"$dtId": twin_id, "$etag": etag, **properties, "$metadata": metadata}

    def twin_versions(self, twin_id):
        versions = [self.twin(twin_id), self.twin(self.vary(twin_id))]
        if twin_id in SENSORS:
            return [version | {"threshold": 600} for version in versions]
        return versions

    def link(self, source, number, name, target):
        keys = (
            "$sourceId",
            "$relationshipId",
            "$relationshipName",
            "$targetId",
            "$etag",
            "share",
        )
        link = dict(
            zip(keys, (source, f"r{number}", name, target, "a", self.vary(0.5)))
        )
        return link | {
            "medium": self.vary("air"),
            "since": self.vary("2020-01-01T00:00Z"),
        }

    def link_versions(self):
        chain = TWINS[9:30]
        cycle = TWINS[30:41]
        rooms = TWINS[:3] + TWINS[9:11]
        node_ids = [*TWINS[:-4], "ROOM-MAIN ", "SENSOR-main", "nobody"]
        choice = self.random.choice
        edges = [
            *(
                (a, name, b)
                for a, b in pairwise(chain)
                for name in ("isPartOf", "feeds")
            ),
            *((a, "feeds", b) for a, b in pairwise(cycle + cycle[:1])),
            *((a, "isPartOf", b) for a in TWINS[-2:] for b in TWINS[-2:]),
            (TWINS[-3], "feeds", TWINS[-3]),
            *((choice(node_ids), "isPartOf", "building-main") for _ in range(12)),
            *((choice(SENSORS + cycle), "locatedIn", choice(rooms)) for _ in range(25)),
            *(
                (choice(SENSORS + cycle), "reportsTo", choice(rooms[:3]))
                for _ in range(25)
            ),
            *((choice(chain[:4]), "leases", choice(rooms)) for _ in range(10)),
            *(
                (
                    choice(node_ids),
                    choice(["isPartOf", "feeds", "FEEDS", None]),
                    choice(node_ids),
                )
                for _ in range(40)
            ),
        ]
        links = [
            self.link(a, index % 97, name, b)
            for index, (a, name, b) in enumerate(edges)
        ]
        return [[link] * 3 + [self.vary(link)] for link in links]

    def exported(self, entity_versions):
        """Return shuffled records for four exports, with 0 to 2 records per entity in each."""
        rows = [
            (
                export_no,
                START + timedelta(days=export_no - 1),
                self.text(self.random.choice(versions)),
            )
            for versions in entity_versions
            for export_no in (1, 2, 4, 8)
            for _ in range(self.random.choice([0, 1, 1, 1, 2]))
        ]
        self.random.shuffle(rows)
        return [(index * 3 - 20, *row) for index, row in enumerate(rows)]

    def reading(self, twin_id, fetched_at):
        lag = timedelta(
            minutes=self.random.choice([0, 0, 0, 30, 60, 120, 121, -10, -11, 2000])
        )
        event_time = (
            (fetched_at - lag)
            .isoformat()
            .replace("+00:00", self.random.choice(["Z", "", "-00:00"]))
        )
        people = self.random.randint(0, 12)
        data = {
            "temperature": self.random.randint(150, 250) / 10,
            "humidity": 40,
            "people": people,
        }
        data |= {
            "co2": 430 + 60 * people,
            "occupied": people > 0,
            "pressure": self.vary(1008, 0.5),
        }
        if fetched_at.day > 5:
            data["calibrated"] = self.vary(
                "2024-01-01T00:00Z", 0.5 * (fetched_at.day > 7)
            )
        battery = self.random.choice([80, {"level": 75}])
        body = {"$dtId": twin_id, "data": data, "battery": battery}
        return self.vary({"$dtId": twin_id, "at": event_time, "dt": body}, odds=0.03)

    def readings(self):
        rows = []
        for record_id in range(400):
            twin_id = self.random.choice(
                [*SENSORS, *["sensor-main"] * 4, "nobody", None]
            )
            day = self.random.choice([0, 1, 2, 5, 13])
            half_hour = self.random.randrange(12)
            fetched_at = START + timedelta(days=day, minutes=30 * half_hour)
            rows.append(
                (
                    record_id,
                    twin_id,
                    fetched_at,
                    self.text(self.reading(twin_id, fetched_at)),
                )
            )
        return rows

    def record(self, dataset):
        twin_id = self.random.choice(TWINS[:8])
        entry = {
            "name": "Hall",
            "area": 3,
            "bookable": True,
            "nameUpdated": START.isoformat(),
        }
        records = {
            "twins": self.twin(twin_id),
            "relationships": self.link(twin_id, 1, "feeds", "t01"),
            "readings": self.reading(twin_id, START),
            "placements": {
                "$dtId": twin_id,
                "dt": self.twin(twin_id),
                "parent": {"$dtId": "t01"},
            },
            "directory": {"$dtId": twin_id, **entry},
        }
        return self.vary(records[dataset], odds=0.03)

    def pages(self):
        fetches = []
        for scan_id in range(-2, 70):
            tokens = [
                None,
                *(f'{{"at": "\\"{n}ü"}}' for n in range(self.random.randrange(4))),
                None,
            ]
            for page_no, token_pair in enumerate(pairwise(tokens)):
                for _ in range(self.random.choices([0, 1, 2, 3], [1, 20, 4, 1])[0]):
                    request_token, next_token = (
                        (
                            self.random.choice([*tokens, ""])
                            if self.chance(0.05)
                            else token
                        )
                        for token in token_pair
                    )
                    page_size = self.random.choice([0, 1, 2, 5])
                    records = [
                        self.record(DATASETS[scan_id % 5]) for _ in range(page_size)
                    ]
                    body = {
                        "value": self.vary(records, 0.03),
                        "continuationToken": next_token,
                    }
                    if self.chance(0.04):
                        body = self.random.choice(
                            [{"Value": []}, {"value": [], "continuationToken": 5}]
                        )
                    status = self.random.choices([200, 429, 500, None], [40, 1, 1, 1])[
                        0
                    ]
                    fetched_at = START + timedelta(hours=self.random.randrange(30))
                    fetches.append(
                        (
                            scan_id,
                            page_no,
                            request_token,
                            fetched_at,
                            status,
                            str(status),
                            self.text(body),
                        )
                    )
        return [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches)]

    def requests(self):
        option_values = {
            "tenantId": ["tenant"],
            "clientId": ["client", ""],
            "clientSecret": ["made-up-secret"],
            "endpoint": [
                "https://a.example:8443/x",
                "http://a.example",
                "https://a",
                "https://a.b\n",
            ],
            "query": [
                "\tSelect *\r\n FROM  twins ",
                " \n",
                "TOP",
                "select 1",
                "\xa0select from twins",
            ],
            "limit": ["+002", "1", "100", "0", "101", " 3", "2.5", "9" * 30],
        }
        rows = [(-1, "empty", START, None)]
        for scan_id in range(75):
            options = [
                {
                    "name": self.random.choice([name, name.upper()] * 20 + [None]),
                    "value": (
                        self.random.choice([*values, None])
                        if self.chance(0.3)
                        else values[0]
                    ),
                }
                for name, values in list(option_values.items()) * 2
            ]
            rows.append((scan_id, DATASETS[scan_id % 5], START, [*options, None]))
        return rows

    def catalogue(self):
        parents = [[MODELS[3]], [MODELS[0], None], [MODELS[1]], MODELS[1:3], None, []]
        paths = [
            "/name",
            "/area",
            "/installed",
            "/address",
            "/address/town",
            "/flow kg~1h",
            "/state",
        ]
        fields = [
            (model, path, kind)
            for model in MODELS[:-1]
            for path in paths
            for kind in self.random.sample(
                ["string", "double", "object", "timestamp"], 3
            )
        ]
        models = [
            (model, None, parent_ids) for model, parent_ids in zip(MODELS, parents)
        ]
        return {"twin_models": models, "model_fields": fields}
