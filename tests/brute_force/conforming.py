import re

from tests.brute_force.documents import group_by_key, read, read_fields
from tests.brute_force.schemas import index_record_ids_by_field


def _project_records(data, table, *specs):
    return [(row.record_id, *read_fields(row.json, *specs)) for row in data.rows(table)]


def conform_project(data):
    metric_specs = [
        f"/dt/data/{key}:double" for key in ("temperature", "co2", "humidity", "people")
    ]
    return _project_records(
        data, "reading_records", "/$dtId", "/at:timestamp", *metric_specs
    )


def conform_nested(data):
    for row in data.rows("twin_records"):
        yield (
            row.record_id,
            read(row.json, "/setpoint", "object") is not None,
            *read_fields(row.json, "/setpoint/value:double", "/setpoint/unit"),
            read(row.json, "/setpoint/range", "object") is not None,
            *read_fields(
                row.json, "/setpoint/range/low:double", "/setpoint/range/high:double"
            ),
        )


def conform_numbers(data):
    keys = "area", "capacity", "floor", "serial", "total"
    return _project_records(data, "twin_records", *(f"/{key}:double" for key in keys))


def conform_booleans(data):
    paths = "/alarm", "/dt/data/occupied", "/dt/data/calibrated"
    return _project_records(
        data, "reading_records", *(f"{path}:boolean" for path in paths)
    )


def conform_strings(data):
    return _project_records(
        data, "twin_records", "/name", "/Name", "/serial", "/installed", "/notes"
    )


def conform_timestamps(data):
    return _project_records(
        data, "reading_records", "/at:timestamp", "/dt/data/calibrated:timestamp"
    )


def conform_route_siblings(data):
    return _project_records(
        data,
        "reading_records",
        *(f"/dt/data/pressure:{dtype}" for dtype in ("string", "double")),
        *(
            f"/dt/data/calibrated:{dtype}"
            for dtype in ("timestamp", "string", "boolean")
        ),
        "/dt/battery:double",
        "/dt/battery/level:double",
    )


def conform_loss_report(data):
    accepted_types = {
        **dict.fromkeys(
            ["/$dtId", "/dt/$dtId", "/dt/data/pressure"], ["string", "timestamp"]
        ),
        **dict.fromkeys(["/dt", "/dt/data"], ["object"]),
        **{f"/dt/data/{key}": ["double"] for key in ("temperature", "co2", "humidity")},
        "/at": ["timestamp"],
    }
    for (path, dtype), ids in index_record_ids_by_field(
        data.readable("reading_records")
    ).items():
        if dtype != "null" and dtype not in accepted_types.get(path, []):
            yield path, dtype, (
                "wrong_type" if path in accepted_types else "unknown_key"
            ), len(ids), ids[0]


def conform_timestamp_rejects(data):
    rejected = [
        (r.record_id, read(r.json, "/at")) for r in data.readings if r.at is None
    ]
    rejected_by_pattern = group_by_key(
        (re.sub("[0-9]", "9", text), (record_id, text))
        for record_id, text in rejected
        if text is not None
    )
    return [
        (pattern, len(rows), *rows[0]) for pattern, rows in rejected_by_pattern.items()
    ]
