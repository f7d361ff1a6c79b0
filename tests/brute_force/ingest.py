from collections import Counter
from itertools import groupby

from tests.brute_force import documents as plain
from tests.brute_force.documents import (
    SCALARS,
    cells,
    group_by_key,
    infer,
    parse_timestamp,
    read,
    walk,
)


def datasets_publish(data):
    for dataset in {request.dataset for request in data.requests.values()}:
        records = [record for _, _, record in data.scan_records(dataset)]
        schema = infer(records)
        non_null_counts = Counter(
            cell[:3] for record in records for cell in cells(record, schema)
        )
        yield from (
            (dataset, *field, len(records), n) for field, n in non_null_counts.items()
        )


def arrays_publish(data):
    def flatten(value, path=""):
        dtype = plain.kind(value)
        yield path, dtype, *plain.to_value_columns(
            dtype, parse_timestamp(value) if dtype == "timestamp" else value
        )
        children = (
            value.items()
            if dtype == "object"
            else enumerate(value) if dtype == "array" else ()
        )
        for key, child in children:
            yield from flatten(
                child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            )

    for table in ("twin_records", "relationship_records", "reading_records"):
        for record in data.readable(table):
            for path, dtype, value in walk(record.json):
                for pos, element in enumerate(value if dtype == "array" else ()):
                    for row in flatten(element):
                        yield table, record.record_id, path, pos, *row


def twins_export_by_model(data):
    for model, twins in group_by_key(
        (twin.model, twin) for twin in data.twins.values()
    ).items():
        scalars = [
            entry for twin in twins for entry in walk(twin.json) if entry[1] in SCALARS
        ]
        timestamps = [
            parse_timestamp(value)
            for _, dtype, value in scalars
            if dtype == "timestamp"
        ]
        n_paths = len({path for path, _, _ in scalars})
        yield model, len(twins), len(scalars), n_paths, max(timestamps, default=None)


def twins_upsert(data):
    for twin in data.twins.values():
        export_range = data.twin_exports[twin.id][0].export_no, twin.export_no
        is_deleted = twin.export_no < data.twin_records[-1].export_no
        yield twin.id, twin.record_id, twin.etag, twin.model, twin.name, *export_range, is_deleted


def twins_version_history(data):
    for twin_id, records in data.twin_exports.items():
        versions = [
            list(group) for _, group in groupby(records, key=lambda record: record.etag)
        ]
        end_times = [version[0].fetched_at for version in versions[1:]] + [None]
        for version_no, ((first, *rest), valid_to) in enumerate(
            zip(versions, end_times), start=1
        ):
            attributes = first.etag, first.model, first.name
            yield twin_id, version_no, *attributes, first.fetched_at, valid_to, 1 + len(
                rest
            )


def relationships_mirror(data):
    old = {}
    for export_no, records in groupby(
        data.link_records, key=lambda record: record.export_no
    ):
        new = {
            link.key: (link.target, link.name, link.etag)
            for link in records
            if link.key
        }
        for key in old | new:
            action = (
                "insert" if key not in old else "delete" if key not in new else "update"
            )
            if old.get(key) != new.get(key):
                yield export_no, *key, action, old.get(key, [None])[0], new.get(
                    key, [None]
                )[0]
        old = new


def readings_ingest_quarantine(data):
    for reading in data.readings:
        payload = read(reading.json, "/dt/data", "object")
        values = [
            (payload or {}).get(key) for key in ("temperature", "co2", "humidity")
        ]
        errors = {
            "unreadable": reading.json is None,
            "bad_id": reading.twin_id is None
            or read(reading.json, "/$dtId") != reading.twin_id,
            "bad_time": reading.at is None,
            "no_data": payload is None,
            "bad_value": any(
                value is not None and type(value) is not float for value in values
            ),
        }
        status = next(filter(errors.get, errors), "accepted")
        typed_values = [reading.at, *values] if status == "accepted" else [None] * 4
        yield reading.record_id, reading.twin_id, status, *typed_values


def readings_append_evolving(data):
    documents_by_day = group_by_key(
        (r.fetched_at.date(), r.json) for r in data.readable("reading_records")
    )
    schema = {}
    added_on = {}
    non_null_counts = Counter()
    for day in sorted(documents_by_day):
        for field in infer(documents_by_day[day]):
            if field not in schema:
                schema[field] = sum(path == field[0] for path, _ in schema)
                added_on[field] = day
        non_null_counts.update(
            cell[:2]
            for document in documents_by_day[day]
            for cell in cells(document, schema)
        )
    return [
        (*field, added_on[field], schema[field], n)
        for field, n in non_null_counts.items()
    ]
