from datetime import timedelta
from itertools import pairwise

from tests.brute_force.documents import (
    SCALARS,
    group_by_key,
    properties,
    read,
    read_fields,
    walk,
)
from tests.brute_force.graph import hop_distances


def scan_twins(data):
    for t in data.twins.values():
        yield t.id, t.record_id, t.export_no, t.etag, t.model, t.name, len(
            properties(t.json)
        )


def select_properties(data):
    for twin in data.twins.values():
        yield (
            *read_fields(
                twin.json, "/$dtId", "/name", "/address/town", "/address/geo/lat:double"
            ),
            *read_fields(twin.json, "/installed:timestamp", "/online:boolean"),
            *read_fields(twin.json, "/flow kg~1h:double", "/pm2.5:boolean"),
        )


def _update_times(twin):
    entries = properties(read(twin.json, "/$metadata", "object") or {})
    return {
        key: read(entry, "/lastUpdateTime", "timestamp")
        for key, entry in entries.items()
    }


def select_property_updated(data):
    return [
        (t.id, *update)
        for t in data.twins.values()
        for update in _update_times(t).items()
    ]


def filter_by_id(data):
    ids = "building-main", "room-main", "sensor-main", "Gateway-Main", "no-such-twin"
    return [
        (t.id, t.record_id, t.etag, t.model, t.name)
        for t in data.twins.values()
        if t.id in ids
    ]


def filter_by_model(data):
    columns = (
        "/$dtId",
        "/name",
        "/serial",
        "/installed:timestamp",
        "/online:boolean",
        "/interval",
    )
    model = "dtmi:example:estate:ClimateSensor;1"
    return [
        read_fields(twin.json, *columns)
        for twin in data.twins.values()
        if twin.model == model
    ]


def filter_by_model_family(data):
    model = "dtmi:example:estate:Asset;1"
    rows = data.rows("twin_models")
    extended_by = group_by_key(
        (parent, row.model_id) for row in rows for parent in row.parents or []
    )
    family = hop_distances(extended_by, model) | {model: 0}
    return [
        (t.id, t.model, family[t.model])
        for t in data.twins.values()
        if t.model in family
    ]


def twins_freshness(data):
    for twin in data.twins.values():
        times = {key: time for key, time in _update_times(twin).items() if time}
        if not times:
            yield twin.id, twin.model, None, None, "unknown"
            continue
        key = max(sorted(times), key=times.get)
        stale = twin.fetched_at - times[key] > timedelta(days=90)
        yield twin.id, twin.model, times[key], key, "stale" if stale else "fresh"


def twins_property_changes(data):
    def state(record):
        return {
            path: (kind, read(record.json, path, kind) if kind in SCALARS else None)
            for path, kind, _ in walk(properties(record.json))
        }

    for twin_id, records in data.twin_exports.items():
        for before, after in pairwise(records):
            old, new = state(before), state(after)
            for path in old | new:
                old_kind = old.get(path, [None])[0]
                new_kind = new.get(path, [None])[0]
                changes = {
                    "added": old_kind is None,
                    "removed": new_kind is None,
                    "retyped": old_kind != new_kind,
                    "changed": old.get(path) != new.get(path),
                }
                if change := next(filter(changes.get, changes), None):
                    yield twin_id, after.export_no, path, change, old_kind, new_kind
