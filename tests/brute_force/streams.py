from datetime import timedelta

from tests.brute_force.documents import (
    SCALARS,
    group_by_key,
    parse_timestamp,
    kind,
    properties,
    read,
    read_fields,
    to_value_columns,
    walk,
)
from tests.brute_force.readings import aggregate_climate_metrics


def stream_pages_typed(data):
    columns = (
        "/$dtId",
        "/at:timestamp",
        "/dt/data/temperature:double",
        "/dt/data/co2:double",
    )
    for page, pos, record in data.scan_records("readings", complete=False):
        yield page.scan_id, page.page_no, pos, page.fetch_id, *read_fields(
            record, *columns
        )


def stream_scan_progress(data):
    for scan_id, fetches in group_by_key(
        (fetch.scan_id, fetch) for fetch in data.fetches
    ).items():
        pages = data.pages[scan_id]
        incomplete_status = "open" if fetches[-1].good else "failed"
        yield (
            *(
                scan_id,
                len(fetches),
                len(pages),
                sum(len(page.records) for page in pages),
            ),
            max(fetch.fetched_at for fetch in fetches),
            "complete" if data.is_complete(scan_id) else incomplete_status,
        )


def stream_twin_state(data):
    observations = []
    for record in data.twin_records:
        metadata = read(record.json, "/$metadata", "object") or {}
        for key, value in properties(record.json or {}).items():
            if record.id is not None and kind(value) in SCALARS:
                updated_at = (
                    read(metadata.get(key), "/lastUpdateTime", "timestamp")
                    or record.fetched_at
                )
                value_columns = to_value_columns(
                    kind(value),
                    parse_timestamp(value) if kind(value) == "timestamp" else value,
                )
                observations.append(
                    (
                        (record.id, key),
                        (updated_at, record.record_id, kind(value), *value_columns),
                    )
                )
    return [
        (*key, *max(versions)) for key, versions in group_by_key(observations).items()
    ]


def stream_schema_watch(data):
    violations = group_by_key(
        ((record.model, path, observed_kind), record)
        for record in data.twin_records
        if record.model is not None
        for path, observed_kind, _ in walk(properties(record.json))
        if observed_kind != "null"
        and observed_kind not in data.declared.get((record.model, path), [])
    )
    for key, records in violations.items():
        fetch_times = [record.fetched_at for record in records]
        yield *key, min(fetch_times), max(fetch_times), min(
            record.record_id for record in records
        )


def stream_readings_dedup(data):
    for key, latest in {(r.twin_id, r.at): r for r in data.timed_readings}.items():
        yield *key, latest.record_id, latest.metrics.get(
            "temperature"
        ), latest.metrics.get("co2")


def stream_reading_windows(data):
    hourly_windows = group_by_key(
        (
            (reading.twin_id, reading.at.replace(minute=0, second=0, microsecond=0)),
            reading,
        )
        for reading in data.timed_readings
        if timedelta(hours=-2)
        <= reading.at - reading.fetched_at
        <= timedelta(minutes=10)
    )
    return [
        (*key, len(readings), *aggregate_climate_metrics(readings))
        for key, readings in hourly_windows.items()
    ]


def stream_room_alerts(data):
    rooms = data.targets("locatedIn")
    thresholds = {
        twin.id: read(twin.json, "/threshold", "double") for twin in data.twins.values()
    }
    for reading in data.readings:
        co2 = reading.metrics.get("co2")
        threshold = thresholds.get(reading.twin_id)
        if None not in (co2, threshold) and co2 > threshold:
            room = min(rooms.get(reading.twin_id, ()), default=None)
            yield reading.record_id, reading.twin_id, room, reading.at, co2, threshold


def stream_reporting_sessions(data):
    for twin_id, event_times in group_by_key(
        (r.twin_id, r.at) for r in data.timed_readings
    ).items():
        sessions = []
        for event_time in sorted(event_times):
            if not sessions or event_time - sessions[-1][-1] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(event_time)
        yield from (
            (twin_id, session[0], session[-1], len(session)) for session in sessions
        )
