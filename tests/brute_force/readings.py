from statistics import fmean

from tests.brute_force.documents import group_by_key, drop_nulls


def aggregate_climate_metrics(readings):
    temperatures = drop_nulls(
        reading.metrics.get("temperature") for reading in readings
    )
    co2 = drop_nulls(reading.metrics.get("co2") for reading in readings)
    return fmean(temperatures) if temperatures else None, max(co2, default=None)


def top_n(data):
    for row_no, r in enumerate(data.readings[:30], start=1):
        yield r.record_id, row_no, r.twin_id, r.fetched_at, r.at, r.metrics.get(
            "temperature"
        )


def readings_last_known(data):
    observations_by_key = group_by_key(
        ((reading.twin_id, metric), (reading.at, reading.record_id, value))
        for reading in data.timed_readings
        for metric, value in reading.metrics.items()
    )
    for key, observations in observations_by_key.items():
        observed_at, record_id, value = max(observations)
        yield *key, value, observed_at, record_id, len(observations)


def readings_by_room_daily(data):
    rooms_by_twin = data.targets("locatedIn")
    readings_by_room_day = group_by_key(
        ((room, reading.at.date()), reading)
        for reading in data.timed_readings
        for room in rooms_by_twin.get(reading.twin_id, ())
    )
    for (room, day), readings in readings_by_room_day.items():
        n_sensors = len({reading.twin_id for reading in readings})
        yield room, day, data.twins[room].name, len(
            readings
        ), n_sensors, *aggregate_climate_metrics(readings)


def readings_location_as_of(data):
    location_history = group_by_key(
        (link.source, (link.fetched_at, link.record_id, link.target))
        for link in data.link_records
        if link.name == "locatedIn" and link.target is not None
    )
    for reading in data.timed_readings:
        prior_locations = [
            entry
            for entry in location_history.get(reading.twin_id, ())
            if entry[0] <= reading.at
        ]
        seen_at, _, room = max(prior_locations, default=(None, None, None))
        yield reading.record_id, reading.twin_id, reading.at, room, seen_at
