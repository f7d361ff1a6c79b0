from datetime import timedelta
from statistics import linear_regression

from tests.brute_force.documents import group_by_key


def learn_sensor_drift(data):
    points_by_twin = group_by_key(
        (reading.twin_id, (reading.fetched_at, reading.metrics["temperature"]))
        for reading in data.readings
        if reading.twin_id is not None and "temperature" in reading.metrics
    )
    for twin_id, points in points_by_twin.items():
        timestamps, temperatures = zip(*sorted(points))
        elapsed_days = [
            (timestamp - timestamps[0]) / timedelta(days=1) for timestamp in timestamps
        ]
        if len(elapsed_days) >= 10 and elapsed_days[-1] >= 1:
            yield twin_id, len(elapsed_days), *linear_regression(
                elapsed_days, temperatures
            )
