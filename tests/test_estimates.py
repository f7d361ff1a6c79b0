"""Test that estimates meet their error bounds and models beat baselines on held-out rows."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from tests.brute_force.documents import SCALARS, group_by_key, properties, read, walk
from tests.brute_force.schemas import index_record_ids_by_field
from tests.compare import assert_same_rows, collect_rows
from tests.odd_landing import START, write_landing
from twinframe.plans import estimates
from twinframe.storage import StoredTable


@pytest.fixture(params=["odd", "estate"])
def data(request):
    return request.getfixturevalue(request.param)


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sampled_field_counts_within_tolerance(spark, data):
    exact = {
        field: len(ids)
        for field, ids in index_record_ids_by_field(
            data.readable("reading_records")
        ).items()
    }
    rows = collect_rows(estimates.approx_schema_census(spark, data.folder))
    approx = {(path, kind): n for path, kind, n in rows}
    assert (
        {field for field, n in exact.items() if n >= 200}
        <= approx.keys()
        <= exact.keys()
    )
    assert all(
        abs(n - exact[field]) <= 20 + 18 * exact[field] ** 0.5
        for field, n in approx.items()
    )


def test_value_cardinalities_within_tolerance(spark, data):
    values = group_by_key(
        ((path, kind), read(record.json, path, kind))
        for record in data.readable("twin_records")
        for path, kind, _ in walk(record.json)
        if kind in SCALARS
    )
    rows = collect_rows(estimates.approx_property_cardinality(spark, data.folder))
    assert sorted(row[:2] for row in rows) == sorted(values)
    assert all(
        n >= 1 and is_count_within_tolerance(n, len(set(values[path, kind])))
        for path, kind, n in rows
    )


def test_metric_quantiles_within_rank_tolerance(spark, data):
    models = {twin.id: twin.model for twin in data.twins.values()}
    values = group_by_key(
        ((models.get(reading.twin_id), metric), metric_value)
        for reading in data.readings
        for metric, metric_value in reading.metrics.items()
    )
    rows = collect_rows(estimates.approx_reading_quantiles(spark, data.folder))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in values.items()]
    )
    for model, metric, n, *quantiles in rows:
        ordered = sorted(values[model, metric])
        tolerance = 1 + 0.002 * n
        for q, value in zip((0.05, 0.5, 0.99), quantiles):
            min_rank = bisect_left(ordered, value) + 1
            max_rank = bisect_right(ordered, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )


def test_active_twin_counts_within_tolerance(spark, data):
    active = group_by_key(
        (r.fetched_at.date(), r.twin_id)
        for r in data.readings
        if r.metrics and r.twin_id is not None
    )
    rows = collect_rows(estimates.approx_active_twins(spark, data.folder))
    assert sorted(day for day, _, _ in rows) == sorted(active)
    for day, n_day, n_week in rows:
        weekly_active = {
            twin
            for date in active
            if 0 <= (day - date).days < 7
            for twin in active[date]
        }
        assert is_count_within_tolerance(
            n_day, len(set(active[day]))
        ) and is_count_within_tolerance(n_week, len(weekly_active))


def test_twin_model_predictions_and_accuracy(spark, data, tmp_path):
    rows = collect_rows(estimates.learn_twin_model(spark, data.folder, str(tmp_path)))
    scored_twins = {
        t.id: t for t in data.twins.values() if t.model is None or t.record_id % 5 == 0
    }
    train_labels = [
        twin.model for twin in data.twins.values() if twin.id not in scored_twins
    ]
    assert_same_rows(
        [row[:2] for row in rows],
        [(twin.id, twin.model) for twin in scored_twins.values()],
    )
    assert all(
        predicted in train_labels and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )

    shapes = {
        t.id: frozenset(entry[:2] for entry in walk(properties(t.json)))
        for t in scored_twins.values()
    }
    assert len({(shapes[row[0]], row[2]) for row in rows}) == len(set(shapes.values()))

    correct = [
        model == predicted for _, model, predicted, _ in rows if model is not None
    ]
    assert_same_rows(
        StoredTable(spark, str(tmp_path)).read(), [(len(correct), fmean(correct))]
    )
    assert len(train_labels) < 500 or fmean(correct) >= 0.75


def test_shape_clustering_reduces_inertia(spark, estate, tmp_path):
    def compute_inertia(key_sets):
        counts = Counter(key for keys in key_sets for key in keys)
        return sum(n * (1 - n / len(key_sets)) for n in counts.values())

    keys = {twin.id: frozenset(properties(twin.json)) for twin in estate.twins.values()}
    rows = collect_rows(
        estimates.learn_shape_clusters(spark, estate.folder, str(tmp_path))
    )
    assert_same_rows(
        [row[:2] for row in rows], [(twin_id, len(k)) for twin_id, k in keys.items()]
    )
    clusters = group_by_key(
        (cluster_id, keys[twin_id]) for twin_id, _, cluster_id in rows
    )
    assert clusters.keys() <= set(range(12))
    assert sum(len(set(members)) for members in clusters.values()) == len(
        set(keys.values())
    )
    assert sum(map(compute_inertia, clusters.values())) <= 0.6 * compute_inertia(
        list(keys.values())
    )

    stored_df = (
        StoredTable(spark, str(tmp_path)).read().select("cluster_id", "property")
    )
    assert_same_rows(
        stored_df,
        {(n, key) for n, members in clusters.items() for k in members for key in k},
    )


def test_co2_estimates_halve_mean_baseline_mae(spark, estate, tmp_path):
    rows = collect_rows(estimates.learn_co2_fill(spark, estate.folder, str(tmp_path)))
    occupancy_rows = [
        (r.record_id, r.twin_id, r.metrics.get("co2"))
        for r in estate.readings
        if "people" in r.metrics
    ]
    training = {row for row in occupancy_rows if row[2] is not None and row[0] % 5}
    assert_same_rows([row[:3] for row in rows], set(occupancy_rows) - training)

    mean = fmean(co2 for _, _, co2 in training)
    held_out = [(co2, predicted) for _, _, co2, predicted in rows if co2 is not None]
    mae = fmean(abs(co2 - predicted) for co2, predicted in held_out)
    assert mae <= fmean(abs(co2 - mean) for co2, _ in held_out) / 2
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(len(held_out), mae)])


def test_co2_estimates_are_robust_to_outliers(spark, odd):
    occupancy = {
        reading.record_id: reading.metrics.get("people") for reading in odd.readings
    }
    for record_id, _, _, predicted in collect_rows(
        estimates.learn_co2_fill(spark, odd.folder)
    ):
        assert math.isfinite(predicted)
        if 0 <= occupancy[record_id] <= 12:
            assert predicted == pytest.approx(430 + 60 * occupancy[record_id], abs=30)


def test_co2_estimates_capture_saturation_at_high_occupancy(spark, tmp_path):
    def make_reading(n):
        people = 100 if n % 11 == 0 else n % 4
        data = {"people": people, "co2": min(430 + 60 * people, 1_500) + n % 7}
        return n, "a", START, json.dumps({"dt": {"data": data}})

    folder = write_landing(
        tmp_path, {"reading_records": [make_reading(n) for n in range(2_000)]}
    )
    rows = collect_rows(estimates.learn_co2_fill(spark, folder))
    assert len(rows) == 400 and all(
        abs(co2 - predicted) < 7 for *_, co2, predicted in rows
    )


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    twin = json.dumps({"$dtId": "a", "$metadata": {"$model": "m"}})
    reading = json.dumps({"dt": {"data": {"people": 1, "co2": 500}}})
    tables = {
        "twin_records": [(5, 1, START, twin)],
        "reading_records": [(5, "a", START, reading)],
    }
    folder = write_landing(tmp_path, tables)
    assert_same_rows(
        estimates.learn_twin_model(spark, folder), [("a", "m", None, None)]
    )
    assert_same_rows(estimates.learn_co2_fill(spark, folder), [(5, "a", 500.0, None)])
    assert_same_rows(estimates.learn_shape_clusters(spark, folder), [("a", 0, 0)])
