"""Tests that output tables contain the same rows regardless of input batching or job restarts."""

from contextlib import contextmanager
from datetime import date, timedelta

import pytest

from tests.brute_force import ingest as expected_tables
from tests.brute_force import streams as expected_streams
from tests.brute_force.documents import SCALARS, walk
from tests.compare import assert_same_rows, collect_rows
from tests.odd_landing import START, write_landing, write_table
from twinframe.ingest.datasets import ModelExport
from twinframe.ingest.readings import EvolvingReadings, ValidatedReadings
from twinframe.ingest.twins import CurrentTwins
from twinframe.operators.fields import cells
from twinframe.operators.schemas import iter_fields
from twinframe.plans import ingest, streams
from twinframe.sources.landing import read_table
from twinframe.storage import StoredTable
from twinframe.storage.files import HadoopFileSystem


def every_other(n, _):
    return n % 2 == 0


@contextmanager
def stopping_after_one_write():
    """Inject a failure right after a job's next table write, before it records its progress."""
    write_text = HadoopFileSystem.write_text

    def write_then_fail(*args):
        write_text(*args)
        raise RuntimeError("Stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(HadoopFileSystem, "write_text", write_then_fail)
        yield


@pytest.fixture
def run_interrupted(spark, odd_tables, tmp_path):
    """Return a runner that processes partial input, fails on the rest, restarts, then reruns."""

    def run(job, table, comes_first):
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "output")
        rows = list(enumerate(odd_tables[table]))
        write_landing(
            data_dir,
            odd_tables | {table: [row for n, row in rows if comes_first(n, row)]},
        )
        job(spark, str(data_dir), output_dir)
        write_table(
            data_dir,
            table,
            [row for n, row in rows if not comes_first(n, row)],
            part="1",
        )
        with stopping_after_one_write():
            job(spark, str(data_dir), output_dir)
        job(spark, str(data_dir), output_dir)
        return job(spark, str(data_dir), output_dir)

    return run


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_pages_typed", "result_pages"),
        ("stream_scan_progress", "result_pages"),
        ("stream_twin_state", "twin_records"),
        ("stream_schema_watch", "twin_records"),
        ("stream_readings_dedup", "reading_records"),
        ("stream_reading_windows", "reading_records"),
        ("stream_room_alerts", "reading_records"),
        ("stream_reporting_sessions", "reading_records"),
    ],
)
def test_streams_handle_out_of_order_input_and_restart(
    run_interrupted, odd, name, table
):
    result_df = run_interrupted(getattr(streams, name), table, every_other)
    assert_same_rows(result_df, getattr(expected_streams, name)(odd))


@pytest.mark.parametrize(
    ("name", "table", "comes_first"),
    [
        ("twins_upsert", "twin_records", every_other),
        ("twins_version_history", "twin_records", every_other),
        ("relationships_mirror", "relationship_records", every_other),
        ("relationships_mirror", "relationship_records", lambda _, row: row[1] != 2),
        (
            "readings_append_evolving",
            "reading_records",
            lambda _, row: row[2].day <= START.day + 1,
        ),
        ("arrays_publish", "twin_records", every_other),
    ],
)
def test_batch_jobs_resume_after_failure(
    run_interrupted, odd, name, table, comes_first
):
    result_df = run_interrupted(getattr(ingest, name), table, comes_first)
    assert_same_rows(result_df, getattr(expected_tables, name)(odd))


def test_late_readings_are_stored_once_and_preserve_columns(
    run_interrupted, spark, odd, tmp_path
):
    readings = EvolvingReadings(spark, str(tmp_path / "output"))
    schema_history = []

    def run_and_record_schema(*args):
        result_df = ingest.readings_append_evolving(*args)
        schema_history.append(list(iter_fields(readings.schema())))
        return result_df

    run_interrupted(run_and_record_schema, "reading_records", every_other)
    assert (
        [field for field in schema_history[-1] if field in schema_history[0]]
        == schema_history[0]
        != schema_history[-1]
    )
    valid_records = odd.readable("reading_records")
    stored_df = readings.table.read()
    assert_same_rows(
        stored_df.select("record_id"), [(row.record_id,) for row in valid_records]
    )
    cells_df = cells(stored_df, ["record_id", "twin_id", "fetched_at", "fetch_day"])
    source_fields = {
        (row.record_id, *field[:2]) for row in valid_records for field in walk(row.json)
    }
    stored_fields = set(collect_rows(cells_df.select("record_id", "path", "kind")))
    assert {field for field in source_fields if field[2] in SCALARS} <= stored_fields


def test_column_names_are_independent_of_days_per_append(spark, tmp_path):
    docs = ['{"x": 1}', '{"x": "a"}', '{"x__1": true}']
    rows = [(n, "a", START + timedelta(days=n), doc) for n, doc in enumerate(docs)]
    data_dir = write_landing(tmp_path / "data", {"reading_records": rows})
    tables = {
        days: EvolvingReadings(spark, f"{tmp_path}/by-{days}") for days in (1, 14)
    }
    for days, table in tables.items():
        table.catch_up(read_table(spark, data_dir, "reading_records"), days)
    assert tables[1].schema() == tables[14].schema()
    assert tables[1].schema().names == ["x", "x__1", "x__1__1"]


@pytest.mark.parametrize("name", ["twins_upsert", "twins_version_history"])
def test_restart_supports_different_batch_count(spark, odd, tmp_path, name):
    job = getattr(ingest, name)
    with stopping_after_one_write():
        job(spark, odd.folder, str(tmp_path), n_batches=1)
    result_df = job(spark, odd.folder, str(tmp_path), n_batches=2)
    assert_same_rows(result_df, getattr(expected_tables, name)(odd))


def test_stream_raises_when_tables_are_ahead_of_checkpoint(spark, odd, tmp_path):
    StoredTable(spark, str(tmp_path / "readings")).append(spark.range(1), 3)
    with pytest.raises(Exception, match="behind its tables"):
        streams.stream_readings_dedup(spark, odd.folder, str(tmp_path))


def test_streams_quarantine_rejected_records(spark, odd, tmp_path):
    hourly_df = streams.stream_reading_windows(
        spark, odd.folder, str(tmp_path / "hours")
    )
    n_rejected = StoredTable(spark, str(tmp_path / "hours/set_aside")).read().count()
    assert n_rejected + sum(row.n_readings for row in hourly_df.collect()) == len(
        odd.readings
    )

    streams.stream_pages_typed(spark, odd.folder, str(tmp_path / "pages"))
    quarantine_df = StoredTable(spark, str(tmp_path / "pages/quarantine")).read()
    scan_ids = {
        scan_id
        for scan_id, request in odd.requests.items()
        if request.dataset == "readings"
    }
    failed_fetches = [
        (f.fetch_id, f.body)
        for f in odd.fetches
        if f.scan_id in scan_ids and not f.good
    ]
    assert_same_rows(quarantine_df.select("fetch_id", "body"), failed_fetches)


def test_twin_upsert_is_idempotent(spark, odd, tmp_path):
    twins = CurrentTwins(spark, str(tmp_path))
    records_df = read_table(spark, odd.folder, "twin_records")
    twins.apply(records_df, 1)
    twins.apply(records_df.filter("export_no < 4"), 2)
    assert_same_rows(twins.read(), expected_tables.twins_upsert(odd))
    rows_without_id = [
        (row.record_id, row.doc) for row in odd.twin_records if row.id is None
    ]
    assert_same_rows(
        twins.quarantine.read().select("record_id", "doc"), rows_without_id
    )


def test_readings_ingest_is_idempotent_and_quarantines_raw_documents(
    spark, odd, tmp_path
):
    for _ in range(2):
        result_df = ingest.readings_ingest_quarantine(spark, odd.folder, str(tmp_path))
    expected = list(expected_tables.readings_ingest_quarantine(odd))
    assert_same_rows(result_df, expected)
    rejected = [
        (r.record_id, r.doc)
        for r, outcome in zip(odd.readings, expected)
        if outcome[2] != "accepted"
    ]
    quarantine_df = ValidatedReadings(spark, str(tmp_path)).quarantine.read()
    assert_same_rows(quarantine_df.select("record_id", "doc"), rejected)


def test_later_appends_preserve_existing_columns(spark, odd, tmp_path):
    table = EvolvingReadings(spark, str(tmp_path))
    records_df = read_table(spark, odd.folder, "reading_records")
    table.catch_up(records_df, days_per_append=1, last_day=date(2024, 3, 5))
    before = list(iter_fields(table.schema()))
    table.catch_up(records_df, days_per_append=30)
    after = list(iter_fields(table.schema()))
    assert [field for field in after if field in before] == before != after
    assert_same_rows(table.account(), expected_tables.readings_append_evolving(odd))


def test_republishing_overwrites_datasets(spark, odd, tmp_path):
    for _ in range(2):
        result_df = ingest.datasets_publish(spark, odd.folder, str(tmp_path))
    assert_same_rows(result_df, expected_tables.datasets_publish(odd))
    skipped_scans = [
        (n, request.dataset)
        for n, request in odd.requests.items()
        if not odd.is_complete(n)
    ]
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "left_out")).read(), skipped_scans
    )


def test_read_model_uses_partition_pruning(spark, settings, odd, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export = ModelExport(spark, str(tmp_path))
    export.publish(read_table(spark, odd.folder, "twin_records"))
    assert len(list(tmp_path.glob("*/*/*.parquet"))) == len(
        {t.model for t in odd.twins.values()}
    )
    for model in (None, "", "unlisted/ü;x"):
        twins_df = export.read_model(model).select("twin_id")
        assert_same_rows(
            twins_df, [(t.id,) for t in odd.twins.values() if t.model == model]
        )
        plan = twins_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "model_folder" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
        )
