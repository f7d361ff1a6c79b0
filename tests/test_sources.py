"""Tests for the paged Spark data source, recordings and page files."""

import json

import pytest

from tests.brute_force.landing import Landing
from tests.brute_force.loads import read_saved_page_files
from tests.brute_force.scans import source_paged_scan
from tests.compare import assert_same_rows
from tests.fake_service import ACCESS_TOKEN, OPTIONS, SECRET, page, make_page_token
from tests.odd_landing import START, write_landing, write_table
from twinframe import (
    OptionsError,
    SchemaError,
    load_pages,
    load_query,
    read_pages,
    register_source,
)
from twinframe.ingest.resume import ResumedScans
from twinframe.operators.pages import get_latest_pages, resume_points
from twinframe.operators.schemas import iter_fields
from twinframe.plans import loads, schemas
from twinframe.plans import scans as jobs
from twinframe.sources.landing import read_table
from twinframe.sources.page_files import read_page_files, write_page_files
from twinframe.sources.probe import get_probed_schema
from twinframe.sources.replay import (
    replay_first_requests,
    replay_scans,
    write_recording,
)
from twinframe.sources.scans import run_scans, get_pending_scans
from twinframe.sources.task_files import resolve
from twinframe.storage import StoredTable, new_folder
from twinframe.storage.files import qualify


def test_empty_result_requires_schema(spark):
    fetches = read_pages(spark, query="nothing", **OPTIONS).cache()
    assert load_pages(fetches, "n DOUBLE").table.toArrow().shape == (0, 1)
    with pytest.raises(SchemaError):
        load_pages(fetches)
    fetches.unpersist()


def test_sql_view_and_dataframe_reader_return_same_pages(spark):
    options = OPTIONS | {"queries": json.dumps(["a", "b"]), "maxPages": "2"}
    register_source(spark)
    options_sql = ", ".join(f"{name} '{value}'" for name, value in options.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW raw USING twinquery OPTIONS ({options_sql})"
    )
    reader_df = spark.read.format("twinquery").options(**options).load()
    expected = [
        (0, 0, None),
        (0, 1, make_page_token("a", 1)),
        (1, 0, None),
        (1, 1, make_page_token("b", 1)),
    ]
    for pages in (spark.table("raw"), reader_df):
        assert_same_rows(pages.select("scan_id", "page_no", "request_token"), expected)
        assert SECRET not in pages._jdf.queryExecution().toString()


def test_options_are_validated_before_any_request(spark):
    with pytest.raises(OptionsError, match="query"):
        read_pages(spark, **OPTIONS)
    with pytest.raises(OptionsError, match="limit"):
        load_query(spark, query="all", limit=-1, **OPTIONS)


def test_failed_request_aborts_load_without_leaking_credentials(spark):
    with pytest.raises(
        Exception, match=r"status 400 \(Bad Request\), body Refused"
    ) as exc_info:
        read_pages(spark, query="breaks", **OPTIONS).count()
    assert SECRET not in str(exc_info.value) and ACCESS_TOKEN not in str(exc_info.value)


def test_failed_scan_does_not_stop_other_scans_without_fail_fast(spark):
    fetches = read_pages(
        spark, queries='["breaks", "all"]', failFast=False, **OPTIONS
    ).cache()
    assert SECRET not in str(fetches.collect())
    load = load_pages(fetches, "query STRING")
    assert_same_rows(load.table, [("all",)] * 6)
    assert_same_rows(load.left_out, [(0,)])
    fetches.unpersist()


def test_unfinished_scans_continue_from_resume_points(spark, tmp_path):
    def make_request(scan_id, **overrides):
        options = OPTIONS | {"query": "SELECT * FROM twins"} | overrides
        return (
            scan_id,
            "twins",
            START,
            [{"name": n, "value": v} for n, v in options.items()],
        )

    rows = [
        make_request(5),
        make_request(6, limit="0"),
        make_request(7, endpoint="https://other.example"),
    ]
    requests = read_table(
        spark, write_landing(tmp_path, {"scan_requests": rows}), "scan_requests"
    )
    scans = get_pending_scans(requests, OPTIONS["endpoint"])
    initial_pages = spark.createDataFrame(
        run_scans(scans, 1, maxPages=2, **OPTIONS).toArrow()
    )
    remaining = get_pending_scans(
        requests, OPTIONS["endpoint"], resume_points(initial_pages, requests)
    )
    resumed_pages = spark.createDataFrame(run_scans(remaining, 1, **OPTIONS).toArrow())
    assert_same_rows(
        resumed_pages.select("scan_id", "page_no", "outcome"), [(5, 2, "last")]
    )
    assert_same_rows(
        load_pages(initial_pages.union(resumed_pages), "n INT").table,
        [(n,) for n in range(6)],
    )


def test_query_loads_offline_from_recording(spark, tmp_path):
    folder = str(tmp_path / "odd [name] 100%")
    options = OPTIONS | {"queries": '["a", "b"]'}
    write_recording(read_pages(spark, **options), folder, answers_per_file=2)
    offline_options = options | {"transport": None, "recording": folder}
    expected = [(query, n) for query in "ab" for n in range(6)]
    assert_same_rows(
        load_query(spark, "query STRING, n INT", **offline_options).table, expected
    )


def test_tasks_require_qualified_paths(spark):
    with pytest.raises(ValueError, match="file system"):
        resolve("/scratch/pages")
    assert resolve(qualify(spark, "/scratch/a b%20"))[1] == "/scratch/a b%20"
    assert new_folder(spark, "any").startswith("file:/")


def test_resumed_scans_are_stored_idempotently_and_can_be_loaded(spark, odd, tmp_path):
    for _ in range(2):
        report = jobs.scan_resume_replay(spark, odd.folder, str(tmp_path)).collect()
    stored = ResumedScans(spark, str(tmp_path))
    assert stored.pages.read().count() == sum(
        r.n_pages_kept + r.n_pages_added for r in report
    )
    record_counts = (
        load_pages(stored.pages.read(), "n DOUBLE").records.groupBy("scan_id").count()
    )
    expected = [
        (r.scan_id, r.n_records)
        for r in report
        if r.outcome == "loaded" and r.n_records
    ]
    assert_same_rows(record_counts, expected)
    unfinished = [(r.scan_id, r.stop_token) for r in report if r.outcome != "loaded"]
    assert_same_rows(
        stored.unfinished.read().select("scan_id", "resume_token"), unfinished
    )
    assert expected and unfinished


def test_probed_schema_can_be_reused_for_later_read(spark, odd, tmp_path):
    rows = jobs.source_schema_probe(spark, odd.folder, str(tmp_path)).dropna().collect()
    scan_id = max(rows, key=lambda row: row.sibling).scan_id
    schema = get_probed_schema(StoredTable(spark, str(tmp_path)).read(), scan_id)
    fields = [(field.path, field.kind, field.sibling) for field in iter_fields(schema)]
    assert_same_rows(fields, [row[2:] for row in rows if row.scan_id == scan_id])
    assert load_query(spark, schema, query="all", **OPTIONS).table.schema == schema


def test_first_requests_match_full_replay_and_read_only_fetch_files(spark, odd):
    fetches = read_table(spark, odd.folder, "result_pages")
    scans = fetches.select("scan_id").union(spark.range(-99, -98))
    first_requests = replay_first_requests(fetches, scans)
    assert set(first_requests.inputFiles()) == set(fetches.inputFiles())

    replayed = replay_scans(fetches, scans).filter("page_no = 0")
    assert first_requests.dtypes == replayed.dtypes
    assert_same_rows(first_requests, replayed)
    assert {row.outcome for row in first_requests.collect()} == {
        "unanswered",
        "failed",
        "last",
        "more",
    }


def test_segmented_replay_matches_sequential_replay(spark, odd_tables, tmp_path):
    def make_page_chain(scan_id, length, last_token, page_no_fn):
        for n in range(length):
            response = page([{}], str(n + 1) if n + 1 < length else last_token)
            token = str(n) if n else None
            yield scan_id * 100 + n, scan_id, page_no_fn(n), token, START, *response[:3]

    fetches = [
        *odd_tables["result_pages"],
        *make_page_chain(100, 9, None, lambda n: n),
        *make_page_chain(101, 8, "1", lambda n: n),
        *make_page_chain(102, 7, "4", lambda n: n),
        *make_page_chain(103, 9, None, lambda n: n + (n > 2)),
        *make_page_chain(104, 6, "lost", lambda n: n),
    ]
    landing = Landing(write_landing(tmp_path, {"result_pages": fetches}))
    replayed = replay_scans(
        read_table(spark, landing.folder, "result_pages"), answers_per_file=2
    )
    assert_same_rows(replayed.drop("next_token"), source_paged_scan(landing))


def test_page_files_preserve_response_bodies(spark, odd, tmp_path):
    folder = tmp_path / "saved pages"
    pages = get_latest_pages(read_table(spark, odd.folder, "result_pages"), "body")
    expected = [
        (p.scan_id, p.page_no, p.body) for pages in odd.pages.values() for p in pages
    ]
    assert write_page_files(pages, str(folder)) == len(expected)
    assert {file.read_bytes().decode() for file in folder.glob("*/*")} == {
        p[2] for p in expected
    }
    assert_same_rows(read_page_files(spark, str(folder)), expected)
    with pytest.raises(FileExistsError):
        write_page_files(pages, str(folder))


def test_jobs_that_write_files_can_be_rerun(spark, odd, tmp_path):
    for _ in range(2):
        links = loads.read_saved_page_files(spark, odd.folder, str(tmp_path))
        schemas.schema_sampled(spark, odd.folder, schema_file=f"{tmp_path}/schema.json")
    assert_same_rows(links, read_saved_page_files(odd))


@pytest.mark.parametrize("job", [jobs.pages_unnest, jobs.pages_errors])
def test_fail_fast_error_identifies_invalid_response(spark, tmp_path, job):
    fetches = [
        (1, 5, 0, None, START, 429, "Busy", ""),
        (2, 5, 0, None, START, 200, "OK", '{"value":[]}'),
    ]
    folder = write_landing(tmp_path, {"result_pages": fetches})
    job(spark, folder, fail_fast=True).collect()
    write_table(
        folder,
        "result_pages",
        [(3, 6, 0, None, START, 200, "OK", '{"value": null}')],
        "1",
    )
    with pytest.raises(
        Exception, match=r"Fetch 3 of scan 6, page 0 failed \(value_not_array\)"
    ):
        job(spark, folder, fail_fast=True).collect()
