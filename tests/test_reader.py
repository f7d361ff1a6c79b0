"""Tests for the typed reader's entry points and its avoidance of unnecessary requests and work."""

import json

import pytest
from pyspark.sql.types import StructType

import twinframe
from tests.brute_force import documents as plain
from tests.compare import assert_same_rows
from tests.fake_service import OPTIONS
from twinframe.operators.fields import cells
from twinframe.operators.pages import SCAN_ORDER
from twinframe.plans import loads
from twinframe.plans.typed import typed_dataset
from twinframe.storage import StoredTable


def test_reader_load_query_and_sql_view_return_same_table(spark):
    options = OPTIONS | {"query": "all"}
    for schema in (None, "n DOUBLE, on_page_0 BOOLEAN, query STRING"):
        reader = twinframe.read(spark).options(**options).schema(schema)
        reader.create_view("typed")
        load_result = twinframe.load_query(spark, schema, **options)
        for df in (reader.load(), load_result.table, spark.sql("SELECT * FROM typed")):
            assert df.schema == load_result.schema
            assert_same_rows(df, [(float(n), n < 2 or None, "all") for n in range(6)])
    assert load_result.schema == StructType.fromDDL(schema)
    positions_df = reader.option("positions", True).load().select("page_no", "pos", "n")
    assert_same_rows(positions_df, [(n // 2, n % 2, float(n)) for n in range(6)])


@pytest.mark.parametrize(
    "schema, options, at_load, columns",
    [
        ("n DOUBLE", {}, "", 1),
        (None, {}, "0", 3),
        (None, {"limit": "all", "snapshot": True}, "012", 5),
    ],
)
def test_requests_sent_on_load_and_on_action(
    spark, tmp_path, schema, options, at_load, columns
):
    log_path = tmp_path / "requests"
    log_path.touch()
    df = twinframe.load_query(
        spark, schema, query=f"log to {log_path}", **OPTIONS, **options
    ).table
    assert log_path.read_text().split() == list(at_load)
    assert df.toArrow().shape == (6, columns)
    assert log_path.read_text().split() == list(at_load + ("" if options else "012"))


def test_truncated_load_raises_or_is_reported(spark):
    options = OPTIONS | {
        "queries": json.dumps(["all", "nothing", "breaks"]),
        "maxPages": 2,
    }
    with pytest.raises(Exception, match="cut short after 2 pages"):
        twinframe.load_query(
            spark, "n DOUBLE", query="all", maxPages=2, **OPTIONS
        ).table.count()
    load_result = twinframe.load_query(spark, "n DOUBLE", failFast=False, **options)
    assert_same_rows(load_result.left_out, [(0, "cut_short"), (2, "failed")])


def test_replayed_load_raises_or_reports_incomplete_scans(spark, estate, tmp_path):
    with pytest.raises(Exception, match="cut short"):
        loads.source_typed_load(spark, estate.folder, fail_fast=True)
    loads.source_typed_load(spark, estate.folder, str(tmp_path))
    causes = {row.cause for row in StoredTable(spark, str(tmp_path)).read().collect()}
    assert causes and causes <= {"failed", "unanswered", "loop"}


def test_explicit_schema_triggers_no_job_and_parses_each_body_once(spark, odd):
    tracker = spark.sparkContext.statusTracker()
    spark.range(1).collect()
    last_job_id = max(tracker.getJobIdsForGroup())
    df = loads.read_with_schema(spark, odd.folder)
    assert max(tracker.getJobIdsForGroup()) == last_job_id
    df.collect()
    plan = (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
    assert plan.count("parseJson") == 1


def test_pruning_before_shuffle_preserves_unusual_keys(spark, odd):
    df = typed_dataset(spark, odd.folder, "twins", sample=None)
    records = odd.scan_records("twins")
    schema = plain.infer(record for *_, record in records)
    expected = [
        (page.scan_id, page.page_no, pos, *cell)
        for page, pos, record in records
        for cell in plain.cells(record, schema)
    ]
    assert_same_rows(cells(df, SCAN_ORDER), expected)


def test_skipped_scan_ids_are_stored(spark, odd, tmp_path):
    loads.read_with_schema(spark, odd.folder, str(tmp_path))
    placement_scan_ids = [
        n for n, request in odd.requests.items() if request.dataset == "placements"
    ]
    expected = [
        (scan_id,) for scan_id in placement_scan_ids if not odd.is_complete(scan_id)
    ]
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), expected)
