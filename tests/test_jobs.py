"""Check every job with an exact result against its brute-force and SQL reference versions."""

from importlib import import_module

import pytest

from tests.compare import assert_same_rows, run_sql
from twinframe.cli import discover_jobs
from twinframe.plans.sql import statements

# Jobs with dynamic schemas are covered indirectly by the jobs that depend on them.
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__ != "twinframe.plans.typed"
}
SQL = statements()

# Physical plans must not contain joins without join keys or row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def brute_force(name):
    module = JOBS[name].__module__.rpartition(".")[2]
    return getattr(import_module(f"tests.brute_force.{module}"), name, None)


@pytest.mark.parametrize("name", [name for name in JOBS if brute_force(name)])
def test_job_matches_references_on_edge_cases(spark, odd, name):
    result_df = JOBS[name](spark, odd.folder)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]

    result_table = result_df.toArrow()
    assert result_table.num_rows > 0
    assert_same_rows(result_table, brute_force(name)(odd))
    if name in SQL:
        sql_table = run_sql(SQL[name], odd.folder)
        assert result_table.column_names == sql_table.column_names
        assert_same_rows(result_table, sql_table)


@pytest.mark.parametrize(
    "name",
    [
        "read_related_inferred",
        "read_inferred",
        "schema_type_census",
        "conform_timestamps",
    ],
)
def test_job_matches_sql_on_estate_data(spark, estate, name):
    assert_same_rows(
        JOBS[name](spark, estate.folder), run_sql(SQL[name], estate.folder)
    )


@pytest.mark.parametrize(
    "name",
    [
        "arrays_publish",
        "scan_resume_replay",
        "source_schema_probe",
        "source_typed_load",
    ],
)
def test_job_without_sql_matches_brute_force_on_estate_data(spark, estate, name):
    assert_same_rows(JOBS[name](spark, estate.folder), brute_force(name)(estate))


def test_only_approximate_jobs_lack_brute_force_reference():
    unchecked_modules = {
        JOBS[name].__module__ for name in JOBS if not brute_force(name)
    }
    assert unchecked_modules == {"twinframe.plans.estimates"}
    assert all(brute_force(name) for name in SQL)
