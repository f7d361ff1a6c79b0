"""Tests for property change detection between exports, including its shuffle volume."""

import json

import pytest

from tests.compare import assert_same_rows
from tests.shuffles import shuffled_bytes, shuffled_rows
from twinframe.operators.twins import detect_property_changes


@pytest.fixture
def changes(spark):
    """Return a function that detects property changes in `(record_id, export_no, doc)` rows."""
    schema = "record_id BIGINT, export_no INT, doc STRING"
    return lambda rows: detect_property_changes(spark.createDataFrame(rows, schema))


def test_only_properties_are_shuffled(changes):
    def make_exports(**system_fields):
        twin = {
            "$dtId": "room",
            **{f"${key}": value for key, value in system_fields.items()},
        }
        return [(n, n, json.dumps({**twin, "area": n})) for n in range(3)]

    rows_with_metadata = make_exports(
        etag="e" * 100, metadata={"area": {"note": "n" * 1_000}}
    )
    assert shuffled_bytes(changes(rows_with_metadata)) == shuffled_bytes(
        changes(make_exports())
    )


def test_hot_key_is_deduplicated_before_shuffle(spark):
    records_df = spark.range(0, 4_000, 1, 4).selectExpr(
        "id AS record_id",
        "int(id % 2) AS export_no",
        "to_json(named_struct('$dtId', 'hot', 'count', id)) AS doc",
    )
    changes_df = detect_property_changes(records_df)
    assert shuffled_rows(changes_df) <= 4 * 2 + 2
    assert_same_rows(changes_df, [("hot", 1, "/count", "changed", "double", "double")])


def test_comparison_preserves_value_type_and_precision(changes):
    cases = [
        ("1e400", '"Infinity"', ("/v", "retyped", "double", "string")),
        (
            '{"a": "-Infinity"}',
            '{"a": -1e400}',
            ("/v/a", "retyped", "string", "double"),
        ),
        ("1", "1e400", ("/v", "changed", "double", "double")),
        ("0.3", "0.30000000000000004", ("/v", "changed", "double", "double")),
        ("null", '"null"', ("/v", "retyped", "null", "string")),
        ("{}", '{"$inner": null}', ("/v/$inner", "added", None, "null")),
        (r'{"\"/~": []}', "{}", ('/v/"~1~0', "removed", "array", None)),
        ("1e400", "2e400", None),
        ("-0e0", "0", None),
        ("1.10", "11e-1", None),
        ("9007199254740993", "9007199254740992.0", None),
        (r'"é\n"', r'"é\u000a"', None),
        ('"2024-03-04T00:00Z"', '"2024-03-04T01:00:00+01:00"', None),
    ]
    rows = [
        (2 * n + export_no, export_no, f'{{"$dtId": "{n}", "v": {case[export_no]}}}')
        for n, case in enumerate(cases)
        for export_no in (0, 1)
    ]
    expected = [
        (str(n), 1, *change) for n, (_, _, change) in enumerate(cases) if change
    ]
    assert_same_rows(changes(rows), expected)


def test_ignores_duplicates_and_records_without_id(changes):
    # The malformed documents are synthetic test data.
    rows = [
        (1, 1, '{"$dtId": "a"}'),
        (2, 2, '{"$dtId": "a", "replaced": 1}'),
        *[(3, 2, r'{"$dtId": "a", "": null, "$etag": "x"}')] * 2,
        (4, 2, '{"$dtId": "a", "cut": '),
        (5, 2, '{"$dtId": "a", "followed": 1} {}'),
        (6, 3, None),
        (7, 3, ""),
        (8, 3, '{"$dtId": null, "area": 1}'),
        (9, 4, '{"area": 2}'),
        (10, 5, '{"$dtId": "a"}'),
    ]
    expected = [
        ("a", 2, "/", "added", None, "null"),
        ("a", 5, "/", "removed", "null", None),
    ]
    assert_same_rows(changes(rows), expected)
    assert_same_rows(changes([]), [])
