"""Tests for JSON parsing, type inference, timestamps and shapes. Malformed JSON is synthetic."""

import json
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import documents as plain
from tests.compare import assert_same_rows, collect_rows
from tests.odd_landing import EDGE_CASE_KEYS, EDGE_CASE_VALUES
from twinframe.functions import parse_timestamp, read_at, string_at
from twinframe.functions.pointers import child_path, split_path
from twinframe.functions.shapes import normalize_to_shape
from twinframe.operators.documents import distinct_shapes, get_first_documents
from twinframe.operators.flatten import flatten

DATE_TIMES = {
    "2023-06-18T12:47:55.1763289Z": (2023, 6, 18, 12, 47, 55, 176328),
    "2023-06-18T12:47:55.999999999": (2023, 6, 18, 12, 47, 55, 999999),
    "2023-06-18t12:47:55z": (2023, 6, 18, 12, 47, 55),
    "2023-06-18T12:47": (2023, 6, 18, 12, 47),
    "2023-06-18T12:47Z": (2023, 6, 18, 12, 47),
    "2023-06-18T12:47+05:30": (2023, 6, 18, 7, 17),
    "2023-06-18T12:47:55-01:02:03": (2023, 6, 18, 13, 49, 58),
    "2023-06-18T12:47:55+05:00[Europe/Paris]": (2023, 6, 18, 7, 47, 55),
    "2023-06-18T18:00+18:00": (2023, 6, 18),
    "2024-02-29T00:00:00Z": (2024, 2, 29),
    "1969-12-31T23:59:59.5": (1969, 12, 31, 23, 59, 59, 500000),
    "0001-01-01T00:00:00Z": (1, 1, 1),
}
INVALID_DATE_TIMES = [
    *("2023", "2023-06-18", "2023-06-18 12:47:55", "2023-06-18T12", "2023-6-18T12:47"),
    *(
        "2023-02-29T00:00Z",
        "2023-06-31T00:00Z",
        "2023-06-18T24:00Z",
        "2023-06-18T12:47:60Z",
    ),
    *("2023-06-18T12:47+0100", "2023-06-18T12:47+18:01", "2023-06-18T12:47[UTC]"),
    *(
        "2023-06-18T12:47:55.Z",
        "2023-06-18T12:47:55.1234567890Z",
        "2023-06-18T12:47.5Z",
    ),
    *(" 2023-06-18T12:47Z", "2023-06-18T12:47Z\n", "٢٠٢٣-06-18T12:47Z", ""),
]

KEYS = st.sampled_from(["a", "b", 'a":1', *EDGE_CASE_KEYS])
SCALARS = st.one_of(
    st.sampled_from([*EDGE_CASE_VALUES, *DATE_TIMES, *INVALID_DATE_TIMES]),
    st.text('a1:,"\\{} ', max_size=6),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
)
VALUES = st.recursive(
    SCALARS, lambda v: st.lists(v) | st.dictionaries(KEYS, v), max_leaves=5
)


@st.composite
def json_texts(draw):
    """Generate valid JSON, or JSON with one character inserted or removed."""
    separators = draw(st.sampled_from([(",", ":"), (", ", ": ")]))
    text = json.dumps(
        draw(st.dictionaries(KEYS, VALUES, max_size=4)), separators=separators
    )
    if "\\ud" in text or draw(st.booleans()):
        return text
    index = draw(st.integers(0, len(text)))
    inserted = draw(st.sampled_from(["", *'"\\:,{}]0\t']))
    return text[:index] + inserted + text[index + (not inserted) :]


def paths_and_kinds(text):
    document = plain.parse(text)
    return None if document is None else {entry[:2] for entry in plain.walk(document)}


def test_parses_only_a_single_strict_json_object(documents):
    valid = ["{}", ' {"a": {"b": 1}, "A": 2}\n']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "7",
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        "{},{}",
        "{}]",
    ]
    invalid += [
        '{"a":NaN}',
        "{'a':1}",
        '{"a":01}',
        '{"a":1,}',
        '{"a":[{"b":1,"\\u0062":2}]}',
    ]
    valid_df = documents(*valid, *invalid).filter("document IS NOT NULL").select("doc")
    assert_same_rows(valid_df, [(text,) for text in valid])


def test_parse_timestamp(spark):
    df = spark.createDataFrame(pa.table({"text": [*DATE_TIMES, *INVALID_DATE_TIMES]}))
    expected = {
        text: datetime(*parts, tzinfo=UTC) for text, parts in DATE_TIMES.items()
    }
    parsed = dict(collect_rows(df.select("text", parse_timestamp("text"))))
    assert parsed == expected | dict.fromkeys(INVALID_DATE_TIMES)


def test_reads_keys_with_special_characters(documents):
    keys = [*EDGE_CASE_KEYS, " a", "a?", "[0]", "*", "%_", "\n", "\\u0041"]
    columns = [
        string_at(child_path("/in", key)).alias(f"c{n}") for n, key in enumerate(keys)
    ]
    df = documents(json.dumps({"in": {key: key for key in keys}}))
    assert collect_rows(df.select(*columns)) == [tuple(keys)]


def test_rejects_invalid_paths_and_types(spark):
    with pytest.raises(ValueError, match="starts with '/'"):
        split_path("address.town")
    with pytest.raises(ValueError, match="Unknown kind"):
        read_at("/a", "integer")


def test_flatten_has_no_depth_limit(documents):
    depth = 120
    flat_df = flatten(documents('{"k":' * depth + "true" + "}" * depth)).select(
        "path", "kind"
    )
    objects = [("/k" * level, "object") for level in range(1, depth)]
    assert_same_rows(flat_df, [*objects, ("/k" * depth, "boolean")])


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(json_texts(), min_size=15, max_size=15))
def test_flatten_matches_reference_traversal(documents, texts):
    flat_df = flatten(documents(*texts), ["record_id"]).select(
        "record_id", "path", "kind"
    )
    expected = [
        (n, *pair)
        for n, text in enumerate(texts)
        for pair in paths_and_kinds(text) or ()
    ]
    assert_same_rows(flat_df, expected)


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(st.lists(json_texts(), min_size=15, max_size=15))
def test_shape_normalization_preserves_paths_types_and_validity(spark, texts):
    df = spark.createDataFrame(pa.table({"doc": texts}))
    for text, shape in collect_rows(df.select("doc", normalize_to_shape("doc"))):
        assert paths_and_kinds(shape) == paths_and_kinds(text)


def test_records_that_differ_in_values_share_a_shape(documents):
    texts = [
        json.dumps(
            {"id": f'{n}a"', "at": f"2024-03-{n:02}T10:00Z", "data": {"co2": n / 3}}
        )
        for n in range(1, 32)
    ]
    records = documents(*texts).drop("document")
    assert_same_rows(
        distinct_shapes(records.union(records)).drop("document"), [(31, 0)]
    )


def test_get_first_documents_skips_malformed_records(documents):
    records = documents("{}", *["{"] * 50, "{}", "{}").drop("document")
    assert_same_rows(
        get_first_documents(records, 2).select("record_id", "row_no"), [(0, 1), (51, 2)]
    )
