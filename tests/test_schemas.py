"""Tests for schema inference and for conforming documents to a schema."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.brute_force import documents as plain
from tests.compare import assert_same_rows
from tests.odd_landing import START, write_landing
from twinframe import SchemaError, conform, infer_schema, load_schema, type_census
from twinframe.graph.links import LINK_KEY
from twinframe.operators.documents import distinct_documents
from twinframe.operators.fields import cells
from twinframe.operators.inference import (
    collect_type_counts,
    resolve_type_conflicts,
    union_documents,
)
from twinframe.operators.profiles import build_loss_report
from twinframe.operators.schemas import (
    Field,
    extend_schema,
    iter_fields,
    to_parquet_schema,
)
from twinframe.plans import schemas as jobs
from twinframe.plans.typed import typed_pairs, typed_twins
from twinframe.sources.landing import read_table

MIXED_SCHEMA_DOCS = (
    '{"$dtId": "a", "dt": {"data": {"level": 20.5}}}',
    '{"$dtId": "b", "dt": {"data": {"flow": 3, "state": "OPEN"}}}',
    '{"$dtId": "c", "dt": {"data": {"level": 1, "flow": 4.5, "state": 70}}}',
    '{"$dtId": "d", "dt": {"data": {"state": 80}}}',
)


def typed(docs_df, schema):
    typed_df = (
        conform(docs_df, schema, ["record_id"]).orderBy("record_id").drop("record_id")
    )
    return typed_df.toArrow().to_pylist()


def test_infers_spark_type_for_each_value_type(documents):
    df = documents(
        '{"a": "x", "b": "2024-01-02T03:04:05Z", "c": 7, "d": 0.5, "e": {"f": true}}'
    )
    schema = infer_schema(df)
    assert schema.simpleString() == (
        "struct<a:string,b:timestamp,c:double,d:double,e:struct<f:boolean>>"
    )
    assert schema == schema.toNullable()
    timestamp = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)
    assert typed(df, schema) == [
        {"a": "x", "b": timestamp, "c": 7.0, "d": 0.5, "e": {"f": True}}
    ]


def test_type_conflict_adds_one_sibling_column_regardless_of_record_count(documents):
    df = documents(*MIXED_SCHEMA_DOCS)
    assert [row["dt"]["data"] for row in typed(df, infer_schema(df))] == [
        {"level": 20.5, "flow": None, "state": None, "state__1": None},
        {"level": None, "flow": 3.0, "state": "OPEN", "state__1": None},
        {"level": 1.0, "flow": 4.5, "state": None, "state__1": 70.0},
        {"level": None, "flow": None, "state": None, "state__1": 80.0},
    ]


def test_inferred_schema_depends_on_sample_but_not_partitioning(documents):
    df = documents(*MIXED_SCHEMA_DOCS)
    assert infer_schema(df.repartition(5), sample=None) == infer_schema(df)
    assert "state__1" not in infer_schema(df.repartition(5), sample=2).simpleString()


def test_inference_rejects_empty_input_but_accepts_empty_objects(documents):
    with pytest.raises(SchemaError, match="no records"):
        infer_schema(documents())
    assert infer_schema(documents("{}")) == StructType()


def test_arrays_and_nulls_are_skipped_kept_or_rejected(documents):
    df = documents('{"a": null, "b": [1], "c": null}', '{"c": 1}')
    assert infer_schema(df).simpleString() == "struct<c:double>"
    full_schema = infer_schema(df, unsupported="keep")
    assert full_schema.simpleString() == "struct<a:string,b:variant,c:double>"
    assert_same_rows(
        conform(df, full_schema).selectExpr("to_json(b) AS b"), [("[1]",), (None,)]
    )
    with pytest.raises(SchemaError, match="null at /a"):
        infer_schema(df, unsupported="fail")


def test_sibling_columns_do_not_collide_with_source_keys(documents):
    df = documents(
        '{"$x": "a"}', '{"$x": 1}', '{"$x": true, "$x__1": 5, "$x__3": null}'
    )
    schema = infer_schema(df)
    assert typed(df, schema)[2] == {
        "$x": None,
        "$x__2": None,
        "$x__4": True,
        "$x__1": 5.0,
    }
    names_df = resolve_type_conflicts(type_census(df)).select("sibling", "column_name")
    assert_same_rows(names_df, [(0, "$x"), (1, "$x__2"), (2, "$x__4")])


def test_ambiguous_column_names_get_suffix():
    fields = [Field(path, "string") for path in ("/name", "/Name", "/POS", "/")]
    schema = extend_schema(StructType(), fields, reserved=["pos"])
    assert schema.names == ["name", "Name__1", "POS__1", "__1"]
    assert [field.path for field in iter_fields(schema)] == [
        field.path for field in fields
    ]


def test_schema_evolution_preserves_existing_columns():
    base_schema = to_parquet_schema(
        extend_schema(StructType(), [Field("/a", "object"), Field("/a", "double")])
    )
    evolved_schema = extend_schema(
        base_schema, [Field("/a__1", "string"), Field("/a/_empty", "boolean")]
    )
    assert evolved_schema.simpleString() == (
        "struct<a:struct<_empty:boolean,_empty__1:boolean>,a__1:double,a__1__1:string>"
    )


def test_collect_type_counts_raises_above_max_fields(documents):
    wide_df = documents(json.dumps({f"id{n}": n for n in range(20)}))
    with pytest.raises(SchemaError, match="more than 10 fields"):
        collect_type_counts(type_census(wide_df), max_fields=10)
    assert len(infer_schema(wide_df, max_fields=20)) == 20


def test_null_only_keys_and_declared_variants_do_not_widen_schema(spark, tmp_path):
    null_fields = dict.fromkeys(f"key{n}" for n in range(10_001))
    twin = {"$dtId": "a", **null_fields, "by_id": dict.fromkeys(null_fields, 1)}
    link = {
        "$sourceId": "a",
        "$relationshipId": "r",
        "$targetId": "a",
        "$relationshipName": "is",
    }
    tables = {
        "twin_records": [(1, 1, START, json.dumps(twin))],
        "relationship_records": [(1, 1, START, json.dumps(link))],
    }
    pairs_df = typed_pairs(
        spark, write_landing(tmp_path, tables), "is", declared="by_id VARIANT"
    )
    assert pairs_df.select("source.*").columns == ["by_id", "$dtId"]
    assert len(pairs_df.first().target.by_id.toPython()) == 10_001


@pytest.mark.parametrize("alias", ["dt", "room"])
def test_typed_pairs_include_all_twin_fields(spark, odd, alias):
    links = odd.resolved("locatedIn")
    endpoints = {
        link.key: odd.twins[link.source if alias == "dt" else link.target]
        for link in links
    }
    schema = plain.infer(
        twin.json for twin in sorted(endpoints.values(), key=lambda t: t.record_id)
    )
    assert ("/$metadata/name/lastUpdateTime", "timestamp") in schema
    expected = [
        (*key, *cell)
        for key in endpoints
        for cell in plain.cells(endpoints[key].json, schema)
    ]
    pairs_df = typed_pairs(spark, odd.folder, "locatedIn", ["dt", "room"])
    assert_same_rows(
        cells(pairs_df.select(*LINK_KEY, f"{alias}.*"), LINK_KEY), expected
    )


def test_models_are_unioned_before_schema_inference(documents):
    union_df = union_documents(
        documents('{"size": "L"}'), documents('{"size": 4, "on": true}')
    )
    schema = infer_schema(union_df, ["input_no", "record_id"])
    assert_same_rows(conform(union_df, schema), [("L", None, None), (None, True, 4.0)])


def test_conform_returns_exact_target_schema(documents):
    df = documents(*MIXED_SCHEMA_DOCS)
    schema = infer_schema(df)
    assert conform(df, schema).schema == schema


def test_conform_distinguishes_empty_and_missing_objects(documents):
    df = documents('{"a": {}}', '{"a": 1}', '{"A": {"b": 1}}', '{"a": [{"b": 1}]}')
    assert [row["a"] for row in typed(df, "a STRUCT<b DOUBLE>")] == [
        {"b": None},
        *[None] * 3,
    ]


def test_integer_and_decimal_columns_accept_only_representable_numbers(documents):
    df = documents(
        *(f'{{"n": {value}}}' for value in (2**53 + 1, 2.5, "3.0", '"4"', "true"))
    )
    rows = typed(df, "n BIGINT, n__1 INT, n__2 DECIMAL(3,1)")
    assert [tuple(row.values()) for row in rows] == [
        (2**53 + 1, None, None),
        (None, None, Decimal("2.5")),
        (3, 3, Decimal("3.0")),
        (None, None, None),
        (None, None, None),
    ]


def test_conform_rejects_unsupported_column_type(documents):
    with pytest.raises(TypeError, match="'day' has type date"):
        conform(documents("{}"), "inner STRUCT<day DATE>")


def test_schema_inferred_from_all_records_is_lossless(spark, odd):
    records_df = read_table(spark, odd.folder, "twin_records")
    schema = infer_schema(
        distinct_documents(records_df), sample=None, unsupported="keep"
    )
    assert build_loss_report(records_df, schema).isEmpty()


@pytest.mark.parametrize("job", [jobs.schema_sampled, jobs.schema_merge_nested])
def test_saved_schema_matches_reported_fields(spark, odd, tmp_path, job):
    path = str(tmp_path / "schema.json")
    report_df = job(spark, odd.folder, schema_file=path).select("path", "kind")
    assert_same_rows(
        report_df, [field[:2] for field in iter_fields(load_schema(spark, path))]
    )


def test_twins_of_all_models_share_one_typed_table(spark, odd):
    twins = sorted(odd.twins.values(), key=lambda twin: twin.record_id)
    schema = plain.infer(twin.json for twin in twins)
    expected = [
        (twin.id, *cell) for twin in twins for cell in plain.cells(twin.json, schema)
    ]
    assert_same_rows(cells(typed_twins(spark, odd.folder), ["twin_id"]), expected)
