"""Tests for latest-per-key deduplication, its shuffle volume and joins on the latest records."""

import json
from datetime import UTC, datetime

import pytest

from tests.compare import assert_same_rows
from tests.odd_landing import write_landing
from tests.shuffles import shuffled_bytes, shuffled_rows
from twinframe.operators.keyed import newest
from twinframe.plans.graph import join_related


def records(*exported_docs):
    fetched_at = datetime(2024, 3, 4, tzinfo=UTC)
    return [
        (n, export_no, fetched_at, doc)
        for n, (export_no, doc) in enumerate(exported_docs)
    ]


def twin(twin_id, name):
    return json.dumps(
        {"$dtId": twin_id, "name": name, "$metadata": {"$model": "space"}}
    )


def link(source_id, relationship_id, target_id, name="isPartOf"):
    endpoints = {"$sourceId": source_id, "$targetId": target_id}
    return json.dumps(
        {**endpoints, "$relationshipId": relationship_id, "$relationshipName": name}
    )


def test_shuffles_required_columns_once_and_prunes_unused_columns(spark):
    df = spark.range(100).selectExpr(
        "string(id) AS key",
        "id AS version",
        "hex(id) AS needed",
        "md5(string(id)) AS unused",
    )
    latest_df = newest(df, ["key"], ["version"]).select("key", "needed")
    baseline_df = df.select("key", "version", "needed").repartition("key")
    assert shuffled_bytes(latest_df) == shuffled_bytes(baseline_df)


def test_each_task_shuffles_one_row_per_hot_key(spark):
    df = spark.range(0, 4_000, 1, 4).selectExpr("id % 2 AS key", "id")
    latest_df = newest(df, ["key"], ["id"])
    assert shuffled_rows(latest_df) == 4 * 2
    assert_same_rows(latest_df, [(0, 3_998), (1, 3_999)])


def test_null_keys_are_kept_and_nulls_sort_lowest(spark):
    df = spark.createDataFrame(
        [
            (1, 9, "late row of an old export", "a"),
            *[(2, 1, None, "a")] * 2,
            (None, 9, "no export", "b"),
            (1, None, "no number", "b"),
            (1, 0, "kept", "b"),
            (None, None, "alone", "c"),
            (1, 1, "older", None),
            (1, 2, "newer", None),
        ],
        "export_no INT, n INT, `odd.name` STRING, key STRING",
    )
    latest_df = newest(df, ["key"], ["export_no", "n"])
    assert latest_df.columns == ["key", "export_no", "n", "odd.name"]
    assert_same_rows(
        latest_df,
        [
            ("a", 2, 1, None),
            ("b", 1, 0, "kept"),
            ("c", None, None, "alone"),
            (None, 1, 2, "newer"),
        ],
    )
    assert newest(df.limit(0), ["key"], ["n"]).isEmpty()


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_joins_only_latest_records(spark, tmp_path, copies):
    # The malformed documents are synthetic test data.
    twins = records(
        (2, twin("room", "Room")),
        (1, twin("room", "Old room")),
        (1, twin("zone", "Old zone")),
        (1, twin("zone", None)),
        (3, twin("room", "Cut off")[:-1]),
        (3, twin(None, "No id")),
        (3, None),
    )
    links = records(
        (2, link("room", "renamed", "zone", "feeds")),
        (1, link("room", "renamed", "zone")),
        (1, link("room", "kept", "zone", "feeds")),
        (2, link("room", "kept", "zone")),
        (1, link("room", "loosened", "zone")),
        (2, link("room", "loosened", None)),
        (1, link("room", "dangling", "Zone")),
        (1, link("zone", "loop", "zone")),
        (1, link("room", None, "zone")),
        (1, link(None, "kept", "zone")),
        (3, None),
    )
    tables = {"twin_records": twins * copies, "relationship_records": links * copies}
    expected = [
        ("room", "kept", "zone", "space", "Room", "space", None),
        ("zone", "loop", "zone", "space", None, "space", None),
    ]
    joined_df = join_related(spark, write_landing(tmp_path, tables))
    assert_same_rows(joined_df, expected if copies else [])
