"""Data skew tests: a hot key with a third of all rows must be split across tasks."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tests.compare import assert_same_rows
from twinframe.operators.keyed import assign_range_blocks, lookup
from twinframe.operators.pages import with_record_offsets
from twinframe.operators.readings import join_location_as_of
from twinframe.plans import twins


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.fixture
def as_on_a_cluster(settings):
    """Simulate a cluster with many partitions, low skew thresholds and auto-broadcast disabled."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_triggers_skew_join_unlike_plain_join(spark, how):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS v"
    )
    lookup_df = (
        spark.range(30_000)
        .groupBy(expr("id DIV 2").alias("key"))
        .count()
        .filter("count > 1")
    )

    def get_plan(joined_df):
        return final_plan(
            joined_df.groupBy("key").agg(F.max(struct("*")).alias("v")).agg(F.min("v"))
        )

    assert "skew=true" in get_plan(lookup(skewed_df, lookup_df, ["key"], how))
    assert "skew=true" not in get_plan(skewed_df.join(lookup_df, "key", how))


def test_lookup_matches_integers_of_different_widths(spark):
    assert (
        lookup(
            spark.range(3), spark.range(2).selectExpr("int(id) AS id"), ["id"]
        ).count()
        == 2
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_range_blocks_are_balanced_when_all_rows_share_key_and_time(spark):
    df = spark.range(8_000).selectExpr("'hot' AS key", "0 AS time", "id")
    block_sizes_df = (
        assign_range_blocks(df, "key", ["time", "id"]).groupBy("block").count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) < 500


def test_record_offsets_accumulate_across_blocks(spark):
    pages_df = spark.range(100).filter("id NOT BETWEEN 20 AND 39")
    index_df = pages_df.selectExpr(
        "id % 2 AS scan_id", "id DIV 2 AS page_no", "id % 7 AS n_records"
    )
    expected = []
    for scan_id in (0, 1):
        page_ids = [n for n in range(scan_id, 100, 2) if not 20 <= n <= 39]
        offsets = accumulate((n % 7 for n in page_ids), initial=0)
        expected += [
            (scan_id, n // 2, n % 7, offset) for n, offset in zip(page_ids, offsets)
        ]
    assert_same_rows(with_record_offsets(index_df, pages_per_block=4), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_as_of_join_forward_fills_blocks_without_sightings(spark):
    readings_df = spark.range(900).selectExpr(
        "id AS record_id",
        "if(id < 850, 'hot', 'other') AS twin_id",
        "timestamp_seconds(id) AS observed_at",
    )
    sightings_df = spark.range(100, 900, 600).selectExpr(
        "id AS record_id",
        "'hot' AS twin_id",
        "string(id) AS room_id",
        "timestamp_seconds(id) AS seen_at",
    )
    expected_rooms = [None] * 100 + ["100"] * 600 + ["700"] * 150 + [None] * 50
    assert_same_rows(
        join_location_as_of(readings_df, sightings_df).select("record_id", "room_id"),
        enumerate(expected_rooms),
    )


def test_filter_by_id_parses_once_and_pushes_down_predicate(spark, odd):
    plan = final_plan(twins.filter_by_id(spark, odd.folder, ["room-main"]))
    assert plan.count("parseJson") == 1
    assert "StringContains(doc,room-main)" in plan
