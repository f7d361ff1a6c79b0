"""Tests for stored tables and the shared scratch directory."""

from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.compare import assert_same_rows
from twinframe.ingest.ledger import Ledger
from twinframe.operators.keyed import newest
from twinframe.storage import MergedTable, StoredTable, save_step
from twinframe.storage.scratch import get_shared_dir


def test_writes_are_idempotent_per_version_and_old_versions_stay_readable(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "odd [name] 100%"))
    table.append(spark.range(1), -1)
    table.append(spark.range(1, 2), 10)
    table.append(spark.range(5, 6), 10)
    assert_same_rows(table.read(), [(0,), (1,)])
    table.replace(spark.range(7, 8))
    assert_same_rows(table.read(), [(7,)])
    assert_same_rows(table.read(as_of=9), [(0,)])
    assert len(table.obsolete_folders()) == 2


def test_uncommitted_write_is_never_visible(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    spark.range(9).write.parquet(str(tmp_path / "added_0_unfinished"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1), 0)
    assert_same_rows(table.read(), [(0,)])


def test_upserts_are_merged_before_and_after_compaction(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), lambda df: newest(df, ["id"], ["n"]), compact_after=2
    )
    for n in range(5):
        table.upsert(spark.range(n, n + 2).selectExpr("id", f"{n} AS n"), n)
    assert len(table.folders()) == 2
    assert_same_rows(table.read(), [(n, min(n, 4)) for n in range(6)])


def test_ledger_reads_only_matching_blocks_for_late_arriving_rows(spark, tmp_path):
    def make_ids_df(*values):
        return spark.sql(f"SELECT bigint(col) AS record_id FROM explode(array{values})")

    ledger = Ledger(spark, str(tmp_path))
    block_size = 2**26
    ledger.hold()
    for batch_id in range(50):
        ledger.add(
            make_ids_df(batch_id * block_size, batch_id * block_size + 63), batch_id
        )
    assert len(ledger.folders()) < 40

    batch = make_ids_df(-1, 0, 1, 49 * block_size + 63, 49 * block_size + 64)
    assert_same_rows(ledger.unseen(batch), [(-1,), (1,), (49 * block_size + 64,)])
    assert ledger.unseen(batch.filter("false")).isEmpty()
    files = ledger.blocks_of(batch).inputFiles()
    assert sorted(file.split("/")[-2] for file in files) == ["block=0", "block=49"]


def test_scratch_data_is_written_to_session_checkpoint_dir(spark):
    df = save_step(spark.range(5))
    assert df.count() == 5
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(urlsplit(checkpoint_dir).path in file for file in df.inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
