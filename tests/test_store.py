"""Tests for the versioned table store and scratch space."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_if, lit, md5, raise_error

from scorebox.operators.lookup import filter_by_keys
from scorebox.plans.upkeep import compact_batches, find_unreferenced_folders
from scorebox.sources import scratch
from scorebox.sources.store import ConcurrentWriteError, TableStore
from tests.compare import rows_of


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int").coalesce(
        1
    )


def test_commits_are_atomic_and_snapshots_are_isolated(store, pairs):
    with store.change() as txn:
        txn.put({"left": pairs(("a", 1)), "right": pairs(("a", 1))})
    snapshot = store.snapshot()
    with store.change() as txn:
        txn.put({"left": pairs(("a", 2))})
        assert rows_of(store.table("left")) == [("a", 1)]
        txn.put({"right": pairs(("a", 2))})
    assert rows_of(store.table("left")) == rows_of(store.table("right")) == [("a", 2)]
    assert (
        rows_of(snapshot.table("left"))
        == rows_of(snapshot.table("right"))
        == [("a", 1)]
    )


def test_failed_transaction_rolls_back(store, pairs):
    with store.change() as txn:
        txn.put({"left": pairs(("a", 1))})
    files_before = set(Path(store.root).rglob("*.parquet"))
    with pytest.raises(Exception, match="rain stopped play"), store.change() as txn:
        failing_df = pairs(("a", 2)).filter(raise_error("rain stopped play").isNull())
        txn.put({"left": pairs(("a", 2)), "right": failing_df})
    assert list(store.snapshot()) == ["left"]
    assert set(Path(store.root).rglob("*.parquet")) == files_before


def test_concurrent_write_rejects_later_commit(store, pairs):
    with pytest.raises(ConcurrentWriteError), store.change() as slow_txn:
        slow_txn.put({"table": pairs(("slow", 1))})
        with store.change() as quick_txn:
            quick_txn.put({"table": pairs(("quick", 1))})
    assert rows_of(store.table("table")) == [("quick", 1)]


def test_snapshot_returns_latest_version(store):
    for version in range(1, 20):
        with store.change() as txn:
            txn.notes["written as"] = version
        assert (store.snapshot().version, store.snapshot().notes) == (
            version,
            {"written as": version},
        )


def test_replace_supersedes_only_earlier_rows_with_matching_keys(
    spark, tmp_path, pairs
):
    store = TableStore(spark, str(tmp_path / "100% odd=name"))
    with store.change() as txn:
        txn.append("table", pairs(("a", 1), ("c", 1), ("c", 2), (None, 1)))
    with store.change() as txn:
        keys = pairs(("c", 0), (None, 0), ("e", 0)).select("key")
        before, after = txn.replace("table", keys, pairs(("c", 3), ("e", 3)))
        assert (rows_of(before), rows_of(after)) == (
            [(None, 1), ("c", 1), ("c", 2)],
            [("c", 3), ("e", 3)],
        )
        txn.append("table", pairs((None, 4)))
        txn.replace("table", keys.filter("key = 'e'"), pairs(("e", 5)))
    assert rows_of(store.table("table")) == [(None, 4), ("a", 1), ("c", 3), ("e", 5)]
    with store.change() as txn:
        txn.replace("table", pairs(("", 3)).select("value"), pairs())
    assert rows_of(store.table("table")) == [(None, 4), ("a", 1), ("e", 5)]


@pytest.mark.parametrize("size", [3_000, 30_000])
def test_upsert_write_volume_is_independent_of_table_size(spark, store, size):
    target_df = spark.range(size, numPartitions=8).select(
        md5(col("id").cast("string")).alias("key"), "id"
    )
    batch_df = target_df.filter("id < 300")
    with store.change() as txn:
        txn.put({"table": target_df.repartition(8)})
    with store.change() as txn:
        txn.replace(
            "table",
            batch_df.select("key"),
            batch_df.withColumn("id", lit(-1).cast("long")),
        )
    files = [file for folder in txn.written for file in Path(folder).glob("*.parquet")]
    assert sum(pq.read_metadata(file).num_rows for file in files) == 2 * 300
    assert tuple(
        store.table("table").agg(count("*"), count_if(col("id") < 0)).first()
    ) == (size, 300)
    assert not any(
        ".parquet" in manifest.read_text()
        for manifest in Path(store.root, "_versions").glob("*.json")
    )


def test_outlier_key_does_not_widen_lookup_to_full_scan(spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "log"))
    df = filter_by_keys(
        spark.read.parquet(str(tmp_path / "log")),
        spark.range(99_000, 99_500).union(spark.range(7, 8)),
    )
    assert df.count() == 501
    assert "(id >= 7) AND (id <= 7)" in re.sub(
        r"#\d+L", "", df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_compaction_preserves_rows_in_one_sorted_batch(spark, store, pairs):
    with store.change() as txn:
        txn.put({"empty": pairs()})
        txn.append("table", pairs(("c", 0), ("b", 0)))
        txn.replace("table", pairs(("b", 0)).select("key"), pairs(("a", 1)))
        compact_batches(txn)
    (file,) = store.table("table").inputFiles()
    assert pq.read_table(file, partitioning=None).to_pydict() == {
        "key": ["a", "c"],
        "value": [1, 0],
    }
    assert rows_of(store.table("empty")) == []


def test_unreferenced_folders_exclude_retained_versions_and_uncommitted_writes(
    store, pairs
):
    folders = []
    for value in range(3):
        with store.change() as txn:
            txn.put({"table": pairs(("a", value))})
            folders += txn.written
            assert find_unreferenced_folders(store, versions_kept=2) == []
    assert find_unreferenced_folders(store, versions_kept=2) == folders[:1]
    assert find_unreferenced_folders(store, versions_kept=1) == folders[:2]


def test_unknown_table_raises_key_error(store):
    with pytest.raises(KeyError, match="scoreboard"):
        store.table("scoreboard")


def test_workspace_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR_KEY, str(tmp_path))
    (tmp_path / "someone else's").touch()
    with scratch.Workspace(session) as workspace:
        assert workspace.materialize(session.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.rglob("*.parquet"))
    assert (tmp_path / "someone else's").exists()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch._get_app_scratch_folder.__wrapped__(spark.sparkContext, None)
