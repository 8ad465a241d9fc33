"""Tests for atomic commits, incrementally written tables and scratch storage."""

import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from shelfscope.storage import filesystem, scratch
from shelfscope.storage.commits import CommitFolder, ConcurrentWriteError
from shelfscope.storage.sinks import superseded, table_sink
from shelfscope.storage.tables import AppendTable, UpsertTable, OverwriteTable
from tests.helpers import (
    read_published_table,
    settings,
    stop_at_call,
    collect_sorted_tuples,
)


def make_failing_df(spark):
    return spark.range(100).withColumn(
        "id", when(col("id") < 99, col("id")).otherwise(raise_error("stopped"))
    )


def test_table_sink_overwrites_output_only_on_success(spark, output):
    first_df = table_sink(spark.range(3), output)
    table_sink(spark.range(5), output)
    with pytest.raises(Exception, match="stopped"):
        table_sink(make_failing_df(spark), output)
    assert read_published_table(spark, output).count() == 5
    assert first_df.count() == 3


def test_files_without_commit_marker_are_ignored(spark, output):
    def write_then_interrupt(path):
        spark.range(3).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        CommitFolder(spark, output).commit(write_then_interrupt, "first")
    table = AppendTable(spark, output, "id bigint")
    assert table.read().count() == 0
    table.append(spark.range(2), "first")
    assert table.append(spark.range(9), "first").count() == 2
    table.append(spark.range(1), "second")
    assert collect_sorted_tuples(table.read()) == [(0,), (0,), (1,)]


def test_commit_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError, match="label"):
        CommitFolder(spark, output).commit(print, "../elsewhere")


def test_overwrite_table_ignores_replayed_batch(spark, output):
    table = OverwriteTable(spark, output, "id bigint")
    for row_count, batch_id in [(1, "a"), (2, "b"), (1, "a")]:
        table.replace(spark.range(row_count), batch_id)
    assert table.read().count() == 2


def test_upserts_are_correct_after_compaction_and_replays(spark, output):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        spark, output, "id bigint, n bigint", sum_by_id, compact_after=2
    )
    for row_count in [1, 2, 3, 1, 4, 3, 5, 6]:
        table.merge(spark.range(row_count).withColumn("n", lit(1)), f"size_{row_count}")
    assert collect_sorted_tuples(table.read()) == [(key, 6 - key) for key in range(6)]
    assert collect_sorted_tuples(table.read(spark.range(4, 9))) == [(4, 2), (5, 1)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    checkpoint_dirs = []
    local_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=local_context))
    ] == checkpoint_dirs
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )


def test_compaction_skips_older_and_larger_commits(spark, output):
    table = UpsertTable(
        spark, output, "id bigint", lambda df: df.distinct(), compact_after=2
    )
    for batch_id in range(7):
        table.merge(spark.range(batch_id, batch_id + 1), f"batch_{batch_id}")
    row_counts = [
        spark.read.parquet(commit.path).count()
        for commit in CommitFolder(spark, output).commits()
    ]
    assert row_counts == [1, 2, 1, 4, 1, 2, 1] and collect_sorted_tuples(
        table.read()
    ) == [(key,) for key in range(7)]


def test_scratch_manager_deletes_all_but_latest_table(spark):
    manager = scratch.ScratchTableManager()
    files = [
        urlparse(manager.store(spark.range(3)).inputFiles()[0]).path for _ in range(3)
    ]
    manager.free_all_but_last()
    assert [Path(file).exists() for file in files] == [False, False, True]


def test_only_one_concurrent_writer_commits(spark, output):
    write_barrier = threading.Barrier(4, timeout=60)
    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(
                CommitFolder(spark, output).commit, lambda path: write_barrier.wait()
            )
            for _ in range(4)
        ]
    assert (
        sum(isinstance(future.exception(), ConcurrentWriteError) for future in futures)
        == 3
    )
    assert CommitFolder(spark, output).commits() == [
        future.result() for future in futures if not future.exception()
    ]


def test_writer_crash_after_claim_does_not_block_later_commits(spark, output):
    table = UpsertTable(
        spark, output, "id bigint", lambda df: df.distinct(), compact_after=2
    )
    for batch_id in range(4):
        if batch_id in (1, 2):
            with stop_at_call(filesystem, "claim", 1, after=True):
                table.merge(spark.range(99, 100), "stopped")
        table.merge(spark.range(batch_id, batch_id + 1), f"batch_{batch_id}")
        assert collect_sorted_tuples(table.read()) == [
            (key,) for key in range(batch_id + 1)
        ]


def test_retained_versions_are_readable_after_deleting_superseded_versions(
    spark, output
):
    table_sink(spark.range(1), output)
    with pytest.raises(Exception, match="stopped"):
        table_sink(make_failing_df(spark), output)
    previous_df = table_sink(spark.range(2), output)
    _ = table_sink(spark.range(3), output)
    superseded_paths = superseded(spark, output, keep=2)
    assert [Path(path).name[:6] for path in superseded_paths] == ["000001", "000002"]
    for path in superseded_paths:
        shutil.rmtree(path)
    assert (
        previous_df.count(),
        read_published_table(spark, output).count(),
        superseded(spark, output, keep=2),
    ) == (2, 3, [])


def test_append_table_batches_are_never_superseded(spark, output):
    for _ in range(3):
        AppendTable(spark, output, "id bigint").append(spark.range(1))
    assert superseded(spark, output, keep=1) == []


def test_cleanup_deletes_superseded_data_from_current_run_only(
    spark, output, monkeypatch
):
    monkeypatch.setattr("shelfscope.storage.tables.GRACE_BATCHES", 1)
    for batch_ids in ([0], [1, 2, 3, 4]):
        upsert_table = UpsertTable(
            spark,
            f"{output}/keyed",
            "id bigint",
            lambda df: df.distinct(),
            compact_after=2,
        )
        overwrite_table = OverwriteTable(spark, f"{output}/replaced", "id bigint")
        for batch_id in batch_ids:
            upsert_table.merge(spark.range(batch_id, batch_id + 1), f"batch_{batch_id}")
            overwrite_table.replace(spark.range(batch_id), f"batch_{batch_id}")
    for table_name in ("keyed", "replaced"):
        commits = CommitFolder(spark, f"{output}/{table_name}").commits()
        assert [commit.number for commit in commits if Path(commit.path).exists()] == [
            1,
            4,
            5,
        ]
    assert (upsert_table.read().count(), overwrite_table.read().count()) == (5, 4)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_file = urlparse(scratch.materialize(outer_df).inputFiles()[0]).path
    assert not Path(scoped_file).exists() and outer_df.count() == 3
