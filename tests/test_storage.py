"""Test versioned and upsert tables, keyed text files and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from answerpace.session import session_settings
from answerpace.sources import files, scratch
from answerpace.sources.delimited import sink_keyed_text
from answerpace.sources.stores import UpsertTable, VersionedTable
from tests.sites import frame, collect_rows, sorted_rows


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(1))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "stop here").isNull()
    )
    with pytest.raises(Exception, match="stop here"):
        table.write(failing_df)
    assert collect_rows(table.read_latest()) == [(0,)]

    table.write(spark.range(2))
    table.write(spark.range(50), version=1)
    assert table.versions() == [0, 1]
    assert [
        df.count()
        for df in (table.read_before(1), table.read_latest(), table.read_all())
    ] == [1, 2, 3]


def test_reading_table_without_versions_requires_schema(spark, tmp_path):
    assert (
        VersionedTable(spark, str(tmp_path), "id bigint").read_latest().collect() == []
    )
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read_latest()


def test_version_listing_spans_directories_and_skips_uncommitted_ones(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    versions_per_dir = VersionedTable.SHELF_SIZE
    versions = [
        3,
        versions_per_dir - 1,
        versions_per_dir,
        2 * versions_per_dir + 1,
        10 * versions_per_dir,
    ]
    for version in versions:
        table.write(spark.range(version, version + 1, numPartitions=1), version)
    (tmp_path / "shelves" / "11").mkdir()

    assert table.versions() == versions
    assert table.versions(
        after=versions_per_dir - 1, up_to=2 * versions_per_dir + 1
    ) == [versions_per_dir, 2 * versions_per_dir + 1]
    assert [table.latest(), table.latest(2 * versions_per_dir), table.latest(2)] == [
        10 * versions_per_dir,
        versions_per_dir,
        -1,
    ]
    assert collect_rows(table.read_before(versions_per_dir)) == [
        (versions_per_dir - 1,)
    ]
    assert sorted(collect_rows(table.read_all())) == [
        (version,) for version in versions
    ]


def test_upsert_does_not_list_commit_markers_of_old_batches(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    df = spark.range(1).withColumn("value", F.col("id"))
    last_batch_id = 4 * VersionedTable.SHELF_SIZE
    for batch_id in (0, VersionedTable.SHELF_SIZE, last_batch_id):
        table.upsert(df, batch_id)

    list_names_spy = Mock(wraps=files.list_names)
    monkeypatch.setattr(files, "list_names", list_names_spy)
    table.upsert(df.withColumn("value", F.col("id") + 7), last_batch_id + 1)
    assert collect_rows(table.read()) == [(0, 7)]
    listed_dirs = [Path(call.args[1]) for call in list_names_spy.call_args_list]
    assert {path.parent.name for path in listed_dirs if path.name == "_complete"} == {
        "4"
    }


def test_upserts_are_correct_after_replays_and_compaction(spark, tmp_path):
    schema = "key string, value bigint"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    batches = [
        [("a", 0, False), (None, 0, False)],
        [("b", 1, False)],
        [("a", 2, True), (None, 2, False)],
        [("b", 3, True)],
        [("a", 4, False)],
        [("c", 5, False)],
    ]
    for batch_id in [0, 1, 2, 2, 3, 1, 4, 5]:
        table.upsert(
            frame(spark, f"{schema}, {UpsertTable.REMOVED} boolean", batches[batch_id]),
            batch_id,
        )

    assert sorted_rows(table.read()) == [(None, 2), ("a", 4), ("c", 5)]
    assert sorted_rows(table.read(as_of=1)) == [(None, 0), ("a", 0), ("b", 1)]
    assert sorted_rows(table.read(as_of=3)) == [(None, 2)]
    assert collect_rows(
        table.read(matching=frame(spark, "key string", [("a",), ("b",)]))
    ) == [("a", 4)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_keyed_text_sink_writes_one_line_per_duplicate(spark, tmp_path):
    rows = [(1, "a", 1), (2, "b", 65_536), (2, "c", 140_000)]
    collapsed_df = frame(spark, "key bigint, value string, copies bigint", rows)
    sink_keyed_text(collapsed_df, "key", ["value"], str(tmp_path / "keyed"), parts=2)
    text = "".join(part.read_text() for part in tmp_path.glob("keyed/part-*"))
    assert Counter(text.splitlines()) == {"1\ta": 1, "2\tb": 65_536, "2\tc": 140_000}


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "someone else's").mkdir()
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with scratch.own_scratch(spark):
                materialized_df = scratch.materialize(spark.range(3))
                assert (
                    tmp_path
                    in Path(urlparse(materialized_df.inputFiles()[0]).path).parents
                )
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_iteration_state_table_keeps_only_latest_state(spark):
    table = scratch.IterationStateTable(spark)
    first_df = table.replace(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df, metrics = table.replace_measured(
        first_df.filter("id > 0"), total=F.sum("id")
    )
    assert (sorted_rows(second_df), metrics) == ([(1,), (2,)], {"total": 3})
    assert not first_file.exists()
