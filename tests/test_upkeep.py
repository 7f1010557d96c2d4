"""Test table maintenance jobs under replays, out-of-order input and crashes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from answerpace.operators import lookups
from answerpace.operators.leaderboard import POST_COLUMNS
from answerpace.plain_sql import plain_sql
from answerpace.plans.upkeep.accounts import erase_closed_accounts
from answerpace.plans.upkeep.backfill import MonthlyTotals
from answerpace.plans.upkeep.posts import (
    CdcPostsTable,
    apply_post_changes,
    clean_posts,
    merge_by_id,
    merge_dump,
)
from answerpace.plans.upkeep.refresh import RefreshedTotals
from answerpace.session import session_settings
from answerpace.sources.stores import VersionedTable
from answerpace.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.faults import crash_before_completing
from tests.sites import (
    DAY,
    answer,
    make_change,
    frame,
    timestamp_at,
    make_line_rows,
    question,
    record,
    collect_rows,
    sorted_rows,
    make_thread,
)


def test_clean_posts_keeps_latest_load_and_quarantines_null_ids(spark, tmp_path):
    rows = [
        question(1, score=9),
        question(1, score=2, loaded_at=timestamp_at(60)),
        answer(None, 0, body="lost"),
    ]
    cleaned_df = clean_posts(
        frame(spark, "posts", rows), str(tmp_path / "posts"), str(tmp_path / "bad")
    )
    assert collect_rows(cleaned_df.select("id", "score", "source_rows")) == [(1, 2, 2)]
    assert collect_rows(spark.read.parquet(str(tmp_path / "bad")).select("body")) == [
        ("lost",)
    ]


def test_merge_dump_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "posts"))
    target_rows = [
        question(1),
        question(2),
        question(3),
        question(3, owner=7),
        question(4),
    ]
    table.write(frame(spark, "posts", target_rows).select(*POST_COLUMNS))
    dump_rows = [
        question(1),
        question(2),
        question(2, accepts=9),
        question(3),
        question(5),
        question("x"),
    ]
    lines_df = frame(
        spark, "post_lines", make_line_rows({"dump.xml": list(map(record, dump_rows))})
    )

    with crash_before_completing("posts"):
        merge_dump(table, lines_df, str(tmp_path / "rejects0"))
    assert table.read_latest().count() == len(target_rows)

    first_df, second_df = (
        merge_dump(table, lines_df, str(tmp_path / f"rejects{n}")) for n in (1, 2)
    )
    actions = [action for _, action in sorted_rows(first_df.select("id", "action"))]
    assert actions == ["unchanged", "updated", "updated", "absent", "inserted"]
    assert sorted_rows(second_df.drop("action")) == sorted_rows(first_df.drop("action"))
    assert {row.action for row in second_df.collect()} == {"unchanged", "absent"}
    assert collect_rows(spark.read.parquet(str(tmp_path / "rejects1"))) == [
        (6, "dump.xml", "bad_id", record(dump_rows[5]))
    ]


def test_merge_keeps_distinct_versions_of_ids_missing_from_source(spark):
    target_rows = [
        (1, None),
        (1, 5),
        (1, 5),
        (1, 6),
        (2, None),
        (2, None),
        (3, None),
        (None, 1),
    ]
    target_df = frame(spark, "id bigint, score int", target_rows)
    source_df = frame(
        spark,
        "id bigint, score int, place int",
        [(3, 9, 1), (3, None, 2), (None, 1, 3)],
    )
    assert sorted_rows(merge_by_id(target_df, source_df, "place")) == [
        *((1, score, "absent") for score in (None, 5, 6)),
        (2, None, "absent"),
        (3, None, "unchanged"),
    ]


def test_cdc_table_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    posts_df, changes_df = (
        read_table(spark, awkward_dir, name) for name in ("posts", "post_changes")
    )
    table = CdcPostsTable(spark, str(tmp_path / "posts"))
    table.create(posts_df)
    with crash_before_completing("posts"):
        table.apply(changes_df)
    assert table.read().count() == posts_df.count()

    for batch_df in (
        changes_df.filter("change_id > 150"),
        changes_df.filter("change_id <= 150"),
        changes_df.filter("change_id < 50"),
    ):
        table.apply(batch_df)
    assert_matches_sql(table.read(), awkward_dir, plain_sql(apply_post_changes))


@pytest.mark.parametrize("interrupted", ["ledger", "totals"])
def test_refreshed_totals_do_not_double_count_after_crash_or_replay(
    spark, tmp_path, interrupted
):
    posts = [
        *make_thread(1, 1, 10),
        *make_thread(2, 2, 20),
        *make_thread(3, 3, 30),
        answer(9, 40, owner=4),
    ]
    changes = [
        make_change(1, 0, "update", question(2, accepts=9)),
        make_change(2, 0, "delete", {"id": 5}),
    ]
    totals = RefreshedTotals(spark, str(tmp_path))
    totals.create(frame(spark, "posts", posts))
    with crash_before_completing(interrupted):
        totals.refresh(frame(spark, "post_changes", changes))
    assert [row[0] for row in sorted_rows(totals.read())] == [1, 2, 3]

    restarted = RefreshedTotals(spark, str(tmp_path))
    for _ in range(2):
        restarted.create(frame(spark, "posts", posts))
        restarted.refresh(frame(spark, "post_changes", changes * 2))
        assert sorted_rows(restarted.read()) == [
            (3, 1, 30_000, 30.0),
            (4, 1, 40_000, 40.0),
        ]
        assert restarted.applied_batches() == [0, 1]


def test_late_change_for_already_processed_month_is_applied(spark, tmp_path):
    totals = RefreshedTotals(spark, str(tmp_path))
    totals.create(frame(spark, "posts", make_thread(1, 1, 10)))
    totals.refresh(
        frame(
            spark, "post_changes", [make_change(5, 0, "update", answer(3, 50, owner=1))]
        )
    )
    late_changes = [
        make_change(4, 0, "delete", {"id": 3}),
        make_change(3, 0, "insert", question(8, 20, accepts=3)),
    ]
    totals.refresh(frame(spark, "post_changes", late_changes))
    assert collect_rows(totals.read()) == [(1, 2, 80_000, 40.0)]


def test_ledger_compaction_preserves_posts_and_applied_changes(spark, tmp_path):
    totals = RefreshedTotals(spark, str(tmp_path), compact_every=1)
    totals.create(frame(spark, "posts", make_thread(1, 1, 10) + make_thread(2, 2, 20)))
    for batch in (
        [
            make_change(5, 0, "delete", {"id": 5}),
            make_change(6, 0, "update", answer(3, 50, owner=1)),
        ],
        [
            make_change(1, 0, "update", answer(5, 70, 2)),
            make_change(7, 0, "insert", question(8, 20, 3)),
        ],
    ):
        totals.apply_batch(frame(spark, "post_changes", batch))
    assert collect_rows(totals.read()) == [(1, 2, 80_000, 40.0)]


def test_single_change_reads_small_fraction_of_stored_data(spark, tmp_path):
    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    totals = RefreshedTotals(spark, str(tmp_path))
    totals.create(
        spark.range(2_000_000).selectExpr(
            "id",
            "int(id % 2 + 1) AS post_type_id",
            "id + 1 AS accepted_answer_id",
            "timestamp_seconds(id * 10) AS creation_date",
            "id div 2 AS owner_user_id",
        )
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    bytes_read_before = get_bytes_read()
    # Disable vectored reads, which bypass the Hadoop FileSystem statistics.
    with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        totals.apply_batch(
            frame(spark, "post_changes", [make_change(1, 0, "delete", {"id": 777_001})])
        )
    assert 0 < get_bytes_read() - bytes_read_before < 0.2 * stored_bytes
    assert totals.read().count() == 999_999


@pytest.mark.parametrize("count", [0, 1, 300, 11_000])
def test_lookup_finds_non_contiguous_keys(spark, count):
    df = spark.range(12_000).select(F.xxhash64("id").alias("key"), "id")
    matched_df = lookups.lookup_by_keys(df, df.filter(F.col("id") < count), "key")
    assert sorted_rows(matched_df.select("id")) == [(i,) for i in range(count)]


def test_backfill_rewrites_only_month_partitions_with_new_pairs(spark, tmp_path):
    january, february, march = (
        make_thread(n, 1, 10 * n, at=30 * n * DAY - 20 * DAY) for n in (1, 2, 3)
    )
    late_question, early_answer = make_thread(4, 1, 40, at=35 * DAY)
    initial_rows = [*january, *february, early_answer]
    new_rows = [
        {**row, "title": "new"}
        for row in (late_question, *march, answer(99, DAY, owner=1))
    ]

    def get_january_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("*/month=2020-01-01/*")
        }

    totals = MonthlyTotals(spark, str(tmp_path))
    totals.create(frame(spark, "posts", initial_rows))
    initial_mtimes = get_january_mtimes()
    posts_df = frame(spark, "posts", initial_rows + new_rows)
    assert initial_mtimes
    with crash_before_completing(tmp_path.name):
        totals.backfill(posts_df, F.isnotnull("title"))
    assert [count for _, _, count, _ in collect_rows(totals.read())] == [1, 1]

    for _ in range(2):
        assert totals.backfill(posts_df, F.isnotnull("title")) == [
            date(2020, 2, 1),
            date(2020, 3, 1),
        ]
        assert sorted_rows(totals.read()) == [
            (date(2020, 1, 1), 1, 1, 10_000),
            (date(2020, 2, 1), 1, 2, 60_000),
            (date(2020, 3, 1), 1, 1, 30_000),
        ]
        assert get_january_mtimes() == initial_mtimes


def test_erasure_anonymizes_posts_only_for_accounts_still_closed(spark, tmp_path):
    posts = [
        answer(1, 0, owner=1),
        answer(1, 0, owner=1),
        question(2, owner=2),
        question(3),
    ]
    users = [{"id": 1}, {"id": 2}, {"id": None}]
    changes = [
        make_change(n, n, op, {"id": user})
        for n, (user, op) in enumerate(
            [(1, "delete"), (2, "delete"), (2, "insert"), (9, "delete")]
        )
    ]
    input_dfs = (
        frame(spark, *table)
        for table in (("posts", posts), ("users", users), ("user_changes", changes))
    )
    audit_df = erase_closed_accounts(*input_dfs, str(tmp_path / "out"))

    assert sorted_rows(audit_df) == [
        (1, timestamp_at(0), 1, 2),
        (9, timestamp_at(3), 0, 0),
    ]
    assert sorted_rows(spark.read.parquet(str(tmp_path / "out/users"))) == sorted_rows(
        frame(spark, "users", users[1:])
    )
    anonymized_df = frame(spark, "posts", [answer(1, 0), answer(1, 0), *posts[2:]])
    assert sorted_rows(spark.read.parquet(str(tmp_path / "out/posts"))) == sorted_rows(
        anonymized_df
    )
