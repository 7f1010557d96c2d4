"""Test streaming jobs across micro-batches, restarts and crashes. Malformed lines are synthetic."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from answerpace.sources.tables import SCHEMAS
from answerpace.streaming.activity import DailyActivity, stream_daily_activity
from answerpace.streaming.alerts import UnansweredAlerts
from answerpace.streaming.ingest import DumpIngest, PostUpserts
from answerpace.streaming.pairing import AcceptedPairs
from answerpace.streaming.replay import read_line_stream
from answerpace.streaming.sessions import AnswerSessions
from answerpace.streaming.speeds import LatencyWindows, LiveLeaderboard
from answerpace.streaming.totals import LiveTotals
from tests.faults import crash_before_completing
from tests.sites import (
    DAY,
    HOUR,
    MINUTE,
    answer,
    arrow_table,
    make_change,
    date_string_at,
    frame,
    timestamp_at,
    post,
    question,
    record,
    collect_rows,
    sorted_rows,
    make_thread,
    write_site,
    write_text,
)


class LandingDirectory:
    """A file source directory. Each write adds a file and returns a new stream over all files."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._numbers = count()
        folder.mkdir()

    def lines(self, *lines):
        write_text(self._folder / f"{next(self._numbers)}.txt", lines)
        return read_line_stream(self._spark, str(self._folder))

    def rows(self, *rows, table="posts"):
        pq.write_table(
            arrow_table(table, rows), self._folder / f"{next(self._numbers)}.parquet"
        )
        return self._spark.readStream.schema(SCHEMAS[table]).parquet(str(self._folder))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "landing")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def run_and_count_state_rows(job, stream) -> int:
    """Run a job and return the number of rows in its first query's state store."""
    queries = job.start(stream)
    for query in queries:
        query.awaitTermination()
    return sum(
        operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
    )


def format_pair_line(user, latency, at=0):
    return f"1\t{date_string_at(at - latency)}\x01{date_string_at(at)}\x01{user}\x01"


@pytest.mark.parametrize("interrupted", ["quarantine", "posts"])
def test_ingest_writes_each_record_exactly_once_after_crash(
    spark, landing, folder, interrupted
):
    first_line, second_line, old_line = (
        record(question(n, at)) for n, at in ((1, 0), (2, 0), (3, -9000 * DAY))
    )
    DumpIngest(spark, folder).run(landing.lines("<posts>", first_line, first_line))
    stream = landing.lines(first_line, second_line, "<row cut", '<row Id="9" />')
    with crash_before_completing(interrupted):
        DumpIngest(spark, folder).run(stream)

    job = DumpIngest(spark, folder)
    job.run(
        landing.lines(second_line, second_line.replace('Id="2"', 'Id="002"'), old_line)
    )
    assert [row[0] for row in sorted_rows(job.read())] == [1, 2, 3]
    expected_rejects = [("bad_date", '<row Id="9" />'), ("malformed", "<row cut")]
    assert sorted_rows(job.quarantine.read_all()) == expected_rejects


def test_ingest_writes_each_batch_once(spark, landing, folder, parquet_writes):
    job = DumpIngest(spark, folder)
    job.run(landing.lines(record(question(1)), "<row cut"))
    assert (job.read().count(), job.quarantine.read_all().count()) == (1, 1)
    assert len(parquet_writes) == 1


def test_ingest_handles_batches_with_no_new_rows_for_a_table(spark, landing, folder):
    job = DumpIngest(spark, folder)
    untyped_line = record(post(1, None, 0))
    no_id_line = record(question(None))
    for lines in (
        [no_id_line, no_id_line],
        [untyped_line, untyped_line],
        [untyped_line, no_id_line, "", "</posts>"],
    ):
        job.run(landing.lines(*lines))
    assert job.posts.versions() == job.quarantine.versions() == [0, 1, 2]
    assert collect_rows(job.read()) == [(1, None, None, timestamp_at(0), None)]
    assert collect_rows(job.quarantine.read_all()) == [("bad_id", no_id_line)]


def test_stale_change_does_not_overwrite_update_or_undo_delete(spark, landing, folder):
    job = PostUpserts(spark, folder)
    for batch in (
        [
            make_change(5, 0, "update", question(1, owner=50)),
            make_change(6, 0, "delete", question(2, owner=60)),
        ],
        [
            make_change(1, 9, "insert", question(1, owner=10)),
            make_change(2, 9, "insert", question(2, owner=20)),
        ],
    ):
        job.run(landing.rows(*batch, table="post_changes"))
    state_df = job.read().select("id", "change_id", "deleted", "owner_user_id")
    assert sorted_rows(state_df) == [(1, 5, False, 50), (2, 6, True, None)]


def test_leaderboard_upserts_only_changed_users_and_is_idempotent_on_replay(
    spark, landing, folder
):
    class CrashAfterWriteLeaderboard(LiveLeaderboard):
        def _store(self, changed_users, batch_id):
            super()._store(changed_users, batch_id)
            raise OSError("stopped before the checkpoint")

    users_df = frame(spark, "users", [{"id": 1}, {"id": 2, "display_name": "Bo"}])
    job = LiveLeaderboard(spark, folder, users_df)
    job.run(
        landing.lines(
            format_pair_line(1, 10), format_pair_line(2, 60), format_pair_line(3, 10)
        )
    )
    with pytest.raises(Exception, match="stopped before the checkpoint"):
        CrashAfterWriteLeaderboard(spark, folder, users_df).run(
            landing.lines(format_pair_line(1, 20))
        )
    job.run(landing.lines(format_pair_line(1, 30), format_pair_line(2, 4)))

    assert sorted_rows(job.read()) == [(1, None, 3, 20.0), (2, "Bo", 1, 60.0)]
    assert collect_rows(job.leaderboard.read_batch(2)) == [(1, None, 3, 20.0)]


def test_live_totals_retract_unaccepted_answer_exactly_once_after_crash(
    spark, landing, folder
):
    job = LiveTotals(spark, folder)
    unaccept_change = make_change(2, 0, "update", question(2))
    with pytest.raises(Exception, match="create the starting totals"):
        job.run(landing.rows(unaccept_change, table="post_changes"))

    job.totals.create(
        frame(spark, "posts", make_thread(1, 1, 10) + make_thread(2, 1, 30))
    )
    with crash_before_completing("totals"):
        job.run(landing.rows(unaccept_change, table="post_changes"))
    job.run(
        landing.rows(
            make_change(1, 0, "update", question(2, accepts=5)), table="post_changes"
        )
    )
    assert collect_rows(job.read()) == [(1, 1, 30_000, 30.0)]


def test_very_late_record_still_updates_its_windows(spark, landing, folder):
    job = LatencyWindows(spark, folder)
    job.run(
        landing.lines(format_pair_line(1, HOUR), format_pair_line(1, 10, at=300 * DAY))
    )
    job.run(landing.lines(format_pair_line(1, 3 * HOUR)))
    windows = sorted_rows(job.read())
    assert len(windows) == 14
    assert windows[:7] == [
        (timestamp_at(d * DAY), timestamp_at((d + 7) * DAY), 2, 2 * HOUR, 1)
        for d in range(-6, 1)
    ]


def test_pair_join_state_expires_after_exactly_thirty_days(spark, landing, folder):
    def with_loaded_at(row, at):
        return {**row, "loaded_at": timestamp_at(50 * DAY + at)}

    job = AcceptedPairs(spark, folder, compact_every=3)
    (q1, a1), (q2, a2), (q3, a3) = (make_thread(n, 7, 10) for n in (1, 2, 3))
    job.run(
        landing.rows(
            with_loaded_at(q1, 0), with_loaded_at(a2, 0), with_loaded_at(q3, 0)
        )
    )
    job.run(
        landing.rows(
            with_loaded_at(a1, 30 * DAY),
            with_loaded_at(q2, 30 * DAY),
            with_loaded_at(a3, 30 * DAY + 0.001),
        )
    )
    job.run(landing.rows(*make_thread(4, 7, 1, at=200 * DAY)))
    job.run(landing.rows(*make_thread(5, 7, 1, at=201 * DAY)))
    assert job.waiting.read_latest().count() == 4
    assert sorted_rows(job.read()) == [
        (n, n + 1, 7, 10_000, timestamp_at(80 * DAY)) for n in (2, 4)
    ]


def test_pairs_are_correct_with_hot_join_keys(spark, landing, folder):
    job = AcceptedPairs(spark, folder)
    job.run(landing.rows(*(question(n, -n, accepts=1 + n % 4) for n in range(1200))))
    job.run(landing.rows(*(answer(1 + n % 4, 100, owner=n) for n in range(12))))
    expected = [
        (q, 1 + q % 4, user) for q in range(1200) for user in range(q % 4, 12, 4)
    ]
    assert [row[:3] for row in sorted_rows(job.read())] == expected


def test_daily_counts_evict_old_state_but_retain_future_dated_posts(
    spark, landing, folder
):
    def with_loaded_at(row, at):
        return {**row, "loaded_at": timestamp_at(at)}

    job = DailyActivity(spark, folder)
    future_post = answer(2, 366 * DAY)
    job.run(landing.rows(question(1), with_loaded_at(future_post, 0)))
    job.run(
        landing.rows(
            with_loaded_at(question(1), DAY),
            with_loaded_at(answer(3, 0), DAY),
            with_loaded_at(answer(4, 0), DAY + 1),
        )
    )
    job.run(landing.rows(question(5, 9 * DAY)))
    assert (
        run_and_count_state_rows(
            job, landing.rows(with_loaded_at(future_post, 9 * DAY))
        )
        == 2
    )
    assert sorted_rows(job.read()) == [
        (date(2020, 1, 1), 1, 1),
        (date(2020, 1, 10), 1, 0),
        (date(2021, 1, 1), 0, 1),
    ]
    expected_late_df = frame(spark, "posts", [with_loaded_at(answer(4, 0), DAY + 1)])
    assert collect_rows(job.read_late_rows()) == collect_rows(expected_late_df)


def test_replay_preserves_all_columns_of_late_rows(spark, tmp_path, folder):
    late_row = question(
        2, title="t", tags="<a>", body="b", score=1, loaded_at=timestamp_at(2 * DAY)
    )
    stream_daily_activity(
        spark, write_site(tmp_path / "site", posts=[question(1), late_row]), folder
    )
    late_df = DailyActivity(spark, folder).read_late_rows()
    assert collect_rows(late_df) == collect_rows(frame(spark, "posts", [late_row]))


def test_daily_counts_evict_old_state_without_future_dated_posts(
    spark, landing, folder
):
    job = DailyActivity(spark, folder)
    job.run(landing.rows(question(1), question(2, 9 * DAY)))
    assert run_and_count_state_rows(job, landing.rows(question(3, 9 * DAY))) == 2


def test_future_dated_batch_does_not_make_subsequent_posts_late(spark, landing, folder):
    job = DailyActivity(spark, folder)
    for post_id in (1, 2):
        job.run(landing.rows(question(post_id, 366 * DAY, loaded_at=timestamp_at(0))))
    job.run(landing.rows(question(3)))
    assert sorted_rows(job.read()) == [
        (date(2020, 1, 1), 1, 0),
        (date(2021, 1, 1), 2, 0),
    ]


def test_each_alert_is_raised_once_and_only_after_its_deadline(spark, landing, folder):
    job = UnansweredAlerts(spark, folder)
    job.run(
        landing.rows(
            answer(11, -400 * DAY, parent=1),
            *map(question, (1, 2, 3, 4)),
            post(9, 5, DAY),
        )
    )
    assert job.read().count() == 0

    stream = landing.rows(answer(12, DAY, parent=2), answer(13, DAY + 1, parent=3))
    with crash_before_completing("waiting"):
        job.run(stream)
    job.run(
        landing.rows(
            question(4, 5 * DAY), question(5, 9 * DAY), post(None, None, 10 * DAY)
        )
    )
    assert sorted_rows(job.read()) == [
        (n, timestamp_at(0), timestamp_at(DAY)) for n in (3, 4)
    ]
    assert [row[0] for row in sorted_rows(job.waiting.read_latest())] == [None, 5]


def test_late_answer_merges_two_sessions(spark, landing, folder):
    def make_answers(*minutes):
        return [
            answer(round(minute * 1000), minute * MINUTE, owner=1) for minute in minutes
        ]

    def make_sessions(*spans):
        return [
            (1, timestamp_at(start * MINUTE), timestamp_at(end * MINUTE), n)
            for start, end, n in spans
        ]

    job = AnswerSessions(spark, folder)
    job.run(landing.rows(*make_answers(10, 70, 100.001, 500)))
    assert job.read().count() == 4
    job.run(landing.rows(*make_answers(40, 10, 499)))
    assert sorted_rows(job.read()) == make_sessions(
        (10, 70, 3), (100.001, 100.001, 1), (499, 500, 2)
    )
    assert sorted_rows(job.sessions.read_batch(1)) == make_sessions(
        (10, 70, 3), (499, 500, 2)
    )


def test_job_with_trigger_interval_keeps_running(spark, landing, folder):
    job = DumpIngest(spark, folder, interval="100 milliseconds")
    [query] = job.start(landing.lines(record(question(1))))
    try:
        query.processAllAvailable()
        landing.lines(record(question(1)), record(question(2)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row[0] for row in sorted_rows(job.read())] == [1, 2]
