"""Test report jobs on small synthetic datasets against hand-calculated expected rows."""

from datetime import date

import pytest

from answerpace.registry import all_jobs
from tests.sites import (
    DAY,
    HOUR,
    answer,
    make_change,
    date_string_at,
    timestamp_at,
    make_line_rows,
    post,
    question,
    sorted_rows,
    make_thread,
    write_site,
)

JANUARY, FEBRUARY, APRIL = (date(2020, month, 1) for month in (1, 2, 4))
# Invalid question-answer pairs: latency just below the minimum, null owner and null creation date.
INVALID_POSTS = [
    *make_thread(901, 1, 4.999),
    *make_thread(902, None, 10),
    *make_thread(903, 1, 10, creation_date=None),
]


def make_threads(*pairs: tuple, first: int = 1, **columns) -> list[dict]:
    """Build threads from ``(user, latency[, asked_at[, asker]])``, numbered from ``first``."""
    return [
        row
        for n, pair in enumerate(pairs, first)
        for row in make_thread(n, *pair, **columns)
    ]


def make_users(*users: tuple) -> list[dict]:
    return [dict(zip(("id", "display_name", "creation_date"), user)) for user in users]


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs the job matching the test name and asserts its output rows."""

    def assert_job_output(expected: list[tuple], where: str = "true", **tables) -> None:
        job = all_jobs()[request.node.name.removeprefix("test_")]
        actual = sorted_rows(job(spark, write_site(tmp_path, **tables)).filter(where))
        assert actual == [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in expected
        ]

    return assert_job_output


def test_top_fastest_users(check):
    check(
        [(1, 1, None, 5, 5.0), (2, 2, "B", 5, 5.0)],
        posts=INVALID_POSTS
        + make_threads(*[(2, 5), (1, 5), (4, 5)] * 5, *[(3, 5)] * 4),
        users=make_users((1, None), (2, "a"), (2, "B"), (2, None), (3, "too few")),
    )


def test_monthly_leaderboards(check):
    # User 11 answers a January question exactly at the start of February; March has no answers.
    later_pairs = (11, 5, 31 * DAY - 5), (11, 7, 100 * DAY)
    check(
        [
            *((JANUARY, user_id, user_id, 1, 10.0, None) for user_id in range(1, 11)),
            (FEBRUARY, 1, 11, 1, 5.0, 11),
            (APRIL, 1, 11, 1, 7.0, None),
        ],
        posts=INVALID_POSTS
        + make_threads(*((user_id, 10) for user_id in range(1, 12)), *later_pairs),
    )


def test_tag_leaderboards(check):
    check(
        [("a", 1, 1, 3, 10.0), ("a", 2, 2, 3, 10.0), ("b", 1, 2, 3, 10.0)],
        posts=[
            *make_threads((2, 5), (2, 10), (2, 15), (1, 10), (1, 10), tags="<A><b><a>"),
            *make_threads((1, 10), first=10, tags="<><a>"),
            *make_threads((1, 99), first=20, tags=None),
        ],
    )


def test_leaderboard_standings(check):
    check(
        [
            (1, 5.0, 1, 1, 0.75, None),
            (2, 8.0, 2, 3, 0.25, 5.0),
            (3, 8.0, 2, 3, 0.25, 5.0),
            (4, 9.0, 4, 8, 0.0, 8.0),
        ],
        posts=INVALID_POSTS
        + make_threads((1, 5), (2, 8), (3, 6), (3, 10), (4, 9), (77, 6)),
        users=make_users((1,), (2,), (2,), (3,), (4,), (None,)),
    )


def test_leaderboard_movement(check):
    def make_dump_lines(answer_id: int, user_id: str, latency: int) -> list[str]:
        asked_attr, answered_attr = (
            f'CreationDate="{date_string_at(offset)}"' for offset in (0, latency)
        )
        return [
            f'<row PostTypeId="01" AcceptedAnswerId="{answer_id}" {asked_attr} />',
            f'<row Id="{answer_id}" PostTypeId="2" OwnerUserId="{user_id}" {answered_attr} />',
        ]

    check(
        [
            (1, 5.0, None, 1, None, None),
            (2, 9.0, 6.0, 2, 1, 1),
            (3, None, 6.0, None, 1, None),
        ],
        posts=INVALID_POSTS + make_threads((1, 5), (2, 9)),
        post_lines=make_line_rows(
            {
                "a": make_dump_lines(1, "2", 6)
                + make_dump_lines(2, "+3", 6)
                + make_dump_lines(3, "1 ", 5)
            }
        ),
    )


def test_threshold_sensitivity(check):
    check(
        [
            (0, 1, 2, 30.0, 1),
            (0, 2, 1, 30.0, 1),
            (5, 1, 1, 60.0, 2),
            (5, 2, 1, 30.0, 1),
            (60, 1, 1, 60.0, 1),
        ],
        posts=make_threads((1, 0), (1, 60), (2, 30), (3, -0.001), (None, 400)),
    )


def test_smoothed_leaderboard(check):
    check(
        [(1, 1, 5.0, 20 / 4 ** (1 / 6)), (2, 2, 40.0, 20 * 2 ** (2 / 7))],
        posts=INVALID_POSTS + make_threads((1, 5), (2, 40), (2, 40)),
    )


def test_user_acceptance_rates(check):
    check(
        [(1, 2, 0, 0, None), (2, 0, 2, 1, 0.5), (3, 0, 1, 1, 1.0), (4, 0, 0, 0, None)],
        posts=[
            *(
                question(question_id, accepts=5, owner=1)
                for question_id in (1, 1, 2, None)
            ),
            *(answer(5, -9, owner=2), answer(5, 0, owner=3), answer(6, 0, owner=2)),
            post(7, 5, 0, accepted_answer_id=6, owner_user_id=4),
        ],
        users=make_users((1,), (2,), (3,), (4,), (4,), (None,)),
    )


def test_cohort_answer_speed(check):
    old_date = date_string_at(-0.001)
    new_date = date_string_at(0)
    future_date = date_string_at(366 * DAY)
    check(
        [(2019, 1, 2, 1, 2, 10.0), (2021, -1, 1, 1, 1, 7.0)],
        posts=INVALID_POSTS + make_threads((1, 5), (1, 15), (3, 7), (4, 9)),
        users=make_users(
            (1, "", new_date),
            (1, "", old_date),
            (2, "", old_date),
            (3, "", future_date),
            (4, "", None),
        ),
    )


def test_user_latency_distribution(check):
    check(
        [
            (1, 1, 5.0, 5.0, 5.0, 5.0, 5.0, None),
            (2, 10, 10.0, 10.0, 20.0, 110.0, 10.0, 1000**0.5),
        ],
        posts=INVALID_POSTS + make_threads((1, 5), *[(2, 10)] * 9, (2, 110)),
    )


def test_latency_outliers(check):
    check(
        [(1, None, 101, 100_001, 5.0, 43.0002, 28.75)],
        posts=[
            *INVALID_POSTS,
            *make_threads(*[(1, 5), (2, 5)] * 3, (1, 100), (2, 9999)),
            *make_threads((1, 100.001), first=50, id=None),
        ],
    )


def test_self_answer_split(check):
    check(
        [
            (1, 1, 5.0, 2, 20.0, 15.0),
            (2, 0, None, 1, 8.0, 8.0),
            (3, 1, 8.0, 0, None, 8.0),
        ],
        posts=INVALID_POSTS
        + make_threads(
            (1, 5, 0, 1), (1, 10, 0, None), (1, 30, 0, 2), (2, 8), (3, 8, 0, 3)
        ),
    )


def test_rolling_user_speed(check):
    check(
        [
            (1, JANUARY, 2, 10.0, 2, 10.0),
            (1, date(2020, 3, 30), 3, 20.0, 3, 20.0),
            (1, date(2020, 3, 31), 2, 50.0, 4, 30.0),
        ],
        posts=INVALID_POSTS
        + make_threads((1, 10), (1, 10), (1, 40, 89 * DAY), (1, 60, 90 * DAY - 60)),
    )


def test_latency_histogram(check):
    check(
        [(0, 5, 0, 0.0, 0.0), (1, 10, 2, 2 / 3, 0.2), (2, 20, 0, 2 / 3, 0.0)]
        + [(3, 40, 0, 2 / 3, 0.0), (4, 80, 1, 1.0, 0.8)],
        posts=INVALID_POSTS + make_threads((1, 10), (2, 10), (1, 80)),
    )


def test_latency_calendar_rollup(check):
    check(
        [
            ("2019", 1, 1, 5.0, 5.0),
            ("2019-12", 1, 1, 5.0, 5.0),
            ("2020", 3, 2, 25.0, 10.0),
            ("2020-01", 2, 1, 10.0, 10.0),
            ("2020-02", 1, 1, 55.0, 55.0),
            ("all", 4, 2, 20.0, 10.0),
        ],
        posts=INVALID_POSTS
        + make_threads((1, 5, -0.001), (1, 10), (1, 10), (2, 55, 31 * DAY)),
    )


def test_latency_by_weekday_hour(check):
    # 2020 began on a Wednesday.
    check(
        [(2, 23, 1, 5.0, 1.0), (3, 0, 2, 3600.0005, 0.5), (3, 1, 0, None, None)],
        where="pair_count > 0 OR weekday = 3 AND hour = 1",
        posts=INVALID_POSTS
        + make_threads((1, 5, -0.001), (1, HOUR), (2, HOUR + 0.001)),
    )


def test_first_versus_accepted_answer(check):
    check(
        [(1, 3, -1000, 2000, 1), (2, 0, None, None, None), (3, 1, 0, None, None)],
        posts=[
            *(
                question(1),
                question(1, 50, accepts=12),
                question(2, accepts=12),
                question(3),
            ),
            *(
                answer(answer_id, offset, parent=1)
                for answer_id, offset in ((11, -1), (12, 2), (12, 9), (13, 2))
            ),
            *(answer(None, 0, parent=1), answer(14, 0, parent=3)),
        ],
    )


def test_time_to_answer_survival(check):
    answer_offsets = (1, HOUR - 0.001), (2, HOUR), (3, HOUR), (4, -1), (None, 0)
    check(
        [(0, 5, 1, 0.8), (1, 3, 2, 0.8 / 3)],
        posts=[
            *map(question, (1, 2, 3, 4, None)),
            question(5, 5 * HOUR),
            *(
                answer(9, offset, parent=parent_id)
                for parent_id, offset in answer_offsets
            ),
        ],
    )


def test_open_question_backlog(check):
    check(
        [(JANUARY, 3, 1, 2), (date(2020, 1, 2), 0, 0, 2), (date(2020, 1, 3), 0, 1, 1)],
        posts=[
            *(question(1, accepts=11), answer(11, 2 * DAY), answer(11, 9 * DAY)),
            *(question(2, DAY - 0.001, accepts=12), answer(12, -5 * DAY)),
            *map(question, (3, 3, None)),
        ],
    )


def test_leaderboard_funnel(check):
    outcomes = (
        "not_accepted bad_question_date answer_missing not_an_answer no_owner bad_answer_date "
        "answered_before too_fast unknown_user counted"
    )
    check(
        list(zip(range(1, 11), outcomes.split(), [2, 1, 1, 1, 1, 0, 1, 2, 1, 1])),
        posts=[
            *INVALID_POSTS,
            *(
                question(50),
                question(50),
                question(51, accepts=999),
                question(52, accepts=50),
            ),
            *make_threads((1, -0.001), (1, 0), (77, 5), (1, 5)),
        ],
        users=make_users((1,), (1,)),
    )


def test_broken_references(check):
    check(
        [
            (1, "accepted_missing", 99),
            (1, "owner_missing", 0),
            (2, "accepted_not_answer", 2),
            (3, "accepted_by_non_question", 5),
            (3, "accepted_elsewhere", 5),
            (6, "parent_missing", 5),
        ],
        posts=[
            *[question(1, accepts=99, owner=0)] * 2,
            *(question(2, accepts=2), post(3, None, 0, accepted_answer_id=5)),
            *(question(4, accepts=5, owner=1), answer(5, 0, parent=4), answer(5, 0)),
            *(answer(6, 0, parent=5), question(None, accepts=99)),
        ],
        users=make_users((1,)),
    )


def test_repeated_ids(check):
    check(
        [("posts", 1, 2, 1, False), ("posts", 2, 2, 2, True), ("users", 1, 3, 2, True)],
        posts=[
            question(1, score=9),
            question(2, owner=1),
            *map(question, (1, 2, 3, None, None)),
        ],
        users=make_users((1, None), (1, None), (1, ""), (2, "once")),
    )


def test_shared_display_names(check):
    check(
        [("änn", 3, 2, 5.0, 9.0)],
        posts=INVALID_POSTS + make_threads((1, 9), (3, 5), (2, 5), (4, 7), (5, 7)),
        users=make_users(
            *(
                (1, " ÄNN "),
                (1, "änn"),
                (2, "änn"),
                (3, "Änn"),
                (4, "änn\t"),
                (6, "änn"),
            ),
            *((4, None), (5, None), (4, " "), (5, "")),
        ),
    )


def test_late_arrival_profile(check):
    def make_delayed_posts(offset: float, *delays: float) -> list[dict]:
        return [
            question(1, offset, loaded_at=timestamp_at(offset + delay))
            for delay in delays
        ]

    check(
        [
            (JANUARY, 100, 2, 1, 0, 3_600_000, 86_400_000),
            (FEBRUARY, 1, 0, 0, 0, -1, -1),
        ],
        posts=[
            *make_delayed_posts(0, *[60] * 98, HOUR, DAY),
            *make_delayed_posts(31 * DAY, -0.0005),
            question(2, loaded_at=None),
        ],
    )


def format_pair_line(user_id, latency: float, answer_id="1") -> str:
    return f"{answer_id}\t{date_string_at(0)}\x01{date_string_at(latency)}\x01{user_id}\x01"


def test_all_time_leaderboard(check):
    lines = [
        format_pair_line(1, 5),
        format_pair_line(1, 5),
        format_pair_line(2, 10, "x"),
        format_pair_line(2, 4.999),
        "",
    ]
    check(
        [(1, None, 1, 2, 10.0), (1, "a", 1, 2, 10.0), (2, "b", 0, 1, 10.0)],
        posts=INVALID_POSTS + make_threads((1, 20), (77, 5)),
        pair_lines=make_line_rows({"part": lines}),
        users=make_users((1, None), (1, "a"), (2, "b"), (2, "b"), (3, "idle")),
    )


def test_leaderboard_rule_impact(check):
    check(
        [
            ("any_post_may_accept", 1, 0, 0, 1, 5.0),
            ("blank_date_as_epoch", 1, 1, 0, 0, 0.0),
            ("drop_user_zero", -1, 0, 1, 0, 0.0),
            ("invalid_date_as_epoch", 0, 0, 0, 0, 0.0),
            ("whole_seconds", 1, 1, 0, 1, 0.5),
        ],
        posts=[
            *make_threads((0, 5), (1, 10.5), (2, 4.2, 0.9)),
            *make_thread(10, 1, 20.5, post_type_id=5),
            *make_thread(11, 3, 10, creation_date=None),
        ],
    )


def test_strict_id_violations(check):
    lines = [
        '<row PostTypeId="1" AcceptedAnswerId="9223372036854775808" CreationDate="x" />',
        '<row PostTypeId="1" AcceptedAnswerId="9223372036854775807" CreationDate="x" />',
        '<row PostTypeId="2" Id="5" OwnerUserId=" 7" CreationDate="x" />',
        '<row PostTypeId="2" OwnerUserId="7" />',
        '<row PostTypeId="2" Id="" OwnerUserId="7" CreationDate="x" />',
        '<row PostTypeId="1" AcceptedAnswerId=" " CreationDate="x" />',
    ]
    check(
        [
            ("single_file", "posts", 1, "AcceptedAnswerId", "9223372036854775808"),
            ("single_file", "posts", 3, "OwnerUserId", " 7"),
            ("staged", "posts", 1, "AcceptedAnswerId", "9223372036854775808"),
            ("staged", "posts", 4, "Id", None),
            ("staged", "posts", 5, "Id", ""),
            ("staged", "users", 1, "Id", "<"),
            ("staged", "users", 2, "Id", "<"),
        ],
        post_lines=make_line_rows({"posts": lines}),
        user_lines=make_line_rows(
            {"users": ['<row Id="&lt;" />'] * 2 + ["<row />", '<row Id="x"']}
        ),
    )


def test_dump_file_manifest(check):
    records = ['<row Id="10" />', '<row Id="9" />', '<row Id="009" />', "<row />"]
    check(
        [
            ("posts", "a", 8, 4, 3, 1, 2, 9, 10, True),
            ("users", "a", 1, 0, 1, 0, 0, None, None, False),
        ],
        post_lines=make_line_rows(
            {"a": ["<posts>", *records, "<row cut", " </posts> ", ""]}
        ),
        user_lines=make_line_rows({"a": ["</posts>"]}),
    )


def test_dump_attribute_profile(check):
    lines = [
        f'<row A="{date_string_at(0)}" a="&#x1F642;" />',
        *['<row A="+7" />'] * 2,
        '<row A=" " />',
    ]
    check(
        [("posts", "A", 4, 1, 1, 2, 1, 23), ("posts", "a", 2, 3, 0, 0, 0, 6)],
        post_lines=make_line_rows(
            {"a": [*lines, "<row a=' B=\"1\"' />", '<row C="cut']}
        ),
    )


def test_load_pair_records(check):
    lines = [
        format_pair_line(7, 5) + "spare",
        "",
        "1\t\t\t",
        "x\t\t\t7",
        "+1\x01\x01junk\t007",
    ]
    check(
        [
            (1, 5, 1, timestamp_at(0), timestamp_at(5), 7, "ok"),
            (2, 0, None, None, None, None, "short"),
            (3, 1, 1, None, None, None, "short"),
            (4, 4, None, None, None, 7, "bad_id"),
            (5, 4, 1, None, None, 7, "bad_date"),
        ],
        pair_lines=make_line_rows({"part": lines}),
    )


def test_user_name_history(check):
    events = [
        (0, "insert", None),
        (5, "update", None),
        (9, "update", "a"),
        (9, "delete", None),
    ]
    change_log = [
        make_change(seq, offset, op, {"id": 1, "display_name": name})
        for seq, (offset, op, name) in enumerate([*events, (20, "insert", None)])
    ]
    check(
        [
            (1, 1, None, timestamp_at(0), timestamp_at(9)),
            (1, 2, "a", timestamp_at(9), timestamp_at(9)),
            (1, 3, None, timestamp_at(20), None),
        ],
        user_changes=change_log[::-1] * 2,
    )


def test_suspicious_fast_partners(check):
    check(
        [(1, 2, 2, 1, 0)],
        posts=2
        * make_threads(
            *((1, 0, 0, 2), (1, 0, 0, 2), (2, 59.999, 0, 1), (2, -0.001, 0, 1)),
            *((3, 1, 0, 4), (3, 1, 0, 4), (3, 60, 0, 4)),
            *[(5, 1, 0, 5), (6, 1, 0, None)] * 3,
        ),
    )
