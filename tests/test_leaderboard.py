"""Tests for building the leaderboard from tables and for the effect of each rule."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from answerpace import (
    DEFAULT,
    SINGLE_FILE,
    STAGED,
    WHOLE_SECONDS,
    Rules,
    build_leaderboard,
)
from answerpace.functions.dates import parse_timestamp
from answerpace.operators.bundles import join_preaggregated
from answerpace.operators.leaderboard import POST_COLUMNS, compare_leaderboards
from answerpace.operators.pairs import (
    join_with_min_latency,
    select_answers,
    select_questions,
)
from answerpace.operators.totals import agg_count_sum
from answerpace.plans.leaderboard.catalog import (
    answer_speed_leaderboard,
    build_catalog_leaderboard,
)
from answerpace.plans.steps import combination
from answerpace.session import session_settings
from answerpace.sources.tables import read_table, scan_table
from tests import golden_site
from tests.sites import answer, frame, question, collect_rows, sorted_rows, make_thread

PRESETS = [DEFAULT, WHOLE_SECONDS, STAGED, SINGLE_FILE]
ADA = {"id": 1, "display_name": "Ada"}
SECONDS_SINCE_EPOCH = 1_577_836_810.0


def leaderboard(spark, posts, users, rules=DEFAULT):
    return collect_rows(
        build_leaderboard(
            frame(spark, "posts", posts), frame(spark, "users", users), rules
        )
    )


@pytest.mark.parametrize("rules", PRESETS)
def test_each_preset_matches_golden_leaderboard_in_order(spark, rules):
    assert (
        leaderboard(spark, golden_site.POSTS, golden_site.USERS, rules)
        == golden_site.LEADERBOARD
    )


# Each case lists the expected speeds under the default, whole-second, staged and single-file rules.
DIVERGENCES = {
    "4.2 s across five second marks": (
        make_thread(1, 1, 4.2, at=0.9),
        [ADA],
        [[], [5.0], [], []],
    ),
    "fractions": (
        make_thread(1, 1, 10.5, at=0.25),
        [ADA],
        [[10.5], [10.0], [10.5], [10.5]],
    ),
    "accepted by another type": (
        make_thread(1, 1, 10, post_type_id=5),
        [ADA],
        [[], [], [], [10.0]],
    ),
    "invalid question date": (
        make_thread(1, 1, 10, creation_date="junk"),
        [ADA],
        [[], [], [SECONDS_SINCE_EPOCH], [SECONDS_SINCE_EPOCH]],
    ),
    "invalid answer date": (
        [question(1, accepts=2), answer(2, 10, owner=1, creation_date="junk")],
        [ADA],
        [[], [], [], []],
    ),
    "absent question date": (
        make_thread(1, 1, 10, creation_date=None),
        [ADA],
        [[], [], [SECONDS_SINCE_EPOCH], []],
    ),
    "user 0": (make_thread(1, 0, 10), [{"id": 0}], [[10.0], [10.0], [10.0], []]),
    "repeated user": (
        make_thread(1, 1, 10) + make_thread(2, 1, 20),
        [ADA, ADA],
        [[15.0], [15.0], [15.0, 15.0], [15.0, 15.0]],
    ),
}


@pytest.mark.parametrize("case", DIVERGENCES)
def test_presets_differ_only_as_expected(spark, case):
    posts, users, expected = DIVERGENCES[case]
    leaderboards = (leaderboard(spark, posts, users, rules) for rules in PRESETS)
    assert [[speed for _, _, speed in rows] for rows in leaderboards] == expected


def test_minimum_latency_is_configurable(spark):
    posts = make_thread(1, 1, 10) + make_thread(2, 1, 60) + make_thread(3, 1, 0)
    assert leaderboard(spark, posts, [ADA], Rules(min_seconds=60)) == [(1, "Ada", 60.0)]
    assert leaderboard(spark, posts, [ADA], Rules(min_seconds=0)) == [
        (1, "Ada", 70_000 / 3 / 1000)
    ]


def test_duplicates_on_both_join_sides_are_weighted_without_overflow(spark):
    """900 million pairs with 50-year latencies are too many to materialize or sum in 64 bits."""
    posts = make_thread(1, 1, 10, creation_date="junk") * 30_000
    assert leaderboard(spark, posts, [ADA], STAGED) == [(1, "Ada", SECONDS_SINCE_EPOCH)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rules", [*PRESETS, Rules(min_seconds=0), Rules(min_seconds=None)]
)
def test_preaggregated_join_totals_match_row_level_join(spark, awkward_dir, rules):
    posts = read_table(spark, awkward_dir, "posts")
    skewed_posts = posts.withColumns(
        {c: F.col(c) % 3 for c in ("id", "accepted_answer_id")}
    )
    join_inputs = select_questions(skewed_posts, rules), select_answers(
        skewed_posts, rules
    )
    expected = sorted_rows(agg_count_sum(join_with_min_latency(*join_inputs, rules)))
    assert (
        sorted_rows(agg_count_sum(join_preaggregated(*join_inputs, rules))) == expected
    )


def test_skewed_key_with_distinct_rows_is_ranked_without_materializing_pairs(spark):
    """200,000 questions and 200,000 later answers share join key 0, giving 40 billion pairs."""
    skewed_posts = spark.range(400_000).selectExpr(
        "0L AS id",
        "if(id < 200000, 1, 2) AS post_type_id",
        "0L AS accepted_answer_id",
        "timestamp_seconds(id * 10) AS creation_date",
        "4L AS owner_user_id",
    )
    posts = frame(spark, "posts", golden_site.POSTS).select(*POST_COLUMNS)
    typed_posts = posts.withColumn("creation_date", parse_timestamp("creation_date"))
    leaderboard_df = build_leaderboard(
        typed_posts.unionByName(skewed_posts), frame(spark, "users", golden_site.USERS)
    )
    *faster, slowest = golden_site.LEADERBOARD
    assert collect_rows(leaderboard_df) == [*faster, (4, "Idle", 2_000_000.0), slowest]


small_ids = st.none() | st.integers(-1, 3)
random_posts = st.tuples(
    small_ids, st.sampled_from([1, 2, 2, 5]), small_ids, st.integers(0, 20_000)
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(random_posts, min_size=15, max_size=40), st.integers(1, 5))
def test_leaderboard_matches_nested_loop_under_any_partitioning(
    spark, generated_posts, partitions
):
    latencies = defaultdict(list)
    for _, question_type, accepted_id, asked_ms in generated_posts:
        for answer_id, answer_type, owner, answered_ms in generated_posts:
            is_pair = (question_type, answer_type) == (
                1,
                2,
            ) and accepted_id == answer_id
            if (
                is_pair
                and None not in (answer_id, owner)
                and answered_ms - asked_ms >= 5000
            ):
                latencies[owner].append(answered_ms - asked_ms)
    means = sorted(
        (sum(times) / len(times) / 1000, user) for user, times in latencies.items()
    )

    rows = [
        question(i, ms / 1000, ref_id, ref_id, post_type_id=post_type)
        for i, post_type, ref_id, ms in generated_posts
    ]
    posts = frame(spark, "posts", rows).repartition(partitions)
    users = frame(spark, "users", [{"id": user} for user in range(-1, 4)] * 2)
    assert collect_rows(build_leaderboard(posts, users)) == [
        (user, None, mean) for mean, user in means
    ]


def test_timestamp_typed_columns_produce_same_leaderboard(spark):
    posts = frame(spark, "posts", golden_site.POSTS)
    users = frame(spark, "users", golden_site.USERS)
    for timestamp in (
        parse_timestamp("creation_date"),
        posts.creation_date.cast("timestamp_ntz"),
    ):
        typed_posts = posts.withColumn("creation_date", timestamp)
        assert (
            collect_rows(build_leaderboard(typed_posts, users))
            == golden_site.LEADERBOARD
        )
    with pytest.raises(TypeError, match="not date"):
        build_leaderboard(
            posts.withColumn("creation_date", posts.loaded_at.cast("date")), users
        )


def test_catalog_leaderboard_accepts_string_ids(spark):
    for name, rows in (("posts", golden_site.POSTS), ("users", golden_site.USERS)):
        table = frame(spark, name, rows)
        string_df = table.select(
            *(table[column].cast("string") for column in table.columns)
        )
        string_df.fillna("n/a").createOrReplaceTempView(f"text_{name}")
    assert (
        collect_rows(build_catalog_leaderboard(spark, "text_posts", "text_users"))
        == golden_site.LEADERBOARD
    )


@pytest.mark.parametrize("case_sensitive", ["true", "false"])
def test_catalog_column_resolution_ignores_case_and_underscores(spark, case_sensitive):
    column_names = [
        "ID",
        "PostTypeId",
        "acceptedanswerid",
        "CREATION_DATE",
        "OwnerUserId",
    ]
    posts = (
        frame(spark, "posts", golden_site.POSTS)
        .select(*POST_COLUMNS)
        .toDF(*column_names)
    )
    posts.createOrReplaceTempView("spelled_posts")
    frame(spark, "users", golden_site.USERS).createOrReplaceTempView("spelled_users")
    with session_settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        leaderboard_df = build_catalog_leaderboard(
            spark, "spelled_posts", "spelled_users"
        )
        assert collect_rows(leaderboard_df) == golden_site.LEADERBOARD
    with pytest.raises(ValueError, match="exactly one column title"):
        scan_table(spark, "spelled_posts", ["title"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "partitions"),
    [
        (answer_speed_leaderboard, 8),
        (combination.sorted_leaderboard, 8),
        (combination.leaderboard_in_ranges, 5),
        (combination.leaderboard_in_one_partition, 1),
    ],
)
def test_rows_are_globally_sorted_across_partitions(spark, sample_dir, job, partitions):
    leaderboard_df = job(spark, sample_dir)
    keys = [
        (speed, user, name is not None, name)
        for user, name, speed in collect_rows(leaderboard_df)
    ]
    assert keys == sorted(keys)
    assert leaderboard_df.rdd.getNumPartitions() == partitions


def test_comparison_is_null_safe_on_names_with_microsecond_tolerance(spark):
    schema = "user_id bigint, display_name string, answer_speed double"
    left = frame(spark, schema, [(1, None, 5.0), (2, "b", 5.0), (3, "c", 5.0)])
    right = frame(
        spark, schema, [(1, None, 5.0000005), (2, "b", 5.00001), (3, "d", 5.0)]
    )
    statuses = [status for *_, status in sorted_rows(compare_leaderboards(left, right))]
    assert statuses == ["match", "differs", "left_only", "right_only"]
