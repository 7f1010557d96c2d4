"""A leaderboard pipeline over the XML dumps that checkpoints each stage so runs can resume."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.operators.leaderboard import (
    LEADERBOARD_COLUMNS,
    LEADERBOARD_ORDER,
    join_users_to_stats,
    select_users,
)
from answerpace.operators.pairs import folded_pairs
from answerpace.operators.sorting import sort_global
from answerpace.operators.totals import agg_count_sum, agg_finalize_mean
from answerpace.plans.leaderboard.screening import (
    STAGED_CHECKS,
    read_validated_posts,
    read_validated_users,
)
from answerpace.registry import job
from answerpace.sources.lines import restore_files
from answerpace.sources.scratch import resumable_folder, unique_name
from answerpace.sources.stores import OutputStore

STAGES = ("pairs", "totals", "leaderboard")


def run_resumable(
    spark: SparkSession,
    posts_path: str,
    users_path: str,
    output: str,
    until: str = STAGES[-1],
) -> DataFrame:
    """Run the stages missing from ``output`` through ``until`` and return that stage's table.

    Completed stages are skipped, so the posts dump is not read again once the pairs are written.
    Partial output from an interrupted run is ignored. The leaderboard is sorted fastest first.
    """
    store = OutputStore(spark, output)
    quarantine_dir = f"{output}/quarantine/{unique_name('attempt')}"

    def build_pairs() -> DataFrame:
        return folded_pairs(
            read_validated_posts(spark, posts_path, STAGED_CHECKS, quarantine_dir)
        )

    def build_totals() -> DataFrame:
        return agg_count_sum(store.read("pairs"))

    def build_leaderboard() -> DataFrame:
        users = select_users(
            read_validated_users(spark, users_path, STAGED_CHECKS, quarantine_dir)
        )
        joined = join_users_to_stats(agg_finalize_mean(store.read("totals")), users)
        return joined.select(*LEADERBOARD_COLUMNS)

    for stage, build in zip(
        STAGES[: STAGES.index(until) + 1],
        (build_pairs, build_totals, build_leaderboard),
    ):
        if stage not in store.completed():
            store.write(stage, build())
    result = store.read(until)
    return sort_global(result, LEADERBOARD_ORDER) if until == STAGES[-1] else result


@job
def leaderboard_restart(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the leaderboard from the dumps in two runs: stop after the pairs stage, then resume."""
    posts, users = (
        restore_files(spark, data_dir, dump) for dump in ("post_lines", "user_lines")
    )
    output = resumable_folder(spark, folder)
    run_resumable(spark, posts, users, output, until="pairs")
    return run_resumable(spark, posts, users, output)
