"""Per-user totals partitioned by month. Late-arriving rows rebuild only the affected partitions."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from answerpace.functions.dates import utc_start_of_day, utc_month
from answerpace.operators.bundles import bundled_pairs, join_preaggregated
from answerpace.operators.joins import skewed_join
from answerpace.operators.leaderboard import POST_COLUMNS
from answerpace.operators.lookups import KeyRanges, lookup_by_keys
from answerpace.operators.pairs import answer_join_key, select_answers, select_questions
from answerpace.operators.rows import project_fields
from answerpace.operators.totals import agg_count_sum, with_integer_total
from answerpace.registry import job
from answerpace.sources.scratch import materialize, resumable_folder
from answerpace.sources.stores import PartitionedTable
from answerpace.sources.tables import read_table

FIRST_LOAD_END = date(2023, 7, 16)

_SCHEMA = "month date, user_id bigint, answer_count bigint, total_latency_ms bigint"


def _find_affected_months(posts: DataFrame, is_new: Column) -> list[date]:
    """Find the months with new pairs, joining only posts that share a join key with a new row."""
    new_keys = materialize(
        project_fields(posts.filter(is_new), link=answer_join_key()).distinct()
    )
    key_ranges = KeyRanges(new_keys, "link")
    candidates = posts.filter(
        key_ranges.cover("id") | key_ranges.cover("accepted_answer_id")
    )
    flagged = candidates.select(
        *POST_COLUMNS, is_new.alias("is_new"), answer_join_key().alias("link")
    )
    matched = materialize(
        skewed_join(flagged.dropna(subset="link"), new_keys, "link", "left_semi")
    )
    pairs = join_preaggregated(
        select_questions(matched, question_is_new="is_new"),
        select_answers(matched, answer_is_new="is_new"),
    )
    months = pairs.filter("question_is_new OR answer_is_new").select(
        utc_month("answered_at")
    )
    return sorted(month for (month,) in months.distinct().collect())


def _get_pairs_for_months(posts: DataFrame, months: list[date]) -> DataFrame:
    """Return the pre-aggregated pairs answered in ``months``, using predicate pushdown."""
    date_col = F.col("creation_date")
    dtype = posts.schema["creation_date"].dataType

    def build_month_prefilter(month: date) -> Column:
        if dtype == StringType():
            return date_col.startswith(month.isoformat()[:7])
        # Pad the date range to cover any time zone offset.
        return date_col.between(
            *(F.date_add(F.lit(month), days).cast(dtype) for days in (-1, 33))
        )

    candidates = posts.filter(reduce(or_, map(build_month_prefilter, months)))
    answers = materialize(
        select_answers(candidates).filter(utc_month("answered_at").isin(months))
    )
    answer_ids = project_fields(answers, accepted_answer_id="answer_id")
    return join_preaggregated(
        select_questions(lookup_by_keys(posts, answer_ids, "accepted_answer_id")),
        answers,
    )


class MonthlyTotals:
    """Stored pair counts and latency sums per user and UTC month of the answer."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SCHEMA, "month")

    def create(self, posts: DataFrame) -> None:
        """Write the totals for all months in ``posts``, unless the table already exists."""
        if not self._table.exists():
            self._replace_months(bundled_pairs(posts))

    def backfill(self, posts: DataFrame, is_new: Column) -> list[date]:
        """Rebuild and return the months in which rows matching ``is_new`` add a pair.

        Idempotent: each affected partition is recomputed from all of ``posts`` and overwritten.
        Files in other partitions are left untouched.
        """
        months = _find_affected_months(posts, is_new)
        if months:
            self._replace_months(_get_pairs_for_months(posts, months))
        return months

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    def _replace_months(self, pairs: DataFrame) -> None:
        totals = agg_count_sum(
            pairs, [utc_month("answered_at").alias("month"), "user_id"]
        )
        self._table.replace_partitions(with_integer_total(totals))


@job
def monthly_totals_backfill(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_load_end: date = FIRST_LOAD_END,
) -> DataFrame:
    """Build monthly totals from the initial load, then backfill months affected by later rows."""
    posts = read_table(spark, data_dir, "posts")
    in_first_load = F.col("loaded_at") < utc_start_of_day(first_load_end)
    totals = MonthlyTotals(spark, resumable_folder(spark, folder))
    totals.create(posts.filter(in_first_load))
    totals.backfill(posts, ~in_first_load | F.isnull("loaded_at"))
    return totals.read()
