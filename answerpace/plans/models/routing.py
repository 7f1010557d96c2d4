"""Routing new questions to the users most likely to solve them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import utc_start_of_day
from answerpace.functions.text import question_tags
from answerpace.operators.bundles import bundled_pairs
from answerpace.operators.joins import skewed_join
from answerpace.operators.pairs import created_at
from answerpace.operators.ranking import top_n_per_group
from answerpace.operators.rows import (
    COPIES,
    filter_not_null,
    filter_post_type,
    collapse_duplicates,
)
from answerpace.plans.models.features import TRAINING_END
from answerpace.registry import job
from answerpace.rules import QUESTION
from answerpace.sources.scratch import materialize, materialize_with_metrics
from answerpace.sources.tables import read_table

# Weight of a question's secondary tags relative to its first tag, which is its main topic.
_SECONDARY_TAG_WEIGHT = 0.5


def _top_candidates(scored: DataFrame, key: str, length: int) -> DataFrame:
    """Collect the top ``length`` users by ``chance`` into a sorted ``shortlist`` per ``key``."""
    entries = F.sort_array(F.collect_list(F.struct("position", "user_id", "chance")))
    top_users = top_n_per_group(scored, [key], [F.desc("chance"), "user_id"], length)
    return top_users.groupBy(key).agg(entries.alias("shortlist"))


def route_questions(
    posts: DataFrame,
    training_end: date = TRAINING_END,
    length: int = 10,
    prior_pairs: float = 20,
) -> DataFrame:
    """Rank the top ``length`` answerers for each question asked on or after ``training_end``.

    A user's score for a tag is their share of its earlier accepted answers, smoothed toward their
    site-wide share with a pseudo-count of ``prior_pairs``. Their score for a question is the
    maximum weighted score across its tags. Users with no history in a tag can make its shortlist
    only if they are top users site-wide, and a question's top users always come from its tags'
    shortlists. Pruning to these candidates therefore gives the same result as scoring all users.
    """
    cutoff = utc_start_of_day(training_end)
    exploded_tags = F.posexplode_outer(question_tags("tags"))
    pairs = bundled_pairs(posts, tags="tags").filter(F.col("answered_at") < cutoff)
    train_pairs, site_stats = materialize_with_metrics(
        collapse_duplicates(pairs.select("tags", "user_id", COPIES)),
        pairs=F.sum(COPIES),
    )
    site_share = F.sum(COPIES) / (site_stats["pairs"] or 1)
    shares = materialize(
        train_pairs.groupBy("user_id").agg(site_share.alias("site_share"))
    )
    top_user_rows = shares.orderBy(F.desc("site_share"), "user_id").take(length)
    top_users = F.array(
        *(F.struct(F.lit(0), *map(F.lit, row)) for row in top_user_rows)
    ).cast("array<struct<position: int, user_id: bigint, chance: double>>")

    by_tag = train_pairs.select(
        exploded_tags.alias("place", "tag"), "user_id", COPIES
    ).drop("place")
    tag_counts = materialize(by_tag.groupBy("tag").agg(F.sum(COPIES).alias("size")))
    fallbacks = tag_counts.select("tag", F.explode(top_users["user_id"]), F.lit(0))
    candidates = skewed_join(
        collapse_duplicates(by_tag.union(fallbacks)), shares, "user_id"
    )
    score = (F.col(COPIES) + prior_pairs * F.col("site_share")) / (
        F.col("size") + prior_pairs
    )
    scored = skewed_join(candidates, tag_counts, "tag").withColumn("chance", score)

    questions = (
        filter_not_null(filter_post_type(posts, QUESTION), ["id"])
        .filter(created_at(posts) >= cutoff)
        .select(F.col("id").alias("question_id"), exploded_tags.alias("place", "tag"))
        .distinct()
    )
    tag_weight = F.when(F.col("place") > 0, _SECONDARY_TAG_WEIGHT).otherwise(1.0)
    user_scores = (
        skewed_join(questions, _top_candidates(scored, "tag", length), "tag", "left")
        .select("question_id", "place", F.inline(F.coalesce("shortlist", top_users)))
        .groupBy("question_id", "user_id")
        .agg(F.max(tag_weight * F.col("chance")).alias("chance"))
    )
    ranked = top_n_per_group(
        user_scores, ["question_id"], [F.desc("chance"), "user_id"], length
    )
    return ranked.select("question_id", "position", "user_id")


@job
def recommend_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each new question to the ten users most likely to write its accepted answer."""
    return route_questions(read_table(spark, data_dir, "posts"))
