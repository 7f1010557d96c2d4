"""Test the physical plan properties that determine how the jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from answerpace.operators.joins import find_hot_keys, salted_join, skewed_join
from answerpace.operators.pairs import join_accepted_answers
from answerpace.operators.rows import collapse_duplicates
from answerpace.plans.dumps import inspection
from answerpace.plans.leaderboard import catalog, facts, reconcile
from answerpace.plans.quality import funnel, integrity
from answerpace.plans.rankings import shortlists
from answerpace.plans.steps import selection
from answerpace.session import session_settings
from answerpace.sources.tables import read_table
from tests.sites import sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_final_plan(df) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def test_leaderboard_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, sample_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(catalog.answer_speed_leaderboard(spark, sample_dir))
    scanned_columns = sorted(
        re.sub(r":\w+", "", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan)
    )
    assert scanned_columns == [
        "id,display_name",
        "id,post_type_id,creation_date,owner_user_id",
        "post_type_id,accepted_answer_id,creation_date",
    ]
    assert "EqualTo(post_type_id,1)" in plan and "EqualTo(post_type_id,2)" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


def test_reconciliation_reuses_scans_for_both_sides(spark, sample_dir):
    assert (
        get_final_plan(reconcile.reconcile_leaderboards(spark, sample_dir)).count(
            "FileScan"
        )
        == 3
    )


def test_referential_integrity_checks_use_single_join(spark, sample_dir):
    plan = get_final_plan(integrity.broken_references(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Join")) == (3, 1)


def test_funnel_pushes_post_type_filter_into_every_date_scan(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(funnel.leaderboard_funnel(spark, sample_dir))
    date_scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "creation_date" in line
    ]
    assert len(date_scans) == 2 and all(
        "EqualTo(post_type_id," in line for line in date_scans
    )


@pytest.mark.parametrize(
    "job",
    [
        selection.filled_post_records,
        inspection.dump_file_manifest,
        inspection.dump_attribute_profile,
    ],
)
def test_dump_lines_are_parsed_once(spark, sample_dir, job):
    assert get_final_plan(job(spark, sample_dir)).count("from_xml") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(shortlists.tag_leaderboards(spark, sample_dir)),
    )


def test_bucketed_questions_and_answers_join_without_shuffle(
    spark, sample_dir, tmp_path
):
    posts_df = read_table(spark, sample_dir, "posts")
    bucketed_dfs = facts.store_questions_and_answers(
        posts_df, "bucketed", str(tmp_path)
    )
    assert "Exchange" not in get_final_plan(join_accepted_answers(*bucketed_dfs))


def test_skewed_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 200_000, numPartitions=16).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id)")
    )
    counts_df = skewed_df.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_skew_thresholds):
        baseline_plan, skew_join_plan = (
            get_final_plan(df.groupBy("key").agg(F.max(F.col("id") + F.col("count"))))
            for df in (
                skewed_df.join(counts_df, "key"),
                skewed_join(skewed_df, counts_df, "key"),
            )
        )
    assert "skew=true" not in baseline_plan
    assert "skew=true" in skew_join_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_and_matches_unsalted_join(spark, how):
    key = F.expr(
        "CASE WHEN id % 10 < 4 THEN 7 WHEN id % 10 < 7 THEN 8 WHEN id % 10 < 9 THEN id END"
    )
    skewed_df = spark.range(0, 200_000, numPartitions=16).select(key.alias("key"))
    lookup_df = spark.range(1, 200_000, 2).select(
        F.col("id").alias("key"), F.lit("odd").alias("kind")
    )
    assert find_hot_keys(skewed_df, "key") == [7, 8, None]

    salted_df = salted_join(skewed_df, lookup_df, "key", how)
    assert sorted_rows(collapse_duplicates(salted_df)) == sorted_rows(
        collapse_duplicates(skewed_df.join(lookup_df, "key", how))
    )
    partition_sizes = [
        count
        for _, count in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)
