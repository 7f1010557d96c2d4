"""Compute counts and latency sums of question-answer pairs without materializing the pairs.

A faulty export that writes the same placeholder id into many questions and answers turns their join
into a cross product. Collapsing duplicates does not help, because the rows differ.

Instead, the questions for each id are pre-aggregated in a tree indexed by time, and each answer sums
the few left siblings along its own path. The cost is linear in the row count regardless of key skew.
An id with few questions gets a single-level tree, which is equivalent to a plain join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName
from answerpace.functions.dates import SECOND_MS, elapsed_ms
from answerpace.operators.joins import skewed_join
from answerpace.operators.pairs import (
    FAN_OUT,
    find_hot_answer_ids,
    select_answers,
    select_questions,
)
from answerpace.operators.rows import COPIES, row_weight, collapse_duplicates
from answerpace.operators.totals import speeds, weighted_latency
from answerpace.rules import DEFAULT, Rules

_LEVEL_BITS = FAN_OUT.bit_length() - 1
# In a full tree, each child of the root spans 2 ** 40 ms, or 35 years.
_MAX_LEVEL_SHIFT = 40


def _with_top_level_shift(df: DataFrame, hot_ids: DataFrame | None) -> DataFrame:
    """Add ``top``, the bit shift of the highest tree level for the row's ``answer_id``."""
    if hot_ids is None:
        return df.withColumn("top", F.lit(0))
    top_shifts = hot_ids.withColumn("top", F.lit(_MAX_LEVEL_SHIFT))
    return skewed_join(df, top_shifts, "answer_id", "left").fillna(0, "top")


def _explode_tree_levels(df: DataFrame, time_ms: Column) -> DataFrame:
    """Explode to one row per level, with the ``node`` containing ``time_ms`` and its ``parent``."""
    shifts = F.expr(f"explode(sequence(0, top, {_LEVEL_BITS})) AS shift")
    return df.select("*", time_ms.alias("time"), shifts).selectExpr(
        "*",
        "shiftright(time, shift) AS node",
        f"if(shift < top, shiftright(time, shift + {_LEVEL_BITS}), 0) AS parent",
    )


def join_preaggregated(
    questions: DataFrame,
    answers: DataFrame,
    rules: Rules = DEFAULT,
    bands_ms: Sequence[int] = (),
) -> DataFrame:
    """Return qualifying pairs as partial aggregates: a ``copies`` count and ``total_latency_ms``.

    Each row has the answer columns, plus the question columns except ``asked_at`` and the question
    id. Either input may have its duplicates collapsed. Columns present on both sides are join keys.

    ``bands_ms`` are ascending latency thresholds that override the minimum in ``rules``. If given,
    ``band`` is the index of the highest threshold that a row's pairs reach. Partial aggregates may
    then be negative, and only their sums per band are meaningful.
    """
    asked_ms, answered_ms = (
        elapsed_ms(F.timestamp_millis(F.lit(0)), time_col, rules.whole_seconds)
        for time_col in ("asked_at", "answered_at")
    )
    hot_ids = find_hot_answer_ids(questions)
    questions = questions.drop("question_id").withColumnRenamed(
        "accepted_answer_id", "answer_id"
    )
    group_cols = questions.drop("asked_at", COPIES).columns
    join_keys = [column for column in group_cols if column in answers.columns]
    question_rows = _with_top_level_shift(questions, hot_ids)
    answer_rows = _with_top_level_shift(collapse_duplicates(answers), hot_ids)
    is_hot = F.col("top") > 0

    # An answer matches every question group for its id, so salt the groups to spread the load.
    num_salts = F.when(is_hot, FAN_OUT if group_cols != join_keys else 1).otherwise(1)
    question_rows = question_rows.withColumn(
        "lane", F.pmod(F.hash(*group_cols), num_salts)
    )
    answer_rows = answer_rows.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    thresholds_ms = F.lit(
        list(bands_ms) or [round((rules.min_seconds or 0) * SECOND_MS)]
    )
    last_band = F.when(is_hot, F.size(thresholds_ms) - 1).otherwise(0)
    answer_rows = answer_rows.withColumn(
        "band", F.explode(F.sequence(F.lit(0), last_band))
    )
    cutoff_ms = answered_ms - thresholds_ms[F.col("band")] + 1
    if rules.min_seconds is None and not bands_ms:
        cutoff_ms = F.lit(1 << 62)

    tree_keys = ["lane", "shift", "parent"]
    nodes = (
        _explode_tree_levels(question_rows, asked_ms)
        .groupBy(*group_cols, *tree_keys, F.col("node").alias("sibling"))
        .agg(
            F.sum(row_weight(question_rows)).alias("waiting"),
            F.sum(weighted_latency(question_rows, asked_ms)).alias("asked_total"),
        )
    )
    joined = skewed_join(
        _explode_tree_levels(answer_rows, cutoff_ms), nodes, [*join_keys, *tree_keys]
    )
    joined = joined.filter(F.col("sibling") < F.col("node"))
    weight = F.col(COPIES)

    if bands_ms:
        # In a single-level tree each node is one timestamp, so its band is computed directly.
        # Deeper trees give cumulative totals, so each band is subtracted from the one below.
        latency = answered_ms - F.col("sibling")
        band = F.col("band")
        highest_band = (
            sum((latency >= threshold).cast("int") for threshold in bands_ms) - 1
        )
        band_offset = F.explode(F.sequence(F.lit(0), F.least(band, F.lit(1))))
        band = F.when(is_hot, band - F.col("below")).otherwise(highest_band)
        joined = joined.withColumn("below", band_offset).withColumn("band", band)
        weight *= 1 - 2 * F.col("below")
    latency_sum_ms = answered_ms.cast("decimal(18,0)") * F.col("waiting") - F.col(
        "asked_total"
    )
    return joined.select(
        *dict.fromkeys([*answers.drop(COPIES).columns, *group_cols]),
        *(["band"] if bands_ms else []),
        (F.col("waiting") * weight).alias(COPIES),
        (latency_sum_ms * weight).alias("total_latency_ms"),
    )


def bundled_pairs(
    posts: DataFrame,
    rules: Rules = DEFAULT,
    bands_ms: Sequence[int] = (),
    **extra: ColumnOrName,
) -> DataFrame:
    """Run :func:`join_preaggregated` on all posts, also grouping by ``extra`` question columns."""
    questions = select_questions(posts, rules, **extra)
    return join_preaggregated(questions, select_answers(posts, rules), rules, bands_ms)


def user_speeds(posts: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Return ``(user_id, answer_count, answer_speed)`` for every user with a qualifying pair."""
    return speeds(bundled_pairs(posts, rules))
