"""Join questions to their accepted answers and compute the latency of each pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from answerpace.functions import ColumnOrName, prevent_filter_pushdown
from answerpace.functions.dates import (
    SECOND_MS,
    elapsed_ms,
    parse_timestamp,
    timestamp_ntz_to_millis,
)
from answerpace.functions.text import is_blank
from answerpace.operators.joins import skewed_join
from answerpace.operators.rows import (
    COPIES,
    filter_not_null,
    filter_post_type,
    collapse_duplicates,
    project_fields,
)
from answerpace.rules import ANSWER, DEFAULT, QUESTION, Rules
from answerpace.sources.scratch import materialize

# An answer id that matches more question rows than this is a hot key, and its join is salted.
FAN_OUT = 32
_BLOCK_ROWS = 256
_MAX_INLINED_IDS = 1000


def created_at(table: DataFrame, rules: Rules = DEFAULT) -> Column:
    """Return ``creation_date`` as a timestamp, from either a string or a timestamp column."""
    date = F.col("creation_date")
    match table.schema["creation_date"].dataType:
        case StringType():
            timestamp = parse_timestamp(date)
        case TimestampType():
            timestamp = date
        case TimestampNTZType():
            timestamp = F.timestamp_millis(timestamp_ntz_to_millis(date))
        case other:
            raise TypeError(
                f"creation_date must be text or a timestamp, not {other.simpleString()}"
            )
    if not (rules.blank_date_as_epoch or rules.invalid_date_as_epoch):
        return timestamp
    blank = is_blank(date.cast("string"))
    use_epoch = F.when(blank, rules.blank_date_as_epoch).otherwise(
        rules.invalid_date_as_epoch
    )
    return F.coalesce(timestamp, F.when(use_epoch, F.timestamp_millis(F.lit(0))))


def select_dated_rows(table: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Add the ``created_at`` timestamp and drop rows where it is null."""
    dated = table.withColumn(
        "created_at", prevent_filter_pushdown(created_at(table, rules))
    )
    return filter_not_null(dated, ["created_at"])


def answer_join_key() -> Column:
    """Return a post's join key: ``accepted_answer_id`` for questions and ``id`` for answers."""
    type_id = F.col("post_type_id")
    return F.when(type_id == QUESTION, F.col("accepted_answer_id")).when(
        type_id == ANSWER, F.col("id")
    )


def accepted_ids(posts: DataFrame) -> DataFrame:
    """Return each distinct accepted ``answer_id``, with an ``accepted`` flag for outer joins."""
    ids = project_fields(
        filter_post_type(posts, QUESTION), answer_id="accepted_answer_id"
    )
    return (
        filter_not_null(ids, ["answer_id"])
        .distinct()
        .withColumn("accepted", F.lit(True))
    )


def select_questions(
    posts: DataFrame, rules: Rules = DEFAULT, **extra: ColumnOrName
) -> DataFrame:
    """Select questions that have a creation time and an accepted answer.

    Returns ``question_id``, ``accepted_answer_id``, ``asked_at`` and the ``extra`` columns.
    """
    questions = (
        filter_post_type(posts, QUESTION) if rules.require_question_type else posts
    )
    return project_fields(
        select_dated_rows(filter_not_null(questions, ["accepted_answer_id"]), rules),
        question_id="id",
        accepted_answer_id="accepted_answer_id",
        asked_at="created_at",
        **extra,
    )


def select_answers(
    posts: DataFrame, rules: Rules = DEFAULT, **extra: ColumnOrName
) -> DataFrame:
    """Select answers that have a creation time, an id and an owner.

    Returns ``answer_id``, ``user_id``, ``answered_at`` and the ``extra`` columns.
    """
    answers = filter_not_null(filter_post_type(posts, ANSWER), ["id", "owner_user_id"])
    return project_fields(
        select_dated_rows(answers, rules),
        answer_id="id",
        user_id="owner_user_id",
        answered_at="created_at",
        **extra,
    )


def join_accepted_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Join questions to answers on the accepted answer id, with one task handling each id."""
    join_condition = F.col("accepted_answer_id") == F.col("answer_id")
    return questions.join(answers, join_condition).drop("accepted_answer_id")


def find_hot_answer_ids(questions: DataFrame) -> DataFrame | None:
    """Return each ``answer_id`` accepted by more than :data:`FAN_OUT` rows, or ``None`` if none is.

    Triggers a Spark action. A small result is inlined in the plan; a large one is materialized.
    """
    counts = questions.groupBy(F.col("accepted_answer_id").alias("answer_id")).count()
    ids = (
        filter_not_null(counts, ["answer_id"])
        .filter(F.col("count") > FAN_OUT)
        .drop("count")
    )
    id_list = [row[0] for row in ids.orderBy("answer_id").take(_MAX_INLINED_IDS + 1)]
    if not id_list:
        return None
    if len(id_list) > _MAX_INLINED_IDS:
        return materialize(ids)
    inlined_ids = F.explode(F.lit(id_list).cast("array<bigint>")).alias("answer_id")
    return questions.sparkSession.range(1, numPartitions=1).select(inlined_ids)


def _join_in_blocks(
    questions: DataFrame, answers: DataFrame, hot_ids: DataFrame | None
) -> DataFrame:
    """Join like :func:`join_accepted_answers`, salting the ids from :func:`find_hot_answer_ids`.

    Rows with a hot id are hashed into blocks on both sides, and each combination of question block
    and answer block gets its own join key. Duplicates share a block, so collapse them first.
    """
    keyed = questions.withColumnRenamed("accepted_answer_id", "answer_id")
    columns = [*keyed.drop("answer_id").columns, *answers.columns]
    if hot_ids is None:
        return skewed_join(keyed, answers, "answer_id").select(*columns)
    sides = {"asked": keyed, "given": answers}
    for name, side_df in sides.items():
        hot_rows = skewed_join(
            side_df, hot_ids.select("answer_id"), "answer_id", "left_semi"
        )
        num_blocks = (
            F.ceil(F.count("*") / _BLOCK_ROWS).cast("int").alias(f"{name}_blocks")
        )
        hot_ids = materialize(
            hot_ids.join(hot_rows.groupBy("answer_id").agg(num_blocks), "answer_id")
        )

    join_keys = ["answer_id", "asked_block", "given_block"]
    num_partitions = int(hot_ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(side: str, other: str) -> DataFrame:
        row_hash = F.hash(*sides[side].columns)
        count_cols = [f"{side}_blocks", f"{other}_blocks"]
        return (
            skewed_join(sides[side], hot_ids, "answer_id", "left")
            .fillna(1, count_cols)
            .withColumn(f"{side}_block", F.pmod(row_hash, count_cols[0]))
            .withColumn(
                f"{other}_block",
                F.explode(F.sequence(F.lit(0), F.col(count_cols[1]) - 1)),
            )
            .drop(*count_cols)
            # These partitions are small but expensive to join, so AQE must not coalesce them.
            .repartition(num_partitions, *join_keys)
        )

    return (
        add_salt("asked", "given")
        .join(add_salt("given", "asked"), join_keys)
        .select(*columns)
    )


def with_latency(pairs: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Add ``latency_ms``, the time from question to answer."""
    return pairs.withColumn(
        "latency_ms", elapsed_ms("asked_at", "answered_at", rules.whole_seconds)
    )


def reaches_min_latency(min_seconds: float = DEFAULT.min_seconds) -> Column:
    """Return a predicate that is true where ``latency_ms`` is at least ``min_seconds``."""
    return F.col("latency_ms") >= round(min_seconds * SECOND_MS)


def filter_min_latency(
    latencies: DataFrame, min_seconds: float | None = DEFAULT.min_seconds
) -> DataFrame:
    """Keep pairs with a latency of at least ``min_seconds``; ``None`` disables the filter."""
    return (
        latencies
        if min_seconds is None
        else latencies.filter(reaches_min_latency(min_seconds))
    )


def join_with_min_latency(
    questions: DataFrame, answers: DataFrame, rules: Rules = DEFAULT
) -> DataFrame:
    """Join questions to accepted answers and keep the pairs that meet the minimum latency."""
    pairs = with_latency(join_accepted_answers(questions, answers), rules)
    return filter_min_latency(pairs, rules.min_seconds)


def match_folded(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Join like :func:`join_accepted_answers`, collapsing duplicate pairs into a ``copies`` count.

    Each side is collapsed before the join, so a question loaded m times and an answer loaded n
    times produce one row with weight m * n instead of m * n rows.
    """
    unique_questions = collapse_duplicates(questions).withColumnRenamed(
        COPIES, "asked_copies"
    )
    pairs = _join_in_blocks(
        unique_questions, collapse_duplicates(answers), find_hot_answer_ids(questions)
    )
    return pairs.withColumn(COPIES, F.col(COPIES) * F.col("asked_copies")).drop(
        "asked_copies"
    )


def join_collapsed(
    questions: DataFrame, answers: DataFrame, rules: Rules = DEFAULT
) -> DataFrame:
    """Join like :func:`join_with_min_latency`, using :func:`match_folded` to handle skewed ids."""
    pairs = with_latency(match_folded(questions, answers), rules)
    return filter_min_latency(pairs, rules.min_seconds)


def folded_pairs(
    posts: DataFrame, rules: Rules = DEFAULT, **extra: ColumnOrName
) -> DataFrame:
    """Return collapsed qualifying pairs with the question's timestamp and ``extra`` columns."""
    questions = select_questions(posts, rules, **extra).drop("question_id")
    return join_collapsed(questions, select_answers(posts, rules), rules)


def pairs_with_question_id(posts: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Return collapsed qualifying pairs with their ``question_id``."""
    return join_collapsed(
        select_questions(posts, rules), select_answers(posts, rules), rules
    )


def is_self_answer() -> Column:
    """Return a null-safe predicate that is true where ``asker_id`` equals ``user_id``."""
    return F.col("asker_id").eqNullSafe(F.col("user_id"))


def select_archived_pairs(records: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Select qualifying pairs from parsed pair file records, in which invalid fields are null."""
    if rules.invalid_date_as_epoch:
        epoch = F.timestamp_millis(F.lit(0))
        records = records.withColumns(
            {
                column: F.coalesce(column, epoch)
                for column in ("asked_at", "answered_at")
            }
        )
    with_owner = filter_not_null(records, ["user_id"])
    return filter_min_latency(with_latency(with_owner, rules), rules.min_seconds)
