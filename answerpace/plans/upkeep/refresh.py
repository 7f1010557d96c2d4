"""Incremental refresh of per-user totals from the post change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import utc_month
from answerpace.operators.bundles import join_preaggregated
from answerpace.operators.changes import is_delete, get_latest_changes
from answerpace.operators.leaderboard import POST_COLUMNS
from answerpace.operators.lookups import KeyRanges, lookup_by_keys
from answerpace.operators.pairs import (
    answer_join_key,
    created_at,
    select_answers,
    select_questions,
)
from answerpace.operators.rows import (
    COPIES,
    filter_not_null,
    collapse_duplicates,
    latest_per_key,
    project_fields,
    union_all,
    union_tagged,
)
from answerpace.operators.totals import (
    agg_count_sum,
    agg_finalize_mean,
    merge_totals,
    with_integer_total,
)
from answerpace.registry import job
from answerpace.sources.scratch import materialize, resumable_folder
from answerpace.sources.stores import UpsertTable, VersionedTable
from answerpace.sources.tables import TYPED_POST_KEYS, read_table

_LEDGER_SCHEMA = f"{TYPED_POST_KEYS}, link bigint, {COPIES} bigint, change_id bigint"
_USER_TOTALS_SCHEMA = (
    "user_id bigint, answer_count bigint, total_latency_ms decimal(38,0)"
)


def _to_ledger_entries(
    posts: DataFrame, join_key: Column, change_id: Column
) -> DataFrame:
    """Convert posts to ledger entries with a parsed creation date and ``copies`` set to 1."""
    entries = posts.select(
        *POST_COLUMNS, join_key.alias("link"), change_id.alias("change_id")
    )
    copies = F.lit(1).cast("bigint")
    return entries.withColumns({"creation_date": created_at(posts), COPIES: copies})


def _filter_unapplied_changes(changes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the changes that are newer than all ledger ``entries`` with the same id."""
    applied = entries.groupBy("id").agg(F.max("change_id").alias("applied_id"))
    is_new = F.isnull("applied_id") | (F.col("change_id") > F.col("applied_id"))
    return changes.join(applied, "id", "left").filter(is_new).drop("applied_id")


def _build_pairs(entries: DataFrame, **extra_keys: str) -> DataFrame:
    extra = {COPIES: COPIES, **extra_keys}
    return join_preaggregated(
        select_questions(entries, **extra), select_answers(entries, **extra)
    )


def compute_pair_deltas(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Return the pre-aggregated pairs after adding ledger entries, plus the prior pairs negated.

    ``existing`` only needs to contain the entries that share a join key (``link``) with ``added``.
    """
    states = union_tagged(
        {"before": existing, "after": union_all([existing, added])}, "state"
    )
    sign = F.when(F.col("state") == "before", -1).otherwise(1)
    signed_columns = {
        column: sign * F.col(column) for column in (COPIES, "total_latency_ms")
    }
    return _build_pairs(states, state="state").withColumns(signed_columns)


class Ledger:
    """Numbered batches of entries that can be looked up by ``id`` or by join key (``link``).

    Each entry is stored once per key and sorted by that key, so a lookup scans only the relevant
    ranges. Every ``compact_every`` batches, the active entries are compacted into a snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int):
        schema = f"{_LEDGER_SCHEMA}, filed_by string, key bigint"
        self._batches = VersionedTable(spark, f"{folder}/batches", schema)
        self._compacted = VersionedTable(spark, f"{folder}/compacted", schema)
        self._compact_every = compact_every

    def last_batch(self) -> int:
        """Return the id of the latest recorded batch, or -1 if there is none."""
        return self._batches.latest()

    def record(self, entries: DataFrame, batch_id: int) -> None:
        """Write a batch unless it already exists, and compact the ledger when due."""
        keys = F.create_map(F.lit("id"), F.col("id"), F.lit("link"), F.col("link"))
        keyed = entries.select("*", F.explode(keys).alias("filed_by", "key")).dropna(
            subset="key"
        )
        # Only the first batch contains all posts; later batches are too small to justify a shuffle.
        sort = keyed.sortWithinPartitions if batch_id else keyed.orderBy
        self._batches.write(sort("filed_by", "key"), batch_id)
        if batch_id - max(self._compacted.latest(), 0) >= self._compact_every:
            rows = self._up_to(batch_id)
            active = (
                rows.groupBy(*rows.drop(COPIES, "change_id").columns)
                .agg(F.sum(COPIES).alias(COPIES), F.max("change_id").alias("change_id"))
                .filter(F.col(COPIES) != 0)
            )
            self._compacted.write(active.orderBy("filed_by", "key"), batch_id)

    def linked_entries(self, batch_id: int) -> DataFrame:
        """Return the entries in a batch that have a join key and can therefore form a pair."""
        return (
            self._batches.read(batch_id)
            .filter(F.col("filed_by") == "link")
            .drop("filed_by", "key")
        )

    def matching(
        self, lookup_keys: DataFrame, key_column: str, as_of: int
    ) -> DataFrame:
        """Materialize entries up to ``as_of`` whose ``id`` or ``link`` is in ``lookup_keys``."""
        keyed = self._up_to(as_of).filter(F.col("filed_by") == key_column)
        matched = lookup_by_keys(
            keyed, project_fields(lookup_keys, key=key_column), "key"
        )
        return materialize(matched.drop("filed_by", "key"))

    def _up_to(self, batch_id: int) -> DataFrame:
        uncompacted_ids = range(self._compacted.latest(batch_id) + 1, batch_id + 1)
        return self._compacted.read_latest(batch_id).union(
            self._batches.read(*uncompacted_ids)
        )


class RefreshedTotals:
    """Persisted per-user pair counts and latency sums, updated incrementally from post changes.

    Posts are stored in a :class:`Ledger`. A batch retracts the rows of each changed id using
    negative ``copies`` and appends the new row, whose join key is null if the post is deleted. Only
    posts that share a join key with those entries are joined to compute the deltas to the totals.

    Each batch is written to the ledger before the totals are updated, so the next call recovers
    from a failure between the two. A change is skipped if the ledger already has it or a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 16):
        self._ledger = Ledger(spark, f"{folder}/ledger", compact_every)
        self._totals = UpsertTable(
            spark, f"{folder}/totals", _USER_TOTALS_SCHEMA, ["user_id"]
        )

    def create(self, posts: DataFrame) -> None:
        """Write the initial totals of ``posts`` as batch 0, unless they already exist."""
        if self._totals.last_batch() < 0:
            entries = _to_ledger_entries(
                posts, answer_join_key(), change_id=F.lit(None).cast("bigint")
            )
            self._ledger.record(
                collapse_duplicates(filter_not_null(entries, ["link"])), 0
            )
            self._totals.upsert(
                agg_count_sum(_build_pairs(self._ledger.linked_entries(0))), 0
            )

    def applied_batches(self) -> list[int]:
        """Return the ids of the batches applied to the totals."""
        return self._totals.batches()

    def refresh(self, changes: DataFrame) -> None:
        """Apply the unprocessed ``changes``, one batch per UTC month of ``changed_at``."""
        last_batch_id = self._finish_last_batch()
        month = utc_month("changed_at").alias("month")
        monthly = changes.select(*POST_COLUMNS, "change_id", "op", month)
        latest = latest_per_key(monthly, ["id", "month"], "change_id")
        pending = materialize(
            _filter_unapplied_changes(
                latest, self._ledger.matching(changes, "id", last_batch_id)
            )
        )
        for (month_start,) in sorted(pending.select("month").distinct().collect()):
            self.apply_batch(pending.filter(F.col("month") == month_start))

    def apply_batch(self, changes: DataFrame) -> None:
        """Apply the unprocessed ``changes`` as a single batch."""
        batch_id = self._finish_last_batch() + 1
        join_key = F.when(~is_delete(), answer_join_key())
        existing = self._ledger.matching(changes, "id", batch_id - 1)
        added = _filter_unapplied_changes(
            get_latest_changes(
                _to_ledger_entries(changes, join_key, F.col("change_id"))
            ),
            existing,
        )
        active = collapse_duplicates(existing.drop("change_id")).filter(
            F.col(COPIES) != 0
        )
        retractions = active.join(added, "id", "left_semi").withColumn(
            COPIES, -F.col(COPIES)
        )
        self._ledger.record(union_all([added, retractions]), batch_id)
        self._update_totals(batch_id)

    def read(self) -> DataFrame:
        """Return the current totals and mean latency for each user with at least one pair."""
        return with_integer_total(agg_finalize_mean(self._totals.read()))

    def _finish_last_batch(self) -> int:
        """Update the totals for the last recorded batch if it was interrupted; return its id."""
        last_applied = self._totals.last_batch()
        if last_applied < 0:
            raise FileNotFoundError(
                "create the starting totals before applying changes to them"
            )
        last_recorded = self._ledger.last_batch()
        if last_recorded > last_applied:
            self._update_totals(last_recorded)
        return last_recorded

    def _update_totals(self, batch_id: int) -> None:
        added = self._ledger.linked_entries(batch_id)
        related = self._ledger.matching(added, "link", batch_id - 1)
        all_deltas = agg_count_sum(compute_pair_deltas(related, added))
        deltas = materialize(
            all_deltas.filter("answer_count <> 0 OR total_latency_ms <> 0")
        )

        range_filter = KeyRanges(deltas, "user_id").cover("user_id")
        previous = self._totals.read(
            batch_id - 1, matching=deltas.select("user_id"), where=range_filter
        )
        totals = merge_totals(previous.unionByName(deltas))
        has_no_pairs = F.col("answer_count") == 0
        self._totals.upsert(
            totals.withColumn(UpsertTable.REMOVED, has_no_pairs), batch_id
        )


@job
def refresh_leaderboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update per-user totals from the change log, retracting answers that no longer count."""
    totals = RefreshedTotals(spark, resumable_folder(spark, folder))
    totals.create(read_table(spark, data_dir, "posts"))
    totals.refresh(read_table(spark, data_dir, "post_changes"))
    return totals.read()
