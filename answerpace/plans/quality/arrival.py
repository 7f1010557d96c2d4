"""Ingestion delay between creating a post and loading it into the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import DAY_MS, HOUR_MS, MINUTE_MS, elapsed_ms, utc_month
from answerpace.operators.pairs import select_dated_rows
from answerpace.operators.quantiles import nearest_rank_percentile, sorted_runs
from answerpace.operators.rows import COPIES, filter_not_null, project_fields
from answerpace.operators.totals import count_where
from answerpace.registry import job
from answerpace.sources.tables import read_table

_DELAY_LIMITS = {"over_minute": MINUTE_MS, "over_hour": HOUR_MS, "over_day": DAY_MS}


def profile_delays(posts: DataFrame) -> DataFrame:
    """Summarize ingestion delay (``created_at`` to ``loaded_at``) by creation month."""
    delays = project_fields(
        select_dated_rows(filter_not_null(posts, ["loaded_at"])),
        month=utc_month("created_at"),
        delay_ms=elapsed_ms("created_at", "loaded_at"),
    )
    runs = sorted_runs(delays, ["month"], "delay_ms")
    return runs.groupBy("month").agg(
        F.sum(COPIES).alias("row_count"),
        *(
            count_where(runs, F.col("delay_ms") > threshold_ms).alias(name)
            for name, threshold_ms in _DELAY_LIMITS.items()
        ),
        nearest_rank_percentile("delay_ms", 99).alias("p99_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


@job
def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving posts to help choose refresh delays and streaming watermarks."""
    return profile_delays(read_table(spark, data_dir, "posts"))
