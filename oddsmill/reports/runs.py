"""Pipeline health reports built from the run, batch and error logs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from oddsmill.functions.metrics import safe_percent
from oddsmill.functions.times import (
    MICROSECONDS_PER,
    elapsed,
    elapsed_micros,
    in_lookback_window,
    timestamp_ntz_literal,
)
from oddsmill.operators.ordered import (
    asof_join,
    sort_into_blocks,
    order_statistics,
    with_running_aggregate,
)
from oddsmill.operators.ranking import top
from oddsmill.operators.skew import Lookup

# A stage that is still running after this long counts as stuck.
RUN_TIMEOUT = timedelta(seconds=600)

# A stage gets three attempts, so retries recover from shorter failure streaks.
MAX_ATTEMPTS = 3

# Each log's source columns for the entry id, timestamp, subject, amount and message.
LOG_ENTRY_COLUMNS = {
    "stage_runs": (
        "run_id",
        "start_time",
        "run_type",
        "records_processed",
        "error_message",
    ),
    "offset_log": ("metric_id", "logged_at", "topic", "messages_count", None),
    "error_log": ("error_id", "logged_at", "source_stage", None, "error_message"),
    "size_snapshots": (
        "snapshot_id",
        "taken_at",
        "collection_name",
        "document_count",
        None,
    ),
}
LOG_ENTRY_TYPES = {
    "entry_id": "bigint",
    "entry_time": "timestamp_ntz",
    "subject": "string",
    "amount": "bigint",
    "message": "string",
}


def _duration_micros() -> Column:
    return elapsed_micros(col("start_time"), col("end_time"))


def _mean_duration(unit: str) -> Column:
    return avg(_duration_micros()) / MICROSECONDS_PER[unit]


def run_summary(runs: DataFrame) -> DataFrame:
    """Compute totals and mean duration of finished runs by stage and status."""
    finished = runs.filter(col("end_time").isNotNull())
    summary = finished.groupBy("run_type", "status").agg(
        count("*").alias("total_runs"),
        F.sum("records_processed").alias("total_records"),
        _mean_duration("second").alias("avg_duration_seconds"),
        F.max("start_time").alias("last_run"),
    )
    return summary.orderBy("run_type", "status")


def recent_run_summary(runs: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Summarize runs started in the last ``hours`` by stage and status, including unfinished runs."""
    recent = runs.filter(
        in_lookback_window("start_time", as_of, timedelta(hours=hours))
    )
    return recent.groupBy("run_type", "status").agg(
        count("*").alias("run_count"),
        coalesce(F.sum("records_processed"), lit(0)).alias("total_records"),
        _mean_duration("millisecond").alias("avg_duration_ms"),
    )


def get_latest_log_entries(logs: Mapping[str, DataFrame], n: int = 10) -> DataFrame:
    """Return each log's latest ``n`` entries, mapped to a common schema by ``LOG_ENTRY_COLUMNS``."""

    def get_latest_entries(log_name: str) -> DataFrame:
        source_cols = (
            col(column) if column else lit(None)
            for column in LOG_ENTRY_COLUMNS[log_name]
        )
        entries = logs[log_name].select(
            *(
                source_col.cast(data_type).alias(column)
                for source_col, (column, data_type) in zip(
                    source_cols, LOG_ENTRY_TYPES.items()
                )
            )
        )
        ranked = top(entries, n, desc("entry_time"), desc("entry_id"))
        return ranked.select(lit(log_name).alias("log_name"), "*")

    return reduce(DataFrame.unionByName, map(get_latest_entries, logs))


def compute_stage_health(
    runs: DataFrame, errors: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute run counts by outcome, stuck runs, success rate and error count per day and stage."""
    is_overdue = col("start_time") < timestamp_ntz_literal(as_of - RUN_TIMEOUT)
    run_entries = runs.select(
        to_date("start_time").alias("log_date"),
        col("run_type").alias("stage"),
        lit(True).alias("is_run"),
        "status",
        ((col("status") == "running") & is_overdue).alias("is_stuck"),
    )
    error_entries = errors.select(
        to_date("logged_at").alias("log_date"),
        col("source_stage").alias("stage"),
        lit(False).alias("is_run"),
    )
    success_count = count_if(col("status") == "success")
    failure_count = count_if(col("status") == "failed")
    return (
        run_entries.unionByName(error_entries, allowMissingColumns=True)
        .groupBy("log_date", "stage")
        .agg(
            count_if("is_run").alias("runs"),
            success_count.alias("succeeded"),
            failure_count.alias("failed"),
            count_if("is_stuck").alias("stuck"),
            safe_percent(success_count, success_count + failure_count).alias(
                "success_pct"
            ),
            count_if(~col("is_run")).alias("errors"),
        )
    )


def errors_by_run(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """As-of join each error to its stage's latest run, leaving run columns null if it had ended."""
    columns = ("error_id", "logged_at", "source_stage", "error_type")
    candidates = runs.select(
        col("run_type").alias("source_stage"),
        "start_time",
        "run_id",
        "end_time",
        "status",
    )
    matched = asof_join(
        errors.select(*columns),
        candidates,
        ["source_stage"],
        ("logged_at", "error_id"),
        ("start_time", "run_id"),
    )
    end_time = col("match.end_time")
    active_run = when(end_time.isNull() | (end_time >= col("logged_at")), col("match"))
    return matched.select(
        *columns,
        active_run["run_id"].alias("run_id"),
        active_run["status"].alias("run_status"),
        elapsed(active_run["start_time"], col("logged_at")).alias("seconds_into_run"),
    )


def find_failure_streaks(
    runs: DataFrame, min_failures: int = MAX_ATTEMPTS
) -> DataFrame:
    """Find each stage's streaks of at least ``min_failures`` failures, and their recovery times.

    The failures in a streak and the success that ends it have the same number of preceding
    successes, so that count serves as the grouping key.
    """
    order_cols = ("start_time", "run_id")
    is_failed = col("failed")
    finished = runs.filter(col("status").isin("success", "failed")).select(
        "run_type", *order_cols, (col("status") == "failed").alias("failed")
    )
    success_flag = (~is_failed).cast("bigint")
    sorted_runs = sort_into_blocks(finished, "run_type", *order_cols)
    running_counts = with_running_aggregate(
        sorted_runs, ["run_type"], ["place"], success_flag
    )
    streaks = running_counts.groupBy(
        "run_type", (col("running") - success_flag).alias("streak")
    ).agg(
        min_by("run_id", "place").alias("first_run_id"),
        count_if(is_failed).alias("failures"),
        F.min("start_time").alias("first_failed_at"),
        F.max(when(is_failed, col("start_time"))).alias("last_failed_at"),
        F.max(when(~is_failed, col("start_time"))).alias("recovered_at"),
    )
    return streaks.filter(col("failures") >= min_failures).drop("streak")


def find_duration_anomalies(runs: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Find successful runs whose duration is over ``mad_threshold`` MADs from their stage's median.

    MAD is the median absolute deviation. A median may fall between two values, so it is stored
    as their sum. This keeps the comparison in exact integer arithmetic.
    """
    durations = runs.filter(
        (col("status") == "success") & col("end_time").isNotNull()
    ).select("run_id", "run_type", _duration_micros().alias("micros"))
    deviations = _with_doubled_median(durations, "micros", "twice_median").withColumn(
        "twice_distance", F.abs(col("micros") * 2 - col("twice_median"))
    )
    with_mad = _with_doubled_median(deviations, "twice_distance", "four_mads")
    is_slow = col("micros") * 2 > col("twice_median")
    return with_mad.filter(
        col("twice_distance") * 2 > col("four_mads") * mad_threshold
    ).select(
        "run_id",
        "run_type",
        (col("micros") / 1000).alias("duration_ms"),
        (col("twice_median") / 2000).alias("median_ms"),
        (col("four_mads") / 4000).alias("mad_ms"),
        when(is_slow, "slow").otherwise("fast").alias("direction"),
    )


def _with_doubled_median(runs: DataFrame, value_col: str, output_col: str) -> DataFrame:
    median_ranks = {
        "lower": lambda size: size / 2,
        "upper": lambda size: (size + 1) / 2,
    }
    medians = order_statistics(runs, ["run_type"], value_col, median_ranks).select(
        "run_type", (col("lower") + col("upper")).alias(output_col)
    )
    return Lookup(medians, "run_type").attach(runs, spread_by="run_id", how="inner")


def compute_write_throughput(batches: DataFrame) -> DataFrame:
    """Compute rows written, rows per second and exact latency percentiles per day and collection."""
    keys = ("log_date", "collection_name")
    with_date = batches.withColumn("log_date", to_date("logged_at"))
    is_timed = (col("duration_ms") > 0) & col("row_count").isNotNull()

    def sum_if_timed(column: str) -> Column:
        return F.sum(when(is_timed, col(column)))

    totals = with_date.groupBy(*keys).agg(
        count("*").alias("batches"),
        coalesce(F.sum("row_count"), lit(0)).alias("total_rows"),
        count_if(is_timed).alias("timed_batches"),
        (sum_if_timed("row_count") * 1000.0 / sum_if_timed("duration_ms")).alias(
            "rows_per_second"
        ),
    )
    ranks = {
        "p50_ms": lambda size: size * 50 / 100,
        "p95_ms": lambda size: size * 95 / 100,
    }
    latencies = order_statistics(
        with_date.filter(is_timed), keys, "duration_ms", ranks
    ).select(struct(*keys).alias("group"), *ranks)
    return totals.join(latencies, struct(*keys) == col("group"), "left").drop("group")
