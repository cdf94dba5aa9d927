"""Table row count snapshots and anomaly checks."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    signum,
    struct,
    when,
)

from tidewatch.functions.times import instant, utc_date
from tidewatch.operators.checks import (
    Thresholds,
    with_check_status,
    build_check_records,
)
from tidewatch.operators.events import is_event_type
from tidewatch.plans.frames import first_per_key, union_all
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.scratch import materialize_and_count
from tidewatch.plans.skew import SaltedJoin
from tidewatch.schemas import ORDER_PLACED, ROW_COUNT_ANOMALY, USER_CREATED

ROW_COUNT_THRESHOLDS = Thresholds(warn=25, fail=50)
_READING_ORDER = ["observed_at", "row_count"]


def table_row_counts(
    tables: Mapping[str, DataFrame], observed_at: datetime
) -> DataFrame:
    """Return a row count snapshot for each table, using a single query plan."""
    counts = union_all(
        table.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )
    return counts.withColumn("observed_at", instant(observed_at))


def historical_row_counts(
    events: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Compute row counts of the event table and its three marts as of each timestamp, in one scan.

    A mart has a row for a date as soon as the first matching event for that date is ingested.
    """
    mart_filters = {
        "analytics_daily_revenue": is_event_type(ORDER_PLACED),
        "analytics_user_funnel": lit(True),
        "analytics_user_retention": is_event_type(USER_CREATED),
    }
    ingested_at = col("ingested_at")
    cutoffs = dict(enumerate(map(instant, timestamps)))
    daily_stats = events.groupBy(utc_date("event_time").alias("date")).agg(
        *[
            count_if(ingested_at <= cutoff).alias(f"events_{i}")
            for i, cutoff in cutoffs.items()
        ],
        *[
            F.min(when(cond, ingested_at)).alias(mart)
            for mart, cond in mart_filters.items()
        ],
    )
    snapshots = []
    for i, cutoff in cutoffs.items():
        counts = {
            mart: count_if(isnotnull("date") & (col(mart) <= cutoff))
            for mart in mart_filters
        }
        counts["raw_events"] = coalesce(F.sum(f"events_{i}"), lit(0))
        snapshots += [
            struct(lit(name), count, cutoff) for name, count in counts.items()
        ]
    counts_df = daily_stats.agg(array(*snapshots).alias("readings")).select(
        inline("readings")
    )
    return counts_df.toDF("table_name", "row_count", "observed_at")


def get_initial_baselines(snapshots: DataFrame) -> DataFrame:
    """Return each table's earliest snapshot as its baseline."""
    return first_per_key(snapshots, ["table_name"], _READING_ORDER).selectExpr(
        "table_name", "row_count AS baseline_count", "observed_at AS baseline_at"
    )


def attach_baseline(
    snapshots: DataFrame, baselines: DataFrame | None = None
) -> DataFrame:
    """Join each distinct snapshot to its table's baseline, excluding the baseline snapshot itself.

    If ``baselines`` has a ``period`` column, it is added to the join key and must also be
    present in ``snapshots``.
    """
    keys = [
        "table_name",
        *{"period"}.intersection([] if baselines is None else baselines.columns),
    ]
    # Deduplicate first, because identical rows would all get the same salt.
    deduped, row_count = materialize_and_count(snapshots.distinct())
    return (
        SaltedJoin(deduped, keys, row_count)
        .join(get_initial_baselines(deduped) if baselines is None else baselines)
        .where("NOT (observed_at <=> baseline_at AND row_count = baseline_count)")
        .selectExpr(
            "table_name", "observed_at", "row_count AS current_count", "baseline_count"
        )
    )


def row_count_anomalies(
    snapshots: DataFrame,
    baselines: DataFrame | None = None,
    thresholds: Thresholds = ROW_COUNT_THRESHOLDS,
) -> DataFrame:
    """Check each snapshot's percent change from a fixed baseline."""
    results = _grade_percent_change(attach_baseline(snapshots, baselines), thresholds)
    details = {
        name: name for name in ["baseline_count", "current_count", "change_percent"]
    }
    checks = results.selectExpr(
        "*", "observed_at AS checked_at", "current_count AS tie_break"
    )
    return build_check_records(checks, ROW_COUNT_ANOMALY, "current_count", details)


def rolling_row_count_anomalies(
    snapshots: DataFrame,
    lookback: int = 7,
    thresholds: Thresholds = ROW_COUNT_THRESHOLDS,
) -> DataFrame:
    """Check each snapshot against the lower median of the previous ``lookback`` snapshots.

    The rolling baseline lets steady growth pass, while sudden drops and spikes fail.
    """
    deduped, row_count = materialize_and_count(snapshots.distinct())
    with_baseline = (
        OrderedGroups.of(deduped, ["table_name"], _READING_ORDER, row_count)
        .preceding("earlier", col("row_count"), lookback)
        .rows()
        .where("size(earlier) > 0")
        .selectExpr(
            "table_name",
            "observed_at",
            "row_count AS current_count",
            "get(sort_array(earlier), int((size(earlier) - 1) div 2)) AS baseline_count",
        )
    )
    return _grade_percent_change(with_baseline, thresholds).drop(
        "actual_value", "threshold"
    )


def _grade_percent_change(counts: DataFrame, thresholds: Thresholds) -> DataFrame:
    change = _percent_change(col("baseline_count"), col("current_count"))
    metrics = counts.withColumn("change_percent", change)
    return with_check_status(
        metrics.withColumn("actual_value", F.abs("change_percent")), thresholds
    )


def _percent_change(baseline: Column, current: Column) -> Column:
    """Return the percent change. A zero baseline gives infinity, or NaN if ``current`` is 0 too."""
    change = when(baseline != 0, (current - baseline) / baseline * 100)
    return change.otherwise(signum(current) * float("inf"))
