"""Data quality checks on the event table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    inline,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    unix_micros,
)

from tidewatch import schemas
from tidewatch.functions.json import JsonValue, deduplicate_members, object_members
from tidewatch.functions.times import (
    HOUR,
    MINUTE,
    floor_div,
    micros,
    period_index,
    period_start,
)
from tidewatch.operators.checks import (
    Thresholds,
    with_check_status,
    build_check_records,
)
from tidewatch.operators.events import get_dated_orders
from tidewatch.plans.frames import ensure_parallelism
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.scratch import materialize, materialize_and_count

EVENT_TABLE = "raw_events"
NULL_RATE_COLUMNS = ("user_id", "event_time", "event_type")
NULL_RATE_THRESHOLDS = Thresholds(warn=5, fail=10)
DISTRIBUTION_THRESHOLDS = Thresholds(warn=0.125, fail=0.25)


@dataclass(frozen=True)
class CheckSchedule:
    """A sliding window over ingestion time, with length ``span`` and slide interval ``every``.

    In streaming mode, a check's first result is delayed by ``lateness``. Rows that arrive
    after that update the result.
    """

    every: timedelta
    span: timedelta = HOUR
    lateness: timedelta = 2 * MINUTE

    def __post_init__(self):
        if self.span % self.every:
            raise ValueError(f"A span of {self.span} is not a multiple of {self.every}")

    @property
    def panes(self) -> int:
        """The number of slide intervals (panes) in one window."""
        return self.span // self.every


HOURLY = CheckSchedule(HOUR)
NULL_RATE_SCHEDULE = CheckSchedule(2 * MINUTE)
SCHEMA_DRIFT_SCHEDULE = CheckSchedule(5 * MINUTE)


@dataclass(frozen=True)
class CountingCheck:
    """A check that counts the events matching each condition per key and evaluates the counts.

    Rows are pre-aggregated into panes, so only the panes are replicated across overlapping windows.
    """

    keys: Sequence[str]
    conditions: Mapping[str, Column]
    grade: Callable[[DataFrame], DataFrame]

    def run(self, events: DataFrame, when: CheckSchedule | Column) -> DataFrame:
        """Run the check on a schedule, or once over all ``events`` if ``when`` is a timestamp."""
        if isinstance(when, CheckSchedule):
            return self.grade(self.windows(self.panes(events, when), when))
        counts = events.groupBy(*self.keys).agg(*self._counts())
        return self.grade(counts.withColumn("checked_at", when))

    def panes(self, events: DataFrame, schedule: CheckSchedule) -> DataFrame:
        """Count events per ``pane``, which is indexed by the first check that includes it."""
        pane = -floor_div(-unix_micros("ingested_at"), micros(schedule.every))
        return events.groupBy(pane.alias("pane"), *self.keys).agg(*self._counts())

    def windows(
        self, panes: DataFrame, schedule: CheckSchedule, *extra_aggs: Column
    ) -> DataFrame:
        """Sum the pane counts and compute any ``extra_aggs`` per ``checked_at``."""
        check_indexes = explode(sequence("pane", col("pane") + (schedule.panes - 1)))
        checked_at = period_start(col("check_no"), schedule.every).alias("checked_at")
        sums = [F.sum(name).alias(name) for name in self.conditions]
        exploded_panes = panes.withColumn("check_no", check_indexes)
        return exploded_panes.groupBy(checked_at, *self.keys).agg(*sums, *extra_aggs)

    def _counts(self) -> list[Column]:
        return [
            count_if(condition).alias(name)
            for name, condition in self.conditions.items()
        ]


def null_rate_check(
    columns: Sequence[str] = NULL_RATE_COLUMNS,
    thresholds: Thresholds = NULL_RATE_THRESHOLDS,
    table_name: str = EVENT_TABLE,
) -> CountingCheck:
    """Build a check of each column's null percentage. Empty windows produce no results."""
    null_conditions = {
        f"nulls_{index}": isnull(name) for index, name in enumerate(columns)
    }
    column_stats = [
        struct(
            lit(index).alias("position"),
            lit(name).alias("column_name"),
            col(f"nulls_{index}").alias("null_rows"),
        )
        for index, name in enumerate(columns)
    ]

    def evaluate(counts: DataFrame) -> DataFrame:
        metrics = (
            counts.where("total_rows > 0")
            .select("checked_at", "total_rows", inline(array(*column_stats)))
            .withColumn("table_name", lit(table_name))
            .withColumn("actual_value", col("null_rows") / col("total_rows") * 100)
        )
        return build_check_records(
            with_check_status(metrics, thresholds),
            schemas.NULL_RATE,
            subject="column_name",
            details={"column_name": "column_name", "null_rate_percent": "actual_value"},
            position=col("position"),
        ).drop("position")

    return CountingCheck([], {"total_rows": lit(True), **null_conditions}, evaluate)


def schema_drift_check(
    expected: str = schemas.CURRENT_SCHEMA_VERSION, table_name: str = EVENT_TABLE
) -> CountingCheck:
    """Build a check that emits one warning per unexpected schema version, including null."""
    subject = "unexpected_schema_version"

    def evaluate(counts: DataFrame) -> DataFrame:
        warnings = (
            counts.where("occurrence_count > 0")
            .withColumnRenamed("schema_version", subject)
            .withColumns(
                {
                    "table_name": lit(table_name),
                    "status": lit(schemas.WARNING),
                    "threshold": lit(None).cast("double"),
                    "actual_value": lit(None).cast("double"),
                }
            )
        )
        details = {name: name for name in [subject, "occurrence_count"]}
        return build_check_records(warnings, schemas.SCHEMA_DRIFT, subject, details)

    is_unexpected = ~col("schema_version").eqNullSafe(expected)
    return CountingCheck(
        ["schema_version"], {"occurrence_count": is_unexpected}, evaluate
    )


def null_rates(
    events: DataFrame,
    when: CheckSchedule | Column = NULL_RATE_SCHEDULE,
    columns: Sequence[str] = NULL_RATE_COLUMNS,
    thresholds: Thresholds = NULL_RATE_THRESHOLDS,
    table_name: str = EVENT_TABLE,
) -> DataFrame:
    """Run :func:`null_rate_check` on stored events."""
    return null_rate_check(columns, thresholds, table_name).run(events, when)


def schema_drift(
    events: DataFrame,
    when: CheckSchedule | Column = SCHEMA_DRIFT_SCHEDULE,
    expected: str = schemas.CURRENT_SCHEMA_VERSION,
    table_name: str = EVENT_TABLE,
) -> DataFrame:
    """Run :func:`schema_drift_check` on stored events, pushing its filter down to the scan."""
    check = schema_drift_check(expected, table_name)
    return check.run(events.where(check.conditions["occurrence_count"]), when)


def property_drift(events: DataFrame) -> DataFrame:
    """Profile each property's JSON types, frequency and first/last seen per event type and version.

    Events are pre-aggregated by the shape of their properties, which has low cardinality.
    """
    shapes = (
        ensure_parallelism(events)
        .withColumn("shape", object_members("properties_json", JsonValue.kind))
        .groupBy("event_type", "schema_version", "shape")
        .agg(
            count("*").alias("occurrences"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    # Append a null sentinel to each shape to get the total event count in the same pass.
    members = array_append(
        coalesce(deduplicate_members(col("shape")), array()), lit(None)
    )
    counts = materialize(
        shapes.withColumn("member", explode(members))
        .groupBy(
            struct("event_type", "schema_version").alias("kind_of_event"),
            col("member.name").alias("property"),
            col("member.value").alias("json_kind"),
        )
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    totals = counts.where("property IS NULL").selectExpr(
        "kind_of_event", "occurrences AS events"
    )
    return (
        counts.where("property IS NOT NULL")
        .join(totals, "kind_of_event")
        .selectExpr(
            "kind_of_event.*",
            "property",
            "json_kind",
            "occurrences",
            "occurrences / events AS share",
            "first_seen",
            "last_seen",
        )
    )


def missing_partitions(events: DataFrame) -> DataFrame:
    """Return a failed check for each gap of consecutive hours in an event type's ingestion."""
    hours = events.select(
        "event_type", period_index("ingested_at", HOUR).alias("hour")
    ).distinct()
    hours = materialize(hours)
    # Add a sentinel hour beyond each end of the table's range to detect leading and trailing gaps.
    sentinel_hours = hours.agg(array(F.min("hour") - 1, F.max("hour") + 1)).scalar()
    event_type_hours = hours.where("event_type IS NOT NULL")
    padded_hours = event_type_hours.unionByName(
        event_type_hours.select("event_type")
        .distinct()
        .withColumn("fences", sentinel_hours)
        .select("event_type", explode("fences").alias("hour"))
    )
    next_hour = lead("hour").over(Window.partitionBy("event_type").orderBy("hour"))
    return (
        padded_hours.withColumn("next_hour", next_hour)
        .where("next_hour > hour + 1")
        .select(
            "event_type",
            period_start(col("hour") + 1, HOUR).alias("gap_start"),
            period_start(col("next_hour"), HOUR).alias("gap_end"),
            expr("next_hour - hour - 1").alias("missing_hours"),
            lit(schemas.MISSING_PARTITION).alias("check_type"),
            lit(schemas.FAILED).alias("status"),
        )
    )


def value_distribution_checks(
    events: DataFrame,
    baseline_days: int = 7,
    thresholds: Thresholds = DISTRIBUTION_THRESHOLDS,
) -> DataFrame:
    """Compare each day's order amounts with preceding days by exact Kolmogorov-Smirnov distance."""
    amounts = get_dated_orders(events).where("order_amount IS NOT NULL")
    amount_counts, row_count = materialize_and_count(
        amounts.groupBy("date", "order_amount")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy((unix_date("date") + col("age")).alias("day"), "order_amount")
        .agg(
            expr("sum(IF(age = 0, count, 0))").alias("sample"),
            expr("sum(IF(age > 0, count, 0))").alias("baseline"),
        )
    )
    # Safe to broadcast: one row per calendar day, regardless of order volume.
    sample_sizes = broadcast(
        amount_counts.groupBy("day")
        .agg(
            F.sum("sample").alias("sample_count"),
            F.sum("baseline").alias("baseline_count"),
        )
        .where("sample_count > 0 AND baseline_count > 0")
    )

    def multiply(left: str, right: str) -> Column:
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    # Compare the CDFs over a common denominator so that threshold comparisons are exact.
    cdf_diff = multiply("sample_up_to", "baseline_count") - multiply(
        "baseline_up_to", "sample_count"
    )
    denominator = multiply("sample_count", "baseline_count")

    def exceeds(threshold: float) -> Column:
        fraction = Fraction(str(threshold))
        return (
            col("widest_gap") * fraction.denominator > denominator * fraction.numerator
        )

    status = (
        F.when(exceeds(thresholds.fail), schemas.FAILED)
        .when(exceeds(thresholds.warn), schemas.WARNING)
        .otherwise(schemas.PASSED)
    )
    return (
        OrderedGroups.of(amount_counts, ["day"], ["order_amount"], row_count)
        .running_sum(sample_up_to=col("sample"), baseline_up_to=col("baseline"))
        .rows()
        .join(sample_sizes, "day")
        .groupBy("day", "sample_count", "baseline_count")
        .agg(F.max(F.abs(cdf_diff)).alias("widest_gap"))
        .select(
            date_from_unix_date("day").alias("date"),
            "sample_count",
            "baseline_count",
            (col("widest_gap").cast("double") / denominator.cast("double")).alias(
                "actual_value"
            ),
            lit(schemas.VALUE_DISTRIBUTION).alias("check_type"),
            status.alias("status"),
        )
    )
