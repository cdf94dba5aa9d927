"""Skew-resistant running aggregates and lookbacks over ordered groups.

A standard window sorts each key in a single task. Here, a hot key is range-partitioned into slices
that are scanned in parallel. Each slice is then combined with a summary of the preceding slices,
such as their sum. There are at most a few slice boundaries and summaries per shuffle partition,
so both are broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    reverse,
    sort_array,
    struct,
    when,
)

from tidewatch.plans.frames import join_null_safe, top_n_per_key
from tidewatch.plans.scratch import materialize_and_count
from tidewatch.plans.skew import SlicePlan

_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_BITS_PER_LEVEL = 7


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must have no ties.

    Each window method adds its result as a column, and all of them share one shuffle.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> "OrderedGroups":
        """Detect and slice hot keys. ``df`` should be cheap to scan; pass ``row_count`` if known."""
        slice_plan = SlicePlan(df.select(*keys, *order_by), row_count)
        if slice_plan.is_needed:
            boundaries, boundary_count = materialize_and_count(
                _cuts(keys, order_by, slice_plan)
            )
            if boundary_count:
                return cls(
                    _assign_range_slices(
                        df, keys, order_by, boundaries, boundary_count
                    ),
                    keys,
                    order_by,
                    True,
                )
        return cls(df, keys, order_by, False)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.frame.drop("_slice")

    def number(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.running_sum(**{name: lit(1)})

    def running_sum(self, **values: Column) -> "OrderedGroups":
        """Add running sums of non-null values, including the current row."""
        return self._running(
            values, F.sum, lambda carry, local: coalesce(carry + local, local)
        )

    def running_min(self, **values: Column) -> "OrderedGroups":
        """Add running minimums, including the current row and ignoring nulls."""
        return self._running(values, F.min, least)

    def running_max(self, **values: Column) -> "OrderedGroups":
        """Add running maximums, including the current row and ignoring nulls."""
        return self._running(values, F.max, greatest)

    def latest_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null value from the preceding rows of the group."""
        local = last(value, ignorenulls=True).over(
            self._within().rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )
        if not self.is_sliced:
            return replace(self, frame=self.frame.withColumn(name, local))
        last_value = max_by(value, when(value.isNotNull(), struct(*self.order)))
        summaries = (
            self._hot_rows().groupBy(*self._slice_keys).agg(last_value.alias(name))
        )
        carry = last(name, ignorenulls=True).over(
            self._across().rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )
        return self._carrying(
            summaries, {name: (carry, local)}, lambda prev, curr: coalesce(curr, prev)
        )

    def preceding(self, name: str, value: Column, n: int) -> "OrderedGroups":
        """Add an array of the values from up to ``n`` preceding rows. Values must not be null."""
        local = collect_list(value).over(self._within().rowsBetween(-n, -1))
        if not self.is_sliced:
            return replace(self, frame=self.frame.withColumn(name, local))
        descending_order = [desc(column) for column in self.order]
        tail_rows = top_n_per_key(
            self._hot_rows(), self._slice_keys, descending_order, n
        )
        tail = sort_array(
            collect_list(struct("position", value.alias("value"))), asc=False
        )
        summaries = tail_rows.groupBy(*self._slice_keys).agg(tail["value"].alias(name))
        carry = flatten(collect_list(name).over(self._across().rowsBetween(-n, -1)))

        def concat_last_n(carry_values: Column, local_values: Column) -> Column:
            combined = coalesce(concat(carry_values, local_values), local_values)
            return reverse(F.slice(reverse(combined), 1, n))

        return self._carrying(summaries, {name: (carry, local)}, concat_last_n)

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, "_slice"] if self.is_sliced else list(self.keys)

    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _hot_rows(self) -> DataFrame:
        return self.frame.where("_slice IS NOT NULL")

    def _running(
        self,
        values: dict[str, Column],
        agg_fn: Callable[[Column | str], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        running_window = self._within().rowsBetween(_UNBOUNDED_PRECEDING, 0)
        local_aggs = {
            name: agg_fn(value).over(running_window) for name, value in values.items()
        }
        if not self.is_sliced:
            return replace(self, frame=self.frame.withColumns(local_aggs))
        slice_aggs = [agg_fn(value).alias(name) for name, value in values.items()]
        summaries = self._hot_rows().groupBy(*self._slice_keys).agg(*slice_aggs)
        carry_window = self._across().rowsBetween(_UNBOUNDED_PRECEDING, -1)
        partials = {
            name: (agg_fn(name).over(carry_window), local_aggs[name]) for name in values
        }
        return self._carrying(summaries, partials, combine_fn)

    def _carrying(
        self,
        summaries: DataFrame,
        partials: dict[str, tuple[Column, Column]],
        combine_fn: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Add columns that combine the carry from preceding slices with the slice-local result."""
        carry_cols = [
            carry.alias(f"_carry_{name}") for name, (carry, _) in partials.items()
        ]
        carry_df = broadcast(summaries.select(*self._slice_keys, *carry_cols))
        local_df = self.frame.withColumns(
            {name: local for name, (_, local) in partials.items()}
        )
        combined_df = (
            join_null_safe(local_df, carry_df, self._slice_keys, "left")
            .withColumns(
                {
                    name: combine_fn(col(f"_carry_{name}"), col(name))
                    for name in partials
                }
            )
            .drop(*[f"_carry_{name}" for name in partials])
        )
        return replace(self, frame=combined_df)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Collapse consecutive rows with equal ``state_cols`` into runs (gaps and islands).

    Returns the keys, the state columns, a 1-based ``run_no``, ``row_count``, the run's
    ``first_time`` and ``last_time``, and ``next_time``, the start time of the next run.
    """
    current_state = struct(*state_cols)
    is_run_start = ~col("_previous").eqNullSafe(current_state)
    numbered_df = (
        OrderedGroups.of(df, keys, order_by)
        .latest_before("_previous", current_state)
        .running_sum(run_no=is_run_start.cast("long"))
        .rows()
    )
    # Also assign each run's first row to the previous run, to supply that run's next_time.
    run_offsets = when(is_run_start, array(lit(0), lit(1))).otherwise(array(lit(0)))
    sort_key = when(col("_back") == 0, struct(*order_by))
    return (
        numbered_df.withColumn("_back", explode(run_offsets))
        .groupBy(*keys, (col("run_no") - col("_back")).alias("run_no"))
        .agg(
            *[min_by(name, sort_key).alias(name) for name in state_cols],
            F.count(sort_key).alias("row_count"),
            min_by(time_col, sort_key).alias("first_time"),
            max_by(time_col, sort_key).alias("last_time"),
            F.max(when(col("_back") == 1, col(time_col))).alias("next_time"),
        )
        .where("run_no > 0")
    )


def _cuts(
    keys: Sequence[str], order_by: Sequence[str], slice_plan: SlicePlan
) -> DataFrame:
    """Return the lower boundary of each slice of a hot key, numbered from 0 within the key."""
    sorted_samples = sort_array(collect_list(struct(*order_by)))
    return (
        slice_plan.sample()
        .groupBy(*keys)
        .agg(
            F.filter(
                sorted_samples, lambda _, i: i % slice_plan.samples_per_slice == 0
            ).alias("_cuts")
        )
        .where("size(_cuts) > 1")
        .select(*keys, posexplode("_cuts").alias("_cut_no", "_cut"))
    )


def _assign_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: DataFrame,
    boundary_count: int,
) -> DataFrame:
    """Add ``_slice``, the index of the range containing each row, or null for unsliced keys.

    Boundaries are searched as a tree, with one join per level, so each row is joined to only a
    small block of them.
    """
    sort_key = struct(*order_by)
    boundary_index = col("_cut_no")
    df = df.withColumn("_slice", lit(0))
    for shift in reversed(range(0, (boundary_count - 1).bit_length(), _BITS_PER_LEVEL)):
        stride = 1 << shift
        block_start = boundary_index - boundary_index % (stride << _BITS_PER_LEVEL)
        split_points = sort_array(
            collect_list(when(boundary_index > block_start, col("_cut")))
        )
        blocks = (
            boundaries.where(boundary_index % stride == 0)
            .groupBy(*keys, block_start.alias("_slice"))
            .agg(split_points.alias("_cuts"))
        )
        df = (
            join_null_safe(df, broadcast(blocks), [*keys, "_slice"], "left")
            .withColumn(
                "_slice", col("_slice") + stride * _bisect_right("_cuts", sort_key)
            )
            .drop("_cuts")
        )
    return df


def _bisect_right(array_col: str, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def search_step(count: Column, step: Column) -> Column:
        return when(get(array_col, count + step - 1) <= value, count + step).otherwise(
            count
        )

    steps = lit([1 << bit for bit in reversed(range(_BITS_PER_LEVEL))])
    return when(isnotnull(array_col), aggregate(steps, lit(0), search_step))
