"""Window functions over groups that may be too large for one task.

Rows are range-partitioned by group and sort key, which splits a large group into consecutive
partitions (slices) of bounded size. Each function is evaluated within a slice and then combined
with a carry value from the group's other slices. Only the first and last groups of a slice can
span slices, so the carry table has at most two rows per slice and is safe to broadcast.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from orderkiln.runtime.scratch import materialize

# One task sorts and buffers a whole slice, so scale the number of slices rather than their size.
ROWS_PER_SLICE = 250_000

_SLICE = "_slice"
_WHOLE = "_whole"


@dataclass(frozen=True)
class OrderedWindowFunction:
    """A window function decomposed into four steps for evaluation across slices."""

    within: Callable[[WindowSpec], Column]
    """Compute the local result, treating the slice as the whole group."""
    summary: Callable[[Column], Column]
    """Aggregate a group's rows in one slice into a summary, given their sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry value from the group's slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Combine the local result with the carry value, which may be null."""


def running_total(column: Column | str) -> OrderedWindowFunction:
    """Sum a non-null column over the current and all preceding rows of the group."""
    return OrderedWindowFunction(
        lambda window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda sort_key: F.sum(column),
        lambda totals, window: F.sum(totals).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda local, carry: F.coalesce(local + carry, local),
    )


def group_total(column: Column | str) -> OrderedWindowFunction:
    """Sum a column over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return OrderedWindowFunction(
        lambda window: F.sum(column).over(window.rowsBetween(*unbounded_frame)),
        lambda sort_key: F.sum(column),
        lambda totals, window: F.sum(totals).over(window.rowsBetween(*unbounded_frame)),
        lambda local, carry: F.coalesce(carry, local),
    )


def lag_value(column: Column | str) -> OrderedWindowFunction:
    """Get the previous row's value of a non-null column, or null for the group's first row."""
    return OrderedWindowFunction(
        lambda window: F.lag(column).over(window),
        lambda sort_key: F.max_by(column, sort_key),
        lambda last_values, window: F.lag(last_values).over(window),
        F.coalesce,
    )


def lead_value(column: Column | str) -> OrderedWindowFunction:
    """Get the next row's value of a non-null column, or null for the group's last row."""
    return OrderedWindowFunction(
        lambda window: F.lead(column).over(window),
        lambda sort_key: F.min_by(column, sort_key),
        lambda first_values, window: F.lead(first_values).over(window),
        F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows that support chained window operations and filters."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    slice_ends: DataFrame
    slices_to_place: int
    """The number of slices, or 0 once the first window step has assigned each its own partition."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "OrderedGroups":
        """Group rows by `keys`, or into a single group if `keys` is empty.

        `order_by` is ascending and must be unique within a group. `df` is first counted and sampled
        for the range bounds, so expensive row-level transforms belong in `prepare`, which runs once.
        """
        if not keys:
            df = df.withColumn(_WHOLE, F.lit(True))
            keys = [_WHOLE]
        partitioned_df = _repartition_by_range(df, [*keys, *order_by]).transform(
            prepare
        )
        last_slice = Observation()
        with_slice_id_df = partitioned_df.withColumn(_SLICE, F.spark_partition_id())
        sliced_df = materialize(
            with_slice_id_df.observe(last_slice, F.max(_SLICE).alias("id"))
        )
        boundaries_df = sliced_df.groupBy(_SLICE).agg(
            F.max(F.struct(*keys)).alias("_last_group")
        )
        return cls(
            sliced_df,
            tuple(keys),
            tuple(order_by),
            boundaries_df.select("_last_group"),
            (last_slice.get["id"] or 0) + 1,
        )

    def with_columns(self, **functions: OrderedWindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        local_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order_by)
        carry_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        slice_key = F.struct(*self.keys, _SLICE)
        sort_key = F.struct(*self.order_by)
        is_boundary_group = F.struct(*self.keys) == F.col("_last_group")

        summaries_df = (
            self.sliced.join(
                F.broadcast(self.slice_ends), is_boundary_group, "left_semi"
            )
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[
                    function.summary(sort_key).alias(name)
                    for name, function in functions.items()
                ]
            )
        )
        carry_columns = [
            function.carry(F.col(name), carry_window).alias(name)
            for name, function in functions.items()
        ]
        carry_df = summaries_df.select(
            slice_key.alias("_part"), F.struct(*carry_columns).alias("_carried")
        )
        # Hash partitioning could send several slices of a hot group to the same task.
        partitioned_df = (
            self.sliced.repartitionById(self.slices_to_place, _SLICE)
            if self.slices_to_place
            else self.sliced
        )
        combined_df = (
            partitioned_df.withColumns(
                {
                    name: function.within(local_window)
                    for name, function in functions.items()
                }
            )
            .join(F.broadcast(carry_df), slice_key == F.col("_part"), "left")
            .withColumns(
                {
                    name: function.combine(F.col(name), F.col("_carried")[name])
                    for name, function in functions.items()
                }
            )
        )
        return replace(
            self, sliced=combined_df.drop("_part", "_carried"), slices_to_place=0
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Subsequent window steps see only those that match."""
        return replace(self, sliced=self.sliced.where(condition))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(_SLICE, _WHOLE)


def _repartition_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition into slices of up to about `ROWS_PER_SLICE` rows, regardless of shuffle settings."""
    min_partitions = math.ceil(df.count() / ROWS_PER_SLICE)
    if min_partitions <= 1:
        return df.repartitionByRange(*columns)
    # An explicit partition count stops AQE from coalescing partitions based on their compressed size.
    return df.repartitionByRange(
        max(min_partitions, df.sparkSession.sparkContext.defaultParallelism), *columns
    )
