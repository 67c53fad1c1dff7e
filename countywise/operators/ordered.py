"""Skew-resistant window functions that split large groups across tasks.

A standard window sorts each group in a single task, which becomes a straggler when one year, state
or topic partition holds a third of the rows. Here such a group is range-partitioned into slices of
consecutive rows. The window runs within every slice in parallel; each slice is also aggregated to
one summary row, and a second window over the summaries supplies the contribution of the preceding
and following slices. Results are exact regardless of where the slice boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from countywise.operators.search import with_bisect_right
from countywise.operators.sizing import get_shuffle_partitions

MIN_SLICE_ROWS = 15_000
MAX_SLICE_ROWS = 4_000_000
MAX_SLICES = 2**15
SAMPLE_PER_SLICE = 16
_SLICES_PER_TASK = 8
_SLICE_COLUMN = "_slice"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_UNBOUNDED_FOLLOWING = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Compute the local result over the rows of the current slice."""
    summary: Callable[[Column], Column]
    """Aggregate a slice to one summary value, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute the value carried into a slice from its group's slice summaries."""
    merge: Callable[[Column, Column], Column] = F.coalesce
    """Combine the results of ``within`` and ``across``. The latter may be null."""


def running_sum(value: Column) -> SlicedWindowFunction:
    """Sum a non-null value up to and including the current row."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(_UNBOUNDED_PRECEDING, 0)),
        lambda _: F.sum(value),
        lambda total, window: F.sum(total).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
        lambda local_sum, preceding_total: local_sum
        + F.coalesce(preceding_total, F.lit(0)),
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum a value over the whole group."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, _UNBOUNDED_FOLLOWING)
        ),
        lambda _: F.sum(value),
        lambda total, window: F.sum(total).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, _UNBOUNDED_FOLLOWING)
        ),
        lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum non-null value up to and including the current row."""
    return SlicedWindowFunction(
        lambda window: F.max(value).over(window.rowsBetween(_UNBOUNDED_PRECEDING, 0)),
        lambda _: F.max(value),
        lambda maximum, window: F.max(maximum).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
        F.greatest,
    )


def running_last(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
        ),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda last, window: F.last(last, ignorenulls=True).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
    )


def lag_value(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lag(value).over(window),
        lambda sort_key: F.max_by(value, sort_key),
        lambda last, window: F.lag(last).over(window),
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's value. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda first, window: F.lead(first).over(window),
    )


def sample_for_slice_boundaries(df: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLE_PER_SLICE`` rows per slice, or return None if one slice is enough.

    The sample only determines slice boundaries, so it affects load balancing but never the result.
    """
    num_rows = df.count()
    target_slices = max(
        _SLICES_PER_TASK * get_shuffle_partitions(df), num_rows // MAX_SLICE_ROWS
    )
    num_slices = min(target_slices, num_rows // MIN_SLICE_ROWS, MAX_SLICES)
    return (
        df.sample(min(1.0, num_slices * SAMPLE_PER_SLICE / num_rows), seed=0)
        if num_slices > 1
        else None
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` for sliced window functions, in an ascending, tie-free ``order``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Split large groups at sampled quantiles, leaving the others unsplit.

        Null is treated as a regular key. ``df`` is evaluated several times, so it should be a plain
        scan or be materialized.
        """
        bounds = _Cuts.sample(df, keys, order_by)
        return cls(
            bounds.number_slices(df) if bounds else df,
            keys,
            order_by,
            is_cut=bool(bounds),
        )

    def with_columns(self, **funcs: SlicedWindowFunction) -> "OrderedGroups":
        """Add a column per window function. Chained calls can use them and reuse the slices."""
        partition_cols = [_SLICE_COLUMN, *self.keys] if self.is_cut else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: func.within(window) for name, func in funcs.items()}
        )
        return replace(
            self, sliced=self._with_other_slices(df, funcs) if self.is_cut else df
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def _with_other_slices(
        self, df: DataFrame, funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        carry_cols = {name: f"_carried_{name}" for name in funcs}
        summaries = (
            self.sliced.filter(F.col(_SLICE_COLUMN) >= 0)
            .groupBy(_SLICE_COLUMN, *self.keys)
            .agg(
                *[
                    func.summary(F.struct(*self.order)).alias(name)
                    for name, func in funcs.items()
                ]
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_values = summaries.select(
            _SLICE_COLUMN,
            *[
                func.across(F.col(name), window).alias(carry_cols[name])
                for name, func in funcs.items()
            ],
        )
        # Safe to broadcast: there is one row per slice, so not many more than MAX_SLICES.
        merged = df.join(F.broadcast(carry_values), _SLICE_COLUMN, "left").withColumns(
            {
                name: func.merge(F.col(name), F.col(carry_cols[name]))
                for name, func in funcs.items()
            }
        )
        return merged.drop(*carry_cols.values())


@dataclass(frozen=True)
class _Cuts:
    """Slice boundaries of the large groups, as a small table with one sorted array per group."""

    table: DataFrame
    most_per_group: int
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "_Cuts | None":
        """Pick boundaries from a bounded sample for each group that spans at least two slices."""
        sample = sample_for_slice_boundaries(df)
        if sample is None:
            return None
        step = SAMPLE_PER_SLICE
        bounds = F.filter(
            F.sort_array("_sample"), lambda _, i: (i > 0) & (i % step == 0)
        )
        group_bounds = (
            sample.groupBy(*keys)
            .agg(F.collect_list(F.struct(*order_by)).alias("_sample"))
            .filter(F.size("_sample") >= 2 * step)
            .select(
                *[F.col(key).alias(f"_cut_{key}") for key in keys],
                bounds.alias("_cuts"),
            )
        )
        # Collect to the driver so that every plan branch and task retry sees the same boundaries.
        collected = group_bounds.toArrow()
        if not collected.num_rows:
            return None
        max_size = max(map(len, collected["_cuts"]))
        table = df.sparkSession.createDataFrame(
            collected.append_column(
                "_first_slice", [np.arange(collected.num_rows) * (max_size + 1)]
            ),
            StructType([*group_bounds.schema, StructField("_first_slice", LongType())]),
        )
        return cls(table, max_size, keys, order_by)

    def number_slices(self, df: DataFrame) -> DataFrame:
        """Assign unique slice ids that increase within each split group.

        Unsplit groups get a negative hash of their keys, which lets sort comparisons short-circuit.
        """
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_cut_{key}")) for key in self.keys
        ]
        joined = df.join(F.broadcast(self.table), join_condition, "left")
        sort_key = F.struct(*self.order)
        joined = with_bisect_right(
            joined, "_passed", "_cuts", sort_key, self.most_per_group
        )
        unsplit_id = -1 - F.shiftrightunsigned(F.xxhash64(*self.keys), 1)
        slice_id = F.coalesce(F.col("_first_slice") + F.col("_passed"), unsplit_id)
        return joined.select(*df.columns, slice_id.alias(_SLICE_COLUMN))
