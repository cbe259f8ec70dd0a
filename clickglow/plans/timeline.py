"""Skew-aware ordered window functions that spread a hot key across multiple tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from clickglow.plans.slices import SLICE, SliceBoundaries, find_slice_boundaries


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows ordered within each key, with hot keys split into slices.

    Each window method adds one column using a regular window within each slice. For hot keys it
    also aggregates each slice to one row, runs the same window over those aggregates and joins the
    result back. This is equivalent to a window over the whole key, and without hot keys the plan
    is just that window.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        *,
        like: DataFrame | None = None,
        slice_scale: float = 1,
    ) -> Timeline:
        """Build a timeline from ``df``. Hot key detection runs a count and at most one sample.

        Args:
            df: The input DataFrame. Values are not propagated between the slices of a null key.
            keys: The window partition columns; may be empty.
            order_cols: Non-null columns, sorted ascending, that identify a row within its key.
            like: A cheaper DataFrame with a similar key and order distribution to inspect
                instead, such as ``df`` before deduplication.
            slice_scale: Multiplier for the session's minimum slice size.
        """
        bounds = find_slice_boundaries(
            df if like is None else like, keys, order_cols, slice_scale
        )
        sliced_df = bounds.number(df) if bounds else df.withColumn(SLICE, lit(0))
        return cls(sliced_df, tuple(keys), tuple(order_cols), bounds)

    @property
    def is_split(self) -> bool:
        return self.cuts is not None

    @property
    def groups(self) -> list[str]:
        """The partition columns that spread each hot key across tasks."""
        return [*self.keys, SLICE] if self.is_split else list(self.keys)

    @property
    def hot_rows(self) -> DataFrame:
        """The rows whose key was split into slices."""
        return self.rows.filter(self.cuts.is_hot if self.cuts else lit(False))

    @property
    def ordinary_rows(self) -> DataFrame:
        """The rows whose key was not split."""
        return self.rows.filter(~self.cuts.is_hot) if self.cuts else self.rows

    @property
    def result(self) -> DataFrame:
        """The rows without the slice ID column."""
        return self.rows.drop(SLICE)

    def with_rows(self, df: DataFrame) -> Timeline:
        """Return a timeline with the same slices over a DataFrame derived from ``self.rows``."""
        return replace(self, rows=df)

    def previous(self, name: str, value: Column) -> Timeline:
        """Add the lag of a non-null ``value``. The result is null in each key's first row."""
        return self._add(name, value, _lag, max_by)

    def following(self, name: str, value: Column) -> Timeline:
        """Add the lead of a non-null ``value``. The result is null in each key's last row."""
        return self._add(name, value, _lead, min_by)

    def last_known(self, name: str, value: Column) -> Timeline:
        """Add the last non-null ``value`` among the key's preceding rows."""
        return self._add(name, value, _last_before, max_by)

    def sum_before(self, name: str, value: Column) -> Timeline:
        """Add the running sum of ``value`` per key, excluding the current row."""
        return self._add(
            name, value, _sum_before, lambda column, _: F.sum(column), _add_carry
        )

    def position(self, name: str) -> Timeline:
        """Add a 0-based row number within each key."""
        return self.sum_before(name, lit(1))

    def _add(
        self,
        name: str,
        value: Column,
        window_func: Callable[[Column, WindowSpec], Column],
        agg_func: Callable[[Column, Column], Column],
        merge_func: Callable[[Column, Column], Column] = coalesce,
    ) -> Timeline:
        slice_window = Window.partitionBy(*self.groups).orderBy(*self.order)
        df = self.rows.withColumn(name, window_func(value, slice_window))
        if not self.is_split:
            return self.with_rows(df)

        sort_key = when(value.isNotNull(), struct(*self.order))
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry_df = (
            self.hot_rows.groupBy(*self.groups)
            .agg(agg_func(value, sort_key).alias("_summary"))
            .select(
                *self.groups, window_func(col("_summary"), key_window).alias("_carried")
            )
        )
        joined_df = df.join(carry_df, self.groups, "left")
        merged_df = joined_df.withColumn(name, merge_func(col(name), col("_carried")))
        return self.with_rows(merged_df.select(*df.columns))


def _lag(value: Column, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _last_before(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_before(value: Column, window: WindowSpec) -> Column:
    running_sum = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return coalesce(running_sum, lit(0))


def _add_carry(inside: Column, carried: Column) -> Column:
    return inside + coalesce(carried, lit(0))
