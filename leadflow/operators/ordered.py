"""Skew-tolerant window functions: running totals, as-of values, lag and lead per key.

A standard window sends all rows of a key to one task, and is used for keys that are not hot. Rows of
hot keys are instead range-partitioned by key and sort order into equal-sized slices. Windows run within
each slice, and state is carried between slices through a summary table with one row per slice and key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadflow.storage import pinned

# Session config key and default for the row count at which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.leadflow.hotKeyRows"
_HOT_KEY_ROWS = 200_000
_SAMPLED_PER_HOT_KEY = 50
# Any key outside the top N holds less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per slice and then combined across slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_total(value: Column) -> Scan:
    """Build a scan for the cumulative sum of a non-null column per key, including the current row."""
    return Scan(
        lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        lambda sort_key: F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            _cumulative_frame(slice_window, -1)
        ),
        lambda local_total, carry: local_total + F.coalesce(carry, F.lit(0)),
    )


def last_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null value at or before the current row, as used in an as-of join."""
    return Scan(
        lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, slice_window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(slice_window, -1)
        ),
    )


def max_preceding(value: Column) -> Scan:
    """Build a scan for the running maximum per key, excluding the current row."""
    return Scan(
        lambda window: F.max(value).over(_cumulative_frame(window, -1)),
        lambda sort_key: F.max(value),
        lambda summary, slice_window: F.max(summary).over(
            _cumulative_frame(slice_window, -1)
        ),
        F.greatest,
    )


def lag_value(value: Column) -> Scan:
    """Build a scan for the previous row's value per key. ``value`` must be non-null."""
    return Scan(
        lambda window: F.lag(value).over(window),
        lambda sort_key: F.max_by(value, sort_key),
        lambda summary, slice_window: F.lag(summary).over(slice_window),
    )


def lead_value(value: Column) -> Scan:
    """Build a scan for the next row's value per key. ``value`` must be non-null."""
    return Scan(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, slice_window: F.lead(summary).over(slice_window),
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by :func:`partition_for_scans`. Scans and filters preserve the partitioning."""

    _ordinary: DataFrame
    _sliced: DataFrame | None
    _keys: Sequence[str]
    _order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return (
            self._ordinary
            if self._sliced is None
            else self._ordinary.unionByName(self._sliced.drop("_slice"))
        )

    def where(self, condition: Column) -> OrderedRows:
        sliced_df = None if self._sliced is None else self._sliced.where(condition)
        return replace(
            self, _ordinary=self._ordinary.where(condition), _sliced=sliced_df
        )

    def scan(self, **scans: Scan) -> OrderedRows:
        """Add one column per scan."""
        ordinary_df = self._windowed(self._ordinary, self._keys, scans)
        if self._sliced is None:
            return replace(self, _ordinary=ordinary_df)
        slice_keys = ["_slice", *self._keys]
        sliced_df = (
            self._windowed(self._sliced, slice_keys, scans)
            .join(F.broadcast(self._carried(scans)), slice_keys)
            .withColumns(
                {
                    name: scan.combine(F.col(name), F.col(f"_carried.{name}"))
                    for name, scan in scans.items()
                }
            )
            .drop("_carried")
        )
        return replace(self, _ordinary=ordinary_df, _sliced=sliced_df)

    def _windowed(
        self, df: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        return df.withColumns(
            {name: scan.within_slice(window) for name, scan in scans.items()}
        )

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute carry-over values per slice and key. The result has fewer rows than slices plus hot keys."""
        sort_key = F.struct(*self._order)
        slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_cols = [
            scan.across_slices(F.col(name), slice_window).alias(name)
            for name, scan in scans.items()
        ]
        return (
            self._sliced.groupBy("_slice", *self._keys)
            .agg(
                *[
                    scan.slice_summary(sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
            .select("_slice", *self._keys, F.struct(*carry_cols).alias("_carried"))
        )


def partition_for_scans(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedRows:
    """Partition rows with non-null ``keys`` for scans in ascending ``order_by`` order.

    The input is read more than once, so checkpoint it first if it is expensive to compute. The
    slices are checkpointed here because range boundaries are sampled and must stay stable
    between passes and after executor loss.
    """
    is_hot = _detect_hot_keys(df, keys)
    if is_hot is None:
        return OrderedRows(df, None, keys, order_by)
    sliced_df = (
        df.where(is_hot)
        .repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    return OrderedRows(df.where(~is_hot), pinned(sliced_df), keys, order_by)


def _detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys found by sampling, or None if there are none.

    Sampling only affects which execution path a key takes. Both paths give exact results.
    """
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    counts_df = (
        df.sample(fraction, seed=0)
        .groupBy(key_hash)
        .count()
        .where(F.col("count") >= threshold * fraction)
    )
    hot_key_hashes = [
        row[0] for row in counts_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None
