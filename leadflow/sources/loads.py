"""Split a table by range into consecutive loads of roughly equal size."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def build_load_filters(df: DataFrame, order_col: str, num_loads: int) -> list[Column]:
    """Build ascending range filters on a non-null ID or timestamp column. Each row matches exactly one."""
    if num_loads == 1:
        return [F.lit(True)]
    column = F.col(order_col)
    is_timestamp = isinstance(df.schema[order_col].dataType, TimestampType)
    fractions = [i / num_loads for i in range(1, num_loads)]
    quantiles = df.agg(
        F.percentile_approx(
            F.unix_micros(column) if is_timestamp else column, fractions, 100
        )
    ).first()[0]
    bounds = [
        F.timestamp_micros(F.lit(bound)) if is_timestamp else F.lit(bound)
        for bound in quantiles or [0] * len(fractions)
    ]
    return [
        column <= bounds[0],
        *[(column > low) & (column <= high) for low, high in pairwise(bounds)],
        column > bounds[-1],
    ]


def split_into_loads(df: DataFrame, order_col: str, num_loads: int) -> list[DataFrame]:
    """Return one DataFrame per range. The filters are pushed down, so a sorted table is read only once."""
    return [
        df.where(condition)
        for condition in build_load_filters(df, order_col, num_loads)
    ]
