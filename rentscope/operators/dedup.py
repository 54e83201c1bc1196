"""Keep one row per key: the latest or the earliest by an explicit order.

Both are single aggregations (``max_by`` / ``min_by`` over an ordering struct),
so Spark combines rows map-side before the shuffle: a key that holds a third of
all rows still sends only one partial row per task.  A window with
``row_number`` would instead pull every row of the hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _pick(df: DataFrame, keys: Sequence[str], order, values, pick) -> DataFrame:
    keys = list(keys)
    values = [c for c in (values or df.columns) if c not in keys]
    chosen = pick(F.struct(*[F.col(c) for c in values]), F.struct(*_as_cols(order)))
    return df.groupBy(*keys).agg(chosen.alias("_row")).select(
        *keys, *[F.col("_row").getField(c).alias(c) for c in values]
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] = ("fetched_at", "event_id"),
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple."""
    return _pick(df, keys, order, values, F.max_by)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] = ("fetched_at", "event_id"),
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    return _pick(df, keys, order, values, F.min_by)


def distinct_events(df: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """Drop repeated deliveries.  Rows equal in ``event_id`` are exact copies, so
    one survivor per id is the same as one per distinct row."""
    return df.dropDuplicates(list(keys))
