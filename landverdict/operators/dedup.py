"""Latest-row-per-key and best-row-per-key.

Both are aggregations (``max``/``min`` over a struct whose leading fields are
the ordering columns) rather than ``row_number`` windows: the aggregate is
combined map-side before the shuffle, so a key reloaded many times (a hot
parcel listed in every monthly snapshot) is reduced in each input partition
instead of being sorted whole in one task.  Remaining columns act as the
final tie-break, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_order{i}") for i, o in enumerate(order_cols)],
        *[F.col(f"`{c}`") for c in payload],
    )
    best = df.groupBy(*keys).agg(agg(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.`{c}`").alias(c) for c in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ("ingested_at",)) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values."""
    return _pick(df, keys, order, F.max)


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values."""
    return _pick(df, keys, order, F.min)
