"""Generic relational helpers used by the season questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``; planned as a take-ordered top-k.

    ``order`` should end with the group key so that ties are cut repeatably.
    """
    return df.orderBy(*order).limit(k)


def desc_nulls_first(col: str) -> Column:
    return F.col(col).desc_nulls_first()


def top_k_nulls_first(df: DataFrame, desc_cols: Sequence[str], k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """First ``k`` rows by ``desc_cols`` descending with nulls first, then ``tiebreak``."""
    return top_k(df, [desc_nulls_first(c) for c in desc_cols] + [F.col(c) for c in tiebreak], k)


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
