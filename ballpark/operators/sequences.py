"""Ordered running counts per key without one task per key.

A window ``partitionBy(team).orderBy(date)`` sends a team's whole history to
one task; with a few dozen teams and a growing number of games that caps the
parallelism at the number of teams. The running count here is split in two:

1. a window over ``(key, bucket)`` where ``bucket`` is monotone in the order
   (the game day), giving the count inside the bucket;
2. an offset per ``(key, bucket)``: the counts of all earlier buckets, from a
   window over the per-bucket totals. That table has one row per key and
   day, so its size is bounded by the calendar, not by the data.

The sum of the two is the exact running count in the full order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.session import cut_lineage


def running_counts(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    flags: dict[str, Column],
) -> DataFrame:
    """Add, for each name in ``flags``, the number of rows of the same key up to
    and including this row (in ``bucket``, then ``order``) where the flag holds.

    ``bucket`` must not decrease along ``order`` within a key. The counts
    inside a bucket and the bucket totals come from one window pass over
    ``(key, bucket)``. The input is checkpointed first because both the rows
    and the offsets derive from it.
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket)
    for name, cond in flags.items():
        staged = staged.withColumn(f"_f_{name}", F.when(cond, F.lit(1)).otherwise(F.lit(0)))
    # The rows feed both the per-bucket windows and the offsets; read them once.
    staged = cut_lineage(staged)

    part = Window.partitionBy(*keys, "_bucket")
    within = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name in flags:
        staged = staged.withColumn(f"_in_{name}", F.sum(f"_f_{name}").over(within)).withColumn(
            f"_t_{name}", F.sum(f"_f_{name}").over(part)
        )

    totals = staged.select(*keys, "_bucket", *[f"_t_{n}" for n in flags]).distinct()
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in flags]
    )
    out = staged.join(offsets, [*keys, "_bucket"], "inner")
    for name in flags:
        out = out.withColumn(name, (F.col(f"_o_{name}") + F.col(f"_in_{name}")).cast("long"))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in flags for p in ("f", "in", "t", "o")]
    return out.drop(*drop)
