"""Latest version per business key.

The winner of each key is the row with the largest tuple
(order columns..., remaining columns in table order), where NULL is the
smallest value. That ordering is total, so the result does not depend on the
input order, and exact repeats collapse into one row.

It is computed as `max(struct(...))` grouped by the key, which Spark runs as a
partial aggregate on each map task before the shuffle: a key with millions of
versions is reduced locally first and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Column, order_by: Sequence[str], key_name: str = "_key") -> DataFrame:
    """One row per `key` value: the largest by `order_by`, ties broken by the remaining columns.

    `order_by` lists columns compared first, each descending with NULL last.
    The remaining columns of `df`, in their order, break the remaining ties
    the same way. The output has the columns of `df` plus `key_name`.
    """
    cols = df.columns
    rest = [c for c in cols if c not in order_by]
    ordered = list(order_by) + rest
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(ordered)])
    winners = df.groupBy(key.alias(key_name)).agg(F.max(packed).alias("_winner"))
    return winners.select(
        *[F.col("_winner").getField(f"f{ordered.index(c)}").alias(c) for c in cols],
        F.col(key_name),
    )
