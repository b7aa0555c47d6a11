"""Helpers shared by the operators: tables cut from their lineage, joins where NULL equals NULL, free names."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size up to which a joined side is broadcast.
BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new path in the session's checkpoint folder, which driver and executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return f"{root.rstrip('/')}/text-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Write a result to shared storage once and read it from there.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bytes(df: DataFrame) -> int:
    """How much memory the rows of a table take, roughly: 16 bytes for each value, and what longer ones hold."""
    size = F.lit(16 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType):
            size += 16 * F.coalesce(F.size(field.name), F.lit(0))
    return df.agg(F.sum(size)).first()[0] or 0


def join_by_size(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join on columns where NULL equals NULL, broadcasting `right` if it is at most BROADCAST_BYTES large.

    `right` is measured, so it should be a written table. A larger side is shuffled, and adaptive
    execution splits its hot keys. The columns of `right` in `on` are dropped.
    """
    names = {c: f"{c}__{uuid.uuid4().hex[:8]}" for c in on}
    side = right.withColumnsRenamed(names)
    if _bytes(right) <= BROADCAST_BYTES:
        side = F.broadcast(side)
    match = reduce(Column.__and__, (left[c].eqNullSafe(side[n]) for c, n in names.items()))
    joined = left.join(side, match, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*names.values())


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or a variant of it that no column of `df` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
