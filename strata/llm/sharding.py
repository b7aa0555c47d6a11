"""Placing rows on shards through a lookup table (Maglev hashing)."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import free_name

#: Slots of the table: a prime, and at least 100 times the number of shards for an even share.
SLOTS = 16_381


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot.

    Every shard has a preference order of all slots: a start and a step taken from its name. The
    shards take turns, and each claims the first slot of its order that is still free. So shares
    differ by one slot at most, and few slots change hands when a shard is added or removed.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, one at least and no more than slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table, left = [-1] * slots, slots
    while left:
        for number, order in enumerate(orders[:left]):
            while table[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % slots
            table[order[0]] = number
            left -= 1
    return table


def shard_slots(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows (slot, shard)."""
    owners = F.split(F.lit(" ".join(map(str, lookup_table(shards, slots)))), " ")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def assign_shards(rows: DataFrame, shards: Sequence[str], key_columns: Sequence[str] = ("doc_id",), slots: int = SLOTS, shard_column: str = "shard") -> DataFrame:
    """The rows with the shard that holds them; nothing is shuffled.

    A hash of the key columns picks a slot of the broadcast table, which has `slots` rows
    however large the data are. Rows with equal keys, NULL included, share a shard, so a key
    should have few rows: the default is the document's own id, not its source.
    A column of the rows that has the name of `shard_column` is replaced.
    """
    slot = free_name(rows, "_slot")
    table = shard_slots(rows.sparkSession, shards, slots).select(F.col("slot").alias(slot), F.col("shard").alias(shard_column))
    placed = rows.withColumn(slot, F.pmod(F.xxhash64(*key_columns), F.lit(slots)).cast("int")).drop(shard_column)
    return placed.join(F.broadcast(table), slot).drop(slot)
