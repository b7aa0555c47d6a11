from collections import Counter

import pytest

from strata.llm.sharding import assign_shards, lookup_table

NAMES = [f"node-{i}" for i in range(20)]


def test_shares_are_even_and_few_slots_move():
    table = lookup_table(NAMES, 5003)
    counts = Counter(table)
    assert len(counts) == 20 and max(counts.values()) - min(counts.values()) <= 1
    fewer = lookup_table(NAMES[:-1], 5003)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.1 * 5003


@pytest.mark.parametrize("shards, slots", [([], 7), (["a", "a"], 7), (["a", "b"], 8), (list("abcdefgh"), 7)])
def test_bad_tables_are_refused(shards, slots):
    with pytest.raises(ValueError):
        lookup_table(shards, slots)


def test_rows_keep_their_columns_and_equal_keys_share_a_shard(documents, odd_rows):
    docs = documents(odd_rows)
    placed = assign_shards(docs, NAMES)
    assert placed.count() == len(odd_rows) and set(placed.columns) == set(docs.columns)
    assert placed.where("shard IS NULL").isEmpty()
    assert placed.groupBy("doc_id").agg({"shard": "min"}).join(placed, "doc_id").where("`min(shard)` <> shard").isEmpty()
    assert assign_shards(documents([]), NAMES).count() == 0


def test_documents_spread_evenly(spark):
    counts = [r["count"] for r in assign_shards(spark.range(40_000).withColumnRenamed("id", "doc_id"), NAMES).groupBy("shard").count().collect()]
    assert len(counts) == 20 and max(counts) < 1.15 * min(counts)
