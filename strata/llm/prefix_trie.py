"""The prefix tree of conversations, from vertical bitmaps.

Conversations that begin with the same turns share nodes, so the tree shows how much of a corpus
a prompt cache or a packed batch needs to read once only. Conversations are cut into shards by
id. A shard indexes its turns as (position, turn) -> the bitset of conversations that have this
turn there. From the root downwards, a node's bitset is intersected with the postings of the next
position: each intersection is a child, its bits are the child's members, and its lowest bit is
the smallest of them. Counts of the shards are added up by node, so no shard grows with a popular
beginning.

Figures of whole subtrees are sums over members, too. Every node belongs to its smallest member.
A conversation's turns that belong to others are those it saves, and each leaf has one owner; with
these facts known, a second walk adds up both for every node.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut, join_by_size

#: Conversations and turns of a shard; the last conversation may have more turns.
SHARD, SHARD_TURNS = 4096, 65_536
BATCH_ROWS = 16_384
ROOT = b""
PARTIAL = "node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_ends bigint, ends string"
SUMS = "node binary, n_leaves bigint, saved_tokens bigint"


class Conversation(NamedTuple):
    """Its turns as (digest, words). Turns from `owned` on, counted from 1, belong to it; `leaf` if the last one ends a branch."""

    conv_id: int
    turns: list[tuple[bytes, int]]
    owned: int | None
    leaf: bool | None


class Node(NamedTuple):
    key: bytes
    parent: int
    depth: int
    members: int
    ends: int
    words: int


def nodes_of(shard: list[Conversation]) -> Iterator[Node]:
    """The shard's nodes from the root downwards, parents first; `parent` is a node's place among them."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for number, conversation in enumerate(shard):
        ending[len(conversation.turns)] |= 1 << number
        for depth, (turn, _) in enumerate(conversation.turns):
            postings[depth, turn] |= 1 << number
    everyone, place = (1 << len(shard)) - 1, 0
    ahead = [(ROOT, -1, 0, everyone, 0)]
    while ahead:
        key, parent, depth, members, words = ahead.pop()
        ends = members & ending[depth]
        yield Node(key, parent, depth, members, ends, words)
        rest = members ^ ends
        while rest:
            turn, words = shard[(rest & -rest).bit_length() - 1].turns[depth]
            child = rest & postings[depth, turn]
            rest ^= child
            ahead.append((hashlib.md5(key + turn).digest(), place, depth + 1, child, words))
        place += 1


def _numbers(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _count(shard: list[Conversation]) -> Iterator[tuple]:
    """PARTIAL rows: each node with its members in the shard and those that end there."""
    keys = []
    for node in nodes_of(shard):
        keys.append(node.key)
        first = shard[(node.members & -node.members).bit_length() - 1].conv_id
        ends = ",".join(str(shard[n].conv_id) for n in _numbers(node.ends)) if node.ends else None
        yield node.key, keys[node.parent] if node.depth else None, node.depth, first, node.members.bit_count(), node.ends.bit_count(), ends


def _add_up(shard: list[Conversation]) -> Iterator[tuple]:
    """SUMS rows: what each node's members in the shard add to its subtree."""
    leaves = sum(1 << n for n, one in enumerate(shard) if one.leaf)
    # Conversations to which the nodes of a depth don't belong.
    shared: dict[int, int] = defaultdict(int)
    for number, (_, turns, owned, _) in enumerate(shard):
        for depth in range(1, len(turns) + 1 if owned is None else owned):
            shared[depth] |= 1 << number
    found = [(node.key, node.parent, (node.members & leaves).bit_count(), (node.members & shared[node.depth]).bit_count() * node.words) for node in nodes_of(shard)]
    saved = [tokens for *_, tokens in found]
    for place in range(len(found) - 1, 0, -1):
        saved[found[place][1]] += saved[place]
    for (key, _, n_leaves, _), tokens in zip(found, saved):
        yield key, n_leaves, tokens


def _by_shard(work: Callable[[list[Conversation]], Iterator[tuple]], names: list[str], types: list[pa.DataType]) -> Callable:
    """Cuts rows (conv_id, turn, digest, words, owned, leaf), in order, into shards and packs what `work` makes of each."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Conversation]]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        shard, size = [], 0
        for conv_id, group in groupby(rows, itemgetter(0)):
            turns, owned, leaf = [], None, None
            for _, _, digest, words, first, ends_branch in group:
                if digest is None:
                    owned, leaf = (first, ends_branch) if first is not None else (owned, leaf)
                else:
                    turns.append((digest, words))
            shard.append(Conversation(conv_id, turns, owned, leaf))
            size += len(turns)
            if len(shard) == SHARD or size >= SHARD_TURNS:
                yield shard
                shard, size = [], 0
        if shard:
            yield shard

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            out = []
            for row in work(shard):
                out.append(row)
                if len(out) == BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return run


def _walk(turns: DataFrame, work: Callable, schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}
    # Ranges of ids keep the shards' lists of ids in order, so that they can be put together.
    ordered = turns.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "role", "head", "digest")
    columns = ordered.select("conv_id", "turn", "digest", "words", "owned", "leaf")
    return columns.mapInArrow(_by_shard(work, names, [kinds[field.split()[1]] for field in schema.split(", ")]), schema)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, joined in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    out = []
    for node, lists in groupby(rows, itemgetter(0)):
        digest, joint = hashlib.sha256(), b""
        for _, ids in lists:
            digest.update(joint + ids.encode())
            joint = b","
        out.append({"node": node, "ends_sha256": digest.hexdigest()})
        if len(out) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(out)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of `turns` (conv_id, turn, role, text).

    A node at depth d stands for a sequence of d turns, equal in role and text, with which at
    least one conversation begins; the root has depth 0. `conversations` (conv_id) can name
    conversations that have no turns: they end at the root. Without any conversation there is no
    node. Columns:

    conv_id, depth    the smallest member and the depth, which together identify a node
    parent_conv_id    the smallest member of the node above, NULL for the root
    n_convs           members: conversations that begin with the node's turns
    n_children        nodes directly below
    n_leaves          nodes without children in the subtree, the node itself included
    saved_tokens      words in the subtree that need no second reading, as an earlier member has them
    ends_sha256       digest of the ids of members that end here, in ascending order, joined by commas

    Turns are taken by number, NULL first; turns of the same number by role, then by text. A NULL
    role or text counts as empty. Rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length of the role keeps (role, text) apart from other ways to cut the same characters in two.
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("bigint")
    seen = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.substring(text, 1, 32).alias("head"),
        digest.alias("digest"), words.alias("words"), F.lit(None).cast("bigint").alias("owned"), F.lit(None).cast("boolean").alias("leaf"),
    )
    named = lambda ids, owned, leaf: ids.select(
        F.col("conv_id").cast("bigint"), *(F.lit(None).cast(seen.schema[c].dataType).alias(c) for c in ("turn", "role", "head", "digest", "words")), owned.alias("owned"), leaf.alias("leaf")
    )
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        seen = seen.union(named(ids, F.lit(None).cast("bigint"), F.lit(None).cast("boolean")))
    seen = cut(seen)

    partial = cut(_walk(seen, _count, PARTIAL))
    merged = partial.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"))
    nodes = cut(merged)
    # All members of a leaf end there.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.bool_or(F.col("n_ends") == F.col("n_convs")).alias("leaf"))
    sums = _walk(seen.union(named(owners, F.col("owned"), F.col("leaf"))), _add_up, SUMS)
    sums = cut(sums.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    children = cut(nodes.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node"))
    lists = partial.where("ends IS NOT NULL").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = cut(lists.select("node", "ends").mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    whole = join_by_size(join_by_size(join_by_size(nodes, sums, ["node"], "inner"), children, ["node"], "left"), ends, ["node"], "left")
    return join_by_size(whole, above, ["parent"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
