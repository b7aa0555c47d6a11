"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the text's
word shingles. Fingerprints that differ in few bits are linked, and chains of links make a
component.

Fingerprints are filed in shards: the 64 bits are dealt into BLOCKS blocks, and a shard holds all
fingerprints that have the same bits in two of them. With up to BLOCKS - 2 differing bits, two
blocks at least are equal, so every linked pair meets in a shard. Each fingerprint is compared
with its shard's most frequent one first, which joins large groups of copies. Shards that still
hold several components get a BK-tree: a node's children are keyed by their Hamming distance to
it, and a search with radius r follows only edges within r of the node's own distance. A shard's
tree is sent to every block of the shard's fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut, join_by_size
from strata.llm.components import connected_components
from strata.llm.utf8 import blocks, text_bytes

WORDS, SEED, RADIUS = 4, 42, 4
BLOCKS = 6
#: Fingerprints of a tree, and fingerprints that are searched for in one copy of it, on average at most.
TREE, QUERIES = 8_192, 65_536
#: Shingles that are hashed at once.
STEP = 1 << 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_UNSIGNED = (1 << 64) - 1


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The SimHash of a UTF-8 text: 0 without words, and of all words together if there are fewer than `words`."""
    plain = b" ".join(text.translate(_LOWER).split())
    if not plain:
        return 0
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(plain))
    n = max(len(starts) - words + 1, 1)
    starts, ends = starts[:n], ends[-n:]
    count = np.zeros(64, np.int64)
    for at in range(0, n, STEP):
        places = zip(starts[at : at + STEP].tolist(), ends[at : at + STEP].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in places), np.uint64)
        count += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > n).view(np.uint64)[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS) -> DataFrame:
    """(id, fingerprint): the fingerprint of every whole text, as a signed number. NULL counts as the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            raw = data.tobytes()
            found = np.array([fingerprint(raw[a:b], words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, f"id {kind}, fingerprint bigint")


class BKTree:
    """Finds the keys within a Hamming distance of another one."""

    def __init__(self) -> None:
        self.root: tuple | None = None

    def add(self, key: int, value: object) -> None:
        new, node = (key, value, {}), self.root
        if node is None:
            self.root = new
            return
        while True:
            edge = (key ^ node[0]).bit_count()
            if edge not in node[2]:
                node[2][edge] = new
                return
            node = node[2][edge]

    def within(self, key: int, radius: int) -> Iterator[object]:
        """The values of all keys that differ in at most `radius` bits."""
        ahead = [self.root] if self.root else []
        while ahead:
            other, value, children = ahead.pop()
            distance = (key ^ other).bit_count()
            if distance <= radius:
                yield value
            ahead += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def _shards(fingerprint: Column) -> Column:
    """A key for each pair of blocks, equal for fingerprints with the same bits in both."""
    masks = [sum(1 << bit for bit in range(64) if bit * BLOCKS // 64 in pair) for pair in combinations(range(BLOCKS), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(n), fingerprint.bitwiseAND(F.lit(m))) for n, m in enumerate(signed)))


def _search(radius: int):
    """Links between components, from rows (shard, tree, part, asks, fingerprint, root) in this order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in groupby(rows, itemgetter(0, 1, 2)):
            tree, found = BKTree(), set()
            for *_, asks, key, root in group:
                if asks:
                    found.update((min(root, other), max(root, other)) for other in tree.within(key & _UNSIGNED, radius) if other != root)
                else:
                    tree.add(key & _UNSIGNED, root)
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _links_between(shared: DataFrame, roots: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of roots that a link connects, for rows `shared` (shard, fingerprint) and `roots` (node, root).

    Fingerprints of a shard's most frequent component are searched for, but aren't in its tree:
    they need no links among each other, and a large component doesn't make a large tree.
    """
    placed = join_by_size(shared, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"], "left").withColumn("root", F.coalesce("root", "fingerprint"))
    placed = cut(placed)
    per_root = placed.groupBy("shard", "root").agg(F.count("*").alias("n")).groupBy("shard")
    sizes = per_root.agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("roots")).where("roots > 1")
    sizes = cut(sizes.select("shard", F.col("main.root").alias("main"), F.ceil((F.col("size") - F.col("main.n")) / TREE).alias("trees"), F.ceil(F.col("size") / QUERIES).alias("parts")))
    mixed = join_by_size(placed, sizes, ["shard"], "inner")
    own = lambda n: F.pmod(F.xxhash64("fingerprint"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    nodes = mixed.where("root <> main").select("shard", own("trees").alias("tree"), every("parts").alias("part"), F.lit(False).alias("asks"), "fingerprint", "root")
    queries = mixed.select("shard", every("trees").alias("tree"), own("parts").alias("part"), F.lit(True).alias("asks"), "fingerprint", "root")
    key = ["shard", "tree", "part"]
    return nodes.union(queries).repartition(*key).sortWithinPartitions(*key, "asks").mapInArrow(_search(radius), "a bigint, b bigint").distinct()


def linked_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: its id, `fingerprint` (16 hex digits) and `component_id`.

    Documents are linked if their fingerprints differ in at most `radius` bits (BLOCKS - 2 at
    most). `component_id` is the smallest id that links lead to, the document's own included; it
    is NULL where no document of the component has an id. Words are separated by white space and
    compare without the case of A-Z. NULL and texts without words have the fingerprint 0 and are
    linked like any other. Repeated rows and repeated ids stay.
    """
    if not 0 <= radius <= BLOCKS - 2:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 2}")
    prints = cut(fingerprints(documents, id_column, text_column, words))
    distinct = cut(prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    filed = distinct.select("fingerprint", "copies", F.explode(_shards(F.col("fingerprint"))).alias("shard"))
    centres = filed.groupBy("shard").agg(F.max(F.struct("copies", "fingerprint")).getField("fingerprint").alias("centre"), F.count("*").alias("size"))
    shared = cut(join_by_size(filed.drop("copies"), cut(centres.where("size > 1").drop("size")), ["shard"], "inner"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre"))) <= radius
    links = cut(shared.where(near & (F.col("fingerprint") != F.col("centre"))).select(F.col("fingerprint").alias("a"), F.col("centre").alias("b")).distinct())
    roots = connected_components(links)
    joined = connected_components(cut(_links_between(shared.drop("centre"), roots, radius)))

    members = join_by_size(distinct, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"], "left").withColumn("root", F.coalesce("root", "fingerprint"))
    members = join_by_size(members, joined.select(F.col("node").alias("root"), F.col("root").alias("joined")), ["root"], "left").withColumn("root", F.coalesce("joined", "root"))
    members = cut(members.select("fingerprint", "id", "root"))
    first = cut(members.groupBy("root").agg(F.min("id").alias("component_id")))
    placed = cut(join_by_size(members, first, ["root"], "inner").select("fingerprint", "component_id"))
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return join_by_size(prints, placed, ["fingerprint"], "inner").select(F.col("id").alias(id_column), hexadecimal.alias("fingerprint"), "component_id")
