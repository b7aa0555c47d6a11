"""Near-duplicate documents by weighted MinHash signatures (BagMinHash) over bags of word shingles.

A text is the bag (multiset) of its five-word shingles, so repeated passages count as often as
they occur. Its signature has one value per slot: the earliest point that falls into the slot
in Poisson processes which belong to each shingle and to each layer of its weight. The layers
double in width (weight 1, then up to 2, 4, 8 ...), so a heavy shingle needs few processes, and
points above its weight are passed over. Two texts agree in a slot with a probability equal to
their weighted Jaccard similarity.

Texts that agree in all values of a band become candidates, and the overlap of their bags
decides. A bucket of similar texts isn't listed as pairs: each text is first compared with the
bucket's most connected text, and with that of the bucket's part which also agrees in the next
band. This joins nearly all near-duplicates into classes. For texts that share a bucket but are still
in different classes, a prefix filter then finds every similar pair across classes: in an order of
elements from rare to frequent, similar bags have a common element near their beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut, free_name, join_by_size
from strata.llm.components import connected_components
from strata.llm.utf8 import blocks, mix, shingles, text_bytes

WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 values: texts of similarity 0.8 agree in none of them once in 14,000 pairs.
BANDS, ROWS = 24, 5
#: Keeps rounding errors from narrowing a filter.
ROUNDING = 1e-6

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _multiple(n: int) -> np.uint64:
    return np.uint64(n * int(_STEP) % (1 << 64))


def bags(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles with their weights: text number, shingle, count.

    Shingles are the upper 52 bits of their hash, below a text number of 12 bits.
    """
    text, hashes = shingles(data, offsets, words)
    keys = np.sort((text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    distinct = keys[first]
    return (distinct >> np.uint64(52)).astype(np.int64), distinct & np.uint64((1 << 52) - 1), np.diff(np.append(first, len(keys)))


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """One row of `slots` values per text; rows of texts without elements are infinite."""
    out = np.full((n_texts, slots), np.inf)
    total = np.bincount(text, weight, n_texts)
    open_, slack = total > 0, 2.0
    while open_.any():
        # Up to this time a slot stays empty with probability exp(-slack) / slots.
        horizon = np.where(open_, slots * (np.log(slots) + slack) / np.maximum(total, 1), -1.0)
        layer, low = 0, 0
        use = open_[text]
        t, e, w = text[use], element[use], weight[use]
        while len(t):
            _add_points(out, t, mix(e + _multiple(layer + 1)), w, low, max(low, 1), horizon)
            low, layer = max(2 * low, 1), layer + 1
            above = w > low
            t, e, w = t[above], e[above], w[above]
        open_ &= np.isinf(out).any(axis=1)
        slack *= 2
    return out


def _add_points(out: np.ndarray, text: np.ndarray, seed: np.ndarray, weight: np.ndarray, low: int, width: int, horizon: np.ndarray) -> None:
    """Enter the points that the layer [low, low + width) of each element has up to the text's horizon."""
    slots, flat = np.uint64(out.shape[1]), out.reshape(-1)
    time, n = np.zeros(len(text)), 0
    while len(text):
        n += 1
        draw = mix(seed + _multiple(n))
        time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / width
        left = time <= horizon[text]
        text, seed, weight, time, draw = text[left], seed[left], weight[left], time[left], draw[left]
        place = mix(draw + _STEP)
        hit = low + ((place >> np.uint64(32)) % np.uint64(width)).astype(np.int64) < weight
        np.minimum.at(flat, text[hit] * int(slots) + (place % slots).astype(np.int64)[hit], time[hit])


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One number per text and band, equal where all values of the band are equal."""
    values = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), bands, rows)
    key = np.zeros(values.shape[:2], np.uint64)
    for k in range(rows):
        key = mix(key * _STEP + values[:, :, k])
    return key.view(np.int64)


def _fingerprint(words: int, bands: int, rows: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            signature = signatures(*bags(data, offsets, words), len(block), bands * rows)
            keys, full = band_keys(signature, bands, rows), np.isfinite(signature[:, 0])
            raw = data.tobytes()
            digests = [hashlib.md5(raw[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            ends = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, keys[full].reshape(-1))], ["id", "digest", "bands"]
            )

    return run


def _bags_as_sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, element, weight = bags(*text_bytes(block.column("text")), words)
            # The second, third ... copy of a shingle counts as an element of its own.
            copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            text, element = np.repeat(text, weight), mix(np.repeat(element, weight) + _STEP * copy.astype(np.uint64))
            order = np.lexsort((element, text))
            element, ends = element[order], np.searchsorted(text[order], np.arange(len(block) + 1))
            yield pa.RecordBatch.from_arrays([block.column("digest"), pa.array([element[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())], ["digest", "bag"])

    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each element of a bag."""
    for block in blocks(batches, "bag"):
        found = [np.frombuffer(bag.as_buffer(), np.int64) for bag in block.column("bag")]
        sizes = np.array([len(x) for x in found])
        rows = pa.array(np.repeat(np.arange(len(found)), sizes))
        yield pa.RecordBatch.from_arrays(
            [block.column("digest").take(rows), block.column("root").take(rows), pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(found))], ["digest", "root", "size", "element"]
        )


def _similar(threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (a, b) in enumerate(zip(batch.column("bag_a"), batch.column("bag_b"))):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                if min(len(x), len(y)) >= threshold * max(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep[i] = both >= threshold * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _agreeing(shifts: tuple[int, ...]) -> Column:
    """Keys of the groups of texts that agree in a band and in that `shift` places on; 0 stands for one band alone."""
    n = F.size("bands")
    value = lambda i: F.get("bands", F.pmod(i, n))
    return F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.array(*(F.xxhash64(i, F.lit(shift), value(i), value(i + shift)) for shift in shifts))))


def texts_in_buckets(texts: DataFrame) -> DataFrame:
    """The texts (digest, id, bands) that agree with others in a band, with the number of these agreements as `reach`."""
    texts = texts.where(F.size("bands") > 0)
    buckets = texts.select("digest", F.explode(_agreeing((0,))).alias("bucket"))
    # Aggregates are written before they are joined: adaptive execution can then split a hot bucket.
    sizes = cut(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    reach = cut(join_by_size(buckets, sizes, ["bucket"], "inner").groupBy("digest").agg(F.sum("size").alias("reach")))
    return cut(join_by_size(texts, reach, ["digest"], "inner"))


def links_to_centres(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts to compare first: at most two for each text and band."""
    groups = shared.select("digest", "reach", F.explode(_agreeing((0, 1))).alias("group"))
    centres = groups.groupBy("group").agg(F.max(F.struct("reach", "digest")).getField("digest").alias("centre"), F.count("*").alias("size"))
    linked = join_by_size(groups, cut(centres.where("size > 1").drop("size")), ["group"], "inner").where("digest <> centre")
    return linked.select(F.least("digest", "centre").alias("a"), F.greatest("digest", "centre").alias("b")).distinct()


def _with_root(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts with the `root` of their class; a text without links is its own."""
    return join_by_size(texts, roots.withColumnRenamed("node", "digest"), ["digest"], "left").withColumn("root", F.coalesce("root", "digest"))


def texts_apart(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts (digest, root) that have a bucket with texts of several classes (node, root)."""
    placed = _with_root(shared, roots).select("digest", "root", F.explode(_agreeing((0,))).alias("bucket"))
    buckets = cut(placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("bucket"))
    return cut(join_by_size(placed, buckets, ["bucket"], "left_semi").select("digest", "root").distinct())


def _beginnings(bags: DataFrame, similarity: float) -> DataFrame:
    """The elements (digest, root, size, element, place) by which a bag can meet similar ones of other classes.

    Elements that a single class has come first in the order, as no pair across classes shares
    them; the others follow from rare to frequent. Places count from 1. The first element that
    two similar bags share stands within the first 1 - `similarity` of each, or just behind.
    """
    elements = bags.mapInArrow(_elements, "digest binary, root binary, size bigint, element bigint")
    spread = elements.groupBy("element").agg(F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high"))
    spread = cut(spread.where("low <> high").select("element", "texts"))
    common = F.array_sort(F.collect_list(F.struct("texts", "element")))
    ordered = join_by_size(elements, spread, ["element"], "inner").groupBy("digest", "root", "size").agg(common.alias("common"))
    own = F.col("size") - F.size("common")
    length = (F.floor(F.col("size") * (1 - similarity) + ROUNDING) + 1 - own).cast("int")
    ordered = ordered.withColumn("own", own).withColumn("length", length).where("length > 0")
    placed = ordered.select("digest", "root", "size", "own", F.posexplode(F.slice("common", F.lit(1), F.col("length"))).alias("at", "one"))
    return cut(placed.select("digest", "root", "size", F.col("one.element").alias("element"), (F.col("own") + F.col("at") + 1).alias("place")))


def links_between_classes(bags: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts to compare across classes: all that are similar, and few others.

    `bags` has the texts' digest, bag and root. The smaller bag of a similar pair has their first
    common element even closer to its beginning, which spares texts that share just less than
    enough. Texts of an element's most frequent class aren't paired with each other.
    """
    begun = _beginnings(bags, similarity)
    classes = begun.groupBy("element", "root").agg(F.count("*").alias("texts")).groupBy("element")
    mains = cut(classes.agg(F.max(F.struct("texts", "root")).getField("root").alias("main"), F.count("*").alias("classes")).where("classes > 1").drop("classes"))
    met = cut(join_by_size(begun, mains, ["element"], "inner").withColumn("other", F.col("root") != F.col("main")).drop("main"))
    # Part 0 pairs smaller bags of other classes with all, part 1 those of the main class with other classes.
    near = F.col("place") <= F.floor(F.col("size") * ((1 - similarity) / (1 + similarity)) + ROUNDING) + 1
    small = met.where(near).withColumn("part", F.when(F.col("other"), 0).otherwise(1)).alias("s")
    large = met.withColumn("part", F.explode(F.when(F.col("other"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))).alias("l")
    shared = 1 + F.least(F.expr("s.size - s.place"), F.expr("l.size - l.place"))
    enough = shared + ROUNDING >= F.expr("s.size + l.size") * (similarity / (1 + similarity))
    fits = F.expr("s.element = l.element AND s.part = l.part AND s.root <> l.root AND s.size <= l.size") & enough
    return small.join(large, fits).select(F.least("s.digest", "l.digest").alias("a"), F.greatest("s.digest", "l.digest").alias("b")).distinct()


def duplicate_classes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: its id, `digest` (MD5 of the text), `class_id` and `keep`.

    Documents with equal texts, or linked by a chain of texts whose bags of `words`-word
    shingles have a weighted Jaccard similarity of `similarity` or more, have the same class_id:
    the smallest id among them. `keep` marks one document of each class, that with class_id.

    Words are separated by white space and compare without the case of A-Z. A text under
    `words` words is one shingle. NULL counts as the empty text, and texts without words are
    copies only of equal texts. A class without any id has a NULL class_id. Repeated rows and
    repeated ids are allowed; rows equal in id and text have the same `keep`.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = cut(source.mapInArrow(_fingerprint(words, bands, rows), f"id {id_type}, digest binary, bands array<bigint>"))
    texts = cut(prints.groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    shared = texts_in_buckets(texts)
    links = cut(links_to_centres(shared))

    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    chosen = join_by_size(source.withColumn("digest", digest), shared.select("digest", "id"), ["digest", "id"], "left_semi")
    sets = cut(chosen.select("digest", "text").mapInArrow(_bags_as_sets(words), "digest binary, bag binary").dropDuplicates(["digest"]))

    def similar(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("digest").alias(side), F.col("bag").alias(f"bag_{side}")), side)
        return cut(pairs.select("a", "b", "bag_a", "bag_b").mapInArrow(_similar(similarity), "a binary, b binary"))

    roots = connected_components(similar(links))
    apart = texts_apart(shared, roots)
    members = _with_root(prints.select("id", "digest"), roots)
    if not apart.isEmpty():
        further = similar(cut(links_between_classes(cut(join_by_size(sets, apart, ["digest"], "inner")), similarity)))
        for side in "ab":
            further = join_by_size(further, apart.withColumnRenamed("digest", side), [side], "inner").drop(side).withColumnRenamed("root", f"root_{side}")
        joined = connected_components(cut(further.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()))
        members = join_by_size(members, joined.select(F.col("node").alias("root"), F.col("root").alias("joined")), ["root"], "left").withColumn("root", F.coalesce("joined", "root"))
    members = cut(members.select("id", "digest", "root"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first")
    classes = join_by_size(members, cut(members.groupBy("root").agg(first)), ["root"], "inner")
    keep = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest"))
    return classes.select(F.col("id").alias(id_column), "digest", F.col("first.id").alias("class_id"), keep.alias("keep"))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """The documents without near-duplicates: one of each class of `duplicate_classes` stays, unchanged.

    Of rows equal in id and text one stays, too.
    """
    classes = cut(duplicate_classes(documents, id_column, text_column, **settings))
    digest = free_name(documents, "_text_digest")
    keyed = documents.withColumn(digest, F.unhex(F.md5(F.coalesce(text_column, F.lit("")))))
    key = classes.select(F.col(id_column), F.col("digest").alias(digest), "keep")
    gone = cut(key.where("NOT keep").drop("keep").distinct())
    repeated = cut(key.where("keep").groupBy(id_column, digest).count().where("count > 1").drop("count"))
    on = [id_column, digest]
    left = join_by_size(keyed, gone, on, "left_anti")
    if not repeated.isEmpty():
        once = join_by_size(left, repeated, on, "left_semi").dropDuplicates(on)
        left = join_by_size(left, repeated, on, "left_anti").union(once)
    return left.drop(digest)
