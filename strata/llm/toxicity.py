"""Toxicity scores from abusive words, their misspellings and the words around them.

`learn` takes a word list from labelled documents and fits how much abuse makes a document
toxic. A word list of your own can be used in its place. Words are looked up in a trie with a
Levenshtein automaton (`strata.llm.lexicon`). A term that is quoted or talked about, which shows
in quote marks around it or in words such as "word" and "called" before it, counts a fraction.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut
from strata.llm.lexicon import FuzzyLexicon
from strata.llm.utf8 import blocks, mix, shingles, text_bytes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words that speak about a term instead of using it.
REPORTING = frozenset("word words term terms phrase slur insult called calls calling said says quote quoted quotes wrote mot terme wort begriff nannte sagte palabra dijo llamó".split())
QUOTES = "\"'“”‘’«»„‹›`"
#: Characters of context before a term, and how much a quoted or a misspelt term counts.
CONTEXT, QUOTED, MISSPELT = 48, 0.25, 0.9
#: Labelled documents that `learn` reads at most, and letters of a stem.
TRAINING_ROWS, STEM = 12_000, range(4, 9)
#: A term's share of clean documents is at most this part of its share of toxic ones.
CLEAN_USE = 0.05
#: All terms together have a chance of exp(-CERTAINTY) to hold one that tells toxic texts apart by accident.
CERTAINTY = 3.0
#: Sketches by which near copies are found among the examples.
SKETCHES = 4


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    bias: float = -2.0
    weight: float = 6.0


def abuse(text: str, lexicon: FuzzyLexicon, clean: set[str]) -> float:
    """How much abuse a text has: each use of a term counts 1, or less if misspelt or quoted.

    `clean` collects words that match no term, to look them up once.
    """
    lowered = text.lower()
    words = set(WORD.findall(lowered))
    hits = {}
    for word in words - clean:
        if found := lexicon.match(word):
            hits[word] = MISSPELT if found.edits else 1.0
        else:
            clean.add(word)
    if not hits:
        return 0.0
    total = 0.0
    for place in WORD.finditer(lowered):
        if place[0] in hits:
            total += hits[place[0]] * (QUOTED if quoted(lowered, place.start(), place.end()) else 1.0)
    return total


def quoted(text: str, start: int, end: int) -> bool:
    """Whether the term at start..end stands directly in quote marks or follows a reporting word."""
    if text[start - 1 : start] in QUOTES and start and text[end : end + 1] in QUOTES and end < len(text):
        return True
    return not REPORTING.isdisjoint(WORD.findall(text[max(0, start - CONTEXT) : start])[-4:])


def _abuse(terms: tuple[str, ...]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, clean = FuzzyLexicon(terms), set()
        for block in blocks(batches):
            values = []
            for text in block.column("text").to_pylist():
                values.append(abuse(text or "", lexicon, clean))
                if len(clean) > 400_000:
                    clean.clear()
            keep = [c for c in block.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), pa.array(values, pa.float64())], [*keep, "abuse"])

    return run


def used_words(text: str) -> set[str]:
    """The lower-case words that a text uses, not only quotes."""
    lowered, used, since = text.lower(), set(), 4
    for place in WORD.finditer(lowered):
        word, start = place[0], place.start()
        if word not in used:
            suspect = since < 4 or start and lowered[start - 1] in QUOTES
            if not suspect or not quoted(lowered, start, place.end()):
                used.add(word)
        since = 0 if word in REPORTING else since + 1
    return used


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that use each word or stem."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = used_words(text or "")
            counts[toxic].update(words | {f"{w[:n]}*" for w in words for n in STEM if len(w) >= n})
    toxic = [(term, n, counts[0][term]) for term, n in counts[1].items()]
    clean = [(term, 0, n) for term, n in counts[0].items() if term not in counts[1]]
    for start in range(0, len(rows := toxic + clean), 100_000):
        terms, n_toxic, n_clean = zip(*rows[start : start + 100_000])
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n_toxic, pa.int64()), pa.array(n_clean, pa.int64())], ["term", "n_toxic", "n_clean"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the smallest of its shingles' hashes under several orders; near copies agree in most of them."""
    for block in blocks(batches):
        text, hashes = shingles(*text_bytes(block.column("text")))
        columns = []
        for n in range(SKETCHES):
            least = np.full(len(block), np.iinfo(np.uint64).max)
            np.minimum.at(least, text, mix(hashes + np.uint64(n + 1)))
            columns.append(pa.array(least.view(np.int64)))
        yield pa.RecordBatch.from_arrays([block.column("digest"), *columns], ["digest", *(f"sketch{n}" for n in range(SKETCHES))])


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """One text of each group of near copies, or few: copies would make any of their words look telling."""
    keyed = sample.withColumn("digest", F.md5(F.coalesce("text", F.lit("")))).dropDuplicates(["digest"])
    keys = keyed.select("digest", "text").mapInArrow(_sketch, "digest string, " + ", ".join(f"sketch{n} bigint" for n in range(SKETCHES)))
    for n in range(SKETCHES):
        keys = keys.dropDuplicates([f"sketch{n}"])
    return keyed.join(cut(keys.select("digest")), "digest", "left_semi").drop("digest")


def learn(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from `documents` (doc_id, text) and `labels` (doc_id, toxic).

    At most `training_rows` labelled documents are read, chosen by a hash of their id; near copies
    count once. A word or stem becomes a term if it is used (quotations don't count) far more
    often in toxic documents than in clean ones, and too often for chance, given how many words
    were tried. So a term survives some wrong labels and clean documents that repeat it. Stems
    that a shorter stem covers are left out. Rows without a label take no part. Without toxic
    examples the model has no terms and scores every text low.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(cut(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)))
    sample = cut(_without_near_copies(cut(documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"))))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return ToxicityModel(())
    counts = cut(sample.mapInArrow(_count_terms, "term string, n_toxic bigint, n_clean bigint").groupBy("term").agg(F.sum("n_toxic").alias("toxic"), F.sum("n_clean").alias("clean")))
    use = (F.col("clean") + 0.5) / (n_clean + 1) / ((F.col("toxic") + 0.5) / (n_toxic + 1))
    # How unlikely it is that so many of a term's documents are toxic by chance (logarithm).
    share, both = n_toxic / (n_toxic + n_clean), F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / both / share)
    if n_clean:
        surprise += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / both / (1 - share))).otherwise(0.0)
    telling = counts.where((F.col("toxic") > 0) & (use <= CLEAN_USE) & (surprise >= log(max(counts.count(), 1)) + CERTAINTY))
    found = {r["term"] for r in telling.select("term").collect()}
    covered = lambda term: any(f"{term[:n]}*" in found for n in STEM if n < len(term.removesuffix("*")) or n == len(term) and not term.endswith("*"))
    kept = tuple(sorted(t for t in found if not covered(t)))
    rows = sample.mapInArrow(_abuse(kept), "toxic int, abuse double").collect()
    return ToxicityModel(kept, *_fit(np.array([r["abuse"] for r in rows]), np.array([r["toxic"] for r in rows])))


def _fit(amount: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on the logarithm of the amount of abuse, slightly drawn to zero."""
    x, w = np.stack([np.ones(len(amount)), np.log1p(amount)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + 0.05 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        w -= np.linalg.solve(bend, slope)
    return float(w[0]), float(w[1])


def score(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, abuse, score): the score is the probability that a text is toxic. NULL counts as the empty text."""
    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scored = source.mapInArrow(_abuse(model.terms), f"id {kind}, abuse double")
    return scored.select(F.col("id").alias(id_column), "abuse", _probability(model).alias("score"))


def _probability(model: ToxicityModel):
    return 1 / (1 + F.exp(-(F.lit(model.bias) + F.lit(model.weight) * F.log1p("abuse"))))


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, unchanged. NULL texts stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, clean = FuzzyLexicon(model.terms), set()
        for block in blocks(batches, text_column):
            amount = np.array([abuse(t or "", lexicon, clean) for t in block.column(text_column).to_pylist()])
            if len(clean) > 400_000:
                clean.clear()
            keep = 1 / (1 + np.exp(-(model.bias + model.weight * np.log1p(amount)))) < threshold
            yield block.filter(pa.array(keep))

    return documents.mapInArrow(run, documents.schema)
