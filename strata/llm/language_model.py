"""Language-model scores by cross-entropy difference (Moore and Lewis).

Two models of the same kind are counted, one on chosen documents, the target, and one on all, the
background. Their tokens are words, or runs of `order` words, and every token of the corpus is in
the vocabulary that both share. A document's score is the mean difference of the two models'
losses over its tokens: below zero, it is more like the target than like the background.

Each document is judged by the others: its own tokens are taken out of the counts, or a chosen
document would look like the target by its own words alone.

Both models are one table that grows with the corpus and stays distributed. Words that make up a
millionth of all tokens or more, of which there can't be over a million, are sent to the tasks and
scored where the texts are. Only rarer words are joined with the table, and none of these can be a
hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut, join_by_size
from strata.llm.near_duplicates import bags
from strata.llm.utf8 import blocks, text_bytes

#: The part of all tokens from which on a word counts as frequent.
FREQUENT = 1e-6
#: Different tokens that a task counts before it passes them on.
KEPT_TOKENS = 2_000_000


def _tally(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens in order, with the sums of their counts."""
    order = np.argsort(tokens, kind="stable")
    tokens, counts = tokens[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    return tokens[first], np.add.reduceat(counts, first)


def _count(order: int) -> Callable:
    """How often each token occurs in the target's and in all texts of a partition."""

    def packed(parts: list) -> pa.RecordBatch:
        tokens, counts = parts[0]
        return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["token", "n_target", "n_all"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for block in blocks(batches):
            text, token, n = bags(*text_bytes(block.column("text")), order)
            if not len(token):
                continue
            chosen = block.column("target").to_numpy(zero_copy_only=False)[text]
            parts.append((token, np.stack([n * chosen, n], axis=1).astype(np.int64)))
            size += len(token)
            if size >= KEPT_TOKENS:
                parts = [_tally(*map(np.concatenate, zip(*parts)))]
                size = len(parts[0][0])
                if size >= KEPT_TOKENS // 2:
                    yield packed(parts)
                    parts, size = [], 0
        if parts:
            yield packed([_tally(*map(np.concatenate, zip(*parts)))])

    return run


def loss_difference(n_target, n_all, ratio: float, log2: Callable):
    """Target loss minus background loss of a token, in bits.

    The target model is half its own counts and half the background, so that a token it doesn't
    have costs one bit more. `ratio` is how many tokens all documents have for one of the target's.
    """
    return -log2(0.5 + 0.5 * ratio * n_target / n_all)


def _score_frequent(order: int, frequent, ratio: float) -> Callable:
    """Rows of a text: one with its number of tokens and the sum over frequent ones, and one for each rarer token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, n_target, n_all = frequent.value
        for block in blocks(batches):
            text, token, n = bags(*text_bytes(block.column("text")), order)
            chosen = block.column("target").to_numpy(zero_copy_only=False)
            place = np.minimum(np.searchsorted(tokens, token), max(len(tokens) - 1, 0))
            known = tokens[place] == token if len(tokens) else np.zeros(len(token), bool)
            at, own = place[known], n[known]
            others = n_all[at] - own
            value = np.where(others > 0, own * loss_difference(n_target[at] - own * chosen[text[known]], np.maximum(others, 1), ratio, np.log2), 0.0)
            totals = np.bincount(text, n, len(block)).astype(np.int64), np.bincount(text[known], value, len(block)).astype(float)
            rare = ~known
            row, id_ = block.column("row"), block.column("id")
            # Tokens aren't negative: these numbers find nothing in the table, and no key is frequent.
            nothing = pa.array(-1 - row.to_numpy())
            yield pa.RecordBatch.from_arrays([row, id_, pa.array(totals[0]), pa.array(totals[1]), nothing, pa.nulls(len(block), pa.int64()), pa.array(chosen)], _COLUMNS)
            for start in range(0, int(rare.sum()), 1 << 17):
                some = np.flatnonzero(rare)[start : start + (1 << 17)]
                which = pa.array(text[some])
                yield pa.RecordBatch.from_arrays(
                    [row.take(which), id_.take(which), pa.nulls(len(some), pa.int64()), pa.nulls(len(some), pa.float64()), pa.array(token[some].view(np.int64)), pa.array(n[some].astype(np.int64)), pa.array(chosen[text[some]])], _COLUMNS
                )

    return run


_COLUMNS = ["row", "id", "n_tokens", "known", "token", "n", "target"]


def score(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = 1) -> DataFrame:
    """(id, n_tokens, score): bits per token that the target model loses against the background, over whole texts.

    The target are the `documents` whose id is in `target`. Tokens are runs of `order` words,
    separated by white space and compared without the case of A-Z. A text without tokens, or NULL,
    scores 0, as does every text if the target has no tokens. Tokens that no other document has say
    nothing. Repeated rows stay and are scored one by one.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    chosen = cut(target.select(F.col(id_column).alias("id")).where("id IS NOT NULL").distinct().withColumn("target", F.lit(True)))
    source = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    source = join_by_size(source, chosen, ["id"], "left").select("row", "id", "text", F.coalesce("target", F.lit(False)).alias("target"))

    counted = source.select("text", "target").mapInArrow(_count(order), "token bigint, n_target bigint, n_all bigint")
    model = cut(counted.groupBy("token").agg(F.sum("n_target").alias("n_target"), F.sum("n_all").alias("n_all")))
    n_target, n_all = model.agg(F.sum("n_target"), F.sum("n_all")).first()
    ratio = (n_all or 0) / n_target if n_target else 0.0
    common = model.where(F.col("n_all") >= FREQUENT * (n_all or 0)).toArrow().sort_by("token")
    frequent = documents.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("token", "n_target", "n_all")))

    rows = source.mapInArrow(_score_frequent(order, frequent, ratio), f"row bigint, id {kind}, n_tokens bigint, known double, token bigint, n bigint, target boolean")
    rare = join_by_size(rows, model, ["token"], "left")
    others = F.col("n_all") - F.col("n")
    left = F.col("n_target") - F.when(F.col("target"), F.col("n")).otherwise(0)
    value: Column = F.when(others > 0, F.col("n") * loss_difference(left, others, ratio, F.log2))
    total = F.coalesce(F.sum(F.coalesce("known", value)), F.lit(0.0))
    scored = rare.groupBy("row", "id").agg(F.max("n_tokens").alias("n_tokens"), total.alias("total"))
    mean = F.when(F.lit(ratio > 0) & (F.col("n_tokens") > 0), F.col("total") / F.col("n_tokens")).otherwise(0.0)
    return scored.select(F.col("id").alias(id_column), "n_tokens", mean.alias("score"))
