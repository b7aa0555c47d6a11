"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut, free_name, join_by_size

#: Means above this are drawn as a sum of several smaller ones, so the table of a mean stays short.
LARGEST_MEAN = 50.0


def repetition_rates(documents: DataFrame, source_column: str = "source", weights: DataFrame | None = None, flatten: float = 0.5, size: float = 1.0) -> DataFrame:
    """(source, rate): how often a document of each source should occur on average.

    `weights` (source, weight) are the wanted shares of the result; sources it lacks, or gives no
    positive weight, get a rate of 0. Without it, a source's weight is its number of documents
    to the power `flatten`. The result has `size` times as many documents as the input, on
    average. A NULL source is a source like any other.
    """
    counts = documents.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighed = cut(counts.withColumn("weight", F.pow("n", F.lit(flatten))))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum("weight").alias("weight"))
        weighed = cut(counts.join(given, F.col("source").eqNullSafe(F.col("given"))).drop("given").where("weight > 0"))
    rows, total = counts.agg(F.sum("n")).first()[0] or 0, weighed.agg(F.sum("weight")).first()[0] or 1.0
    return weighed.select("source", (F.lit(float(size * rows)) * F.col("weight") / F.lit(float(total)) / F.col("n")).alias("rate"))


def cumulated_poisson(mean: Column) -> Column:
    """Cumulated probabilities of a Poisson distribution for 0, 1, 2 ..., as far as they matter."""
    furthest = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
    none = F.exp(-mean)
    first = F.struct(none.alias("p"), none.alias("total"), F.array(none).alias("table"))

    def longer(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        total = state["total"] + p
        return F.struct(p.alias("p"), total.alias("total"), F.concat(state["table"], F.array(total)).alias("table"))

    return F.aggregate(F.sequence(F.lit(1), furthest), first, longer, lambda state: state["table"])


def invert(table: Column, draws: Column, *seed: Column) -> Column:
    """A number distributed as `table` says, or the sum of several; always the same for the same seed.

    A hash of the seed is taken as a probability. The number is the first whose cumulated
    probability exceeds it.
    """

    def draw(k: Column) -> Column:
        probability = F.shiftrightunsigned(F.xxhash64(*seed, k), 11) * F.lit(2.0**-53)
        return F.size(F.filter(table, lambda reached: reached <= probability))

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, k: total + draw(k))


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0, source_column: str = "source", text_column: str = "text", id_column: str = "doc_id", copy_column: str | None = "copy") -> DataFrame:
    """Each document as often as a Poisson draw with its source's rate says, in random order.

    `copy_column` numbers the repetitions of a document from 1; None leaves it out. The same
    seed gives the same rows. Rows equal in id and text are drawn alike. A source without a
    rate, or with a rate of 0, is left out; NULL ids, texts and sources are allowed.
    """
    copy, place, draws, table = (free_name(documents, n) for n in (copy_column or "_copy", "_place", "_draws", "_table"))
    parts = F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")
    tables = cut(rates.where("rate > 0").select(F.col("source").alias(source_column), parts.alias(draws), cumulated_poisson(F.col("rate") / parts).alias(table)))
    row = (F.col(id_column), F.col(text_column))
    times = invert(F.col(table), F.col(draws), F.lit(seed), *row)
    copies = join_by_size(documents, tables, [source_column], "inner").withColumn(place, times).drop(table, draws).where(F.col(place) > 0)
    copies = copies.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(place))))
    shuffled = copies.withColumn(place, F.xxhash64(F.lit(seed), F.lit("place"), *row, copy))
    return shuffled.repartition(F.col(place)).sortWithinPartitions(place).drop(place, *([] if copy_column else [copy]))
