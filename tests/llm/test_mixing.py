from math import exp, factorial

import pytest
from pyspark.sql import functions as F

from strata.llm import mixing


def test_cumulated_probabilities(spark):
    table = spark.range(1).select(mixing.cumulated_poisson(F.lit(2.5))).first()[0]
    total = 0.0
    for k, reached in enumerate(table):
        total += exp(-2.5) * 2.5**k / factorial(k)
        assert reached == pytest.approx(total)
    assert table[-1] == pytest.approx(1.0)


def test_sources_reach_their_weights(spark, documents):
    rows = [(i, f"text {i}", "hot" if i % 10 else "rare") for i in range(20_000)]
    weights = spark.createDataFrame([("hot", 1.0), ("rare", 3.0), ("absent", 5.0)], "source string, weight double")
    docs = documents(rows)
    mixed = mixing.mix_sources(docs, mixing.repetition_rates(docs, weights=weights.where("source <> 'absent'")), copy_column="nth")
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["hot"] == pytest.approx(5000, rel=0.05) and counts["rare"] == pytest.approx(15_000, rel=0.05)
    # Repetitions are numbered without gaps.
    assert mixed.groupBy("doc_id").agg(F.max("nth").alias("m"), F.count("*").alias("n")).where("m <> n").isEmpty()


def test_large_rates_are_drawn_as_sums(spark, documents):
    rates = spark.createDataFrame([("web", 180.0)], "source string, rate double")
    rows = mixing.mix_sources(documents([(i, "t", "web") for i in range(300)]), rates).count()
    assert rows == pytest.approx(54_000, rel=0.03)


def test_odd_rows_repeat_with_the_seed_and_keep_their_columns(spark, documents, odd_rows):
    docs = documents(odd_rows)
    rates = mixing.repetition_rates(docs, size=5.0)
    assert {r["source"] for r in rates.collect()} == {None, "web", "books"}
    once, twice = (mixing.mix_sources(docs, rates, seed=3, copy_column=None) for _ in range(2))
    assert once.columns == docs.columns and once.count() > 10
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    empty = documents([])
    assert mixing.mix_sources(empty, mixing.repetition_rates(empty)).count() == 0
