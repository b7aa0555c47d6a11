import math

import numpy as np

from strata.llm.vector_search import PivotIndex, whole_numbers


def search(spark, rows, k=5, pivots=8):
    index = PivotIndex.build(whole_numbers(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, vector string")), pivots)
    return sorted(map(tuple, index.top(index.rows.where("id % 10 = 0"), k).collect()))


def brute_force(rows, k=5):
    usable = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for query in sorted(usable):
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[query], v)), i) for i, v in usable.items() if i != query)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out


def test_results_equal_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.2).tolist(), "x") for i in range(700)]
    rows += [(1000 + i, rows[0][1], "copy") for i in range(120)]  # one vector many times
    rows += [(2000, None, "x"), (2010, [None] + [0.0] * 11, "x"), (2020, [math.inf] + [0.0] * 11, "x"), (2030, [math.nan] * 12, "x"), (2040, [0.0] * 12, "x"), (None, [1.0] * 12, "x")]
    assert search(spark, rows) == brute_force(rows)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.5], "x"), (1, [0.5, 0.25], "x"), (10, [-1.0, 0.0], "x")]
    assert search(spark, rows) == brute_force(rows)
    assert search(spark, rows[:1]) == []
    assert search(spark, []) == []
