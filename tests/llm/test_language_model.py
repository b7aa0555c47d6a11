import random
from collections import Counter
from math import log2

import pytest

from strata.llm import language_model


def expected(texts: list, chosen: set, order: int = 1) -> list[tuple]:
    """(id, number of tokens, score) from the counts of all other texts, in plain Python."""

    def tokens(text):
        words = (text or "").lower().split()
        return Counter(tuple(words[i : i + order]) for i in range(max(len(words) - order + 1, min(len(words), 1))))

    bags = [(i, tokens(t)) for i, t in texts]
    every, target = Counter(), Counter()
    for i, bag in bags:
        every.update(bag)
        target.update(bag if i in chosen else {})
    ratio = every.total() / target.total() if target else 0
    out = []
    for i, bag in bags:
        total = 0.0
        for token, n in bag.items():
            others = every[token] - n
            if others and ratio:
                total -= n * log2(0.5 + 0.5 * ratio * (target[token] - n * (i in chosen)) / others)
        out.append((i, bag.total(), round(total / max(bag.total(), 1), 9)))
    return sorted(out, key=str)


def scores(documents, spark, texts, chosen, **settings):
    target = spark.createDataFrame([(i,) for i in chosen] * 2 + [(None,)], "doc_id bigint")
    found = language_model.score(documents([(i, t, "web") for i, t in texts]), target, **settings).collect()
    return sorted(((r["doc_id"], r["n_tokens"], round(r["score"], 9)) for r in found), key=str)


@pytest.mark.parametrize("frequent, order", [(0.0, 1), (0.05, 1), (2.0, 1), (0.05, 2)])
def test_scores_equal_plain_counts(spark, documents, odd_rows, monkeypatch, frequent, order):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "KEPT_TOKENS", 10)
    texts = [(i, t) for i, t, _ in odd_rows] + [(21, "The cat sat on the mat"), (22, "der Hund und der Hund"), (23, "the dog sat"), (24, "the cat sat on a chair"), (24, "the cat")]
    assert scores(documents, spark, texts, {21, 23, 4}, order=order) == expected(texts, {21, 23, 4}, order)


def test_topics_of_one_language_score_apart(spark, documents):
    rng = random.Random(8)
    common = "the of and to in is that it was for on are with as at be this have from or".split()
    topics = ["soup oven butter salt onion pan taste dinner spoon flour".split(), "goal match team player ball league coach season score field".split()]
    texts = [(i, " ".join(rng.choice(topics[i % 2] if rng.random() < 0.3 else common) for _ in range(80))) for i in range(80)]
    found = {i: score for i, _, score in scores(documents, spark, texts, set(range(0, 40, 2)))}
    assert max(found[i] for i in range(0, 80, 2)) < 0 < min(found[i] for i in range(1, 80, 2))


def test_empty_tables(spark, documents):
    assert scores(documents, spark, [], set()) == []
    assert scores(documents, spark, [(1, "a b"), (2, None)], set()) == [(1, 2, 0.0), (2, 0, 0.0)]
