from collections import Counter

import numpy as np
import pytest

from strata.llm import near_duplicates
from strata.llm.components import connected_components


def similarity(a: str, b: str, words: int = 5) -> float:
    """Weighted Jaccard similarity of two texts' bags of shingles."""
    bags = []
    for text in (a, b):
        w = text.lower().split()
        bags.append(Counter(tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, min(len(w), 1)))))
    both = sum((bags[0] & bags[1]).values())
    return both / max(sum((bags[0] | bags[1]).values()), 1)


def test_signatures_estimate_the_weighted_similarity():
    element = np.arange(60, dtype=np.uint64) * np.uint64(7919)
    weight = np.array([1 + i % 9 for i in range(60)])
    other = np.array([1 + (i * 5) % 9 for i in range(60)])
    out = near_duplicates.signatures(np.repeat([0, 1], 60), np.tile(element, 2), np.concatenate([weight, other]), 2, 4000)
    expected = np.minimum(weight, other).sum() / np.maximum(weight, other).sum()
    assert (out[0] == out[1]).mean() == pytest.approx(expected, abs=0.04)


def test_classes_equal_those_of_all_pairs(spark, documents, prose):
    rows = []
    for i in range(40):
        words = prose(i, 150).split()
        rows.append((len(rows), " ".join(words), "web"))
        for changes in (1, 2, 6, 15)[: i % 5]:
            changed = list(words)
            for k in range(changes):
                changed[(k * 37 + i) % len(words)] = f"new{k}"
            rows.append((len(rows), " ".join(changed), "web"))
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if similarity(rows[a][1], rows[b][1]) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(documents(rows)).collect()}
    assert [found[i] for i in range(len(rows))] == root


def test_pairs_hidden_in_a_family_of_less_similar_texts(spark, documents, prose):
    """A template with an own passage each: texts lie just below the limit, but a few share four words more."""
    template, rows, expected = prose(7, 200), [], {}
    for i in range(300):
        own = prose(100 + i, 26)
        expected[len(rows)] = len(rows)
        rows.append((len(rows), f"{template} {own}", "web"))
        if i % 15 == 7:
            expected[len(rows)] = len(rows) - 1
            rows.append((len(rows), f"{template} {' '.join(own.split()[:4])} {prose(1000 + i, 22)}", "web"))
    assert 0.78 < similarity(rows[0][1], rows[1][1]) < 0.8 < similarity(rows[7][1], rows[8][1]) < 0.83
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(documents(rows)).collect()}
    assert found == expected


def test_large_groups_of_copies(spark, documents, prose):
    base = prose(5, 200)
    rows = [(i, base, "web") for i in range(500)] + [(500 + i, f"{base} ending{i}", "web") for i in range(500)] + [(2000, prose(6), "web")]
    left = near_duplicates.drop_near_duplicates(documents(rows))
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2000]


def test_odd_rows(spark, documents, odd_rows):
    docs = documents(odd_rows)
    classes = near_duplicates.duplicate_classes(docs)
    assert classes.count() == len(odd_rows)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    # NULL equals the empty text, and the repeated row stays once.
    assert left.count() == len(odd_rows) - 2
    assert near_duplicates.drop_near_duplicates(documents([])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
