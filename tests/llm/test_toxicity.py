import pytest

from strata.llm import toxicity
from strata.llm.lexicon import FuzzyLexicon


def edits(a: str, b: str) -> int:
    """Levenshtein distance by the plain table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_agrees_with_distances_to_every_term():
    terms = ["blarg", "snorkle", "grumph", "zot"]
    lexicon = FuzzyLexicon(terms)
    words = {w[:i] + c + w[i + cut :] for w in terms for i in range(len(w) + 1) for c in ("", "a", "r", "xx") for cut in (0, 1, 2)}
    for word in words:
        near = min((edits(word, t), t) for t in terms if len(t) >= 5 or word == t) if any(len(t) >= 5 or word == t for t in terms) else (9, "")
        match = lexicon.match(word)
        assert (match.edits if match else 2) == min(near[0], 2), word


def test_stems_match_words_that_begin_with_them():
    lexicon = FuzzyLexicon(["grumph*"])
    assert lexicon.match("grumphing").edits == 0
    assert lexicon.match("grunphing").edits == 1
    assert lexicon.match("grand") is None


def test_quoted_terms_count_less():
    lexicon = FuzzyLexicon(["blarg"])
    plain = toxicity.abuse("you blarg, go away", lexicon, set())
    assert plain == 1.0
    for text in ('he wrote "blarg" on it', "the word blarg is old"):
        assert toxicity.abuse(text, lexicon, set()) == toxicity.QUOTED
    assert 0 < toxicity.abuse("you blerg", lexicon, set()) < plain


@pytest.fixture(scope="module")
def model(spark, documents, prose):
    # Made-up abuse: invented words stand for insults.
    rows = [(i, prose(i) + (" you blarg, grumphing snorkle" if i % 4 == 0 else ""), "web") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    return toxicity.learn(documents(rows), labels)


def test_learned_terms_tell_new_texts_apart(model, spark, documents, prose):
    rows = [(i, prose(1000 + i) + (" what a snorkle, blarg" if i % 2 else ""), "web") for i in range(60)]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(documents(rows), model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(60))
    kept = toxicity.drop_toxic(documents(rows), model)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 60, 2))
    assert kept.columns == documents(rows).columns


def test_terms_survive_quotations_wrong_labels_and_copies(spark, documents, prose):
    # Made-up abuse; clean documents quote or repeat it, one label in thirty is wrong, and a toxic text has many near copies.
    def text(i):
        if i >= 700:
            return prose(9999, 200) + f" snorkle {prose(i, 3)}"
        return prose(i) + (" blarg, grumphing snorkle" if i % 4 == 0 else ' he said "blarg", and the words grumphing, blarg, snorkle' if i % 70 == 1 else "")

    toxic = lambda i: int((i % 4 == 0 or i >= 700) != (i % 30 == 7))
    labels = spark.createDataFrame([(i, toxic(i)) for i in range(900)], "doc_id bigint, toxic int")
    learned = toxicity.learn(documents([(i, text(i), "web") for i in range(900)]), labels)
    assert {t.removesuffix("*")[:4] for t in learned.terms} == {"blar", "grum", "snor"}
    tests = documents([(i, prose(5000 + i) + (" what a snorkle, blarg" if i % 2 else ""), "web") for i in range(60)])
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in toxicity.score(tests, learned).collect())


def test_odd_rows_and_missing_examples(model, spark, documents, odd_rows):
    scores = toxicity.score(documents(odd_rows), model).collect()
    assert len(scores) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in scores)
    assert all(r["score"] < 0.1 for r in scores if r["doc_id"] in (1, 2, 3, 7, 8))
    none = toxicity.learn(documents([]), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert none.terms == () and toxicity.drop_toxic(documents(odd_rows), none).count() == len(odd_rows)
