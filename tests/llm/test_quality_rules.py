import re
from collections import Counter

import pytest

from strata.llm import quality_rules
from strata.llm.quality_rules import Condition


def statistics(text: str) -> tuple:
    """The counts in plain Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_statistics_equal_plain_counts(documents, odd_rows, prose):
    texts = ["a b c a b c a b c", "a a a a", "a b c", "\x0b x\x0cy   z w\x1c", "same line\nsame line\n\n \n same line", "# * $ % & | < > é😀", (prose(1, 30) + "\n") * 4, prose(2, 60) + " end of it " * 9]
    rows = odd_rows + [(50 + i, t, "web") for i, t in enumerate(texts)]
    found = quality_rules.judge(documents(rows), []).drop("kept")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((i, *statistics(t)) for i, t, _ in rows), key=str)


def test_rules_are_learned_and_applied(spark, documents, prose):
    make = lambda i, shift: prose(i + shift, 80).upper() + "!!!" * 9 if i % 3 == 0 else prose(i + shift, 80)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(240)] + [(None, 0), (5, None)], "doc_id bigint, quality int")
    rules = quality_rules.learn(documents([(i, make(i, 0), "web") for i in range(240)]), labels)
    assert 1 <= len(rules) <= quality_rules.RULES
    docs = documents([(i, make(i, 5000), "web") for i in range(90)])
    left = quality_rules.drop_low_quality(docs, rules)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [i for i in range(90) if i % 3]


def test_lists_cover_a_conjunction():
    examples = [((float(a), float(b)), a > 5 and b > 5) for a in range(11) for b in range(11) for _ in range(4)]
    rules = quality_rules.decision_list(examples)
    hit = lambda values: any(all(c.holds(values) for c in rule) for rule in rules)
    assert sum(hit(v) == bad for v, bad in examples) >= 0.95 * len(examples)
    assert quality_rules.decision_list([]) == [] and quality_rules.decision_list([((1.0, 2.0), False)] * 9) == []
    assert str(Condition(0, True, 12.5)) == "n_words > 12.5"


def test_empty_tables(spark, documents):
    none = quality_rules.learn(documents([]), spark.createDataFrame([], "doc_id bigint, quality int"))
    assert none == [] and quality_rules.judge(documents([]), none).count() == 0


def test_statistics_need_no_python_workers(documents, odd_rows):
    plan = quality_rules.judge(documents(odd_rows), [(Condition(0, False, 60.0),)])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("n, kept", [(49, False), (50, True)])
def test_least_number_of_words(documents, prose, n, kept):
    assert quality_rules.judge(documents([(1, prose(3, n), "web")]), []).first()["kept"] is kept


def test_chance_hits_of_hashes_repeat_nothing(spark, monkeypatch):
    # Hashes as short as those of a text of billions of words.
    monkeypatch.setattr(quality_rules, "HASHES", 1 << 40)
    text = " ".join(f"{n:x}" for n in range(30_000))
    documents = spark.createDataFrame([(1, text), (2, f"{text} 1 2 3")], "doc_id bigint, text string")
    assert {r["doc_id"]: r["n_repeat_words"] for r in quality_rules.judge(documents, []).collect()} == {1: 0, 2: 6}
