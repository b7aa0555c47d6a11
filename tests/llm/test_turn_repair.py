import hashlib
import itertools
import random
import re
from collections.abc import Iterator

import pytest

from strata.llm import turn_repair

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(turns: str, limit: int) -> Iterator[tuple[int, str, str]]:
    """Every way to edit the turns for at most `limit`: cost, letters, role initials."""
    if limit < 0:
        return
    if not turns:
        yield 0, "", ""
    else:
        stays = 3 * turns[0].isupper()
        for cost, letter, role in [(4, "D", ""), (stays, "K", turns[0].lower()), (3 + stays, "R", "u"), (3 + stays, "R", "a")]:
            for more, letters, roles in all_repairs(turns[1:], limit - cost):
                yield cost + more, letter + letters, role + roles
    for role in "ua":
        for more, letters, roles in all_repairs(turns, limit - 3):
            yield 3 + more, "I" + letters, role + roles


@pytest.mark.parametrize("n", range(5))
def test_alignment_is_the_cheapest_and_first_of_all_repairs(n):
    letters = "suaxUA" if n < 4 else "suU"
    for turns in map("".join, itertools.product(letters, repeat=n)):
        truncated = 3 * sum(t.isupper() for t in turns)
        sound = (found[:2] for found in all_repairs(turns, turn_repair.simple_repair_cost(turns) + truncated) if SOUND.fullmatch(found[2]))
        cost, audit = turn_repair.align(turns)
        assert (cost + truncated, audit) == min(sound), turns


def least_cost(turns: str) -> int:
    """The cost of the cheapest repair, from what it costs to have repaired the turns so far up to each role."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def insert(costs):
        for _ in range(3):
            for role, cost in list(costs.items()):
                for new in follows[role].replace("s", ""):
                    costs[new] = min(costs.get(new, 10**9), cost + 3)
        return costs

    costs = insert({"": 0})
    for turn in turns:
        after = {role: cost + (1 if turn.isupper() else 4) for role, cost in costs.items()}
        for role, cost in costs.items():
            for new in follows[role]:
                if new == turn.lower() or new != "s":
                    after[new] = min(after.get(new, 10**9), cost + 3 * (new != turn.lower()))
        costs = insert(after)
    return min(costs.get("", 10**9), costs["a"])


def test_long_conversations_are_aligned():
    rng = random.Random(5)
    for n in (50, 400, 1500):
        turns = "".join(rng.choice("suaxUA") if rng.random() < 0.2 else "ua"[k % 2] for k in range(n))
        cost, audit = turn_repair.align(turns)
        assert cost == least_cost(turns)
        assert len(audit) - audit.count("I") == n


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, edit string, place int, report string")


# Made-up turns with one fault each.
CONVERSATIONS = {
    1: ([(0, "user", "Hi."), (1, "assistant", "Hello.")], (0, 0, 0, 0, 0, 0, "KK"), "user:Hi.\nassistant:Hello."),
    2: ([(0, "user", "Hi."), (1, "user", " \n"), (3, "assistant", "Yes.")], (1, 1, 0, 0, 1, 4, "KDK"), "user:Hi.\nassistant:Yes."),
    3: ([(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "So!")], (0, 0, 1, 0, 1, 4, "KDK"), "user:Hi.\nassistant:So!"),
    4: ([(None, "system", "Be kind."), (2, "assistant", "Well")], (0, 0, 0, 1, 1, 6, "KIK"), "system:Be kind.\nuser:\nassistant:Well"),
    5: ([(4, None, "What?"), (9, "user", "That.")], (4, 0, 0, 0, 1, 6, "RR"), "user:What?\nassistant:That."),
    6: ([(None, "user", None)], (0, 1, 0, 0, 0, 4, "D"), ""),
}


def test_reports_and_repaired_turns(spark):
    rows = [(c, *turn, "edit", 7, "report") for c, (turns, *_) in CONVERSATIONS.items() for turn in reversed(turns)]
    repaired = turn_repair.repair(table(spark, rows))
    found = {r["conv_id"]: r for r in turn_repair.reports(repaired).collect()}
    assert len(found) == len(CONVERSATIONS)
    texts = {c: [] for c in CONVERSATIONS}
    for r in sorted(repaired.where("edit <> 'D'").collect(), key=lambda r: r["place"]):
        texts[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    for c, (_, report, text) in CONVERSATIONS.items():
        assert tuple(found[c])[1:] == (*report, hashlib.sha256(text.encode()).hexdigest()), c
        assert "\n".join(texts[c]) == text


def test_empty_table_and_long_texts(spark):
    assert turn_repair.reports(turn_repair.repair(table(spark, []))).collect() == []
    rows = [(1, n, "user" if n % 2 == 0 else "assistant", f"{n} " + "word " * 200_000 + ".", None, None, None) for n in range(6)]
    report = turn_repair.reports(turn_repair.repair(table(spark, rows))).first()
    assert (report["cost"], report["audit"]) == (0, "KKKKKK")
