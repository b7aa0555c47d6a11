import random
import re

import pytest
import xxhash

from strata.llm import simhash


def expected_fingerprint(text: str | None) -> int:
    """Bit by bit over all shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_components(rows: list[tuple]) -> list[tuple]:
    """Compare every fingerprint with every other one."""
    prints = {(i, t): expected_fingerprint(t) for i, t, _ in rows}
    ids = {p: [i for (i, t), q in prints.items() if q == p and i is not None] for p in prints.values()}
    component = {p: p for p in ids}
    for a in ids:
        for b in ids:
            if (a ^ b).bit_count() <= 4 and component[a] != component[b]:
                old, new = component[a], component[b]
                component = {p: new if c == old else c for p, c in component.items()}
    first = {c: min((i for p in ids if component[p] == c for i in ids[p]), default=None) for c in component.values()}
    return sorted(((i, f"{prints[i, t]:016x}", first[component[prints[i, t]]]) for i, t, _ in rows), key=str)


def result(documents, rows):
    return sorted(map(tuple, simhash.linked_components(documents(rows)).collect()), key=str)


def test_components_equal_a_comparison_of_all_pairs(documents, odd_rows, prose):
    # A family of ever more changed copies, so that links form chains.
    rows, words, rng = list(odd_rows), prose(7, 300).split(), random.Random(3)
    for n in range(120):
        words[rng.randrange(300)] = f"changed{n}"
        rows.append((100 + n, " ".join(words), "web"))
    rows += [(300 + n, prose(50), "web") for n in range(40)] + [(400 + n, prose(60 + n, 3 + n % 4), "web") for n in range(80)]
    found = result(documents, rows)
    assert found == expected_components(rows)
    assert 1 < len({c for *_, c in found}) < len(rows) - 100


def test_trees_are_split_and_searched_in_parts(documents, prose, monkeypatch):
    monkeypatch.setattr(simhash, "TREE", 3)
    monkeypatch.setattr(simhash, "QUERIES", 5)
    rows = [(n, " ".join(f"{w}{'x' * (k < n % 9)}" for k, w in enumerate(prose(n // 9, 90).split())), "web") for n in range(180)]
    assert result(documents, rows) == expected_components(rows)


def test_tree_finds_what_a_scan_finds():
    rng = random.Random(1)
    keys = {rng.getrandbits(12) << 52 | rng.getrandbits(3) for _ in range(500)}
    tree = simhash.BKTree()
    for key in keys:
        tree.add(key, key)
    for key in [*list(keys)[:50], 0]:
        assert set(tree.within(key, 4)) == {k for k in keys if (k ^ key).bit_count() <= 4}


def test_fingerprints_of_long_texts_and_unusual_characters(prose):
    for text in (prose(1, 70_000), "a\x85b c d e\x1cf g h", "É É é é É", "one two", "", " \t"):
        assert simhash.fingerprint(text.encode()) == expected_fingerprint(text)


def test_empty_table_and_radius(documents):
    assert result(documents, []) == []
    with pytest.raises(ValueError):
        simhash.linked_components(documents([]), radius=5)
