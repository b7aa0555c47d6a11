"""A word list held as a trie and searched with a Levenshtein automaton."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Match(NamedTuple):
    term: str
    edits: int


class FuzzyLexicon:
    """Finds the term that a word is, misspells or begins with.

    Terms ending in `*` are stems: they match words that begin with them. Terms of
    `least_length` letters or more also match with one letter added, missing or changed.

    The automaton's state is the set of trie nodes that can be reached with the letters read so
    far, each with its number of edits: the Levenshtein automaton and the trie walked together.
    States are built when first needed and kept, so a word costs one look-up for each letter,
    and most words end at a dead state after a few letters.
    """

    def __init__(self, terms: Iterable[str], least_length: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}
        self.longest: list[int] = [0]
        for term in sorted(set(terms)):
            node, letters = 0, term.removesuffix("*")
            for letter in letters:
                self.longest[node] = max(self.longest[node], len(letters))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.longest.append(0)
                node = self.children[node][letter]
            self.longest[node] = max(self.longest[node], len(letters))
            self.terms.setdefault(node, term)
        self.least_length = least_length
        self.states: list[tuple[tuple[int, int], ...]] = []
        self.numbers: dict[tuple[tuple[int, int], ...], int] = {}
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[Match | None, Match | None]] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of the state with these nodes and those reached by leaving out a letter of a term."""
        for node, edits in list(nodes.items()):
            if edits == 0:
                for child in self.children[node].values():
                    if self.longest[child] >= self.least_length:
                        nodes.setdefault(child, 1)
        key = tuple(sorted(nodes.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            ends = sorted((edits, self.terms[node]) for node, edits in key if node in self.terms and (not edits or len(self.terms[node].removesuffix("*")) >= self.least_length))
            whole = next((Match(term, edits) for edits, term in ends), None)
            stem = next((Match(term, edits) for edits, term in ends if term.endswith("*")), None)
            self.found.append((whole, stem))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                child = self.children[node][letter]
                nodes[child] = min(edits, nodes.get(child, edits))
            if not edits and self.longest[node] >= self.least_length:
                nodes.setdefault(node, 1)
                for child in self.children[node].values():
                    if self.longest[child] >= self.least_length:
                        nodes.setdefault(child, 1)
        self.steps[state][letter] = number = self._state(nodes)
        return number

    def match(self, word: str) -> Match | None:
        """The best match of a word, or None: fewest edits first; a stem counts once its letters are read."""
        state, best = self.start, None
        for letter in word:
            known = self.steps[state].get(letter)
            state = self._step(state, letter) if known is None else known
            stem = self.found[state][1]
            if stem and (best is None or stem.edits < best.edits):
                best = stem
            if not self.states[state]:
                return best
        whole = self.found[state][0]
        return whole if whole and (best is None or whole.edits <= best.edits) else best
