"""Quality rules: text statistics, fixed limits, and a decision list learned from labelled documents.

The statistics and the decisions are Spark expressions. The list is learned by sequential
covering: a rule is grown condition by condition until it covers next to no good documents,
pruned on documents it was not grown on, and what it covers is set aside before the next one.
The result is an ordered list of conditions that people can read and change.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut, free_name

SPACE = "[\\x20\\x09-\\x0D]+"
#: Fixed limits: a text needs so many words, and may have so many percent of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
WINDOW = 3
#: Hashes of windows and their places together are below this number.
HASHES = 1 << 62
#: Labelled documents that are learned from at most, conditions of a rule and rules at most.
TRAINING_ROWS, CONDITIONS, RULES = 8_000, 4, 12
#: Thresholds tried for a measure, and the share of bad documents that a rule's cover needs.
THRESHOLDS, PRECISION = 24, 0.95

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
MEASURES = ("n_words", "word_length", "symbol_share", "capital_share", "mark_share", "repeat_share", "dup_lines")


class Condition(NamedTuple):
    """measure > limit, or measure <= limit."""

    measure: int
    above: bool
    limit: float

    def holds(self, values: Sequence[float]) -> bool:
        return (values[self.measure] > self.limit) == self.above

    def expression(self, measures: Sequence[Column]) -> Column:
        return measures[self.measure] > self.limit if self.above else measures[self.measure] <= self.limit

    def __str__(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def _once(value: Column) -> Column:
    """The value as a column that is computed once for each row.

    The optimiser copies a plain column's expression into every place that uses it, filters
    included, but never that of an exploded array.
    """
    return F.explode(F.array(value))


def with_statistics(documents: DataFrame, text_column: str = "text") -> tuple[DataFrame, str]:
    """The documents with a struct of counts over each whole text, and the struct's name.

    Words are separated by ASCII white space. `n_repeat_words` counts words in windows of three
    that occur more than once in the text, `n_dup_lines` lines with a word that equal an earlier
    line. NULL counts as the empty text.
    """
    words, keys, places, out = (free_name(documents, n) for n in ("_words", "_keys", "_places", "_statistics"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    with_words = documents.withColumn(words, _once(F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))))

    # A window's hash and its place share one number, so that a plain sort brings equal windows
    # together: (hash modulo a range) * number of words + place. In long texts the range is small
    # enough for chance hits; another hash of the windows found first leaves none of them.
    n = F.size(words)
    reach = F.floor(F.lit(HASHES) / n)
    hash_of = lambda key: key - F.pmod(key, n)
    same = lambda key, other: F.coalesce(hash_of(key) == hash_of(other), F.lit(False))

    def repeated(found: DataFrame, at: Column, salt: int) -> DataFrame:
        key = lambda i: F.pmod(F.xxhash64(F.lit(salt), *(F.get(words, (i + k).cast("int")) for k in range(WINDOW))), reach) * n + i
        sorted_keys = found.withColumn(keys, _once(F.sort_array(F.transform(at, key))))
        again = F.filter(keys, lambda key, i: same(key, F.get(keys, i + 1)) | same(key, F.get(keys, i - 1)))
        return sorted_keys.withColumn(places, _once(F.transform(again, lambda key: F.pmod(key, n))))

    windows = F.when(n > WINDOW, F.sequence(F.lit(0), n - WINDOW)).otherwise(F.array().cast("array<int>"))
    with_places = repeated(repeated(with_words, windows, 1), F.col(places), 2)

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counts = (
        n,
        F.length(F.array_join(words, "")),
        F.regexp_count(text, F.lit("[#*$%&|<>]")),
        F.size(lines) - F.size(F.array_distinct(lines)),
        F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(*(i + k for k in range(WINDOW))))))),
        F.regexp_count(text, F.lit("[A-Z]")),
        F.regexp_count(text, F.lit("[!?]")),
    )
    statistics = F.struct(*(c.cast("long").alias(name) for c, name in zip(counts, COUNTS)))
    return with_places.withColumn(out, _once(statistics)).drop(words, keys, places), out


def measures(statistics: str) -> list[Column]:
    """What rules compare with limits, in the order of MEASURES."""
    count = {name: F.col(f"{statistics}.{name}").cast("double") for name in COUNTS}
    words, chars = F.greatest(count["n_words"], F.lit(1.0)), F.greatest(count["word_chars"], F.lit(1.0))
    return [count["n_words"], count["word_chars"] / words, count["n_symbols"] / chars, count["n_capitals"] / chars, count["n_marks"] / chars, count["n_repeat_words"] / words, count["n_dup_lines"]]


def breaks_limits(statistics: str) -> Column:
    """Whether a text is too short or repeats itself too much."""
    n, repeated = F.col(f"{statistics}.n_words"), F.col(f"{statistics}.n_repeat_words")
    return (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n)


def passes(rules: Sequence[Rule], statistics: str) -> Column:
    """The decision list as one expression: the first rule that holds rejects a text, and any other passes."""
    values = measures(statistics)
    verdict = F
    for rule in rules:
        verdict = verdict.when(reduce(Column.__and__, (c.expression(values) for c in rule)), F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def learn(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules from `documents` (doc_id, text) and `labels` (doc_id, quality: 1 good, 0 bad).

    At most `training_rows` labelled documents are read, chosen by a hash of their id. Those that
    break the fixed limits are left out, as are rows without a label. Without bad examples there
    are no rules.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = F.broadcast(cut(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)))
    measured, statistics = with_statistics(documents.select("doc_id", "text").join(chosen, "doc_id"))
    values = F.array(*measures(statistics)).alias("values")
    rows = measured.where(~breaks_limits(statistics)).select("doc_id", "quality", values).orderBy(F.xxhash64("doc_id"), "doc_id", "values").collect()
    return decision_list([(tuple(r["values"]), r["quality"] == 0) for r in rows])


def decision_list(examples: Sequence[tuple[tuple[float, ...], bool]]) -> list[Rule]:
    """Ordered rules that cover the examples marked True and hardly any other."""
    grow = [e for i, e in enumerate(examples) if i % 3]
    check = [e for i, e in enumerate(examples) if i % 3 == 0]
    rules: list[Rule] = []
    while len(rules) < RULES and any(bad for _, bad in grow):
        rule = _prune(_grow(grow), check)
        covered = [bad for values, bad in [*grow, *check] if all(c.holds(values) for c in rule)]
        if not rule or sum(covered) < 3 or sum(covered) < PRECISION * len(covered):
            break
        rules.append(rule)
        grow, check = ([e for e in part if not all(c.holds(e[0]) for c in rule)] for part in (grow, check))
    return rules


def _grow(examples: Sequence[tuple[tuple[float, ...], bool]]) -> Rule:
    """Add the condition with the highest information gain until no good example is covered."""
    rule: Rule = ()
    while len(rule) < CONDITIONS and any(not bad for _, bad in examples):
        gain, best = max(_gains(examples), default=(0.0, None))
        if gain <= 0:
            break
        rule += (best,)
        examples = [e for e in examples if best.holds(e[0])]
    return rule


def _gains(examples: Sequence[tuple[tuple[float, ...], bool]]) -> Iterator[tuple[float, Condition]]:
    n_bad = sum(bad for _, bad in examples)
    if not n_bad:
        return
    before = log2(n_bad / len(examples))
    for measure in range(len(examples[0][0])):
        bad = sorted(values[measure] for values, is_bad in examples if is_bad)
        good = sorted(values[measure] for values, is_bad in examples if not is_bad)
        steps = range(0, len(bad), max(1, len(bad) // THRESHOLDS))
        # Limits lie halfway between a bad example and the next good one on its outer side.
        for value in {bad[i] for i in steps} | {bad[-1]}:
            below, above = bisect_left(good, value), bisect_right(good, value)
            for over, near in ((True, good[below - 1] if below else None), (False, good[above] if above < len(good) else None)):
                if near is None:
                    continue
                limit = (value + near) / 2
                b, g = bisect_right(bad, limit), bisect_right(good, limit)
                covered, wrong = (len(bad) - b, len(good) - g) if over else (b, g)
                if covered:
                    yield covered * (log2(covered / (covered + wrong)) - before), Condition(measure, over, limit)


def _prune(rule: Rule, examples: Sequence[tuple[tuple[float, ...], bool]]) -> Rule:
    """Drop last conditions where that doesn't cover more good than bad examples."""

    def worth(part: Rule) -> float:
        covered = [bad for values, bad in examples if all(c.holds(values) for c in part)]
        return (2 * sum(covered) - len(covered)) / (len(covered) + 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def judge(documents: DataFrame, rules: Sequence[Rule], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) of each document."""
    measured, statistics = with_statistics(documents.select(F.col(id_column), F.col(text_column).alias("text")))
    failed = breaks_limits(statistics)
    return measured.select(id_column, *(F.col(f"{statistics}.{c}") for c in COUNTS[:5]), failed.alias("base_failed"), (~failed & passes(rules, statistics)).alias("kept"))


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule], text_column: str = "text") -> DataFrame:
    """The documents that keep the fixed limits and pass the rules, unchanged."""
    measured, statistics = with_statistics(documents, text_column)
    return measured.where(~breaks_limits(statistics) & passes(rules, statistics)).drop(statistics)
