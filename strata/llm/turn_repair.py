"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or alternates between user and assistant, beginning with the user
(after an optional system turn) and ending with the assistant: `(s?(ua)+)?` in role initials. The
repair is the cheapest one: turns are aligned with this pattern at every length that can be
reached, by Wagner and Fischer's table of edit costs. The repair of a simple pass bounds the cost
from above, which leaves a band of the table to fill in (Ukkonen).

Each conversation is read twice from one sorted stream: its turns without their texts first, to
find the edits, then with them, to write the result. So a task never holds a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What edits cost. Blank and repeated turns must be deleted; a truncated turn that stays costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
SPACE = " \t\n\x0b\f\r"

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_NO_WAY = 1 << 40
#: Rows and characters of text in an output batch.
BATCH_ROWS, BATCH_CHARS = 4096, 1 << 22


def simple_repair_cost(turns: str) -> int:
    """The cost of a repair that inserts missing turns and gives roles that don't exist the next one's turn."""
    cost, expected = 0, "u"
    start = 1 if turns[:1] in ("s", "S") else 0
    for turn in turns[start:].lower():
        cost += 0 if turn == expected else INSERT if turn in ROLES else REROLE
        if turn == expected or turn not in ROLES:
            expected = "a" if expected == "u" else "u"
    # A system turn alone still needs a pair behind it.
    return cost + (INSERT if expected == "a" else 2 * INSERT if start and len(turns) == 1 else 0)


@lru_cache(maxsize=100_000)
def align(turns: str) -> tuple[int, str]:
    """The least cost and the edits, one letter each, that turn role initials into a sound conversation.

    `turns` has s, u, a or another letter for each turn, in upper case for a truncated one. The
    cost leaves out what each truncated turn costs at least. Of equally cheap repairs the one
    whose letters (D, I, K, R) come first in ASCII order is taken.

    Cell m of a table row is the least cost of making the pattern's last m turns from the turns
    that are left. The row's numbers are kept by their distance from the diagonal, one byte for
    each cell is kept of the whole table: memory grows with the number of turns times the cost.
    """
    n, limit = len(turns), simple_repair_cost(turns)
    # A truncated turn costs TRUNCATED if it stays, so deleting it costs little more.
    delete = [DELETE - TRUNCATED if turn.isupper() else DELETE for turn in turns]
    width = limit + limit // INSERT + 1
    place = np.arange(width)
    odd = (place - limit) % 2 == 1

    def inserted(row: np.ndarray) -> np.ndarray:
        return np.minimum.accumulate(row - INSERT * place) + INSERT * place

    row = inserted(np.where(place == limit, 0, _NO_WAY))
    can_insert = lambda row: np.concatenate([[False], row[1:] == row[:-1] + INSERT])
    table = [can_insert(row).astype(np.uint8) * 2]
    before = np.concatenate([[0], np.cumsum(delete)]).tolist()
    ends: list[tuple[int, int, int]] = []  # cost, first turn after those deleted and the system turn, length left
    for i in range(n - 1, -1, -1):
        left = n - i
        if turns[i] in "sS" and before[i] <= limit:
            lengths = place + left - 1 - limit
            whole = (lengths >= 2) & (lengths % 2 == 0) & (row + before[i] <= limit)
            ends += [(int(row[k]) + before[i], i + 1, int(lengths[k])) for k in np.flatnonzero(whole)]
        initial = turns[i].lower()
        wanted_a = odd if left % 2 == 0 else ~odd
        stay = row + np.where(wanted_a, REROLE * (initial != "a"), REROLE * (initial != "u"))
        gone = np.append(row[1:], _NO_WAY) + delete[i]
        row = inserted(np.minimum(stay, gone))
        table.append((row == gone).astype(np.uint8) | can_insert(row).astype(np.uint8) * 2)
    table.reverse()
    lengths = place + n - limit
    ends += [(int(row[k]), 0, int(lengths[k])) for k in np.flatnonzero((lengths >= 0) & (lengths % 2 == 0) & (row <= limit))]
    least = min(ends)[0]

    def edits(i: int, m: int) -> str:
        out = ["D" * (i - 1) + "K"] if i else []
        while i < n or m:
            choice = table[i][m - (n - i) + limit]
            if choice & 1:
                out.append("D")
                i += 1
            elif choice & 2:
                out.append("I")
                m -= 1
            else:
                out.append("K" if turns[i].lower() == "ua"[m % 2] else "R")
                i, m = i + 1, m - 1
        return "".join(out)

    return least, min(edits(i, m) for cost, i, m in ends if cost == least)


def plan(turns: Iterable[tuple]) -> tuple[str, tuple]:
    """The edits of a conversation and its REPORT, from (turn, role, digest of the text, last visible character)."""
    seen, faults, initials, numbers = set(), [], [], []
    for turn, role, digest, last in turns:
        content = (role, digest)
        faults.append("blank" if not last else "duplicate" if content in seen else "truncated" if last not in ".!?" else "")
        seen.add(content)
        initials.append(role[:1])
        if turn is not None:
            numbers.append(turn)
    left = [(initial if initial in ("s", "u", "a") else "x", fault) for initial, fault in zip(initials, faults) if fault in ("truncated", "")]
    extra, letters = align("".join(i.upper() if fault else i for i, fault in left))
    # Turns that must go are deleted as early as possible, which comes first in ASCII order.
    audit, rest = [], iter(letters)
    for fault in faults:
        edit = "D" if fault in ("blank", "duplicate") else next(rest)
        while edit == "I":
            audit.append(edit)
            edit = next(rest)
        audit.append(edit)
    audit += rest
    count = Counter(faults)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in SOUND_PAIRS for a, b in pairwise(initials))
    cost = extra + DELETE * (count["blank"] + count["duplicate"]) + TRUNCATED * count["truncated"]
    return "".join(audit), (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, "".join(audit))


def _edited(conversation: object, audit: str, report: tuple, turns: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    """Rows (conversation, place, edit, role, text, report) in order."""
    # Roles follow from how many turns are still to come: the last one is the assistant's.
    left = len(audit) - audit.count("D")
    for place, edit in enumerate(audit):
        role, text = ("", "") if edit == "I" else next(turns)
        if edit in "IR":
            role = ROLES["ua"[left % 2]]
        left -= edit != "D"
        yield conversation, place, edit, role, text, None if place else report


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conversation, parts in groupby(stream, itemgetter(0)):
            for whole, turns in groupby(parts, itemgetter(1)):
                if whole:
                    yield from _edited(conversation, audit, report, ((turn[3], turn[6]) for turn in turns))
                else:
                    audit, report = plan((turn[2], turn[3], turn[4], turn[5]) for turn in turns)

    names = [field.split()[0] for field in REPORT.split(", ")]

    def packed(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out))
        columns[5] = [report and dict(zip(names, report)) for report in columns[5]]
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

    out, size = [], 0
    for row in rows():
        out.append(row)
        size += len(row[4])
        if len(out) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield packed(out)
            out, size = [], 0
    if out:
        yield packed(out)


def repair(turns: DataFrame) -> DataFrame:
    """Each conversation's edits in order: conv_id, place, edit, role, text and, at place 0, a `report`.

    `turns` has conv_id, turn, role and text. Turns are taken by number, NULL first; turns of the
    same number by role, then by text. `edit` is K for a turn that is kept, R for one that is
    given the role in `role`, I for an empty turn put in, and D for one that is deleted: leave out
    the rows with D, and the rest is the repaired conversation.

    A turn's first fault counts: blank (nothing visible), duplicate (role and text occurred
    earlier) or truncated (its last visible character is none of .!?). The report counts these,
    missing turn numbers (`gaps`) and neighbours whose roles can't follow each other (`illegal`);
    it also has the repair's cost and its edits as one text (`audit`).

    A NULL role or text counts as empty. Rows of a partition are whole conversations in order.
    A conversation without rows isn't returned, as nothing names it.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    seen = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    # The beginning of a text and a digest of it put turns of the same number in the same order both times.
    marked = seen.withColumn("head", F.substring("text", 1, 32)).withColumn("digest", F.unhex(F.md5("text"))).withColumn("last", last)
    twice = marked.withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("text", F.when(F.col("whole"), F.col("text")))
    ordered = twice.repartition("conv_id").sortWithinPartitions("conv_id", "whole", "turn", "role", "head", "digest")
    out = f"conv_id {kind}, place int, edit string, role string, text string, report struct<{REPORT.replace(' ', ':').replace(',:', ',')}>"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(out))
    return ordered.select("conv_id", "whole", "turn", "role", "digest", "last", "text").mapInArrow(lambda batches: _repair(batches, schema), out)


def reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of `repair`: conv_id, its report, and `repaired_sha256`.

    That is the digest of the repaired turns, written as `role:text` and joined by line feeds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for conversation, edits in groupby(rows, itemgetter(0)):
            digest, joint, report = hashlib.sha256(), b"", None
            for _, edit, role, text, found in edits:
                report = report or found
                if edit != "D":
                    digest.update(joint + f"{role}:{text}".encode())
                    joint = b"\n"
            out.append({"conv_id": conversation, **report, "repaired_sha256": digest.hexdigest()})
            if len(out) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kind = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {REPORT}, repaired_sha256 string"
    schema = to_arrow_schema(StructType.fromDDL(kind))
    return repaired.select("conv_id", "edit", "role", "text", "report").mapInArrow(run, kind)
