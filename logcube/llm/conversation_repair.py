"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in pairs.  Turns may
be kept, given another role or deleted, and empty turns inserted, each at a price.  Spark brings the
turns of a conversation together in order; a task reads them as a stream and carries, from one Arrow
batch to the next, the best edits for each role that the repaired text may end with so far.  Only a
few bytes a turn remain of how they came about; those of a giant conversation spill to a file that
lives as long as the task does.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcube.llm.texts import prepare_workers

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
SPILL_BYTES = 1 << 22
LETTERS = "DKR"
NAMES = {"u": "user", "a": "assistant"}
#: What a repaired text may end with ("" when nothing is left yet), and which empty turn can follow.
ENDS = ("", "s", "u", "a")
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
START = ((0, 0), None, None, None)
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _inserted(end: str) -> Iterator[tuple[int, str]]:
    """Ends reached by no, one and two empty turns; more never pay."""
    for n in range(3):
        yield n, end
        end = FOLLOWS[end]


@lru_cache(maxsize=100_000)
def _step(best: tuple, fault: str, initial: str) -> tuple[tuple, int, tuple]:
    """Read one turn: the next ``best``, the cost taken out of it, and a move for each end.

    ``best`` holds for each end the cost and the alphabetical rank of its edits.  No list of edits
    that ends with a turn's own edit is the beginning of another, so ranks settle ties.
    """
    options: list[list] = [[], [], [], []]
    for origin, known in enumerate(best):
        if known is None:
            continue
        for n, end in _inserted(ENDS[origin]):
            cost = known[0] + n * INSERT
            edits = [("D", DELETE, end)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                edits.append(("R", REROLE + extra, FOLLOWS[end]))
                if initial == FOLLOWS[end] or (initial == "s" and end == ""):
                    edits.append(("K", KEEP + extra, initial))
            for letter, price, to in edits:
                options[ENDS.index(to)].append((cost + price, known[1], "I" * n + letter, origin))
    chosen = [min(some) if some else None for some in options]
    least = min(c[0] for c in chosen if c)
    ranks = sorted(c[1:3] for c in chosen if c)
    after = tuple((c[0] - least, ranks.index(c[1:3])) if c else None for c in chosen)
    return after, least, tuple((c[3], len(c[2]) - 1, c[2][-1]) if c else None for c in chosen)


class _Repair:
    """The state of one conversation while its turns are read."""

    def __init__(self, conversation: object) -> None:
        self.conversation = conversation
        self.counts = dict.fromkeys(COUNTS, 0)
        self.best, self.digests = START, [hashlib.sha256(), None, None, None]
        self.moves, self.turns = tempfile.SpooledTemporaryFile(max_size=SPILL_BYTES), 0
        self.first = self.last = self.initial = None

    @staticmethod
    def _write(digest: "hashlib._Hash", end: str, n: int) -> str:
        """Add ``n`` empty turns after ``end``; returns the new end."""
        for _ in range(n):
            digest.update(f"{chr(10) if end else ''}{NAMES[FOLLOWS[end]]}:".encode())
            end = FOLLOWS[end]
        return end

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None:
            if self.first is None:
                self.first = turn
            elif turn != self.last:
                self.counts["gaps"] += turn - self.last - 1
            self.last = turn
        body = text.rstrip(SPACE)
        fault = "blank" if not body else "duplicate" if repeated else "" if body[-1] in ".!?" else "truncated"
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        self.best, cost, moves = _step(self.best, fault, initial if initial in ("s", "u", "a") else "")
        self.counts["cost"] += cost
        digests, codes = [], bytearray()
        for move in moves:
            digest = None
            if move is None:
                codes.append(255)
            else:
                origin, n, letter = move
                codes.append(origin << 4 | n << 2 | LETTERS.index(letter))
                digest = self.digests[origin]
                if n or letter != "D":
                    digest = digest.copy()
                    end = self._write(digest, ENDS[origin], n)
                    if letter != "D":
                        name = role if letter == "K" else NAMES[FOLLOWS[end]]
                        digest.update(f"{chr(10) if end else ''}{name}:{text}".encode())
            digests.append(digest)
        self.digests = digests
        self.moves.write(codes)
        self.turns += 1

    def _audit(self, end: int, inserted: int) -> str:
        """Letters of all edits, followed back from the last turn in blocks."""
        out, block = ["I" * inserted], 1 << 16
        for start in range((self.turns - 1) // block * block, -1, -block):
            self.moves.seek(4 * start)
            codes, letters = self.moves.read(4 * min(block, self.turns - start)), []
            for at in range(len(codes) - 4, -1, -4):
                code = codes[at + end]
                letters.append(LETTERS[code & 3] + "I" * (code >> 2 & 3))
                end = code >> 4
            out.append("".join(letters))
        self.moves.close()
        return "".join(out)[::-1]

    def result(self) -> tuple:
        ways = [(known[0] + n * INSERT, known[1], n, origin) for origin, known in enumerate(self.best) if known
                for n, end in _inserted(ENDS[origin]) if end in ("", "a")]
        cost, _, n, origin = min(ways)
        digest = self.digests[origin].copy()
        self._write(digest, ENDS[origin], n)
        self.counts["cost"] += cost
        return (self.conversation, *self.counts.values(), self._audit(origin, n), digest.hexdigest())


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The faults of each conversation and its cheapest repair, from ``turn, role, text`` rows.

    Returns the conversation, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` turns (each counts once, by its first fault), ``illegal`` neighbouring roles,
    ``cost``, ``audit`` and ``repaired_sha256``.  The audit has a letter an edit: Keep, Rerole, Delete
    or Insert; of equally cheap repairs the alphabetically first one counts.  Blank and duplicate
    turns can only be deleted.  Turns without a number come first, then equal numbers by role and
    text; a null role or text counts as empty.  Rows without a conversation id form one of their own.
    """
    prepare_workers(turns.sparkSession)
    kind = turns.schema[conversation].dataType.simpleString()
    rows = turns.select(F.col(conversation).alias("of"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Equal turns are numbered before a conversation comes together, so its task need not remember texts.
    same = Window.partitionBy("of", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("copy", F.row_number().over(same)).repartition("of").sortWithinPartitions(
        "of", F.asc_nulls_first("turn"), "role", "text", "copy")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [conversation, *COUNTS, "audit", "repaired_sha256"]
        current, out = None, []
        for batch in batches:
            for of, known, turn, role, text, copy in batch.itertuples(index=False, name=None):
                if current is None or current.conversation != of:
                    if current:
                        out.append(current.result())
                    current = _Repair(of)
                current.read(turn if known else None, role, text, copy > 1)
            yield pd.DataFrame(out, columns=names)
            out = []
        if current:
            yield pd.DataFrame([current.result()], columns=names)

    # Whole numbers with nulls would reach pandas as floating point.
    repaired = rows.select(F.col("of").cast("string"), F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), "role", "text", "copy").mapInPandas(
        repair, f"`{conversation}` string, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
    return repaired.withColumn(conversation, F.col(conversation).cast(kind))
