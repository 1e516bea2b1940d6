"""Repair of conversations against all edit lists of small ones."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from logcube.llm import conversation_repair
from logcube.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Counts, audit and digest by trying every edit, with at most two inserted turns in a row."""
    faults, seen = [], set()
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    states = {("", ""): (0, ())}  # edits so far and initials -> cost, repaired turns

    def insert(states):
        grown = dict(states)
        for _ in range(2):
            for (audit, roles), (cost, out) in list(grown.items()):
                for role in ("user", "assistant"):
                    key = audit + "I", roles + role[0]
                    if re.fullmatch(r"s?(ua)*u?", key[1]) and (key not in grown or grown[key][0] > cost + 3):
                        grown[key] = cost + 3, (*out, f"{role}:")
        return grown

    for (_, role, text), fault in zip(turns, faults, strict=True):
        new = {}
        for (audit, roles), (cost, out) in insert(states).items():
            ways = [("D", 4, "", ())]
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                ways += [("K", more, role[:1] or "?", (f"{role}:{text}",)),
                         *[("R", 3 + more, name[0], (f"{name}:{text}",)) for name in ("user", "assistant")]]
            for letter, price, initial, added in ways:
                key = audit + letter, roles + initial
                if re.fullmatch(r"s?(ua)*u?", key[1]) and (key not in new or new[key][0] > cost + price):
                    new[key] = cost + price, (*out, *added)
        # Far dearer ones can't win any more.
        least = min(c for c, _ in new.values())
        states = {k: v for k, v in new.items() if v[0] <= least + 9}
    cost, audit, out = min((c, a, o) for (a, r), (c, o) in insert(states).items() if re.fullmatch(r"(s?(ua)+)?", r))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repairs_match_all_edit_lists(spark):
    draw, rows, expected = random.Random(3), [], {}
    texts = ["One.", "Two!", "cut off", "  ", "", "Really?\n", "é.", "three.x"]
    for i in range(250):
        numbers = sorted(draw.choices(range(12), k=draw.randint(1, 6)))
        turns = [(None if draw.random() < 0.1 else n, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), draw.choice(texts))
                 for n in numbers]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        expected[i] = cheapest(turns)
        rows += [(i, *t) for t in turns]
    draw.shuffle(rows)
    found = {r[0]: tuple(r[1:]) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected


def test_long_and_odd_conversations(spark, monkeypatch):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(5000)]
    rows += [(2, None, None, None), (None, 4, "user", "Hi."), (None, 9, "assistant", "Hello.")]
    monkeypatch.setattr(conversation_repair, "SPILL_BYTES", 100)
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = "\n".join(f"{role}:{text}" for _, _, role, text in rows[:5000])
    assert found[1].audit == "K" * 5000 and found[1].repaired_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[2].blank, found[2].audit, found[2].gaps) == (1, "D", 0)
    assert (found[None].gaps, found[None].cost, found[None].audit) == (4, 0, "KK")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
