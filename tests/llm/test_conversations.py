"""Repair of conversations against a search through all edits, on turns made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random

from pryframe.llm import conversations

ROLES = ["system", "user", "assistant", "tool", "", None]
TEXTS = ["Yes.", "No!", "Why?", "And then", "", " \n", None, "Yes."]


def _plain(rows):
    """Cheapest edits by trying each of them at every row, and the faults counted one by one."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(i, initials, inserted):
        """Least (cost, letters, lines) for the rows from i on; initials: the last two roles kept."""
        ways = []
        if i == len(rows):
            if initials in ("", "ua"):
                ways.append((0, "", ()))
        else:
            _, role, text = rows[i]
            cost, letters, lines = best(i + 1, initials, 0)
            ways.append((cost + 2, "D" + letters, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                for letter, price, new in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    if (after := _follow(initials, new[:1])) is not None:
                        cost, letters, lines = best(i + 1, after, 0)
                        ways.append((cost + price + extra, letter + letters, (f"{new}:{text}", *lines)))
        if inserted < 3:
            for new in ("user", "assistant"):
                if (after := _follow(initials, new[0])) is not None:
                    cost, letters, lines = best(i, after, inserted + 1)
                    ways.append((cost + 5, "I" + letters, (f"{new}:", *lines)))
        return min(ways, default=(10**9, "", ()))

    cost, letters, lines = best(0, "", 0)
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _follow(initials, new):
    """The state after one more role, or None where it may not come."""
    allowed = {"": "su", "s": "u", "u": "a", "ua": "u"}[initials]
    return None if not new or new not in allowed else "ua" if new == "a" else new


def test_summaries_equal_a_search_through_all_edits(spark):
    rng = random.Random(5)
    rows = {c: [(rng.choice([None, *range(9)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 9))] for c in range(400)}
    rows[None] = [(1, "user", "Hi."), (2, "assistant", "Hi.")]
    rows[500] = [(i, ["user", "assistant"][i % 2], f"Line {i}.") for i in range(300)]
    turns = spark.createDataFrame([(c, *row, "x") for c, part in rows.items() for row in part], "conv_id long, turn long, role string, text string, edit string")
    out = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_summaries(turns.repartition(5)).collect()}
    assert out.keys() == rows.keys()
    for conv_id, part in rows.items():
        assert out[conv_id] == _plain(part), part


def test_repaired_turns(spark):
    rows = [(7, 1, "user", "Hello?"), (7, 2, "user", "It is noon."), (7, 3, "user", " "), (7, 4, "user", "Thanks!")]
    out = conversations.repair_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert [(r["edit"], r["role"], r["old_role"], r["text"]) for r in out] == [
        ("D", "user", "user", "Hello?"),
        ("K", "user", "user", "It is noon."),
        ("D", "user", "user", " "),
        ("R", "assistant", "user", "Thanks!"),
    ]
    assert conversations.repair_turns(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
