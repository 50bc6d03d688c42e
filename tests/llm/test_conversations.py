"""Conversation repair against trying out all edits, on small made-up chats (no real ones)."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from fathom.llm import conversations
from fathom.llm.conversations import Row, cheapest_edits

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(rows, most):
    """The cheapest edits, then the first in order, of every way to edit rows with up to ``most`` insertions in all."""
    found = []
    for letters in itertools.product("KRD", repeat=len(rows)):
        if any(r.must_go and x != "D" for r, x in zip(rows, letters, strict=True)):
            continue
        price = sum({"K": 0, "R": 3, "D": 4}[x] + 3 * (r.cut_off and x != "D") for r, x in zip(rows, letters, strict=True))
        for k in range(most + 1):
            for gaps in itertools.combinations_with_replacement(range(len(rows) + 1), k):
                audit = "".join("I" * gaps.count(i) + x for i, x in enumerate(letters)) + "I" * gaps.count(len(rows))
                kept, slots = iter(zip(rows, letters, strict=True)), []
                for x in audit:
                    row = None if x == "I" else next(kept)[0]
                    slots += [] if x == "D" else [row.initial if x == "K" else "[ua]"]
                wanted = "s" * (len(slots) % 2) + "ua" * (len(slots) // 2)
                if SOUND.fullmatch(wanted) and all(re.fullmatch(p, c) for p, c in zip(slots, wanted, strict=True)):
                    found.append((price + 3 * k, audit))
    return min(found)


def test_cheapest_edits_match_trying_everything():
    rng = random.Random(8)
    for _ in range(250):
        rows = [Row(rng.choice("uuaasx"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randint(0, 5))]
        assert cheapest_edits(rows) == all_edits(rows, 3), rows


def test_long_conversation():
    rows = [Row("ua"[k % 2], False, False) for k in range(20_001)]
    assert cheapest_edits(rows) == (3, "K" * 20_001 + "I")


def test_faults_and_repaired_rows(spark):
    made = [  # made-up chat turns
        ("good", 0, "system", "Be kind."), ("good", 1, "user", "Why?"), ("good", 2, "assistant", "Because.  \n"),
        ("bad", 5, "assistant", "Hello."), ("bad", 7, "user", " \t"), ("bad", 8, "user", "cut off"), ("bad", 8, "user", "cut off"),
        ("odd", None, None, None), ("odd", None, None, "nobody."), (None, 1, "user", "no id?"), ("gone", 1, "user", ""),
    ]
    turns = spark.createDataFrame([(*m, "x", "x") for m in made], "conv_id string, turn int, role string, text string, audit string, at string").repartition(3)
    done = conversations.repair(turns)
    got = {r.conv_id: tuple(r)[1:] for r in done.plans.collect()}
    assert got["good"] == (0, 0, 0, 0, 0, 0, "KKK") and got["gone"] == (0, 1, 0, 0, 0, 4, "D")
    assert got["bad"] == (1, 1, 1, 1, 2, 15, "IKDDD") and got[None] == (0, 0, 0, 0, 0, 3, "KI")
    assert got["odd"][:2] == (0, 1) and got["odd"][5:] == (8, "DD")
    rows = {}
    for r in sorted(done.rows.collect(), key=lambda r: r.place):
        rows.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert rows["good"] == ["system:Be kind.", "user:Why?", "assistant:Because.  \n"] and rows[None] == ["user:no id?", "assistant:"]
    assert {r.conv_id: r.digest for r in done.digests().collect()} == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in rows.items()}


def test_no_conversations(spark):
    done = conversations.repair(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert done.plans.count() == done.rows.count() == done.digests().count() == 0
