"""Personal data: patterns against plain regular expressions, the tagger by held-out accuracy. All values are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fathom.llm import personal, tagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from([*"a.@+-( )%é٣", "1", "42", "255", "4111 1111 1111 1111", "b@c.de", "+1 (743) 555-3824", "10.0.0.1", "\n"]), max_size=14).map("".join))
def test_patterns_match_plain_regular_expressions(text):
    assert personal.pattern_spans(text) == plain(text)


def test_long_texts_take_linear_time():
    for unit in ("a", "1", "a@", "1.", "+1 ", "((", "@."):
        assert len(personal.pattern_spans(unit * (300_000 // len(unit)) + " x@y.zz")) >= 1


def test_reconcile_takes_the_best_supported_spans():
    assert personal.reconcile({("ip", 0, 9): 1, ("card", 5, 12): 2, ("phone", 12, 20): 1, ("email", 0, 4): 1}) == [("email", 0, 4), ("card", 5, 12), ("phone", 12, 20)]
    assert personal.reconcile({}) == []


def made_texts(n, seed):
    """Made-up texts with one value of a random kind each."""
    rng, out = random.Random(seed), []
    word = lambda: "".join(rng.choice("aeinrstlou") for _ in range(rng.randint(2, 8)))
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    for _ in range(n):
        kind = rng.choice(personal.KINDS)
        card = next(c for c in iter(lambda: "4" + digits(15), None) if personal.luhn(c))
        value = {"email": f"{word()}.{digits(2)}@{word()}.example.com", "ip": ".".join(str(rng.randint(1, 255)) for _ in range(4)),
                 "card": card, "phone": f"+1 ({rng.randint(200, 999)}) 555-{digits(4)}"}[kind]
        out.append((kind, " ".join(word() for _ in range(12)) + " ", value, " " + " ".join(word() for _ in range(12)) + "."))
    return out


@pytest.fixture(scope="module")
def net(spark):
    rows = [(a + v + b,) for _, a, v, b in made_texts(500, 1)]
    return personal.fit(personal.by_patterns(spark.createDataFrame(rows, "text string")))


def test_tagger_finds_other_ways_of_writing_and_leaves_plain_numbers_alone(net):
    rng, found, wanted = np.random.default_rng(2), 0, 0
    held_out = made_texts(200, 3)
    for kind, before, value, after in held_out:
        text = personal.rewritten(kind, value, rng)
        spans = next(personal._all_spans([before + text + after], net))
        wanted += 1
        found += [(s["kind"], s["start"], s["end"]) for s in spans] == [(kind, len(before), len(before) + len(text))]
    assert found / wanted > 0.8
    clean = [before + personal.decoy(rng) + after for _, before, _, after in held_out]
    assert sum(bool(s) for s in personal._all_spans(clean, net)) <= 4


def test_gradients():
    net = tagger.new_tagger(["a", "b"], 4)
    for name in ("given", "back", "output", "offset", "moves"):
        setattr(net, name, getattr(net, name).astype(float))
    ids = np.random.default_rng(0).integers(1, 30, (3, 7))
    tags = np.array([tagger.tags_of(s, net.kinds, 7) for s in ([("a", 1, 4)], [("b", 0, 2), ("a", 2, 3)], [])])
    for p, g in zip(net.parameters(), tagger.loss_and_gradients(net, ids, tags)[1], strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value, losses = p[at], []
        for step in (1e-4, -1e-4):
            p[at] = value + step
            losses.append(tagger.loss_and_gradients(net, ids, tags)[0])
        p[at] = value
        assert abs((losses[0] - losses[1]) / 2e-4 - g[at]) < 1e-3


def test_odd_rows(spark, net):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a@b.cd", "x"), (4, "é a@b.cd", "x"), (4, "é a@b.cd", "x"), (5, "word " * 50_000 + "a@b.cd", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in personal.find(docs, net).collect()))
    mail = lambda at: [("email", at, at + 6, True)]
    assert got == [(0, mail(0)), (1, []), (2, []), (4, mail(2)), (4, mail(2)), (5, mail(250_000))]
    masked = docs.where("doc_id = 4").join(personal.find(docs, None).withColumnRenamed("spans", "found").distinct(), "doc_id")
    assert {r[0] for r in masked.select(personal.mask(masked.text, masked.found)).collect()} == {"é [email]"}
    none = docs.limit(0)
    assert personal.find(none, None).count() == 0 and personal.fit(personal.by_patterns(none)) is None
