"""Personal data in texts: e-mail addresses, network addresses, card numbers and phone numbers.

Patterns find the usual forms.  A character tagger, trained on labelled spans and on other ways to write
them ("name [at] mail dot example dot com", a phone number without its plus sign), finds forms that no
pattern covers.  It reads overlapping windows around every digit and at sign of a text; where the windows
disagree, the spans that together have the most characters and windows behind them win.  What it finds
is added if it reads as a real value (length, checksum, number range) and overlaps no pattern's span.

A NULL text is an empty one.  Positions count characters, the end is exclusive.  Every row is answered,
repeated ones alike.  A tagger reads spans of up to half a window.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm import tagger
from fathom.llm.tagger import Span, Tagger

KINDS = ("email", "ip", "card", "phone")
#: Without any of these a text holds no personal data.
TRIGGER = r"[0-9@]|[\[(]at[\])]"
WINDOW = 128
SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT = re.compile("[0-9]")
#: At signs and full stops in words or brackets, and what may stand before such an at sign.
_AT = re.compile(r"\s*[\[(]\s*at\s*[\])]\s*|\s+at\s+|\s*@\s*", re.I)
_DOT = re.compile(r"\s*[\[(]\s*(?:dot|\.)\s*[\])]\s*|\s+dot\s+|\s*\.\s*", re.I)
_WRITTEN_LOCAL = re.compile(r"(?:[a-z0-9_%+-]+(?:\s?[\[(](?:dot|\.)[\])]\s?|\sdot\s|\.))*[a-z0-9_%+-]*\Z", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in twice)) % 10 == 0


def _holds(kind: str, text: str) -> bool:
    """Whether the digits of a match make a value of its kind."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    digits = "".join(_DIGIT.findall(text))
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual forms, by kind and then by start; each kind's matches don't overlap."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] < "\x80" and (text[begin - 1].isalnum() or text[begin - 1] in "._%+-"):
            begin -= 1
        if begin < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append(("email", begin, done))
        at = text.find("@", at + 1)
    for kind, pattern in _NUMBERS.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _holds(kind, m[0])]
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether a span that the tagger marked reads as a value of its kind, however it is written."""
    if kind in ("email", "ip"):
        plain = _DOT.sub(".", _AT.sub("@", text))
        return any((k, s, e) == (kind, 0, len(plain)) for k, s, e in pattern_spans(plain))
    if kind == "card":
        return re.fullmatch(r"[0-9](?:[\s./_-]{0,3}[0-9])+", text) is not None and _holds(kind, text)
    return re.fullmatch(r"[+(]{0,2}[0-9]+(?:[\s()./-]{1,3}[0-9]+){2,}", text) is not None and _holds(kind, text)


def settled(kind: str, text: str, start: int, end: int) -> Span | None:
    """A span of the tagger with its edges on whole words or numbers, or None if it reads as no real value.

    If its digits don't fit the kind that the tagger gave, the first kind that they fit counts.
    """
    beside = " \t\r\n,;:.!?" if kind == "email" else "".join({c for c in text[start:end] if c not in "+(0123456789"})
    start = end - len(text[start:end].lstrip(beside))
    end = start + len(text[start:end].rstrip(beside + "(+"))
    if kind == "email" and (sign := _AT.search(text, start, end)):
        start = _WRITTEN_LOCAL.search(text, max(0, sign.start() - WINDOW // 2), sign.start()).start()
    return next(((k, start, end) for k in (kind, *KINDS) if plausible(k, text[start:end])), None)


def rewritten(kind: str, text: str, rng: np.random.Generator) -> str:
    """Another way to write a span, for training."""
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == "email":
        return text.replace("@", pick("@", " @ ", " [at] ", "(at)", " (at) ", "[at]")).replace(".", pick(".", ".", " dot ", "[.]", " [dot] "))
    if kind == "ip":
        return text.replace(".", pick("[.]", " . ", ".", "(.)"))
    digits = "".join(_DIGIT.findall(text))
    if kind == "card":
        return pick(".", "  ", "/", " - ", "", " ").join(digits[k:k + 4] for k in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return pick(text, f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{digits[:-10]} {area} {first} {last}", f"{area} {first} {last}")


def decoy(rng: np.random.Generator) -> str:
    """A number that is no personal data, for training."""
    n = lambda low, high: int(rng.integers(low, high))
    return (f"{n(1950, 2040)}-{n(1, 13):02}-{n(1, 29):02}", f"{n(0, 24):02}:{n(0, 60):02}:{n(0, 60):02}", f"{n(1, 999)},{n(0, 1000):03},{n(0, 1000):03}",
            f"v{n(0, 20)}.{n(0, 30)}.{n(0, 90)}", f"{n(1, 10**9):x}{n(1, 10**9):x}", str(n(0, 10**9)), f"{n(0, 10**6)}.{n(0, 99):02}")[n(0, 7)]


def by_patterns(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``text`` and the ``spans`` that the patterns find, as labels for a tagger where there are no better ones."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in pattern_spans(t or "")] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))], ["text", "spans"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(label, "text string, spans array<struct<kind: string, start: int, end: int>>")


def sample_texts(docs: DataFrame, texts: int = 3000, text_col: str = "text") -> DataFrame:
    """About ``texts`` of the texts that may hold personal data, chosen by checksum."""
    able = docs.where(F.col(text_col).rlike(TRIGGER))
    share = min(1.0, texts / max(able.count(), 1))
    return able.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < int(share * 1_000_000))


def fit(labelled: DataFrame, windows: int = 1500, size: int = 64, seed: int = 4) -> Tagger | None:
    """Train a tagger on ``labelled (text, spans)``; None if there is no span.

    At most ``windows`` windows of ``size`` characters come to the driver, each around one span or around
    another digit.  Half of the spans are written in another way, and some become numbers without meaning.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                text, spans = text or "", [(s["kind"], s["start"], s["end"]) for s in (spans if spans is not None else [])]
                free = next((m.start() for m in _DIGIT.finditer(text) if not any(s <= m.start() < e for _, s, e in spans)), None)
                for kind, s, e in [*spans[:20], *([("", free, free + 1)] if free is not None else [])]:
                    if not any((a, b) != (s, e) and a < e and s < b for _, a, b in spans):
                        around = [x for x in spans if x[1] < e + size and x[2] > s - size and x[1:] != (s, e)]
                        left = max([s - size, 0, *(b for _, _, b in around if b <= s)])
                        right = min([e + size, *(a for _, a, _ in around if a >= e)])
                        out.append((kind, text[left:s], text[s:e], text[e:right]))
            yield pd.DataFrame(out, columns=["kind", "before", "span", "after"])

    found = labelled.select("text", "spans").mapInPandas(cut, "kind string, before string, span string, after string")
    got = found.distinct().orderBy(F.xxhash64("kind", "before", "span")).limit(windows).toPandas()
    kinds = sorted({k for k in got["kind"] if k})
    if not kinds:
        return None
    rng, texts, tags = np.random.default_rng(seed), [], []
    counts = got["kind"].value_counts()
    for kind, before, span, after in got.itertuples(index=False):
        for copy in range(min(8, max(1, int(windows / (len(counts) * counts[kind]))))):
            draw, own = rng.random(), kind
            text = span if draw < 0.4 or not kind else rewritten(kind, span, rng)
            if draw > 0.9 and kind:
                own, text = "", decoy(rng)
            start = min(len(before), int(rng.integers(0, max(1, size - len(text)))))
            window = (before[len(before) - start:] + text + after)[:size if draw * 10 % 1 < 0.7 else start + len(text) + int(rng.integers(0, 20))][:size]
            texts.append(window)
            tags.append(tagger.tags_of([(own, start, min(start + len(text), size))] if own and start < size else [], kinds, size))
    return tagger.train(tagger.new_tagger(kinds), tagger.encode(texts, size), np.array(tags))


def reconcile(found: dict[Span, int]) -> list[Span]:
    """Of spans with the number of windows that saw them, those without overlap that have most behind them."""
    spans = sorted(found, key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in spans]
    best: list[tuple[int, int, bool]] = [(0, 0, False)]
    for k, span in enumerate(spans):
        before = int(np.searchsorted(ends[:k], span[1], "right"))
        taken = best[before][0] + found[span] * (span[2] - span[1])
        best.append((taken, before, True) if taken > best[k][0] else (best[k][0], k, False))
    out, k = [], len(spans)
    while k:
        _, before, taken = best[k]
        if taken:
            out.append(spans[k - 1])
        k = before
    return out[::-1]


def _tagged(texts: Sequence[str], net: Tagger) -> list[list[Span]]:
    """The tagger's spans in each text, from overlapping windows around its triggers."""
    places = []
    for row, text in enumerate(texts):
        touched = {m.start() // (WINDOW // 2) for m in re.finditer(TRIGGER, text)}
        places += [(row, k * (WINDOW // 2)) for k in sorted({j for k in touched for j in (k - 1, k)}) if k >= 0]
    votes: list[dict[Span, int]] = [defaultdict(int) for _ in texts]
    for at in range(0, len(places), 512):
        some = places[at:at + 512]
        spans = tagger.decode(net, tagger.encode([texts[row][s:s + WINDOW] for row, s in some], WINDOW))
        for (row, first), own in zip(some, spans, strict=True):
            for kind, s, e in own:
                if (s or not first) and (e < WINDOW or first + e >= len(texts[row])) and first + e <= len(texts[row]):
                    votes[row][kind, first + s, first + e] += 1
    return [reconcile(v) for v in votes]


def _all_spans(texts: Sequence[str], net: Tagger | None) -> Iterator[list[dict]]:
    """Pattern spans and the tagger's additions, by kind and start."""
    added = _tagged(texts, net) if net else [[] for _ in texts]
    for text, more in zip(texts, added, strict=True):
        base = pattern_spans(text)
        more = {x for span in more if (x := settled(span[0], text, *span[1:])) and not any(s < x[2] and x[1] < e for _, s, e in base)}
        rows = [(KINDS.index(k), s, e, by) for part, by in ((base, True), (more, False)) for k, s, e in part]
        yield [{"kind": KINDS[k], "start": s, "end": e, "by_pattern": by} for k, s, e, by in sorted(rows)]


def find(docs: DataFrame, net: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in every row; without a tagger only those of the patterns."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_pattern": pa.bool_()}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            able = np.flatnonzero(pc.fill_null(pc.match_substring_regex(batch.column(1), TRIGGER), False).to_numpy(zero_copy_only=False))
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            for row, found in zip(able, _all_spans(batch.column(1).take(pa.array(able)).to_pylist(), net), strict=True):
                spans[row] = found
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return rows.mapInArrow(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the longest goes first."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
        F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]")).alias("done"),
        s["end"].alias("at"))).otherwise(acc)
    return F.aggregate(ordered, start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
