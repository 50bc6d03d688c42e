"""Quality rules as a short-circuit cascade, ordered by what each rule rejects for its cost.

Some measures of every text are always reported, with the verdict of two base rules on them.  The
remaining rules form a cascade: each looks only at documents that no earlier rule has rejected.  A
bounded random sample tells how long each rule takes and how much it rejects; the rule with the most
rejections per second goes first.  The order changes the cost, never which documents are kept.

NULL and empty texts have no words and are rejected for that.  Every input row gives one row, so
repeated rows, ties and NULL ids pass through as they are; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.arrays import U64, Words, found_again, inside, mix, text_blocks, windows

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_STRAY = np.zeros(256, bool)
_STRAY[[*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F]] = True
_NEW_CHAR = (np.arange(256) & 0xC0) != 0x80


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true flags between consecutive offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return same


class Texts:
    """A block of texts with the measures that rules ask for, each computed when first needed."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> Texts:
        """The texts of some rows, as a block of their own."""
        sizes = np.diff(self.offsets)
        chosen = np.zeros(len(self), bool)
        chosen[rows] = True
        return Texts(self.data[np.repeat(chosen, sizes)], np.concatenate(([0], np.cumsum(sizes[rows]))))

    @cached_property
    def words(self) -> Words:
        return Words(self.data, self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.bounds)

    @cached_property
    def word_chars(self) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(_NEW_CHAR[self.data])))
        return np.bincount(self.owners, total[self.words.ends] - total[self.words.starts], len(self)).astype(np.int64)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return sums(_SYMBOLS[self.data], self.offsets)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and content hash of each line that has a word."""
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets[:-1]] = True
        cut[1:] |= np.append(self.data == 0x0A, False)[:-1]
        begins = np.flatnonzero(cut[:-1])
        if not len(begins):
            return np.zeros(0, np.int64), np.zeros(0, U64)
        ends = np.append(begins[1:], len(self.data))
        rows = np.searchsorted(self.offsets, begins, "right") - 1
        full = np.searchsorted(self.words.starts, ends) > np.searchsorted(self.words.starts, begins)
        raw = self.data.tobytes()
        keys = [hash(raw[a:b].rstrip(b"\n")) for a, b in zip(begins[full], ends[full], strict=True)]
        return rows[full], np.array(keys, np.int64).view(U64)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        rows, keys = self.lines
        return np.bincount(rows[seen_before(mix(keys) + rows.astype(U64))], minlength=len(self))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside three-word windows that occur at least twice in their text."""
        codes = windows(self.words.codes, 3)
        whole = np.flatnonzero(inside(self.words.bounds, 3, len(codes)))
        again = whole[found_again(mix(codes[whole]) + self.owners[whole].astype(U64))]
        covered = np.zeros(len(self.owners) + 2, bool)
        for k in range(3):
            covered[again + k] = True
        return np.bincount(self.owners[covered[:len(self.owners)]], minlength=len(self))

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self.lines[0], minlength=len(self))

    @cached_property
    def top_word_share(self) -> np.ndarray:
        """How often the most frequent word of each text occurs, as a share of its words."""
        keys = np.sort(mix(self.words.codes) >> U64(24) | self.owners.astype(U64) << U64(40))
        edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        most = np.zeros(len(self), np.int64)
        if len(keys):
            np.maximum.at(most, (keys[edge[:-1]] >> U64(40)).astype(np.int64), np.diff(edge))
        return most / np.maximum(self.n_words, 1)

    @cached_property
    def stray_share(self) -> np.ndarray:
        return sums(_STRAY[self.data], self.offsets) / np.maximum(np.diff(self.offsets), 1)


@dataclass(frozen=True)
class Rule:
    """A named test that marks the texts of a block to reject."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


#: Rules on measures that are reported for every text anyway.
BASE_RULES = [
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_phrases", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
]

#: Rules of the cascade.  Ordinary prose in any language stays far from these bounds.
RULES = [
    Rule("symbols", lambda t: t.n_symbols > 0.1 * t.n_words),
    Rule("repeated_lines", lambda t: t.n_dup_lines > 0.5 * t.n_lines),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 12 * t.n_words)),
    Rule("one_word", lambda t: t.top_word_share > 0.3),
    Rule("stray_bytes", lambda t: t.stray_share > 0.01),
]

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def order_rules(docs: DataFrame, rules: list[Rule] = RULES, text_col: str = "text", sample_rows: int = 2000,
                seed: int = 7) -> list[Rule]:
    """Sort rules by rejected texts per second, both taken from a random sample of about ``sample_rows``.

    Each task returns one small row per rule, so the driver sees sums only.  Rules that reject
    nothing in the sample come last, the cheaper ones first.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                found, spent = [], []
                for rule in rules:
                    texts = Texts(data, offsets)
                    began = time.perf_counter()
                    found.append(int(rule.rejects(texts).sum()))
                    spent.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_arrays([pa.array([r.name for r in rules]), pa.array(found, pa.int64()), pa.array(spent)],
                                                 ["rule", "rejected", "seconds"])

    total = docs.count()
    sample = docs.select(text_col).sample(min(1.0, sample_rows / max(total, 1)), seed)
    seen = sample.mapInArrow(trial, "rule string, rejected long, seconds double").groupBy("rule").sum("rejected", "seconds")
    cost = {name: (rejected / max(seconds, 1e-9), -seconds) for name, rejected, seconds in seen.collect()}
    return sorted(rules, key=lambda rule: cost.get(rule.name, (0.0, 0.0)), reverse=True)


def cascade(texts: Texts, rules: list[Rule]) -> np.ndarray:
    """Index of the first rule that rejects each text, or -1; later rules see only what is left."""
    out = np.full(len(texts), -1)
    rows = np.arange(len(texts))
    for k, rule in enumerate(rules):
        if not len(rows):
            break
        bad = rule.rejects(texts)
        if bad.any():
            out[rows[bad]] = k
            rows = rows[~bad]
            texts = texts.take(np.flatnonzero(~bad))
    return out


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the reported measures, ``rejected_by`` (NULL if kept), ``base_failed`` and ``kept`` per input row.

    ``rules`` in the given order; by default ``RULES`` in the order that ``order_rules`` finds.
    ``rejected_by`` names the first rule that rejects, so it may depend on that order.
    """
    ordered = order_rules(docs, text_col=text_col) if rules is None else rules
    names = np.array([*(r.name for r in BASE_RULES), *(r.name for r in ordered), None], object)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                texts = Texts(data, offsets)
                verdict = cascade_with_base(texts, ordered)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], *(pa.array(getattr(texts, m), pa.int64()) for m in MEASURES),
                     pa.array(names[verdict], pa.string()), pa.array((verdict >= 0) & (verdict < len(BASE_RULES))), pa.array(verdict < 0)],
                    ["doc_id", *MEASURES, "rejected_by", "base_failed", "kept"])

    columns = ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(judge, f"doc_id {kind}, {columns}, rejected_by string, base_failed boolean, kept boolean")


def cascade_with_base(texts: Texts, rules: list[Rule]) -> np.ndarray:
    """Like ``cascade``, with the base rules first, decided from measures that are needed anyway."""
    out = np.full(len(texts), -1)
    for k in reversed(range(len(BASE_RULES))):
        out[BASE_RULES[k].rejects(texts)] = k
    rows = np.flatnonzero(out < 0)
    later = cascade(texts.take(rows) if len(rows) < len(texts) else texts, rules)
    out[rows] = np.where(later >= 0, later + len(BASE_RULES), -1)
    return out
