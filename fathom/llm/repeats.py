"""Removal of long passages that occur more than once, over words or over bytes.

A passage counts when a window of ``size`` consecutive symbols (words or bytes) occurs again.  Two
occurrences of one window contain the same sub-windows, so the smallest sub-window hash inside it,
its anchor, is the same in both.  The work follows from that:

1. every text lists its anchors, about one for every fifteen symbols;
2. anchors found only once are gone for good, and with them nearly all ordinary text;
3. the pieces of text around the remaining anchors are named by content; equal pieces become one row
   with a count, so a passage that a third of all documents share stays a handful of rows;
4. where different pieces share an anchor, they are cut again at longer anchors, down to single windows;
5. each text gets its covered spans and loses them.

Equal texts take part once, and texts move between machines once, when they are stored by id.

Windows are judged on the input, not on what is left, and never cross documents.  A NULL text is
empty, rows without an id are left out, and rows that share an id count once, with the smallest text.
Two pieces are equal when both their 64-bit anchors and their 64-bit content hashes are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.llm.arrays import U64, Words, byte_codes, found_again, inside, mix, runs, signed, sliding_min, text_blocks, windows
from fathom.llm.tables import distinct_texts, documents, stored, temporary


@dataclass(frozen=True)
class Unit:
    """What a passage is made of: windows of ``size`` symbols, and anchors of growing length up to it."""

    words: bool
    size: int
    seeds: tuple[int, ...]


WORDS = Unit(words=True, size=35, seeds=(8, 27, 35))
BYTES = Unit(words=False, size=50, seeds=(24, 44, 50))


class Windows:
    """The windows of a block of texts: owner row, place in the text, anchor and content hash."""

    def __init__(self, unit: Unit, seed: int, data: np.ndarray, offsets: np.ndarray) -> None:
        if unit.words:
            found = Words(data, offsets)
            codes, bounds = found.codes, found.bounds
        else:
            codes, bounds = byte_codes(data), offsets
        least = sliding_min(windows(codes, seed), unit.size - seed + 1)
        self.whole = inside(bounds, unit.size, len(least))
        self.codes, self.bounds, self.unit = codes, bounds, unit
        at = np.flatnonzero(self.whole)
        self.anchor = least[at]
        self.owner = np.repeat(np.arange(len(bounds) - 1), np.maximum(np.diff(bounds) - unit.size + 1, 0))
        self.place = at - bounds[self.owner]

    def contents(self) -> np.ndarray:
        """Content hash of each window."""
        return windows(self.codes, self.unit.size)[self.whole[:max(0, len(self.codes) - self.unit.size + 1)]]


def _named(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One key for a row and a value."""
    return mix(value + (row.astype(U64) + U64(1)) * U64(0x9E3779B97F4A7C15))


def _flat(column: pa.Array, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (from 0) and values of a list column between two rows."""
    part = column.slice(first, end - first)
    sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(end - first), sizes), part.flatten()


def _batches(step: Callable) -> Callable:
    """Run ``step(batch, first, end, data, offsets)`` on each block of the texts in column 1."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield from step(batch, *block)

    return over


def _anchors(texts: DataFrame, unit: Unit) -> DataFrame:
    """``(doc_id, anchor)``: the different anchors of each text."""

    def step(batch, first, end, data, offsets):
        w = Windows(unit, unit.seeds[0], data, offsets)
        fresh = np.ones(len(w.anchor), bool)
        fresh[1:] = (w.anchor[1:] != w.anchor[:-1]) | (w.owner[1:] != w.owner[:-1])
        starts = np.flatnonzero(fresh)
        _, at = np.unique(_named(w.owner[starts], w.anchor[starts]), return_index=True)
        chosen = starts[np.sort(at)]
        ids = batch.column(0).to_numpy()[first:end]
        yield pa.RecordBatch.from_arrays([pa.array(ids[w.owner[chosen]]), pa.array(signed(w.anchor[chosen]))], ["doc_id", "anchor"])

    return texts.select("doc_id", "text").mapInArrow(_batches(step), "doc_id long, anchor long")


def _pieces(texts: DataFrame, unit: Unit, seed: int) -> DataFrame:
    """``(doc_id, start, n, anchor, digest, again)``: the wanted windows of each text, cut where the anchor changes.

    The third column says what is wanted: a list of anchors, or of windows as (start, n).  ``again`` marks
    pieces that the same text has further to the front.
    """

    def step(batch, first, end, data, offsets):
        w = Windows(unit, seed, data, offsets)
        row, listed = _flat(batch.column(2), first, end)
        if pa.types.is_struct(listed.type):
            start, n = listed.field(0).to_numpy(), listed.field(1).to_numpy()
            begin = np.searchsorted(w.owner, row) + start
            edge = np.zeros(len(w.anchor) + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + n, -1)
            wanted = np.flatnonzero(np.cumsum(edge)[:-1])
        else:
            wanted = np.flatnonzero(np.isin(_named(w.owner, w.anchor), _named(row, listed.to_numpy().view(U64))))
        if not len(wanted):
            return
        anchor, content = w.anchor[wanted], w.contents()[wanted]
        fresh = np.ones(len(wanted), bool)
        if seed < unit.size:
            fresh[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(wanted) > 1) | (np.diff(w.owner[wanted]) > 0)
        starts = np.flatnonzero(fresh)
        sizes = np.diff(np.append(starts, len(wanted)))
        powers = np.full(int(sizes.max()), U64(0xD6E8FEB86659FD93))
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        digest = mix(np.add.reduceat(content * powers[np.arange(len(wanted)) - np.repeat(starts, sizes)], starts))
        ids = batch.column(0).to_numpy()[first:end]
        at = wanted[starts]
        again = np.ones(len(starts), bool)
        again[np.unique(_named(w.owner[at], mix(anchor[starts]) + digest), return_index=True)[1]] = False
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[w.owner[at]]), pa.array(w.place[at].astype(np.int32)), pa.array(sizes.astype(np.int32)),
             pa.array(signed(anchor[starts])), pa.array(signed(digest)), pa.array(again)], ["doc_id", "start", "n", "anchor", "digest", "again"])

    kind = "doc_id long, start int, n int, anchor long, digest long, again boolean"
    return texts.select("doc_id", "text", "wanted").mapInArrow(_batches(step), kind)


def _cut(texts: DataFrame, unit: Unit, within: bool) -> DataFrame:
    """Each text without its covered symbols; ``found`` lists runs of repeated windows as (start, n).

    With ``within``, windows that repeat inside the text itself are covered too.
    """

    def step(batch, first, end, data, offsets):
        bounds = Words(data, offsets).bounds if unit.words else offsets
        row, listed = _flat(batch.column(2), first, end)
        edge = np.zeros(bounds[-1] + 1, np.int64)
        if len(row):
            start, n = listed.field(0).to_numpy(), listed.field(1).to_numpy()
            np.add.at(edge, bounds[row] + start, 1)
            np.add.at(edge, bounds[row] + start + n + unit.size - 1, -1)
        if within:
            w = Windows(unit, unit.size, data, offsets)
            again = np.flatnonzero(found_again(_named(w.owner, w.anchor)))
            np.add.at(edge, bounds[w.owner[again]] + w.place[again], 1)
            np.add.at(edge, bounds[w.owner[again]] + w.place[again] + unit.size, -1)
        gone = np.cumsum(edge)[:-1] > 0
        sizes = np.diff(bounds)
        everything = (batch.column(3).to_numpy(zero_copy_only=False)[first:end]) & (sizes >= unit.size)
        gone |= np.repeat(everything, sizes)
        raw, kept, removed, spans = data.tobytes(), [], [], []
        for k in range(end - first):
            a, b = bounds[k], bounds[k + 1]
            starts, stops = runs(gone[a:b])
            text, stays = raw[offsets[k]:offsets[k + 1]], ~gone[a:b]
            kept.append(b" ".join(compress(text.split(), stays)) if unit.words else np.frombuffer(text, np.uint8)[stays].tobytes())
            removed.append(int((stops - starts).sum()))
            spans.append([{"start": int(i), "end": int(j)} for i, j in zip(starts, stops, strict=True)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0)[first:end], pa.array(sizes.astype(np.int64)), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_symbols", "n_removed", "spans", "kept"])

    kind = "doc_id long, n_symbols long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.select("doc_id", "text", "found", "everything").mapInArrow(_batches(step), kind)


def remove_repeats(docs: DataFrame, unit: Unit, keep_first: bool, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take repeated passages out of every document.

    With ``keep_first``, a passage stays in the document with the smallest id that has it (repeats
    within one document stay too); without it, every occurrence goes, also within one document.

    Returns per document: ``doc_id``, ``n_symbols``, ``n_removed``, ``spans`` (the maximal removed
    runs, as symbol positions) and ``kept`` (the rest as UTF-8; words are joined by one space).
    """
    texts, members = distinct_texts(documents(docs, id_col, text_col), "repeats")
    per_anchor = Window.partitionBy("anchor")
    wanted = stored(_anchors(texts, unit).withColumn("total", F.count("*").over(per_anchor)).where("total > 1")
                    .groupBy("doc_id").agg(F.collect_list("anchor").alias("wanted")), "wanted")
    covered = []
    for seed in unit.seeds:
        last = seed == unit.size  # each piece is then one window, and its anchor alone names it
        name = ["anchor"] if last else ["anchor", "digest"]
        with temporary(docs.sparkSession) as keep:  # pieces take far more room than what they show
            pieces = stored(_pieces(texts.join(wanted, "doc_id"), unit, seed), "pieces")
            kinds = pieces.groupBy(*name).agg(F.count("*").alias("times"), F.min("doc_id").alias("first_id"))
            unclear = F.lit(False) if last else F.count("*").over(per_anchor) > 1
            if not (keep_first or last):
                unclear &= F.min("times").over(per_anchor) == 1
            kinds = stored(kinds.withColumn("unclear", unclear).where("unclear OR times > 1"), "kinds")
            # With keep_first, an earlier document can have a part of a piece, which then leaves every place in this one.
            goes = "doc_id > first_id" if keep_first else "true"
            cut_again = "doc_id = first_id" if keep_first else "doc_id = first_id AND NOT again"
            shown = keep(pieces.join(kinds, name).selectExpr("doc_id", "start", "n", f"times > 1 AND {goes} AS covered", f"unclear AND {cut_again} AS unclear")
                         .where("covered OR unclear"), "shown")
            covered.append(shown.where("covered").select("doc_id", "start", "n"))
            if not last:
                wanted = keep(shown.where("unclear").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("wanted")), "wanted")

    found = reduce(DataFrame.union, covered).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("found"))
    everything = F.lit(False) if keep_first else F.col("copies") > 1
    firsts = stored(_cut(texts.withColumn("everything", everything).join(found, "doc_id", "left"), unit, within=not keep_first), "cut")

    short = F.col("n_symbols") < unit.size
    lengths = firsts.select(F.col("doc_id").alias("first_id"), "n_symbols", F.when(short, F.col("kept")).alias("kept"))
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_symbols").alias("end")))
    copies = members.where("doc_id <> first_id").join(lengths, "first_id").select(
        "doc_id", "n_symbols", F.when(short, 0).otherwise(F.col("n_symbols")).cast("long").alias("n_removed"),
        F.when(short, F.slice(all_of_it, 1, 0)).otherwise(all_of_it).alias("spans"),
        F.coalesce("kept", F.lit(b"")).alias("kept"))
    return firsts.unionByName(copies)
