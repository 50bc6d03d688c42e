"""Packing of documents into training sequences of a fixed number of tokens.

Only how many pieces have each length matters for a packing, and there are no more lengths than a
sequence has tokens.  So the driver plans with one count per length, whatever the number of documents:

1. dominance reduction: a set of one or two pieces that is at least as good as every other set with
   its largest piece is fixed for good, and the instance shrinks by it;
2. best fit, longest first, places the rest.

The plan says where the k-th piece of each length goes; pieces are numbered within their length on
the executors, in sub-groups, so that no length has to fit into one task.

A NULL text is an empty document (its end id alone).  Rows without an id are left out; rows that
share an id count once, with the smallest text.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.llm.tables import documents, stored
from fathom.llm.tokens import encoded

#: Sequences of one kind: how many, and how many pieces of which lengths each of them holds.
Kind = tuple[int, list[tuple[int, int]]]


def fix_dominating(counts: dict[int, int], capacity: int) -> list[Kind]:
    """Take the sets out of ``counts`` that dominate every alternative, largest piece first.

    With piece ``w``, a partner that fills the sequence exactly beats any other filling: whatever
    else would share the sequence with ``w`` also fits where the partner was.  The largest fitting
    partner does so too if no two pieces fit beside ``w``, and ``w`` stays alone if none fits.
    """
    fixed: list[Kind] = []
    sizes = sorted(w for w, n in counts.items() if n)

    def take(*pieces: int) -> None:
        need = {w: pieces.count(w) for w in pieces}
        n = min(counts[w] // k for w, k in need.items())
        if n:
            fixed.append((n, [(w, need[w]) for w in dict.fromkeys(pieces)]))
        for w, k in need.items():
            counts[w] -= n * k
            if not counts[w]:
                sizes.remove(w)

    for w in sorted(sizes, reverse=True):
        if counts[w] and counts.get(capacity - w, 0):
            take(w, capacity - w)
    for w in sorted(sizes, reverse=True):
        while counts[w]:
            counts[w] -= 1
            fitting = [x for x in sizes if x <= capacity - w and counts[x]]
            counts[w] += 1
            if not fitting:
                take(w)
                continue
            least = fitting[0]
            pair = 2 * least if counts[least] - (least == w) > 1 else least + fitting[1] if len(fitting) > 1 else capacity
            if pair <= capacity - w or fitting[-1] == w and counts[w] < 2:
                break
            take(w, fitting[-1])
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Kind]:
    """Place the pieces in ``counts``, longest first, each where it leaves the least room."""
    room: dict[int, list[Kind]] = {}
    rooms: list[int] = []

    def put(left: int, kind: Kind) -> None:
        if left not in room:
            room[left] = []
            insort(rooms, left)
        room[left].append(kind)

    for w in sorted((w for w, n in counts.items() if n), reverse=True):
        n = counts[w]
        while n:
            at = bisect_left(rooms, w)
            left = rooms[at] if at < len(rooms) else capacity
            bins, held = room[left].pop() if at < len(rooms) else (n, [])
            if at < len(rooms) and not room[left]:
                del room[left]
                rooms.pop(at)
            each = min(left // w, n)
            used = min(bins, n // each)
            put(left - each * w, (used, [*held, (w, each)]))
            if held and bins > used:
                put(left, (bins - used, held))
            n -= used * each
    return [kind for kinds in room.values() for kind in kinds]


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces go: ``(length, first rank, end rank, first sequence, pieces a sequence, offset)``."""
    left = dict(counts)
    kinds = fix_dominating(left, capacity) + best_fit(left, capacity)
    rank = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    for bins, held in kinds:
        offset = 0
        for w, each in held:
            rows.append((w, rank[w], rank[w] + bins * each, sequence, each, offset))
            rank[w] += bins * each
            offset += w * each
        sequence += bins
    return rows


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """Encoded documents as pieces of at most ``capacity`` ids; only the first piece of a cut one is shorter.  ``ids`` is NULL without ``with_ids``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, arrays in encoded(batch.column(1), tokenizer, end_id):
                rows = []
                for key, ids in zip(keys[at:], arrays, strict=False):
                    total = len(ids) // 4
                    ends = range((total - 1) % capacity + 1, total + 1, capacity)
                    for k, end in enumerate(ends):
                        start = max(0, end - capacity) if k else 0
                        part = ids[4 * start:4 * end]
                        rows.append((key, k, start, end - start, zlib.crc32(part), part if with_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> tuple[DataFrame, DataFrame]:
    """Pack all documents; returns the pieces with their places, and the ids of the pieces.

    ``places``: ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there, without gaps).
    ``contents``: ``doc_id``, ``piece`` and ``ids`` (little-endian, 32 bits each; NULL without ``with_ids``, which saves storing them).
    """
    spark = docs.sparkSession
    pieces = stored(cut_pieces(documents(docs, id_col, text_col), tokenizer, capacity, end_id, with_ids), "pieces")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slim = pieces.drop("ids").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    groups = slim.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    row = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = slim.withColumn("row", row).join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("row"))
    where = spark.createDataFrame(plan(counts, capacity), "length long, low long, high long, sequence long, each long, at long")
    k = F.col("rank") - F.col("low")
    places = ranked.join(F.broadcast(where), "length").where("rank >= low AND rank < high").select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.floor(k / F.col("each"))).alias("sequence_id"),
        (F.col("at") + k % F.col("each") * F.col("length")).alias("offset"))
    return places, pieces.select("doc_id", "piece", "ids")
