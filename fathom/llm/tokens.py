"""Encoding with a tokenizer file, and token files with one small compressed frame per document.

``Encoder`` gives exactly the ids of the tokenizers library for a whole text, special-token strings
read as ordinary text.  It cuts texts where that tokenizer never joins symbols, asks the library once
for each different piece, and remembers the answers for the following texts of the same worker.

Token files are a Parquet folder of segments.  A segment holds the documents of an id range: their
ids, token counts, frame ends (the offset index), and the frames.  Each frame is one document's id
array, compressed with a zstandard dictionary that all frames share and that is kept beside the
segments; every segment names the dictionary's hash, and a reader refuses any other dictionary.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fathom.llm.tables import documents

_WIDE = rb"(?:\s|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)"
#: A space between two other white-space characters, or a zero byte: such texts are not cut.
_UNCUT = re.compile(rb" (?=" + _WIDE + rb")(?:(?<=\s )|(?<=\xc2[\x85\xa0] )|(?<=\xe1\x9a\x80 )|(?<=\xe2\x80[\x80-\x8a\xa8\xa9\xaf] )|(?<=\xe2\x81\x9f )|(?<=\xe3\x80\x80 ))|\x00")
#: A line break between two visible characters.
_BREAK = re.compile(rb"\n(?=[!-~])(?<=[!-~]\n)")
#: Signs after a letter, up to the end of a piece, are never joined with the letter.
_ENDED = re.compile(rb"[a-zA-Z][!-&(-/:-@\[-^`{-~]+\Z")
_SIGNS = frozenset(bytes([x]) for x in b"!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~")


class Encoder:
    """Token ids of whole texts, with answers for repeated pieces remembered."""

    def __init__(self, path: str, remembered: int = 2_000_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remembered, self.known = remembered, {}
        one = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.spaceless = one("ab  \n cd") == one("ab") + one("cd")
        self.caseless = one("AB cd") == one("ab CD")
        self.breaks = all(one(f"{a}\n{b}") == one(a) + one("\n") + one(b) for a in ("ab", "ab.", "1", "'") for b in ("cd", "2", "(", "'s"))

    def pieces(self, text: bytes) -> list[bytes]:
        """Parts of a text whose ids do not depend on each other."""
        if self.spaceless:
            return (text.lower() if self.caseless else text).split()
        if _UNCUT.search(text):
            return [text]
        cut = text.replace(b" ", b"\x00 ")
        return (_BREAK.sub(b"\x00\n\x00", cut) if self.breaks else cut).split(b"\x00")

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > self.remembered:
            self.known.clear()
        parts = [self.pieces(text) for text in texts]
        new = set().union(*parts).difference(self.known)
        ended = {x: signs.start() + 1 for x in new if x[-1:] in _SIGNS and (signs := _ENDED.search(x))}
        new = list(new.difference(ended).union((x[:at] for x, at in ended.items()), (x[at:] for x, at in ended.items())).difference(self.known))
        for at in range(0, len(new), 1000):
            some = new[at:at + 1000]
            found = self.tokenizer.encode([x.decode() for x in some], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(some)), "right") * 4
            begin = 0
            for piece, end in zip(some, ends.tolist(), strict=True):
                self.known[piece] = ids[begin:end]
                begin = end
        for piece, at in ended.items():
            self.known[piece] = self.known[piece[:at]] + self.known[piece[at:]]
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of a file, shared by all tasks that one worker runs."""
    return Encoder(path)


def encoded(column: pa.Array, path: str, end_id: int, rows: int = 500) -> Iterator[tuple[int, list[bytes]]]:
    """First row and encoded texts, some rows at a time, each text closed by ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()
    texts = column.cast(pa.large_binary())
    for at in range(0, len(texts), rows):
        yield at, [ids + end for ids in encoder(path)([t or b"" for t in texts[at:at + rows].to_pylist()])]


SEGMENT = "first_id long, last_id long, dictionary string, doc_ids array<long>, n_tokens array<long>, ends array<long>, frames binary"


def train_dictionary(rows: DataFrame, path: str, end_id: int, sample_rows: int = 2000, size: int = 65536) -> bytes:
    """A shared compression dictionary from the id arrays of about ``sample_rows`` random documents.

    Only this training looks at a sample; the files hold every document.  Too few or too uniform
    arrays give an empty dictionary, with which frames are compressed on their own.
    """

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, arrays in encoded(batch.column(0), path, end_id):
                yield pa.RecordBatch.from_arrays([pa.array([_narrow(x)[:size] for x in arrays], pa.binary())], ["ids"])

    share = min(1.0, sample_rows / max(1, rows.count()))
    samples = [bytes(r.ids) for r in rows.select("text").sample(share, 11).mapInArrow(ids, "ids binary").toLocalIterator()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _narrow(ids: bytes) -> bytes:
    """Ids in two bytes each, after a mark, where they all fit; else in four."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 65536 else b"\x04" + ids


def _widen(data: bytes) -> bytes:
    return np.frombuffer(data, "<u2", offset=1).astype("<u4").tobytes() if data[:1] == b"\x02" else data[1:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, segment_bytes: int = 4 << 20,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document and write the ids to ``folder`` in ascending order of id.

    A NULL text is an empty document of one end id.  Rows without an id are left out; rows that share
    an id count once, with the smallest text.  An empty table gives files without segments.
    """
    spark = docs.sparkSession
    rows = documents(docs, id_col, text_col)
    trained = train_dictionary(rows, tokenizer, end_id)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, bytearray(trained))], "dictionary string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        press = zstandard.ZstdCompressor(level=3, dict_data=shared)
        ids, counts, frames, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(f) for f in frames]).tolist()
            row = {"first_id": ids[0], "last_id": ids[-1], "dictionary": name, "doc_ids": ids, "n_tokens": counts, "ends": ends, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, arrays in encoded(batch.column(1), tokenizer, end_id):
                for key, array in zip(keys[at:], arrays, strict=False):
                    frame = press.compress(_narrow(array))
                    ids.append(key)
                    counts.append(len(array) // 4)
                    frames.append(frame)
                    size += len(frame)
                    if size >= segment_bytes:
                        yield segment()
                        ids, counts, frames, size = [], [], [], 0
        if ids:
            yield segment()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT).write.option("compression", "none").parquet(f"{folder}/segments")


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    name, content = spark.read.parquet(f"{folder}/dictionary").first()
    return name, bytes(content)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""
    name, trained = _dictionary(spark, folder)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        press = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError(f"segment needs dictionary {row['dictionary']}, the folder has {name}")
                begins = [0, *row["ends"]]
                starts = row["before"] + np.cumsum([0, *row["n_tokens"]])
                for at in range(0, len(row["doc_ids"]), 500):
                    part = slice(at, at + 500)
                    ids = [_widen(press.decompress(row["frames"][a:b])) for a, b in zip(begins[part], row["ends"][part], strict=False)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][part], pa.int64()), pa.array(starts[:-1][part], pa.int64()),
                         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENT).parquet(f"{folder}/segments")
    sizes = segments.select("first_id", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("tokens"))
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("first_id", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return segments.join(places, "first_id").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int] | None:
    """Token ids of one document, from its frame alone; None if the files do not have it."""
    _, trained = _dictionary(spark, folder)
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    begin = F.when(at > 1, F.element_at("ends", at - 1)).otherwise(0)
    row = (spark.read.schema(SEGMENT).parquet(f"{folder}/segments").where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))).where(at > 0)
           .select(F.substring("frames", begin.cast("int") + 1, (F.element_at("ends", at) - begin).cast("int")).alias("frame")).first())
    if row is None:
        return None
    shared = zstandard.ZstdCompressionDict(trained) if trained else None
    return np.frombuffer(_widen(zstandard.ZstdDecompressor(dict_data=shared).decompress(bytes(row.frame))), "<u4").tolist()
