"""The licence of each file: from a notice in its text, else from the nearest licence file above it.

Every line, alone and with the next one, is a sparse TF-IDF vector over the words of known notices, and
its cosine to each notice is the score.  A licence file is also one vector as a whole, compared with full
licence texts; if one is close enough, it decides, as licence texts name other licences in their lines.
Document frequencies count every file.  Words that no notice or text has count towards a vector's length
with the weight of a rare word, so prose that merely mentions a licence scores low.

A file without a notice of its own inherits from the licence file in the nearest directory above it,
found by joining its parent directories with those that hold licence files.

A NULL text has no notice, and a NULL path has no parents.  Ties go to the first licence in order, and
in one directory to the best-scored licence file.  Every input row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.arrays import Words, text_blocks
from fathom.llm.tables import stored

#: Short notices by SPDX id, as their licences recommend them or as they are in common use.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "BSD-2-Clause": ["Use of this source code is governed by a BSD 2-Clause license", "Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file", "Licensed under the BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

#: Full licence texts by SPDX id, without the names of copyright holders where the text starts with them.
TEXTS = {file.name.removesuffix(".txt"): [file.read_text(encoding="utf-8")]
         for file in sorted(resources.files("fathom.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name)}

#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"

#: ASCII letters in lower case, digits and all bytes of other letters stay; the rest separates words.
_PLAIN = np.full(256, 0x20, np.uint8)
for _byte in [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]:
    _PLAIN[_byte] = _byte + 32 if 65 <= _byte <= 90 else _byte


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    return Words(_PLAIN[data], offsets)


class Notices:
    """Word codes and word counts of notices or full texts."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        texts = [(name, text.encode()) for name, some in notices.items() for text in some]
        self.names = [name for name, _ in texts]
        data = np.frombuffer(b"".join(t for _, t in texts), np.uint8)
        found = _words(data, np.cumsum([0, *(len(t) for _, t in texts)]))
        self.codes, terms = np.unique(found.codes, return_inverse=True)
        self.counts = np.zeros((len(texts), len(self.codes)))
        np.add.at(self.counts, (np.repeat(np.arange(len(texts)), np.diff(found.bounds)), terms), 1)

    def vectors(self, weights: np.ndarray) -> np.ndarray:
        """TF-IDF vectors of length 1."""
        values = self.counts * weights
        return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-12)


def _terms(vocabulary: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Index of each word in a sorted vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == codes, at, -1)


def word_weights(files: DataFrame, vocabulary: np.ndarray, text_col: str) -> tuple[np.ndarray, float]:
    """Inverse document frequencies of the vocabulary's words over all files, and that of an unseen word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(0)):
                found = _words(data, offsets)
                terms, rows = _terms(vocabulary, found.codes), np.repeat(np.arange(end - first), np.diff(found.bounds))
                pairs = np.unique(rows[terms >= 0] * len(seen) + terms[terms >= 0])
                seen += np.bincount(pairs % len(seen), minlength=len(seen))
                total += end - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(seen))), pa.array(np.append(total, seen))], ["term", "n"])

    sums = dict(files.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").sum("n").collect())
    total = sums.get(-1, 0)
    return np.array([np.log(1 + total / (1 + sums.get(k, 0))) for k in range(len(vocabulary))]), float(np.log(1 + total))


def _whole_scores(found: Words, chosen: np.ndarray, vocabulary: np.ndarray, weights: np.ndarray, rare: float, vectors: np.ndarray) -> np.ndarray:
    """Cosine of each chosen text as a whole to each vector."""
    sizes = np.diff(found.bounds)
    owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
    terms = _terms(vocabulary, found.codes[np.repeat(np.isin(np.arange(len(sizes)), chosen), sizes)])
    pairs, counts = np.unique(owner[terms >= 0] * len(vocabulary) + terms[terms >= 0], return_counts=True)
    row, term = pairs // len(vocabulary), pairs % len(vocabulary)
    values = counts * weights[term]
    length = np.sqrt(np.bincount(row, values**2, len(chosen)) + rare**2 * np.bincount(owner[terms < 0], minlength=len(chosen)))
    return np.stack([np.bincount(row, values * v[term], len(chosen)) for v in vectors], 1) / np.maximum(length, 1e-12)[:, None]


def own_notices(files: DataFrame, notices: dict[str, list[str]], texts: dict[str, list[str]], least: float, path_col: str, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``path``, the best-matching ``licence`` (NULL below ``least``) and its ``score``."""
    known, full = Notices(notices), Notices(texts)
    vocabulary = np.union1d(known.codes, full.codes)
    every, rare = word_weights(files, vocabulary, text_col)
    weights, full_weights = every[np.searchsorted(vocabulary, known.codes)], every[np.searchsorted(vocabulary, full.codes)]
    vectors, full_vectors = known.vectors(weights), full.vectors(full_weights)
    names, full_names = np.array([*known.names, None], object), np.array(full.names, object)
    stating = F.coalesce(F.element_at(F.split(path_col, "/"), -1).rlike(LICENCE_FILE), F.lit(False))
    rows = files.select(F.col(id_col).alias("doc_id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"), stating.alias("stating"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(2)):
                found = _words(data, offsets)
                begins = np.unique(np.concatenate((offsets[:-1], np.flatnonzero(data == 0x0A) + 1)))
                line, terms = np.searchsorted(begins, found.starts, "right") - 1, _terms(known.codes, found.codes)
                inside = terms >= 0
                counts = np.bincount(line[inside] * len(weights) + terms[inside], minlength=len(begins) * len(weights)).reshape(len(begins), -1)
                values = counts * weights
                others, dots = np.bincount(line[~inside], minlength=len(begins)), values @ vectors.T
                squares = (values**2).sum(1)
                scores = dots / np.maximum(np.sqrt(squares + rare**2 * others), 1e-12)[:, None]
                owner = np.searchsorted(offsets, begins, "right") - 1
                two = np.flatnonzero((owner[1:] == owner[:-1]) & (squares[1:] > 0) & (squares[:-1] > 0))
                length = np.sqrt(((values[two] + values[two + 1])**2).sum(1) + rare**2 * (others[two] + others[two + 1]))
                scores[two] = np.maximum(scores[two], (dots[two] + dots[two + 1]) / np.maximum(length, 1e-12)[:, None])
                best, top = scores.argmax(1), scores.max(1)
                order = np.lexsort((np.arange(len(begins)), -top, owner))
                order = order[owner[order] < end - first]
                held, at = np.unique(owner[order], return_index=True)
                score, which = np.zeros(end - first), np.full(end - first, len(known.names))
                score[held], which[held] = top[order[at]], best[order[at]]
                which[score < least] = len(known.names)
                licence = names[which]
                chosen = np.flatnonzero(batch.column(3).to_numpy(zero_copy_only=False)[first:end])
                if len(chosen):
                    whole = _whole_scores(found, chosen, full.codes, full_weights, rare, full_vectors)
                    close = whole.max(1) >= least
                    licence[chosen[close]], score[chosen[close]] = full_names[whole.argmax(1)[close]], whole.max(1)[close]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], batch.column(1)[first:end], pa.array(licence, pa.string()), pa.array(score)],
                                                 ["doc_id", "path", "licence", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(match, f"doc_id {kind}, path string, licence string, score double")


def scan_licenses(files: DataFrame, notices: dict[str, list[str]] = NOTICES, texts: dict[str, list[str]] = TEXTS, least: float = 0.6,
                  path_col: str = "path", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``path``, ``licence``, ``score`` of the own best match, and ``inherited_from`` (a directory)."""
    own = stored(own_notices(files, notices, texts, least, path_col, id_col, text_col), "notices")
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    stated = (own.where("licence IS NOT NULL").where(F.element_at(parts, -1).rlike(LICENCE_FILE))
              .groupBy(folder.alias("folder")).agg(F.max_by("licence", F.struct("score", "licence")).alias("stated")))
    lacking = own.where("licence IS NULL AND path IS NOT NULL").select("path").distinct()
    above = lacking.select("path", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("folder"))
    nearest = above.join(stated, "folder").groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "stated")).alias("near"))
    joined = own.join(nearest, "path", "left")
    missing = F.col("licence").isNull()
    return joined.select("doc_id", "path", F.coalesce("licence", "near.stated").alias("licence"), "score", F.when(missing, F.col("near.folder")).alias("inherited_from"))
