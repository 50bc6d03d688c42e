"""Language of a text by a small convolutional network over its bytes, written and trained in NumPy.

A text is cut into windows of a fixed number of bytes.  Filters of several widths slide over embedded
bytes; the strongest response of each filter in a window feeds a softmax over the languages.  A text
gets the language with the highest mean probability over all its windows.

The network is fitted on a bounded number of labelled texts per language.  Predicting reads texts
only, whole ones, in batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.arrays import text_blocks

UNKNOWN = "und"


@dataclass
class Network:
    """Byte embedding, filters by width, and the output layer."""

    labels: list[str]
    window: int
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    offset: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters.values(), *self.biases.values(), self.output, self.offset]


def new_network(labels: list[str], window: int = 256, widths: tuple[int, ...] = (2, 3, 4), n_filters: int = 12,
                dims: int = 8, seed: int = 3) -> Network:
    """An untrained network."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    return Network(labels, window, rng.normal(size=(256, dims)).astype(np.float32), {w: draw(w * dims, n_filters) for w in widths},
                   {w: np.zeros(n_filters, np.float32) for w in widths}, draw(len(widths) * n_filters, len(labels)), np.zeros(len(labels), np.float32))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Row-wise softmax."""
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def gradients(net: Network, batch: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of the cross entropy for a batch of windows, in the order of ``parameters``."""
    rows, embedded = np.arange(len(batch)), net.embedding[batch]
    pooled, patches, places = [], [], []
    for width, weights in net.filters.items():
        views = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1).transpose(0, 1, 3, 2)
        views = np.ascontiguousarray(views).reshape(len(batch), -1, len(weights))
        response = views @ weights + net.biases[width]
        best = response.argmax(1)
        pooled.append(np.maximum(response[rows[:, None], best, np.arange(best.shape[1])], 0))
        patches.append(views[rows[:, None], best])
        places.append(best)
    hidden = np.concatenate(pooled, 1)
    error = softmax(hidden @ net.output + net.offset)
    error[rows, wanted] -= 1
    error /= len(batch)
    back = (error @ net.output.T) * (hidden > 0)
    for_bytes, for_filters, for_biases, at = np.zeros_like(net.embedding), [], [], 0
    for (width, weights), patch, best in zip(net.filters.items(), patches, places, strict=True):
        own = back[:, at:at + weights.shape[1]]
        at += weights.shape[1]
        for_filters.append(np.einsum("bf,bfk->kf", own, patch))
        for_biases.append(own.sum(0))
        reach = (own[:, :, None] * weights.T).reshape(len(batch), weights.shape[1], width, -1)
        np.add.at(for_bytes, batch[rows[:, None, None], best[:, :, None] + np.arange(width)], reach)
    return [for_bytes, *for_filters, *for_biases, hidden.T @ error, error.sum(0)]


def train(net: Network, batch: np.ndarray, wanted: np.ndarray, epochs: int = 6, size: int = 64, rate: float = 0.004, seed: int = 5) -> Network:
    """Fit a network to labelled windows with the Adam rule."""
    rng, step = np.random.default_rng(seed), 0
    means = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for _ in range(epochs):
        order = rng.permutation(len(batch))
        for at in range(0, len(order), size):
            some, step = order[at:at + size], step + 1
            for p, g, (m, v) in zip(net.parameters(), gradients(net, batch[some], wanted[some]), means, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def cut_windows(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block of texts, the last one of each text filled up with zeros, and their rows."""
    sizes = np.diff(offsets)
    counts = -(-sizes // window)
    row = np.repeat(np.arange(len(sizes)), counts)
    out = np.zeros((len(row), window), np.uint8)
    first = np.cumsum(counts) - counts
    of = np.repeat(np.arange(len(sizes)), sizes)
    out.reshape(-1)[first[of] * window + np.arange(len(data)) - offsets[of]] = data
    return out, row


class Predictor:
    """A trained network with the filter responses of every byte pair worked out beforehand."""

    def __init__(self, net: Network) -> None:
        self.net, self.tables = net, {}
        dims = net.embedding.shape[1]
        for width, weights in net.filters.items():
            single = [net.embedding @ weights[k * dims:(k + 1) * dims] for k in range(width)]
            self.tables[width] = [(single[k][:, None] + single[k + 1][None]).reshape(65536, -1) if k + 1 < width else single[k]
                                  for k in range(0, width, 2)]

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        pairs = batch[:, :-1].astype(np.int32) * 256 + batch[:, 1:]
        pooled = []
        for width, tables in self.tables.items():
            n = batch.shape[1] - width + 1
            total = None
            for k, table in enumerate(tables):
                part = table[(pairs if len(table) == 65536 else batch)[:, 2 * k:2 * k + n]]
                total = part if total is None else np.add(total, part, out=total)
            pooled.append(np.maximum(total.max(1) + self.net.biases[width], 0))
        return softmax(np.concatenate(pooled, 1) @ self.net.output + self.net.offset)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_label: int = 1000, seed: int = 1) -> Network | None:
    """Train on about ``per_label`` random texts of each language; None if no text has a label.

    This bounded sample is the only data that comes to the driver: three windows of each text.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where("label IS NOT NULL AND text <> ''")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return None
    net = new_network(sorted(counts))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column(0)):
                found, row = cut_windows(data, offsets, net.window)
                chosen = np.sort(rng.permutation(len(row)))
                begins = np.searchsorted(row, row[chosen])
                chosen = chosen[(chosen - begins) % np.maximum(np.bincount(row)[row[chosen]] // 3, 1) == 0]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found[chosen]], pa.binary()),
                                                  batch.column(1).take(pa.array(row[chosen] + first))], ["bytes", "label"])

    sample = rows.sampleBy("label", {k: min(1.0, per_label / n) for k, n in counts.items()}, seed)
    got = sample.mapInArrow(windows, "bytes binary, label string").toPandas()
    batch = np.frombuffer(b"".join(got["bytes"]), np.uint8).reshape(-1, net.window)
    return train(net, batch, np.searchsorted(net.labels, got["label"].to_numpy(str)))


def predict(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its mean probability) of every row, from the text alone.

    A NULL text, or one without any letter, is ``und`` with score 0.  Ties go to the first language in
    order; repeated rows get equal answers.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    letters = np.zeros(256, bool)
    letters[[*range(65, 91), *range(97, 123)]] = True

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor, names = Predictor(net), np.array([*net.labels, UNKNOWN], object)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                found, row = cut_windows(data, offsets, net.window)
                total = np.zeros((end - first, len(net.labels)))
                for at in range(0, len(row), 256):
                    np.add.at(total, row[at:at + 256], predictor(found[at:at + 256]))
                mean = total / np.maximum(np.bincount(row, minlength=end - first), 1)[:, None]
                best = mean.argmax(1)
                plain = np.concatenate(([0], np.cumsum(letters[data])))
                for k in np.flatnonzero(plain[offsets[1:]] == plain[offsets[:-1]]):
                    if not any(c.isalpha() for c in data[offsets[k]:offsets[k + 1]].tobytes().decode()):
                        best[k] = len(net.labels)
                score = np.where(best < len(net.labels), mean.max(1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                                                 ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(label, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
