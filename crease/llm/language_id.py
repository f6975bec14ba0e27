"""Language of a text by a bidirectional recurrent network over its bytes.

Two gated recurrent layers read each window of bytes, one forwards and one
backwards. At every byte both states together give a probability for each
language; a document's probabilities are the means over all its bytes. The
network is trained here, by backpropagation through time, on a bounded sample
of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from crease.llm.hashing import text_slices

UNDETERMINED = "und"
WINDOW_BYTES = 128
_STEP = 2048  # windows read side by side


@dataclass(frozen=True)
class Training:
    """Size of the network and of the sample it is fitted to.

    ``documents`` bounds the sample over all languages, each of which has one document at least.
    """

    documents: int = 30_000
    documents_per_language: int = 300
    characters_per_document: int = 1500
    states: int = 8
    steps: int = 200
    batch: int = 256
    rate: float = 0.03
    seed: int = 7


class Layer:
    """One gated recurrent layer: h = n + z (h - n) with gate z and candidate n.

    Both come from one product with the state and one table column per byte.
    The squashing function is x / (1 + |x|), which costs a fraction of a
    hyperbolic tangent. Arrays are steps x states x windows. Byte 256 pads a window.
    """

    def __init__(self, states: int, rng: np.random.Generator):
        self.states = states
        self.bytes = rng.normal(0, 0.5, (2 * states, 257)).astype(np.float32)
        self.hidden = rng.normal(0, 1 / np.sqrt(states), (2 * states, states)).astype(np.float32)

    def run(self, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """States before and after each byte, and with ``keep`` all gates and candidates, both squashed."""
        k = self.states
        states = np.empty((len(data) + 1, k, data.shape[1]), np.float32)
        states[0] = 0
        kept = np.empty((len(data) if keep else 1, 2 * k, data.shape[1]), np.float32)
        read, size = np.empty_like(kept[0]), np.empty_like(kept[0])
        for t, x in enumerate(data):
            both, h = kept[t if keep else 0], states[t + 1]
            np.take(self.bytes, x, axis=1, out=read, mode="clip")
            np.matmul(self.hidden, states[t], out=both)
            both += read
            np.abs(both, out=size)
            size += 1
            both /= size
            gate = np.multiply(both[:k], 0.5, out=size[:k])
            gate += 0.5
            np.subtract(states[t], both[k:], out=h)
            h *= gate
            h += both[k:]
        return states, kept if keep else None

    def gradients(self, data, states, kept, outer):
        """Gradients of both tables, given the loss's gradient at each state."""
        k, d_hidden = self.states, np.zeros_like(self.hidden)
        back, each = np.zeros_like(states[0]), np.empty_like(kept)
        slopes = (1 - np.abs(kept)) ** 2
        for t in range(len(data) - 1, -1, -1):
            back = back + outer[t]
            gate, n, before, d = 0.5 + 0.5 * kept[t, :k], kept[t, k:], states[t], each[t]
            np.multiply(back * (before - n), 0.5, out=d[:k])
            np.multiply(back, 1 - gate, out=d[k:])
            d *= slopes[t]
            d_hidden += d @ before.T
            back = back * gate + self.hidden.T @ d
        places = data.ravel()
        d_bytes = [np.bincount(places, each[:, i].ravel(), 257) for i in range(2 * k)]
        return np.array(d_bytes, np.float32), d_hidden


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in windows of equal length, padded with 256, and the document of each window."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = starts * WINDOW_BYTES + offsets[owner]
    places = starts[:, None] + np.arange(WINDOW_BYTES)
    inside = places < offsets[owner + 1][:, None]
    return np.where(inside, data[np.minimum(places, len(data) - 1)], 256).astype(np.int64), owner


class Network:
    """The two layers and the output, with the names of the languages."""

    def __init__(self, languages: list[str], states: int, seed: int):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [Layer(states, rng), Layer(states, rng)]
        self.output = rng.normal(0, 0.3, (len(languages), 2 * states + 1)).astype(np.float32)

    def _read(self, windows: np.ndarray, keep: bool = False):
        """Probabilities at every byte, steps x languages x windows, and what led to them."""
        data = np.ascontiguousarray(windows.T)
        runs = [self.layers[0].run(data, keep), self.layers[1].run(data[::-1], keep)]
        k = self.layers[0].states
        scores = self.output[:, :k] @ runs[0][0][1:]
        scores += self.output[:, k:-1] @ runs[1][0][:0:-1]
        scores += self.output[:, -1:]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return data, runs, scores

    def fit_step(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Loss over all bytes, and its gradient by each table."""
        data, runs, p = self._read(windows, keep=True)
        real, each = data != 256, np.arange(len(labels))
        loss = -np.log(p[:, labels, each] + 1e-9)[real].mean()
        p[:, labels, each] -= 1
        p *= (real / np.float32(real.sum()))[:, None]
        k = self.layers[0].states
        seen = np.concatenate([runs[0][0][1:], runs[1][0][:0:-1]], axis=1)
        d_out = np.concatenate([(p @ seen.transpose(0, 2, 1)).sum(0), p.sum((0, 2))[:, None]], axis=1)
        first = self.layers[0].gradients(data, *runs[0], self.output[:, :k].T @ p)
        second = self.layers[1].gradients(data[::-1], *runs[1], (self.output[:, k:-1].T @ p)[::-1])
        return float(loss), [*first, *second, d_out]

    def tables(self) -> list[np.ndarray]:
        return [x for layer in self.layers for x in (layer.bytes, layer.hidden)] + [self.output]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Mean probability of each language over the bytes of each text; zeros for an empty one."""
        out = []
        for data, offsets in text_slices(texts):
            total = np.zeros((len(offsets) - 1, len(self.languages)))
            if len(data):
                windows, owner = _windows(data, offsets)
                for start in range(0, len(windows), _STEP):
                    some, own = windows[start:start + _STEP], owner[start:start + _STEP]
                    read, _, p = self._read(some)
                    if (some[:, -1] == 256).any():
                        p *= (read != 256)[:, None]
                    np.add.at(total, own, p.sum(axis=0).T)
                total /= np.maximum(np.diff(offsets), 1)[:, None]
            out.append(total)
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


def fit(texts: list[str], labels: list[str], training: Training = Training()) -> Network:
    """Train a network on labelled texts with Adam."""
    network = Network(sorted(set(labels)), training.states, training.seed)
    if len(network.languages) < 2:
        return network
    windows, owner, seen = [], [], 0
    for data, offsets in text_slices(pa.array(texts, pa.string())):
        some, own = _windows(data, offsets)
        windows.append(some)
        owner.append(own + seen)
        seen += len(offsets) - 1
    windows = np.concatenate(windows)
    target = np.searchsorted(network.languages, labels)[np.concatenate(owner)]
    rng, tables = np.random.default_rng(training.seed), network.tables()
    first, second = [np.zeros_like(x) for x in tables], [np.zeros_like(x) for x in tables]
    shares = 1 / np.bincount(target, minlength=len(network.languages))[target]
    for step in range(1, training.steps + 1):
        some = rng.choice(len(windows), training.batch, p=shares / shares.sum())
        _, gradients = network.fit_step(windows[some], target[some])
        rate = training.rate * (1 - step / (training.steps + 1)) ** 0.5
        for table, d, m, v in zip(tables, gradients, first, second):
            m += 0.1 * (d - m)
            v += 0.01 * (d * d - v)
            table -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return network


def _hash_cuts(counts: dict[str, int], each: int) -> dict[str, int]:
    """For each language with many documents, the hash below which several times ``each`` are expected."""
    enough = 4 * each + 50
    return {lang: -2 ** 63 + 2 ** 64 * enough // n for lang, n in counts.items() if n > enough}


def training_sample(docs: DataFrame, training: Training = Training()) -> tuple[list[str], list[str]]:
    """Texts and labels: per language a bounded number of documents, chosen by a hash, and a part of each.

    Documents are counted first, so that only those with the lowest hashes are
    ranked: a few times the sample, however large the corpus. The part starts at
    a place that depends on the document, not always at its beginning.
    """
    labelled = docs.where("lang is not null and trim(text) <> ''")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], []
    each = max(1, min(training.documents_per_language, training.documents // len(counts)))
    cuts = _hash_cuts(counts, each)
    if cuts:
        cut = F.try_element_at(F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]), F.col("lang"))
        # Missing ids share one hash, which says nothing about how many there are.
        labelled = labelled.where(F.col("doc_id").isNull() | cut.isNull() | (F.xxhash64("doc_id") <= cut))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    size = training.characters_per_document
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - size, F.lit(0)) + 1) + 1
    rows = (labelled.select("lang", "doc_id", F.col("text").substr(start.cast("int"), F.lit(size)).alias("text"))
            .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= each)
            .orderBy("lang", "place").select("lang", "text").collect())
    return [r.text for r in rows], [r.lang for r in rows]


def predict(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id, lang_pred and score of each row of ``docs``, from the text alone.

    A null text, and one without a letter, is ``und`` with score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = pa.array([*network.languages, UNDETERMINED], pa.string())

    def read(batches):
        for batch in batches:
            letters = pc.fill_null(batch.column("letters"), False).to_numpy(zero_copy_only=False)
            p = network.probabilities(batch.column("text"))
            best = np.where(letters, p.argmax(axis=1), len(network.languages))
            score = np.where(letters, p.max(axis=1), 0.0).clip(0, 1)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "lang_pred": names.take(pa.array(best)), "score": score})

    return (docs.select("doc_id", "text", F.col("text").rlike(r"\p{L}").alias("letters"))
            .mapInArrow(read, f"doc_id {kind}, lang_pred string, score double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, training: Training = Training()) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    The network learns from documents that are not held out and have a label.
    Without any label every text is ``und``. Repeated rows are predicted each.
    ``docs`` needs doc_id, text and lang; other columns are ignored.
    """
    texts, labels = training_sample(docs.where(~held_out()), training)
    if not labels:
        return docs.select("doc_id", held_out().alias("held_out"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    network = fit(texts, labels, training)
    return predict(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
