"""Scores the quality of documents with a small convolutional network over their bytes.

A text is read as overlapping chunks of a few bytes that together cover all of it.  Learned filters
answer to each chunk, the strongest answer of each filter is kept, and these maxima are combined
into one probability.  Everything is plain numpy: training on a bounded sample on the driver,
scoring in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.labels import fold, training_rows
from starmart.llm.words import slices, text_bytes
from starmart.sources.tables import read_table

#: Bytes of a chunk, and from one chunk's start to the next one's.
CHUNK, STRIDE = 12, 4
#: Numbers that stand for a byte, and learned filters.
BYTE_SIZE, FILTERS = 6, 48
#: Bytes of text scored at once; also the most text that training reads.
AT_ONCE, TRAINING_BYTES = 1 << 18, 8 << 20
EPOCHS, BATCH, RATE = 6, 48, 0.01
#: Small samples are read more often, until the network has taken about this many steps.
LEAST_STEPS = 400


@dataclass
class ByteNetwork:
    """Byte vectors, chunk filters and the weights that combine their strongest answers."""

    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.weights:
            draw = np.random.default_rng(self.seed).normal
            self.weights = {k: np.asarray(v, np.float32) for k, v in {
                "byte": draw(0, 0.5, (256, BYTE_SIZE)), "filter": draw(0, 0.15, (CHUNK * BYTE_SIZE, FILTERS)),
                "lift": np.zeros(FILTERS), "last": draw(0, 0.1, FILTERS), "bias": np.zeros(1)}.items()}

    def maxima(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's strongest answers, the chunks that gave them, and all chunks as bytes.

        Texts are padded with zero bytes to whole chunks; an empty text is one chunk of zeros.
        """
        size = np.diff(at)
        n = np.maximum(-(-(size - CHUNK) // STRIDE), 0) + 1
        first = np.concatenate([[0], np.cumsum(n)])
        text = np.repeat(np.arange(len(size)), n)
        place = (np.arange(first[-1]) - first[text])[:, None] * STRIDE + np.arange(CHUNK)
        padded = np.append(raw, np.uint8(0))
        chunks = padded[np.where(place < size[text][:, None], at[text][:, None] + place, len(raw))]
        w = self.weights
        answers = w["byte"][chunks].reshape(len(chunks), -1) @ w["filter"]
        top = np.maximum.reduceat(answers, first[:-1], axis=0)
        return top, (answers, first, text), chunks

    def probability(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The probability of each text.  A text beyond AT_ONCE is read in overlapping parts."""
        w, tops = self.weights, []
        for low, high in slices(at, AT_ONCE):
            parts = [self.maxima(raw[a:b], np.array([0, b - a]))[0] for a in range(at[low], max(at[high], at[low] + 1), AT_ONCE)
                     for b in [min(a + AT_ONCE + CHUNK - STRIDE, at[high])]] if high == low + 1 else [
                self.maxima(raw[at[low]:at[high]], at[low:high + 1] - at[low])[0]]
            tops.append(np.maximum.reduce(parts))
        top = np.concatenate(tops or [np.zeros((0, FILTERS), np.float32)])
        return 1 / (1 + np.exp(-np.clip(np.tanh(top + w["lift"]) @ w["last"] + w["bias"], -30, 30)))

    def _gradient(self, raw: np.ndarray, at: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        top, (answers, first, text), chunks = self.maxima(raw, at)
        hidden = np.tanh(top + w["lift"])
        p = 1 / (1 + np.exp(-np.clip(hidden @ w["last"] + w["bias"], -30, 30)))
        error = ((p - y) / len(y)).astype(np.float32)
        back = error[:, None] * w["last"] * (1 - hidden**2)
        where, which = np.nonzero(answers == top[text])
        once = np.unique(text[where] * FILTERS + which, return_index=True)[1]  # ties: the first chunk
        where, which = where[once], which[once]
        share = back[text[where], which]
        vectors = w["byte"][chunks[where]].reshape(len(where), -1)
        of_filter = np.zeros((FILTERS, CHUNK * BYTE_SIZE), np.float32)
        np.add.at(of_filter, which, share[:, None] * vectors)
        of_byte = np.zeros_like(w["byte"])
        np.add.at(of_byte, chunks[where], (share[:, None] * w["filter"].T[which]).reshape(len(where), CHUNK, BYTE_SIZE))
        return {"byte": of_byte, "filter": of_filter.T, "lift": back.sum(axis=0), "last": error @ hidden,
                "bias": error.sum(keepdims=True)}

    def train(self, texts: list[str], labels: np.ndarray) -> ByteNetwork:
        """Adam steps over shuffled batches; the same rows in any order give the same network."""
        order = sorted(range(len(texts)), key=lambda i: (texts[i], labels[i]))
        rng, mean, spread, step = np.random.default_rng(self.seed), {}, {}, 0
        epochs = max(EPOCHS, LEAST_STEPS * BATCH // max(1, len(texts))) if texts else 0
        for epoch in range(epochs):
            shuffled = rng.permutation(order)
            for i in range(0, len(shuffled), BATCH):
                own = shuffled[i:i + BATCH]
                raw, at = text_bytes(pa.array([texts[j] for j in own], pa.string()))
                step += 1
                for k, g in self._gradient(raw, at, labels[own]).items():
                    mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                    spread[k] = 0.99 * spread.get(k, 0) + 0.01 * g**2
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-7)
                    self.weights[k] = self.weights[k] - np.float32(RATE * 0.5 ** (EPOCHS * epoch / epochs)) * move.astype(np.float32)
        return self

    def score(self, text: Column) -> Column:
        """The probability that each text is good; null counts as empty."""
        network = self

        @F.arrow_udf("double")
        def quality(column: pa.Array) -> pa.Array:
            return pa.array(network.probability(*text_bytes(column)), pa.float64())

        return quality.asNondeterministic()(text)


def fit_quality(rows: DataFrame) -> ByteNetwork:
    """A network from (text, label) rows, label 1 meaning good.

    Reads at most about TRAINING_BYTES of text, whole documents chosen by hash.  Without rows it
    stays untrained; with one label it learns that label.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = min(1.0, TRAINING_BYTES / max(1, size))
    own = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= int(share * (1 << 30))).toArrow()
    return ByteNetwork().train(own["text"].to_pylist(), own["label"].to_numpy().astype(np.float32))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels and held out for the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    network = fit_quality(training_rows(docs, read_table(spark, data_dir, "labels"), "quality", ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), network.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
