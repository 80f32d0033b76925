"""Finds toxic passages and scores whole documents by them.

Each word has a score: the log of how much likelier it is in toxic documents, with a Dirichlet
prior that follows the corpus, lowered by its own uncertainty so that rare and neutral words score
below zero.  Word beginnings have such scores too, for inflected forms that were never seen; the
higher one counts.  One linear scan then finds every maximal passage whose total can't be raised by
adding or dropping words at its ends.  How surprising a passage's total is follows from the
extreme-value law of such maxima in clean text, and a document's passages give its probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.labels import fold, training_rows
from starmart.llm.words import NOT_ALPHANUMERIC, Words, word_slices
from starmart.sources.tables import read_table

#: Words share this many score slots, so that the table of scores stays small for any vocabulary.
SLOT_BITS = 20
#: Bytes of a word's beginning.
HEAD = 5
#: Weight of the corpus-wide word frequencies against the counted ones, in words.
PRIOR_WORDS = 100_000
#: Standard deviations by which a word's score is lowered, and its least value.
DOUBT, LEAST = 2.5, -1.0
#: A passage is reported if clean text of that length holds one as high at most so often.
EXPECTED = 0.05


def word_slots(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of some texts, with two rows of score slots: of whole words, and of beginnings."""
    for words in word_slices(texts, NOT_ALPHANUMERIC, HEAD):
        own = np.stack([words.hashes, words.heads]) >> np.uint64(64 - SLOT_BITS)
        yield words, own.astype(np.int64) + np.array([[0], [1 << SLOT_BITS]])


def word_scores(clean: np.ndarray, toxic: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Lowered log-odds of each slot, from the clean, toxic and all documents that hold it."""
    prior = PRIOR_WORDS * (corpus + 0.01) / (corpus + 0.01).sum()
    odds = lambda n: np.log((n + prior) / (n.sum() + PRIOR_WORDS - n - prior))
    doubt = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return np.maximum(odds(toxic) - odds(clean) - DOUBT * doubt, LEAST).astype(np.float32)


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, stop, total) of every maximal-scoring passage of one text, in order.

    Only words with a positive score can begin or end a passage; sums of the words between them
    come from one running total.  Each passage is linked to the nearest earlier one that begins at a
    lower total, so no passage is passed over twice and the work is in proportion to the text.
    """
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    found: list[tuple[int, int, float, float, int]] = []  # start, stop, total before, total after, link
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, total[at], total[at + 1]
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            start, _, low, _, link = found[k]
            del found[k:]
            k = link
        found.append((start, at + 1, low, high, k))
    return [(start, stop, high - low) for start, stop, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value law of clean text, and the final calibration."""

    scores: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    shift: float = 0.0

    def surprise(self, total: float, n_words: int) -> float:
        """Minus the log of how often clean text of this length has a passage as high."""
        return self.decay * total - np.log(self.scale * max(n_words, 1))

    def evidence(self, found: list[tuple[int, int, float]], n_words: int) -> float:
        """The summed surprise of a document's passages, each counted from 0."""
        return sum(max(0.0, self.surprise(total, n_words)) for _, _, total in found)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -30, 30)))

    def score(self, text: Column) -> Column:
        """A struct for each text: score (0 to 1) and passages (start and stop in words, surprise)."""
        model = self

        @F.arrow_udf("score: double, passages: array<struct<start: bigint, stop: bigint, surprise: double>>")
        def toxic(column: pa.Array) -> pa.Array:
            evidence, kept = [], []
            for words, slots in word_slots(column):
                scores = model.scores[slots].max(axis=0)
                any_above = np.add.reduceat(np.append(scores > 0, False), words.first)[:-1] * (words.counts > 0)
                for i, n in enumerate(words.counts):
                    found = passages(scores[words.first[i]:words.first[i + 1]]) if any_above[i] else []
                    evidence.append(model.evidence(found, n))
                    kept.append([{"start": a, "stop": b, "surprise": s} for a, b, total in found
                                 if (s := model.surprise(total, n)) >= -np.log(EXPECTED)])
            return pa.StructArray.from_arrays(
                [pa.array(model.probability(np.array(evidence)), pa.float64()), pa.array(kept, pa.list_(
                    pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("surprise", pa.float64())])))],
                ["score", "passages"])

        return toxic.asNondeterministic()(text)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps with a slight pull to zero."""
    design, weight = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        bend = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weight -= np.linalg.solve(bend, design.T @ (p - y) + 0.01 * weight)
    return float(weight[0]), float(weight[1])


def fit_toxicity(rows: DataFrame, corpus: DataFrame | None = None) -> ToxicityModel:
    """A model from (text, label) rows, label 1 meaning toxic; equal rows count once.

    The prior follows the word frequencies of `corpus`, any table with `text`, or else of the rows.
    Spark counts documents by word into a fixed number of slots.  Without rows of both labels
    nothing can be learned, and every text scores the share of toxic rows (0 if there are none).
    """
    @F.arrow_udf("array<int>")
    def slots_of(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.ListArray.from_arrays(pa.array(2 * w.first, pa.int32()), pa.array(own.T.ravel(), pa.int32()))
                                 for w, own in word_slots(column)])

    rows = rows.dropDuplicates()
    slot = F.explode(F.array_distinct(slots_of(F.coalesce("text", F.lit(""))))).alias("slot")
    counted = (rows.select("label", slot).groupBy("slot")
               .agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic"))
               .toArrow())
    counts = np.zeros((3, 2 << SLOT_BITS))
    for i, name in enumerate(("clean", "toxic")):
        counts[i, counted["slot"].to_numpy()] = counted[name].to_numpy()
    if corpus is None:
        counts[2] = counts[0] + counts[1]
    else:
        every = corpus.select(slot).groupBy("slot").agg(F.count("*").alias("n")).toArrow()
        counts[2, every["slot"].to_numpy()] = every["n"].to_numpy()
    return _calibrated(np.concatenate([word_scores(*half) for half in np.split(counts, 2, axis=1)]), rows)


def _decay(values: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of "the mean of exp(decay * score) is 1", by halving."""
    low, high = 0.0, 20.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if shares @ np.exp(np.minimum(mid * values, 500)) < 1 else (low, mid)
    return max(low, 1e-3)


def _calibrated(scores: np.ndarray, rows: DataFrame) -> ToxicityModel:
    """Fits the extreme-value law on the scores of clean rows, and the final curve on all."""
    @F.arrow_udf("n_words: bigint, totals: array<double>, steps: array<int>")
    def totals(column: pa.Array) -> pa.Array:
        n, found, steps = [], [], []
        for words, slots in word_slots(column):
            n += words.counts.tolist()
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                own = scores[slots[:, a:b]].max(axis=0)
                found.append([x[2] for x in passages(own)])
                steps.append(np.bincount(np.round((own - LEAST) * 10).astype(int)).tolist())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.float64())), pa.array(steps, pa.list_(pa.int32()))],
            ["n_words", "totals", "steps"])

    model = ToxicityModel(scores)
    seen = [(r.label, r.t.n_words, r.t.totals, r.t.steps) for r in rows.select("label", totals("text").alias("t")).collect()]
    y = np.array([x[0] for x in seen], float)
    if not len(y) or y.min() == y.max():
        share = min(max(y.mean() if len(y) else 0.0, 1e-6), 1 - 1e-6)
        model.slope, model.shift = 0.0, float(np.log(share / (1 - share)))
        return model
    steps = np.zeros(400)  # how often words of clean rows have each score, in tenths
    for label, _, _, own in seen:
        if label == 0:
            steps[:len(own)] += own
    model.decay = _decay(np.arange(400) / 10 + LEAST, steps / max(1, steps.sum()))
    top = [model.decay * max(t, default=0.0) - np.log(max(n, 1)) for label, n, t, _ in seen if label == 0]
    model.scale = float(np.exp(np.mean(top) - np.euler_gamma))
    model.slope, model.shift = _logistic(
        np.array([model.evidence([(0, 0, x) for x in t], n) for _, n, t, _ in seen]), y)
    return model


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels and held out for the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_toxicity(training_rows(docs, read_table(spark, data_dir, "labels"), "toxic", ~held_out), docs)
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.7).cast("int").alias("predicted"), F.size("found.passages").alias("n_passages"))
