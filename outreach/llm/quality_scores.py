"""Text quality scores from a linear classifier on naive Bayes features.

A text is described by which words, word pairs and three-byte runs it holds. Each such
indicator is scaled by the log ratio of how often it occurs in good and in bad texts. A linear
model with hinge loss is then fitted to the scaled indicators by dual coordinate descent, and
its margins are turned into probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from outreach.llm.languages import held_out
from outreach.llm.texts import WordHashes, annotate, mix, windows
from outreach.sources.tables import read_table

FEATURE_BITS = 18
#: Labelled rows that a model is fitted on at most. Scores cover all texts.
SAMPLE_ROWS = 8_000
_BLOCK_BYTES = 1 << 20


def features(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """The distinct indicator numbers of a whole text, below 2 ** FEATURE_BITS."""
    if not text:
        return np.empty(0, np.int64)
    words = hashes.of(text)
    found = [words, windows(words, 2)]
    for at in range(0, len(text), _BLOCK_BYTES):
        codes = np.frombuffer(text[at:at + _BLOCK_BYTES + 2], np.uint8).astype(np.uint64)
        found.append(mix(np.unique(codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:])))
    held = np.zeros(1 << FEATURE_BITS, bool)
    for values in found:
        held[(values >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)] = True
    return np.flatnonzero(held)


@dataclass
class QualityModel:
    """Weight per indicator, and the line that turns a margin into log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, indicators: np.ndarray) -> float:
        """Probability that a text with these indicators is good."""
        size = max(len(indicators), 1) ** 0.5
        odds = self.slope * float(self.weights[indicators].sum()) / size + self.offset
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of the hinge-loss model on scaled indicators, by dual coordinate descent.

    Rows are scaled to the square root of their number of indicators, so long texts do not
    outweigh short ones.
    """
    weights = np.zeros(len(ratios))
    duals = np.zeros(len(rows))
    scales = [ratios[r] / max(len(r), 1) ** 0.5 for r in rows]
    norms = np.array([float(s @ s) for s in scales])
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(np.flatnonzero(norms > 0)):
            slack = signs[i] * float(weights[rows[i]] @ scales[i]) - 1
            dual = min(max(duals[i] - slack / norms[i], 0.0), cost)
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * scales[i]
                duals[i] = dual
    return weights * ratios


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds over the margin, by Newton steps on the smoothed likelihood."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    line = np.array([1.0, 0.0])
    inputs = np.stack([margins, np.ones(len(margins))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(line @ inputs, -30, 30)))
        curve = (inputs * (chance * (1 - chance))) @ inputs.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, inputs @ (chance - target) + 1e-3 * (line - [1.0, 0.0]))
        line = line - np.clip(step, -2, 2)
    return max(float(line[0]), 0.0), float(line[1])


def fit_model(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0, cost: float = 1.0,
              rounds: int = 12) -> QualityModel:
    """Fit on four fifths of the rows, calibrate on the rest.

    With fewer than ten rows of a class every text gets the share of good rows (0.5 without rows).
    """
    size = 1 << FEATURE_BITS
    if min(good.sum(), (~good).sum()) < 10:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(size), 0.0, float(np.log(share / (1 - share))))
    apart = np.arange(len(rows)) % 5 == 4
    counts = [smoothing + np.bincount(np.concatenate([r for r, g, a in zip(rows, good, apart, strict=True)
                                                      if g == wanted and not a]), minlength=size)
              for wanted in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    own = np.flatnonzero(~apart)
    model = QualityModel(_descend([rows[i] for i in own], np.where(good[own], 1.0, -1.0), ratios, cost, rounds), 1.0, 0.0)
    rest = np.flatnonzero(apart)
    margins = np.array([model.weights[rows[i]].sum() / max(len(rows[i]), 1) ** 0.5 for i in rest])
    model.slope, model.offset = _calibrate(margins, good[rest])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model on at most `sample_rows` labelled documents, chosen by a hash of their id.

    `label` is 1 for good and 0 for bad texts; other values and NULL teach nothing. The ids of
    the sample are broadcast, so the other documents are neither shuffled nor analysed.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("chosen")).agg(F.min(label).alias("good"))
              .orderBy(F.xxhash64("chosen"), "chosen").limit(sample_rows))
    sample = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("chosen"))

    def start():
        hashes = WordHashes()
        return lambda texts: [[features(t, hashes).astype("<i4").tobytes() for t in texts]]
    table = annotate(sample, text, [StructField("indicators", BinaryType())], start, ["chosen", "good"]).toArrow()
    table = table.sort_by("chosen")
    rows = [np.frombuffer(v, "<i4") for v in table.column("indicators").to_pylist()]
    return fit_model(rows, np.array(table.column("good").to_pylist(), dtype=int) == 1)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep` and `score`, the probability that a whole text is good. NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        hashes, fitted = WordHashes(), shared.value
        return lambda texts: [[fitted.score(features(t, hashes)) for t in texts]]
    return annotate(docs, text, [StructField("score", DoubleType())], start, keep)


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a third of the documents teaches nothing, to measure accuracy."""
    docs, apart = read_table(spark, base, "documents"), held_out("doc_id", 3, 1)
    model = learn_quality(docs, read_table(spark, base, "labels").where(~apart))
    scored = score_quality(docs, model)
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
