"""Toxicity scores from a logistic regression trained by FTRL-Proximal.

A text's features are its distinct words, pairs of adjacent words and pairs with one word
skipped between them, hashed into 2**22 slots. FTRL-Proximal keeps a learning rate per
slot, and its L1 penalty leaves most weights at exactly zero, so the model that is sent
to the executors is a short list of slots and weights.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tables import Remembered, shared

SLOT_BITS = 22
WORD = regex.compile(r"[\p{L}\p{N}']+")
ADJACENT, SKIPPED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
WORD_HASHES = Remembered(lambda word: crc32(word.encode()) * 0x9E3779B1 + 1, 300_000)


def slots(text: str | None) -> np.ndarray:
    """The hashed features of a text, in no order and with repeats; none for a null or empty text."""
    words = WORD.findall(text.lower()) if text else []
    h = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    pairs = [h] + [h[:-gap] * factor + h[gap:] for gap, factor in ((1, ADJACENT), (2, SKIPPED)) if len(h) > gap]
    mixed = np.concatenate(pairs) * ADJACENT
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


class Ftrl:
    """FTRL-Proximal for binary features (McMahan et al., 2013)."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
        self.bias = 0.0
        self._bias_n = 0.0

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        w = (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a row whose distinct features are ``at``."""
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum() + self.bias, -35, 35))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + error * error
        self._bias_n += error * error
        self.bias -= self.alpha * error / (self.beta + np.sqrt(self._bias_n))


class ToxicityModel:
    """Sorted slots with a non-zero weight, their weights, and the bias."""

    def __init__(self, at: np.ndarray, weight: np.ndarray, bias: float):
        self.at, self.weight, self.bias = at, weight, bias

    def score(self, text: str | None) -> float:
        found = slots(text)
        if len(self.at) and len(found):
            place = np.minimum(np.searchsorted(self.at, found), len(self.at) - 1)
            total = self.weight[np.unique(place[self.at[place] == found])].sum()
        else:
            total = 0.0
        return float(1 / (1 + np.exp(-np.clip(total + self.bias, -35, 35))))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, passes: int = 3) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id. That
    bounds the training task, the only step that is not spread over the cluster; rows
    without a label or id are left out, and without any rows every text scores 0.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    rows = docs.join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("order"), "toxic", "text")

    def features(batches):
        for part in batches:
            yield pd.DataFrame({"order": part["order"], "toxic": part["toxic"],
                                "slots": [np.unique(slots(t)) for t in part["text"]]})

    def train(batches):
        data = pd.concat(list(batches) or [pd.DataFrame({"order": [], "toxic": [], "slots": []})]).sort_values("order")
        model = Ftrl()
        for _ in range(passes):
            for at, label in zip(data["slots"], data["toxic"]):
                model.learn(at, int(label))
        at = np.flatnonzero(np.abs(model.z) > model.l1)
        yield pd.DataFrame({"at": [at.astype(np.int32)], "weight": [model.weights(at)],
                            "bias": [model.bias if len(data) else -35.0]})

    found = rows.mapInPandas(features, "order long, toxic int, slots array<int>").repartition(1)
    model = found.mapInPandas(train, "at array<int>, weight array<double>, bias double").first()
    return ToxicityModel(np.array(model["at"], np.int32), np.array(model["weight"]), model["bias"])


def toxicity(text: Column | str, model: ToxicityModel, spark) -> Column:
    """The probability that each text is toxic; a null or empty text gets that of a text without features."""
    loaded = shared(spark, model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        score = loaded().score
        return pd.Series([score(t) for t in texts], dtype=float)

    return scored(text)
