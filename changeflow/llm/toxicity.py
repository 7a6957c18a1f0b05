"""Toxicity of texts by averaged subword embeddings.

A word is a bag of itself and its character n-grams, each with a learned
vector; a text is the average of its words' vectors, which a linear softmax
turns into two probabilities. Vectors and softmax are trained together. A word
never seen in training, such as a misspelling, shares most n-grams with known
words and so their vectors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.rows import append_columns, texts_of

WORDS = re.compile(r"\w+").findall
BUCKETS = 1 << 13
#: Every text counts as having so many average words besides its own, which steadies the scores of short ones.
AVERAGE_WORDS = 50
#: Words whose weight a task remembers.
REMEMBERED = 500_000


def subwords(word: str) -> list[int]:
    """Buckets of a lower-case word and of its n-grams of 3 to 5 characters; long words keep all of theirs."""
    marked = f"<{word}>"
    grams = {marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)} | {marked}
    return [crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams]


@dataclass
class ToxicityModel:
    """What is left of the network for scoring: a log-odds weight for each subword, that of an average word, and the offset."""

    weights: np.ndarray
    average: float
    offset: float

    def scorer(self):
        known: dict[str, float] = {}

        def weight(word: str) -> float:
            if len(known) >= REMEMBERED:
                known.clear()
            known[word] = value = float(self.weights[subwords(word)].mean())
            return value

        def score(text: str) -> float:
            words = WORDS(text.lower())
            total = sum([known[w] if w in known else weight(w) for w in words])
            odds = self.offset + (total - len(words) * self.average) / (len(words) + AVERAGE_WORDS)
            return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

        return score


def _averages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of each subword bucket in its words beyond that in an average word; and the latter."""
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    known: dict[str, np.ndarray] = {}
    sizes = np.zeros((len(texts), 1), np.float32)
    for row, size, text in zip(rows, sizes, texts):
        words = WORDS(text.lower())
        for word in words:
            if word not in known:
                known[word] = np.array(subwords(word))
        if words:
            buckets = [known[w] for w in words]
            share = np.repeat([1 / len(b) for b in buckets], [len(b) for b in buckets])
            row += np.bincount(np.concatenate(buckets), share, BUCKETS)
            size += len(words)
    average = rows.sum(axis=0) / max(1, sizes.sum())
    rows -= sizes * average
    rows /= sizes + AVERAGE_WORDS
    return rows, average


def train_network(texts: list[str], toxic: list[int], width: int = 8, steps: int = 80, rate: float = 0.02, decay: float = 3e-2) -> ToxicityModel:
    """Train embeddings and softmax together with Adam on the mean log loss, both classes weighing the same.

    With one class only, the model gives every text that class's side of one half.
    """
    y = np.array(toxic, np.float32)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(BUCKETS), 0.0, 1.0 if len(y) and y[0] else -1.0)
    x, average = _averages(texts)
    scale = 1 / (x.std(axis=0) + 1e-4)
    x *= scale
    rng = np.random.default_rng(7)
    target = np.stack([1 - y, y], axis=1)
    share = (0.5 / np.where(y > 0, y.sum(), len(y) - y.sum()))[:, None].astype(np.float32)
    parts = [rng.normal(0, 0.01, (BUCKETS, width)).astype(np.float32), rng.normal(0, 0.3, (width, 2)).astype(np.float32), np.zeros(2, np.float32)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        embed, out, bias = parts
        hidden = x @ embed
        logits = hidden @ out + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        wrong = (chance / chance.sum(axis=1, keepdims=True) - target) * share
        slopes = [x.T @ (wrong @ out.T) + decay * embed, hidden.T @ wrong + decay * out, wrong.sum(axis=0)]
        for part, slope, m, v in zip(parts, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            part -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    embed, out, bias = parts
    weights = (embed @ (out[:, 1] - out[:, 0])).astype(np.float64) * scale
    return ToxicityModel(weights, float(average @ weights), float(bias[1] - bias[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_per_class: int = 1500, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on a sample of labelled documents, fixed by a hash of the key.

    `sample_per_class` bounds the rows of either class that reach the driver.
    Texts are used whole. Rows with a null key or label, and labels without a
    document, teach nothing. Only texts and labels are seen.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label"))
    chosen = [known.where(F.col("label") == c).dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(sample_per_class) for c in (0, 1)]
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(chosen[0].union(chosen[1]), "key")
    sample = sorted(rows.select("key", "text", "label").collect(), key=lambda r: (r.key, r.label, r.text or ""))
    return train_network([r.text or "" for r in sample], [r.label for r in sample])


def add_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append `score double`, from 0 to 1, higher where the text is likelier toxic; null counts as empty."""

    def start():
        score = model.scorer()
        return lambda column: [pa.array([score(t) for t in texts_of(column)], pa.float64())]

    return append_columns(df, text, "score double", start)
