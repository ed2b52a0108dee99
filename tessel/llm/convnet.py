"""A quality classifier that reads bytes: one convolution, written in NumPy.

Learned filters slide over every byte of a text. Their strongest responses are
kept for each of the overlapping chunks that cover the whole text, then averaged
and maximised over the chunks, and combined into one probability. The filters
are trained from a bounded sample of labelled texts; every text is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import column
from tessel.sources.tables import load_table

#: Bytes that a filter sees, number of filters, and half the bytes of a chunk.
WIDTH, FILTERS, HALF = 5, 16, 256
#: Labelled texts used for training, each of them whole.
SAMPLE_TEXTS = 4000
#: Half chunks looked at together, which bounds the memory that a long text takes.
BLOCK = 256


def half_chunks(text: bytes) -> np.ndarray:
    """The bytes that the filters see from each half chunk, one row for each.

    Texts are filled up with zero bytes to whole chunks, so an empty text has
    one too.
    """
    halves = max(2, -(-len(text) // HALF))
    data = np.zeros(halves * HALF + WIDTH - 1, np.uint8)
    data[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, HALF + WIDTH - 1)[::HALF]


@dataclass
class ByteConvNet:
    """``table[k, byte]`` is what a byte at place ``k`` adds to each filter."""

    table: np.ndarray
    bias: np.ndarray
    mean_weight: np.ndarray
    max_weight: np.ndarray
    offset: float

    def strongest(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter in each half chunk, and its place."""
        values = np.empty((len(halves), FILTERS), np.float32)
        places = np.empty((len(halves), FILTERS), np.int64)
        for at in range(0, len(halves), BLOCK):
            part = halves[at:at + BLOCK]
            out = self.table[0][part[:, :HALF]]
            for k in range(1, WIDTH):
                out += self.table[k][part[:, k:HALF + k]]
            places[at:at + BLOCK] = out.argmax(axis=1)
            values[at:at + BLOCK] = out.max(axis=1)
        return values, places

    def score(self, text: bytes) -> float:
        """Probability of label 1."""
        peaks, _ = self.strongest(half_chunks(text))
        chunks = np.maximum(np.maximum(peaks[:-1], peaks[1:]) + self.bias, 0)
        return float(_probability(chunks.mean(axis=0) @ self.mean_weight + chunks.max(axis=0) @ self.max_weight + self.offset))


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _gradients(net: ByteConvNet, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Mean gradient of the log loss over all chunks of ``texts``."""
    parts = [half_chunks(t) for t in texts]
    halves, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
    peaks, places = net.strongest(halves)
    # Every half chunk but the last of its text begins a chunk.
    begins = np.delete(np.arange(len(halves)), np.cumsum(sizes) - 1)[:, None]
    every, counts = np.arange(FILTERS), sizes - 1
    starts, owner = np.cumsum(counts) - counts, np.repeat(np.arange(len(texts)), counts)
    half = np.where(peaks[begins, every] >= peaks[begins + 1, every], begins, begins + 1)
    h = np.maximum(peaks[half, every] + net.bias, 0)
    mean, high = np.add.reduceat(h, starts) / counts[:, None], np.maximum.reduceat(h, starts)
    top = np.minimum.reduceat(np.where(h == high[owner], np.arange(len(h))[:, None], len(h)), starts)
    error = (_probability(mean @ net.mean_weight + high @ net.max_weight + net.offset) - labels) / len(texts)
    back = (error / counts)[owner][:, None] * net.mean_weight
    back[top, every] += error[:, None] * net.max_weight
    back *= h > 0
    table = [np.bincount((halves[half, places[half, every] + k].astype(np.int64) * FILTERS + every).ravel(), back.ravel(),
                         256 * FILTERS).reshape(256, FILTERS) for k in range(WIDTH)]
    return {"table": np.stack(table), "bias": back.sum(axis=0), "mean_weight": error @ mean, "max_weight": error @ high,
            "offset": error.sum(keepdims=True)}


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01,
          seed: int = 0) -> ByteConvNet:
    """Fit the network to whole texts with Adam.

    Without samples the network scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    p = {"table": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), "bias": np.zeros(FILTERS, np.float32),
         "mean_weight": rng.normal(0, 0.1, FILTERS).astype(np.float32),
         "max_weight": rng.normal(0, 0.1, FILTERS).astype(np.float32), "offset": np.zeros(1, np.float32)}
    if not texts:
        return ByteConvNet(p["table"], p["bias"], 0 * p["mean_weight"], 0 * p["max_weight"], 0.0)
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    steps = 0
    epochs = max(epochs, -(-400 * batch // len(texts)))  # small samples are seen more often
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            net = ByteConvNet(p["table"], p["bias"], p["mean_weight"], p["max_weight"], float(p["offset"][0]))
            steps += 1
            pace = rate * (1 - epoch / epochs)
            for k, g in _gradients(net, [texts[r] for r in rows], labels[rows]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                p[k] -= (pace * first[k] / (1 - 0.9 ** steps) / (np.sqrt(second[k] / (1 - 0.999 ** steps)) + 1e-8)).astype(np.float32)
    return ByteConvNet(p["table"], p["bias"], p["mean_weight"], p["max_weight"], float(p["offset"][0]))


def train_classifier(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
                     sample: int = SAMPLE_TEXTS) -> ByteConvNet:
    """Train on ``docs`` with at most ``sample`` rows of ``labels``, chosen by a
    hash of their ``key``. Rows without a key or label are left out. The texts
    of the sample are read whole on the driver."""
    chosen = (labels.select(column(key).alias("key"), column(label).cast("float").alias("label")).dropna()
              .orderBy(F.xxhash64("key"), "key").limit(sample))
    rows = (docs.select(column(key).alias("key"), column(text).alias("text")).join(F.broadcast(chosen), "key")
            .select(F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"), "label").limit(sample).collect())
    return train([bytes(r["text"]) for r in rows], np.array([r["label"] for r in rows], np.float32))


def quality_score(text: Column, net: ByteConvNet) -> Column:
    """The network's probability for each whole text; null counts as empty."""
    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score((t or "").encode()) for t in texts], dtype="float64")

    return apply(text)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds
    of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    net = train_classifier(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), net).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
