"""Score the quality of texts with a small convolutional network over bytes.

A text is cut into overlapping chunks of ``WIDTH`` bytes, ``STRIDE`` apart, from its first byte to
its last. Each byte has a learned vector; filters over a chunk's vectors are max-pooled over the
whole text and combined into one probability. Everything is numpy: the network is trained on the
driver from a bounded sample of labelled texts, then sent to the tasks, which score whole texts in
blocks of bounded size. Scoring shuffles nothing.

Defined results: a null text is empty, and an empty text is scored as one chunk of padding. Texts
of any length are scored whole. Without labels of both kinds every text scores 0.5. Repeated rows
score alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.sampling import labelled_sample
from millstone.llm.text import one_in_three, table

WIDTH, STRIDE, DIMENSIONS, FILTERS = 16, 8, 4, 32
BLOCK_BYTES = 1 << 20


@dataclass
class ByteNetwork:
    """``vectors`` per byte, ``filters`` over a chunk with their ``bias``, and the ``output`` weights."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0

    @classmethod
    def random(cls, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        normal = lambda scale, *shape: draw.normal(0, scale, shape).astype(np.float32)
        return cls(
            normal(0.5, 257, DIMENSIONS),
            normal(1 / np.sqrt(WIDTH * DIMENSIONS), WIDTH * DIMENSIONS, FILTERS),
            np.zeros(FILTERS, np.float32),
            normal(1 / np.sqrt(FILTERS), FILTERS),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.output]


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of every chunk of all texts, 256 for padding, and each text's first chunk."""
    counts = [1 + max(0, -(-(len(text) - WIDTH) // STRIDE)) for text in texts]
    flat = np.full((sum(counts) + len(texts)) * STRIDE + WIDTH, 256, np.int16)
    at, starts, rows = 0, [], []
    for text, n in zip(texts, counts):
        flat[at : at + len(text)] = np.frombuffer(text, np.uint8)
        starts.append(len(rows) and rows[-1][1])
        rows.append((at // STRIDE, starts[-1] + n))
        at += (n + 1) * STRIDE
    windows = np.lib.stride_tricks.sliding_window_view(flat, WIDTH)[::STRIDE]
    wanted = np.concatenate([np.arange(first, first + n) for (first, _), n in zip(rows, counts)])
    return windows[wanted], np.array(starts)


def pooled(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """The strongest response of every filter in each text."""
    cut, starts = chunks(texts)
    responses = net.vectors[cut].reshape(len(cut), -1) @ net.filters
    return np.maximum(np.maximum.reduceat(responses, starts, axis=0) + net.bias, 0)


def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in order, in lists of about ``BLOCK_BYTES``. A longer text comes alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def probabilities(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    scores = [pooled(net, block) @ net.output + net.offset for block in blocks(texts)]
    return 1 / (1 + np.exp(-np.concatenate(scores).astype(np.float64))) if scores else np.zeros(0)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Adam on the log loss, both labels weighing the same. Max-pooling passes a gradient only to the
    chunk that responded most, so only the strongest chunks are looked at again."""
    net, draw = ByteNetwork.random(seed), np.random.default_rng(seed)
    share = labels.mean() if len(labels) else 0.0
    if share in (0.0, 1.0):
        net.output[:] = 0
        return net
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            cut, starts = chunks([texts[i] for i in batch])
            inputs = net.vectors[cut].reshape(len(cut), -1)
            responses = inputs @ net.filters
            ends = np.append(starts[1:], len(cut))
            best = np.array([a + responses[a:b].argmax(0) for a, b in zip(starts, ends)])
            hidden = np.take_along_axis(responses, best, 0) + net.bias
            active = np.maximum(hidden, 0)
            probability = 1 / (1 + np.exp(-(active @ net.output + net.offset)))
            error = ((probability - labels[batch]) * weights[batch] / len(batch)).astype(np.float32)
            back = (error[:, None] * net.output) * (hidden > 0)
            chosen = inputs[best]
            to_inputs = (back[:, :, None] * net.filters.T).reshape(-1, DIMENSIONS)
            to_vectors = np.zeros_like(net.vectors)
            np.add.at(to_vectors, cut[best].reshape(-1), to_inputs)
            gradients = [to_vectors, np.einsum("bfi,bf->if", chosen, back), back.sum(0), active.T @ error]
            step += 1
            net.offset -= rate * float(error.sum())
            for value, gradient, (mean, square) in zip(net.parameters(), gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> ByteNetwork:
    """Trains on at most ``per_label`` texts of each label, ``doc_id`` joining the two tables."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1)")
    sample = labelled_sample(docs, known, "quality", per_label)
    rows = sample.select(F.coalesce("text", F.lit("")).alias("text"), "quality").orderBy("doc_id", "text").collect()
    return train([row["text"].encode() for row in rows], np.array([row["quality"] for row in rows]))


def score_quality(docs: DataFrame, net: ByteNetwork, score: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in the column ``score``."""

    @F.pandas_udf("double")
    def probability(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(probabilities(net, [(text or "").encode() for text in texts]))

    return docs.withColumn(score, probability("text"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document, learned from labelled documents that are not held out."""
    docs = table(spark, source, "documents").select("doc_id", "text", one_in_three(F.col("doc_id")).alias("held_out"))
    labels = table(spark, source, "labels").filter(~one_in_three(F.col("doc_id")))
    net = fit_quality(docs, labels)
    scored = score_quality(docs, net).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
