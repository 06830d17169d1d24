"""Identify the language of texts by sparse logistic regression on character n-grams.

Runs of one to three characters are hashed to ``FEATURES`` places. A text's features are their
shares in the text, weighted down by how many documents hold them. The multinomial model is
trained with follow-the-regularised-leader and an elastic net, which leaves most weights at zero;
a temperature fitted on texts kept back from training makes its probabilities honest.

Document frequencies come from all documents that may be learned from. The model is fitted on the
driver from a bounded sample, then sent to the tasks. As shares are linear, scoring is a sum over
the text's n-grams and needs no shuffle.

Defined results: a null text, or one without any letter, is ``und`` with a score of 0. Texts of any
length are read whole. Without a labelled text everything is ``und``. Repeated rows get the same
answer; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.sampling import labelled_sample
from millstone.llm.text import one_in_three, table

BITS = 14
FEATURES = 1 << BITS
#: Letters and a few numbers that are no digits, such as superscripts and fractions.
LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
PRIMES = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER_OR_NUMBER.finditer(text))


def ngrams(text: str) -> np.ndarray:
    """The hashed places of all runs of one, two and three characters, in small letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    one = codes * PRIMES[0]
    two = one[:-1] + codes[1:] * PRIMES[1]
    three = two[:-1] + codes[2:] * PRIMES[2]
    mixed = np.concatenate([one, two, three])
    mixed ^= mixed >> np.uint32(15)
    mixed *= PRIMES[1]
    return mixed >> np.uint32(32 - BITS)


def _document_frequencies(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, documents = np.zeros(FEATURES, np.int64), 0
    for part in parts:
        for text in part["text"]:
            counts += np.bincount(ngrams(text), minlength=FEATURES) > 0
            documents += 1
    places = np.flatnonzero(counts)
    yield pd.DataFrame({"place": np.append(places, -1), "documents": np.append(counts[places], documents)})


def rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each place, over all of ``texts``."""
    rows = (
        texts.select("text")
        .mapInPandas(_document_frequencies, "place int, documents long")
        .groupBy("place")
        .agg(F.sum("documents"))
        .collect()
    )
    counts = np.zeros(FEATURES + 1)
    for place, documents in rows:
        counts[place] = documents
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)


def train(
    texts: list[str],
    labels: list[str],
    idf: np.ndarray,
    epochs: int = 4,
    rate: float = 0.5,
    l1: float = 1e-4,
    l2: float = 1e-4,
) -> LanguageModel:
    """Follow-the-regularised-leader, one text at a time. Every fifth text is kept back for the
    temperature."""
    names = sorted(set(labels))
    if not names:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    rows = []
    for text, label in zip(texts, labels):
        places, counts = np.unique(ngrams(text), return_counts=True)
        values = counts * idf[places]
        rows.append((places, values / np.linalg.norm(values), names.index(label)))
    kept, learned = rows[::5], [row for i, row in enumerate(rows) if i % 5] or rows
    z, n = np.zeros((FEATURES, len(names))), np.zeros((FEATURES, len(names)))

    def weights(places) -> np.ndarray:
        shrunk = np.sign(z[places]) * l1 - z[places]
        return np.where(np.abs(z[places]) <= l1, 0.0, shrunk / ((1 + np.sqrt(n[places])) / rate + l2))

    draw = np.random.default_rng(7)
    for _ in range(epochs):
        for i in draw.permutation(len(learned)):
            places, values, label = learned[i]
            now = weights(places)
            error = _softmax(values @ now)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n[places] + gradient**2
            z[places] += gradient - (np.sqrt(grown) - np.sqrt(n[places])) / rate * now
            n[places] = grown
    final = weights(slice(None))
    logits = np.array([values @ final[places] for places, values, _ in kept])
    truth = np.array([label for _, _, label in kept])
    choices = np.geomspace(0.02, 5, 60)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in choices]
    return LanguageModel(names, (final * idf[:, None]).astype(np.float32), float(choices[int(np.argmin(losses))]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def identify(model: LanguageModel, idf: np.ndarray, text: str | None) -> tuple[str, float]:
    if not model.languages or not text or not has_letter(text):
        return UNKNOWN, 0.0
    counts = np.bincount(ngrams(text), minlength=FEATURES).astype(np.float32)
    length = float(np.sqrt(np.dot(counts * idf, counts * idf)))
    odds = _softmax((counts @ model.weights).astype(np.float64) / length / model.temperature)
    best = int(odds.argmax())
    return model.languages[best], float(odds[best])


def fit_languages(docs: DataFrame, per_language: int = 800) -> tuple[LanguageModel, np.ndarray]:
    """The model and the inverse document frequencies, from ``text`` and ``lang``. At most
    ``per_language`` texts of each language train the model; all count towards the frequencies."""
    known = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    idf = rarity(known)
    sample = labelled_sample(known, known, "lang", per_language).orderBy("doc_id", "text", "lang").collect()
    sample = [row for row in sample if has_letter(row["text"])]
    return train([row["text"] for row in sample], [row["lang"] for row in sample], idf), idf


def predict_languages(docs: DataFrame, model: LanguageModel, idf: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and the ``score`` of that answer."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.DataFrame([identify(model, idf, text) for text in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predict("text")).select(*kept, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = table(spark, source, "documents").select("doc_id", "text", "lang", one_in_three(F.col("doc_id")).alias("held_out"))
    model, idf = fit_languages(docs.filter(~F.col("held_out")))
    return predict_languages(docs.drop("lang"), model, idf).drop("text")
