"""Score the toxicity of texts with a classifier that is kept from judging groups of people.

A text is the words it holds, and a word is itself and its beginnings of four letters or more, hashed
to ``PLACES`` places. Places that go with one label far more often than chance explains are features,
and logistic regression weighs them by their share among the text's words. So a word has one weight
whatever the text, and a text's score is a mean over all its words.

Toxic texts often name groups of people, and a plain classifier then takes the names for toxic. So
each labelled sentence that names a group is also read with every other term of the same kind in its
place (``IDENTITY_TERMS``), plain words like "people" among them. Training adds a penalty on the
square of the change in score. As a swap changes one word, all sentences together come to one weight
per pair of terms.

At most ``per_label`` texts of each label are learned from. They leave the tasks as features only, and
the driver fits the model. Scoring needs no shuffle.

Defined results: a null text is empty, and a text without letters has the score of an average word.
Texts of any length are read whole. Without labels of both kinds every text scores 0.5. Repeated rows
score alike; extra columns are kept; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.sampling import labelled_sample
from millstone.llm.text import one_in_three, table
from millstone.sources.workspace import materialize

#: Terms that may stand for one another without changing how toxic a sentence is.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "gays", "lesbians", "transgender", "immigrants", "refugees", "foreigners"),
    ("person", "woman", "man", "girl", "boy", "gay", "lesbian", "immigrant", "refugee", "foreigner"),
    ("believers", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("believer", "christian", "muslim", "jew", "hindu", "buddhist", "atheist"),
    ("local", "black", "white", "asian", "african", "european", "american", "arab", "jewish", "disabled"),
)
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
BITS = 18
PLACES = 1 << BITS
SHORTEST, LONGEST = 4, 8
#: Of the statistic that compares how often a place occurs under the two labels; chance exceeds it once in 600.
EVIDENCE = 10.0
#: Texts are weighed as if they had so many words more, so that short ones need more than one hint.
EXTRA_WORDS = 20
SCALE = 50.0


def places(word: str) -> np.ndarray:
    """Where the word and its beginnings are counted."""
    parts = [f"{word} ", *(word[:n] for n in range(SHORTEST, min(len(word), LONGEST + 1)))]
    return np.unique([zlib.crc32(part.encode()) >> (32 - BITS) for part in parts])


class PlacesOf(dict):
    """``places`` of every word seen, forgotten when there are too many."""

    def __missing__(self, word: str) -> np.ndarray:
        if len(self) > 300_000:
            self.clear()
        found = self[word] = places(word)
        return found


@dataclass
class ToxicityModel:
    """``weights`` of the places, and the ``offset`` of a text without features."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(PLACES, np.float32))
    offset: float = 0.0


class WordWeights(dict):
    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        weight = self[word] = float(self.model.weights[places(word)].sum())
        return weight


def toxicity(model: ToxicityModel, weights: WordWeights, text: str) -> float:
    total, n = 0.0, 0
    for word in WORD.finditer(text.lower()):
        total += weights[word[0]]
        n += 1
    logit = model.offset + SCALE * total / (n + EXTRA_WORDS)
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, logit))))


def _count_places(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of each label a place occurs; place -1 counts the texts."""
    known, counts, texts = PlacesOf(), np.zeros((2, PLACES), np.int64), np.zeros(2, np.int64)
    for part in parts:
        for text, toxic in zip(part["text"], part["toxic"]):
            found = [known[word] for word in {m[0] for m in WORD.finditer(text.lower())}]
            if found:
                counts[toxic, np.unique(np.concatenate(found))] += 1
            texts[toxic] += 1
    seen = np.flatnonzero(counts.any(0))
    yield pd.DataFrame(
        {"place": np.append(seen, -1), "clean": np.append(counts[0, seen], texts[0]), "toxic": np.append(counts[1, seen], texts[1])}
    )


def prior_weights(counts: pd.DataFrame) -> np.ndarray:
    """The log of how much more often a place occurs in toxic texts; 0 where chance may explain it."""
    prior = np.zeros(PLACES, np.float32)
    clean_texts, toxic_texts = counts.loc[counts["place"] == -1, ["clean", "toxic"]].sum()
    counts = counts[counts["place"] >= 0]
    if not clean_texts or not toxic_texts:
        return prior
    observed = np.array([counts["toxic"], toxic_texts - counts["toxic"], counts["clean"], clean_texts - counts["clean"]], float)
    share = (observed[0] + observed[2]) / (clean_texts + toxic_texts)
    expected = np.array([share * toxic_texts, (1 - share) * toxic_texts, share * clean_texts, (1 - share) * clean_texts])
    evidence = 2 * (observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))).sum(0)
    ratio = np.log((observed[0] + 1) / (toxic_texts + 2)) - np.log((observed[2] + 1) / (clean_texts + 2))
    chosen = evidence >= EVIDENCE
    prior[counts["place"].to_numpy()[chosen]] = ratio[chosen]
    return prior


def _examples(parts: Iterable[pd.DataFrame], prior: np.ndarray, terms: frozenset[str]) -> Iterator[pd.DataFrame]:
    """The features of every text with their values, and what the terms in its sentences weigh."""
    known = PlacesOf()
    for part in parts:
        rows = []
        for doc_id, text, toxic in zip(part["doc_id"], part["text"], part["toxic"]):
            words, text = Counter(), text.lower()
            named: Counter[str] = Counter()
            for sentence in SENTENCE.finditer(text):
                some = WORD.findall(sentence[0])
                words.update(some)
                for term in terms.intersection(some):
                    named[term] += some.count(term) * (SCALE / (len(some) + EXTRA_WORDS)) ** 2
            values: Counter[int] = Counter()
            for word, n in words.items():
                for place in known[word][prior[known[word]] != 0].tolist():
                    values[place] += n
            scale = SCALE / (words.total() + EXTRA_WORDS)
            found = sorted(values)
            rows.append((doc_id, toxic, found, [values[place] * scale for place in found], list(named), list(named.values())))
        yield pd.DataFrame(rows, columns=["doc_id", "toxic", "places", "values", "terms", "squares"])


def train(
    examples: pd.DataFrame,
    prior: np.ndarray,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    strength: float = 1.0,
    epochs: int = 8,
    rate: float = 0.03,
) -> ToxicityModel:
    """Gradient steps of adaptive length on the log loss, both labels weighing the same, and on
    ``strength`` times the squared change in score of every swap."""
    model, labels = ToxicityModel(), examples["toxic"].to_numpy()
    share = labels.mean() if len(labels) else 0.0
    if share in (0.0, 1.0):
        return model
    rows = [
        (np.array(at, int), np.array(values) * prior[np.array(at, int)], float(label), 0.5 / (share if label else 1 - share))
        for at, values, label in zip(examples["places"], examples["values"], labels)
    ]
    named: Counter[str] = Counter()
    for terms, squares in zip(examples["terms"], examples["squares"]):
        for term, square in zip(terms, squares):
            named[term] += square
    for term, square in named.items():
        for group in groups:
            for other in group if term in group else ():
                at = np.concatenate([places(term), places(other)])
                signs = np.repeat([1.0, -1.0], [len(places(term)), len(places(other))])
                if other != term and prior[at].any():
                    rows.append((at, signs * prior[at], None, strength * square / (len(group) - 1)))
    weights, squares, offset, offset_squares = np.zeros(PLACES), np.full(PLACES, 1e-6), 0.0, 1e-6
    draw = np.random.default_rng(13)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            at, values, label, importance = rows[i]
            score = float(weights[at] @ values)
            if label is None:
                error = importance * score
            else:
                error = importance * (1 / (1 + math.exp(-max(-50.0, min(50.0, score + offset)))) - label)
                offset_squares += error**2
                offset -= rate * error / math.sqrt(offset_squares)
            slope = error * values
            squares[at] += slope**2
            weights[at] -= rate * slope / np.sqrt(squares[at])
    return ToxicityModel((weights * prior).astype(np.float32), offset)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 6000, **options) -> ToxicityModel:
    """Learns from at most ``per_label`` texts of each label, ``doc_id`` joining the two tables."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    sample = materialize(
        labelled_sample(docs, known, "toxic", per_label).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    )
    counts = sample.select("text", "toxic").mapInPandas(_count_places, "place int, clean long, toxic long")
    prior = prior_weights(counts.groupBy("place").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    terms = frozenset(term for group in options.get("groups", IDENTITY_TERMS) for term in group)
    kind = docs.schema["doc_id"].dataType.simpleString()
    examples = sample.mapInPandas(
        lambda parts: _examples(parts, prior, terms),
        f"doc_id {kind}, toxic int, places array<int>, values array<double>, terms array<string>, squares array<double>",
    )
    return train(examples.orderBy("doc_id", "toxic", "places").toPandas(), prior, **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic in the column ``score``."""

    @F.pandas_udf("double")
    def probability(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = WordWeights(model)
        for texts in parts:
            yield pd.Series([toxicity(model, weights, text or "") for text in texts], dtype=float)

    return docs.withColumn(score, probability("text"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    docs = table(spark, source, "documents").select("doc_id", "text", one_in_three(F.col("doc_id")).alias("held_out"))
    labels = table(spark, source, "labels").filter(~one_in_three(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
