"""The filter audit against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from millstone.llm import interactions

PIECES = ["a", "B", "é", "\U0001f600", " ", "\n", "\x1c", "#", "|", "\v", "zz", "   ", "a word of many letters".replace(" ", "-"), "a word-of-many-letters".replace(" ", "-")]
LONG = [f"{'x' * 20}{middle}{'y' * 20}" for middle in ("one", "two")]


def some_texts(n):
    draw = random.Random(4)
    return ["".join(draw.choices(PIECES + LONG, k=draw.choice([0, 1, 5, 50, 500]))) for _ in range(n)]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))]


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_counts_equal_plain_search(monkeypatch, block):
    monkeypatch.setattr(interactions, "BLOCK_BYTES", block)
    texts = some_texts(300)
    assert interactions.count_texts([t.encode() for t in texts]).tolist() == [plain_counts(t) for t in texts]
    assert interactions.count_texts([]).tolist() == []


def test_words_that_share_a_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(interactions, "MIX", interactions.np.uint64(0))
    texts = some_texts(40)
    assert interactions.count_texts([t.encode() for t in texts]).tolist() == [plain_counts(t) for t in texts]


def failures(docs):
    """Plain version of all five filters."""
    for doc_id, text, _ in docs:
        words, distinct, points, capitals, symbols = plain_counts(text or "")
        first = min((d for d, t, _ in docs if (t or "") == (text or "") and d is not None), default=None)
        yield "".join(
            letter
            for letter, fails in zip(
                "ABCDE", (words < 200, 2 * distinct < words, 50 * capitals > points, symbols > 0, first is not None and doc_id != first)
            )
            if fails
        )


def test_audit_equals_all_orders_played_through(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [*some_texts(40), long, long, long + " #", long.upper(), "again " * 300, None, "", long + " Z"]
    docs = [(i, text, (None, "a", "b")[i % 3]) for i, text in enumerate(texts * 2)] + [(0, texts[0], "a"), (None, long, "b"), (None, "alone", "")]
    labels = [(i, i % 2, i % 3) for i in range(60)] + [(4, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as part", "'x' as failed")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = ({i for i, *values in labels if values[k] == 1} for k in (0, 1))
    expected, removals = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for (doc_id, _, part), failed in zip(docs, failures(docs)):
            part, gone = part or "", False
            for step, letter in enumerate(order, 1):
                row = expected.setdefault((part, order, step), Counter())
                fails = letter in failed
                row["kept"] += not fails and not gone
                row["removed"] += fails and not gone
                row["redundant"] += fails and gone
                row["unique_fails"] += failed == letter
                row["good_lost"] += fails and not gone and doc_id in good
                row["toxic_lost"] += fails and not gone and doc_id in toxic
                removals[part, letter] += fails and not gone
                gone |= fails
    found = interactions.filter_interactions(interactions.failed_filters(frame), marks)
    rows = {(r["part"], r["filter_order"], r["step"]): r for r in found.collect()}
    assert rows.keys() == expected.keys() and len(rows) == 3 * 600
    for (part, order, step), row in rows.items():
        assert {k: row[k] for k in expected[part, order, step]} == dict(expected[part, order, step])
        assert row["shapley"] == removals[part, order[step - 1]]
    assert interactions.filter_interactions(interactions.failed_filters(frame.limit(0)), marks).count() == 0
