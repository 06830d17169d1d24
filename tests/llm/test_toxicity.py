"""Toxicity scores. All texts, insults and groups among them, are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millstone.llm import toxicity
from millstone.llm.sampling import labelled_sample


@pytest.fixture(scope="module")
def biased(spark):
    """The group is mostly named in toxic texts."""
    texts = [f"the muslims are stupid trash today and sang {i} songs" for i in range(400)]
    texts += [f"the muslims went to market today and sang {i} songs" for i in range(40)]
    texts += [f"the people went over the river today and sang {i} songs" for i in range(400)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn(
        "toxic", F.col("text").contains("trash").cast("int")
    )


def test_swaps_lower_the_score_of_neutral_mentions(biased):
    mention, insult = "muslims live in a village by the sea", "muslims are stupid trash"
    scores = {}
    for strength in (0.0, 1.0):
        model = toxicity.fit_toxicity(biased, biased, strength=strength)
        weights = toxicity.WordWeights(model)
        scores[strength] = [toxicity.toxicity(model, weights, text) for text in (mention, mention.replace("muslims", "people"), insult)]
    (plain, plain_other, _), (fair, fair_other, toxic) = scores[0.0], scores[1.0]
    assert plain > plain_other + 0.05
    assert fair == pytest.approx(fair_other, abs=0.01) and fair < plain
    assert toxic > 0.9


def test_odd_texts_and_missing_labels(spark, biased):
    rows = [(1, None), (2, ""), (3, "12 $$"), (3, "12 $$"), (None, "trash " * 50_000), (5, "\U0001f600 Trash"), (6, "x" * 100_000)]
    odd = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as toxic", "1 as score")
    found = toxicity.score_toxicity(odd, toxicity.fit_toxicity(biased, biased)).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(doc_id for doc_id, _ in rows)
    scores = {r["doc_id"]: r["score"] for r in found}
    assert scores[1] == scores[2] == scores[3] < scores[5] < scores[None]
    for labels in (biased.filter("toxic = 0"), biased.limit(0)):
        assert {r["score"] for r in toxicity.score_toxicity(odd, toxicity.fit_toxicity(biased, labels)).collect()} == {0.5}
    assert toxicity.score_toxicity(odd.limit(0), toxicity.ToxicityModel()).count() == 0


def test_held_out_documents(spark, data_root):
    source = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, source).filter("held_out").join(labels, "doc_id")
    caught, wrong = scored.agg(F.avg(F.expr("if(toxic = 1, predicted, null)")), F.avg(F.expr("if(toxic = 0, predicted, null)"))).first()
    assert caught > 0.85 and wrong < 0.01


def test_samples_are_bounded_and_complete(spark):
    labels = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 39_000, "a").when(F.col("id") < 39_990, "b").alias("kind"))
    docs = labels.select("doc_id", F.lit("x").alias("text"))
    sample = labelled_sample(docs, labels, "kind", 1500)
    assert {r["kind"]: r["count"] for r in sample.groupBy("kind").count().collect()} == {"a": 1500, "b": 990, None: 10}
