"""Reject texts by measured rules whose cut-offs keep false rejections within a stated risk.

Five shares are measured in every text: symbols, repeated passages, repeated lines, capitals and
long words. For each language and share, labelled good texts choose the cut-off. Starting where
nothing is rejected, the cut-off moves down as long as an exact binomial test still shows that at
most ``risk`` of good texts lie beyond it. The error level is divided by the number of languages and
shares tested, so all cut-offs hold at once with probability ``1 - error``. A language with too
few labels to prove anything gets no cut-offs.

Labels are only counted, in bins of a hundredth, so any number of them can be used.

Defined results: a null text has no words, and fails for having fewer than ``MIN_WORDS``; null is a
language of its own; repeated rows are judged alike, and a repeated label counts once for each row;
an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.llm.text import table
from millstone.sources.workspace import materialize

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BINS = 100
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of ``WINDOW`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS``. Splitting bytes knows just the six ASCII white-space characters."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, CAPITALS)),
    )


def _counts(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in parts:
        yield pd.DataFrame([count_text(text) for text in texts], columns=list(COUNTS))


def measures() -> dict[str, Column]:
    """Shares between 0 and 1 from the columns ``COUNTS``; higher is worse."""
    share = lambda part, whole: F.least(F.coalesce(F.try_divide(part, whole), F.lit(0.0)), F.lit(1.0))
    return {
        "symbols": share(F.col("n_symbols"), F.col("word_chars")),
        "repeats": share(F.col("n_repeat_words"), F.col("n_words")),
        "lines": share(F.col("n_dup_lines"), F.col("n_lines")),
        "capitals": share(F.col("n_capitals"), F.col("word_chars")),
        "long_words": share(F.col("word_chars"), F.col("n_words") * 40),
    }


def at_most(successes: int, trials: int, rate: float) -> float:
    """Probability of so few successes if each trial succeeded with probability ``rate``."""
    if successes >= trials * rate:
        return 1.0
    odds = rate / (1 - rate)
    term = math.exp(
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(trials - successes + 1)
        + successes * math.log(rate) + (trials - successes) * math.log1p(-rate)
    )
    total = 0.0
    for k in range(successes, -1, -1):
        total += term
        if term < total * 1e-12:
            break
        term *= k / ((trials - k + 1) * odds)
    return total


def safe_cutoffs(good: DataFrame, stratum: str, risk: float, error: float) -> DataFrame:
    """One row per value of ``stratum`` with a map ``cutoffs`` from measure to the lowest bin that may
    be rejected. ``good`` holds the counts of texts that must not be rejected."""

    @F.pandas_udf("double")
    def chance(rejected: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([at_most(int(k), int(n), risk) for k, n in zip(rejected, texts)], dtype=float)

    binned = good.select(
        stratum,
        F.explode(F.create_map(*[x for name, value in measures().items() for x in (F.lit(name), F.floor(value * BINS))])).alias(
            "measure", "bin"
        ),
    )
    bins = binned.groupBy(stratum, "measure", "bin").agg(F.count(F.lit(1)).alias("texts"))
    family = Window.partitionBy(stratum, "measure")
    beyond = family.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    upto = family.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    tests = bins.select(stratum, "measure").distinct().count()
    tried = bins.select(
        stratum, "measure", "bin",
        F.coalesce(F.sum("texts").over(beyond), F.lit(0)).alias("rejected"), F.sum("texts").over(family).alias("all"),
    ).withColumn("proven", chance("rejected", "all") <= error / max(tests, 1))
    return (
        tried.withColumn("proven", F.every("proven").over(upto))
        .filter("proven")
        .groupBy(stratum, "measure")
        .agg((F.min("bin") + 1).alias("cutoff"))
        .groupBy(stratum)
        .agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))
    )


def apply_rules(
    docs: DataFrame, good: DataFrame, stratum: str = "lang", risk: float = 0.01, error: float = 0.05
) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, the ``broken`` rules and ``kept`` of every document.
    ``good`` names documents known to be good by ``doc_id``; at most ``risk`` of such texts of a
    stratum lie beyond each cut-off."""
    counts = F.pandas_udf(_counts, ", ".join(f"{name} long" for name in COUNTS))
    counted = materialize(docs.select("doc_id", stratum, counts("text").alias("counts")).select("doc_id", stratum, "counts.*"))
    cutoffs = safe_cutoffs(counted.join(good.select("doc_id"), "doc_id"), stratum, risk, error)
    broken = F.array_compact(
        F.array(
            *[F.when(F.floor(value * BINS) >= F.try_element_at("cutoffs", F.lit(name)), F.lit(name)) for name, value in measures().items()]
        )
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    matched = counted.join(
        cutoffs.withColumnRenamed(stratum, "_stratum"), F.col(stratum).eqNullSafe(F.col("_stratum")), "left"
    )
    return matched.select("doc_id", *COUNTS, failed.alias("base_failed"), broken.alias("broken")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken") == 0)
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Counts of every document and whether the rules keep it."""
    good = table(spark, source, "labels").filter("quality = 1")
    judged = apply_rules(table(spark, source, "documents"), good)
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "broken")
