"""Filter URLs by rules and, where no rule fits, by character language models.

Rules name a host and the start of a path; the longest one that fits decides. The URLs that rules
allow and block also train two Markov models over characters. Each model mixes contexts of two,
one and no characters, leaning on the longer context the more often it was seen and the fewer
different characters followed it. The difference of the two log-likelihoods, divided by the URL's
length, is compared with a threshold that makes the fewest errors, both sides weighing the same, on
a fifth of the ruled URLs that the models have not seen.

Characters outside ``ALPHABET`` count as one, so a model is a table of fixed size however many URLs
train it, and scoring needs no shuffle.

Defined results: a null URL, or one without ``://``, has an empty host and path, fits no rule and
scores 0. Without ruled URLs on both sides every URL scores 0 and is allowed. Repeated rows and
extra columns don't matter; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.llm.text import table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABET = SMALL + "0123456789./-_%~+"
SYMBOLS = len(ALPHABET) + 1
AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, AUTHORITY, 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """``verdict, rule`` of the longest rule that fits the columns ``host`` and ``path``, else null."""
    fitting = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{name}") & F.col("path").startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fitting)
    return fitting


def _codes(address: Column) -> Column:
    """A number below ``SYMBOLS`` for each character; 0 stands for all outside the alphabet."""
    characters = F.filter(F.split(F.translate(address, CAPITALS, SMALL), ""), lambda c: c != "")
    return F.transform(characters, lambda c: F.instr(F.lit(ALPHABET), c).cast("long"))


def _cells(codes: str) -> Column:
    """A number for each character together with the two before it, from the column ``codes``."""
    second, first = (F.slice(F.concat(F.array_repeat(F.lit(0).cast("long"), n), codes), 1, F.size(codes)) for n in (2, 1))
    before = F.zip_with(second, first, lambda a, b: a * SYMBOLS + b)
    return F.zip_with(before, codes, lambda pair, code: pair * SYMBOLS + code)


def _smoothed(by: list[str], shorter: Column) -> Column:
    """Probability of a character after the context ``by``: its share of what followed the context,
    mixed with the ``shorter`` context's estimate in proportion to how many characters followed."""
    context = Window.partitionBy("side", *by)
    seen, kinds = F.sum("n").over(context), F.sum((F.col("n") > 0).cast("long")).over(context)
    return F.when(seen > 0, (F.col("n") + kinds * shorter) / (seen + kinds)).otherwise(shorter)


def log_ratios(ruled: DataFrame) -> DataFrame:
    """One row, ``ratios``: for every two characters and the one after them, the log of its probability
    among allowed URLs less that among blocked ones. ``ruled`` has ``side`` and ``codes``."""
    spark = ruled.sparkSession
    cells = spark.range(SYMBOLS**3).select(
        F.col("id").alias("cell"),
        F.expr(f"id div {SYMBOLS * SYMBOLS}").alias("second"),
        F.expr(f"id div {SYMBOLS} % {SYMBOLS}").alias("first"),
        (F.col("id") % SYMBOLS).alias("next"),
        F.explode(F.array(F.lit("allow"), F.lit("block"))).alias("side"),
    )
    seen = ruled.select("side", F.explode(_cells("codes")).alias("cell")).groupBy("side", "cell").agg(
        F.count(F.lit(1)).alias("n")
    )
    longest = cells.join(seen, ["side", "cell"], "left").fillna(0, ["n"])
    single = longest.groupBy("side", "next").agg(F.sum("n").alias("n"))
    single = single.withColumn("p0", _smoothed([], F.lit(1.0 / SYMBOLS))).drop("n")
    pairs = longest.groupBy("side", "first", "next").agg(F.sum("n").alias("n")).join(single, ["side", "next"])
    pairs = pairs.withColumn("p1", _smoothed(["first"], F.col("p0"))).drop("n", "p0")
    triples = longest.join(pairs, ["side", "first", "next"])
    triples = triples.withColumn("p", _smoothed(["second", "first"], F.col("p1")))
    return (
        triples.groupBy("cell")
        .agg(F.sum(F.when(F.col("side") == "allow", F.log("p")).otherwise(-F.log("p"))).alias("ratio"))
        .agg(F.array_sort(F.collect_list(F.struct("cell", F.round("ratio", 9).alias("ratio")))).alias("cells"))
        .select(F.col("cells.ratio").alias("ratios"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` in place of columns of these names."""
    made = ("host", "path", "rule", "score", "verdict")
    kept = [pages[c] for c in pages.columns if c not in made]
    parts = pages.select(F.struct(*kept).alias("page"), host(pages[url]).alias("host"), path(pages[url]).alias("path"))
    parts = parts.withColumn("fit", longest_rule(rules)).withColumn("codes", _codes(F.concat("host", "path")))
    ruled = parts.filter("fit is not null").select(F.col("fit.verdict").alias("side"), "codes")
    unseen = F.xxhash64("codes") % 5 == 0

    ratios = log_ratios(ruled.filter(~unseen)).first()["ratios"]
    model = F.split(F.lit(" ".join(map(repr, ratios))), " ").cast("array<double>")
    total = F.aggregate(_cells("codes"), F.lit(0.0), lambda done, cell: done + F.get(model, cell.cast("int")))
    score = F.round(total / F.greatest(F.size("codes"), F.lit(1)), 6)
    threshold = _threshold(ruled.filter(unseen).select("side", score.alias("score")))
    verdict = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return parts.withColumn("score", score).select(
        "page.*", "host", "path", "fit.rule", "score", F.coalesce("fit.verdict", verdict).alias("verdict")
    )


def _threshold(scored: DataFrame, step: float = 0.01) -> float:
    """Where the sum of the two error rates is smallest, in the middle between the nearest scores, which
    are told apart in steps; 0 without both sides."""
    bins = scored.groupBy(F.floor(F.col("score") / step).alias("bin")).agg(
        F.count_if(F.col("side") == "allow").alias("allow"), F.count_if(F.col("side") == "block").alias("block")
    )
    below, all_bins = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    errors = bins.select(
        ((F.col("bin") + F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, F.col("bin"))) / 2).alias("bin"),
        F.try_divide(F.coalesce(F.sum("allow").over(below), F.lit(0)), F.sum("allow").over(all_bins)).alias("lost"),
        F.try_divide(F.coalesce(F.sum("block").over(below), F.lit(0)), F.sum("block").over(all_bins)).alias("caught"),
    ).filter("lost is not null and caught is not null")
    best = errors.orderBy(F.col("lost") - F.col("caught"), F.abs("bin"), "bin").first()
    return best["bin"] * step if best else 0.0


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = judge_urls(table(spark, source, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
