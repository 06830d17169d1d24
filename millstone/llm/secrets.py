"""Find credentials in texts and tell live-looking ones from widely copied examples.

Patterns find candidates. How many distinct owners hold the same value, over the whole corpus, then
decides: a value that many of them share is an example from some manual; any other looks live, in
however many documents of its owners it is. Copies of a text count once, for one owner. Besides the candidates of the fixed patterns, long
mixed tokens of any form count as found where their value looks live.

Positions are code points, ends exclusive. Values are compared by hash, which is all that leaves
the scan of the texts. Frequent values are counted in two steps with partial sums, so none needs
a task of its own.

Defined results: a null text is empty; a text without candidates has no spans and keeps its row;
rows that share a document id keep their own spans; extra columns are passed on by
``redacted_documents`` and ignored otherwise. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.text import table
from millstone.sources.workspace import materialize

ASSIGNMENT = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
#: Kinds in the order in which spans that start together are listed. The last is the open-ended
#: one: long tokens with a digit, a small and a capital letter.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}",
}
KINDS = list(PATTERNS)
OPEN_KIND = KINDS.index("opaque")
MIN_VALUE_LENGTH = 6
#: So many owners make a value an example, or this share of all owners where that is less; never one alone.
MANY, SHARE = 10, 0.2
BLOCK = 256


def _running_totals(lengths: Column) -> Column:
    """Running totals of an array, block by block so that long arrays cost little more than linear time."""
    last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
    none = F.array().cast("array<int>")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
        lambda i: F.aggregate(
            F.slice(lengths, i * BLOCK + 1, F.lit(BLOCK)), none, lambda done, x: F.concat(done, F.array(last(done) + x))
        ),
    )
    return F.aggregate(
        blocks, none, lambda done, block: F.concat(done, F.transform(block, lambda x: x + last(done)))
    )


def _matches(text: Column, kind: str) -> Column:
    return F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))


def _credential(match: Column, kind: str) -> Column:
    """What a match keeps secret: in an assignment the value alone, however it is named."""
    return F.regexp_extract(match, ASSIGNMENT, 1) if kind == "assign" else match


def _spans(text: Column, values: Column, kind: str) -> Column:
    """``start, kind, end, value`` of every match. The text between matches gives their places."""
    gaps = F.split(text, PATTERNS[kind], -1)
    steps = F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0)))
    spans = F.zip_with(
        _running_totals(steps),
        values,
        lambda end, value: F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            F.xxhash64(_credential(value, kind)).alias("value"),
            value.alias("match"),
        ),
    )
    whole = F.filter(spans, lambda s: s["match"].isNotNull())
    if kind == "assign":
        whole = F.filter(whole, lambda s: F.length(_credential(s["match"], kind)) >= MIN_VALUE_LENGTH)
    kept = F.transform(whole, lambda s: s.dropFields("match"))
    return F.when(F.size(values) > 0, kept).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint>>"))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, source, copy, spans`` of every document, spans by start and then kind. Copies of a text
    have the same ``copy``."""
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("*", *[_matches(F.col("text"), kind).alias(kind) for kind in KINDS])
    spans = F.concat(*[_spans(F.col("text"), F.col(kind), kind) for kind in KINDS])
    return found.select("doc_id", "source", F.xxhash64("text").alias("copy"), F.array_sort(spans).alias("spans"))


def value_ownership(found: DataFrame) -> DataFrame:
    """``value, owners``: how many distinct sources hold each candidate value, each text for one of them."""
    return (
        found.select("source", "copy", F.explode("spans.value").alias("value"))
        .groupBy("value", "copy")
        .agg(F.min("source").alias("owner"))
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("owners"))
    )


def live_values(found: DataFrame, many: int = MANY, share: float = SHARE) -> DataFrame:
    """``doc_id, live``: the values in each document that are no examples."""
    least = max(2, min(many, math.ceil(share * found.select("source").distinct().count())))
    examples = value_ownership(found).filter(F.col("owners") >= least)
    uses = found.select("doc_id", F.explode("spans.value").alias("value"))
    return uses.join(examples, "value", "left_anti").groupBy("doc_id").agg(F.collect_set("value").alias("live"))


def secret_spans(docs: DataFrame, **limits) -> DataFrame:
    """``doc_id, spans`` of every document; each span has ``start, kind, end, value, live``. The
    open-ended kind is listed only where it looks live and touches no other span."""
    found = materialize(candidate_spans(docs))
    live = live_values(found, **limits).withColumnRenamed("doc_id", "_id")
    judged = found.join(live, found["doc_id"].eqNullSafe(live["_id"]), "left").withColumn(
        "spans",
        F.transform(
            "spans", lambda s: s.withField("live", F.coalesce(F.array_contains("live", s["value"]), F.lit(False)))
        ),
    )
    fixed = F.filter("spans", lambda s: s["kind"] != OPEN_KIND)
    alone = lambda s: ~F.exists("fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
    return judged.withColumn("fixed", fixed).select(
        "doc_id", F.filter("spans", lambda s: (s["kind"] != OPEN_KIND) | (s["live"] & alone(s))).alias("spans")
    )


def redacted_documents(docs: DataFrame, mask: str = "<secret>", **limits) -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``mask``; examples stay."""
    live = live_values(materialize(candidate_spans(docs)), **limits).select(F.col("doc_id").alias("_id"), F.col("live").alias("_live"))
    out = docs.join(live, docs["doc_id"].eqNullSafe(live["_id"]), "left").withColumn("_text", docs["text"])
    for kind in KINDS:
        text = F.col("_text")
        values = F.transform(
            _matches(text, kind),
            lambda value: F.when(F.array_contains("_live", F.xxhash64(_credential(value, kind))), F.lit(mask)).otherwise(value),
        )
        pieces = F.zip_with(F.split(text, PATTERNS[kind], -1), values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
        out = out.withColumn("_text", F.when(F.size("_live") > 0, F.array_join(pieces, "")).otherwise(text))
    return out.select(*[F.col("_text").alias("text") if c == "text" else docs[c] for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Spans of credentials per document, with counts by kind, a digest of those that the fixed
    patterns found, and how many look live."""
    found = secret_spans(table(spark, source, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:OPEN_KIND]],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != OPEN_KIND)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
