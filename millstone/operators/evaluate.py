"""Metrics of binary predictions.

Inputs are prediction tables with an actual label, a predicted label and, for the ranking
metrics, the score of the positive class. Counting metrics are one aggregation pass. Curves
and AUC need cumulative counts over the sorted scores; they sort them into ranges sized by the
data and use the running sums of ``millstone.functions.windows``, so no task holds all distinct
scores of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.functions import windows
from millstone.functions.windows import join_null_safe
from millstone.sources.workspace import materialize


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def binary_metrics(
    pred: DataFrame, actual: str, predicted: str, positive: str, by: Sequence[str] = ()
) -> DataFrame:
    """n, accuracy, precision, recall and F1 for ``positive``; each ratio is 0 on a zero
    denominator. With ``by``: one row per group."""
    is_pos = F.col(actual) == F.lit(positive)
    said_pos = F.col(predicted) == F.lit(positive)
    counts = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(actual) == F.col(predicted)).alias("_ok"),
        F.count_if(is_pos & said_pos).alias("_tp"),
        F.count_if(~is_pos & said_pos).alias("_fp"),
        F.count_if(is_pos & ~said_pos).alias("_fn"),
    )
    tp, fp, fn = F.col("_tp"), F.col("_fp"), F.col("_fn")
    return counts.select(
        *by,
        "n",
        _safe_ratio(F.col("_ok"), F.col("n")).alias("accuracy"),
        _safe_ratio(tp, tp + fp).alias("precision"),
        _safe_ratio(tp, tp + fn).alias("recall"),
        _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def confusion_matrix(pred: DataFrame, actual: str, predicted: str, classes: Sequence[str]) -> DataFrame:
    """Actual-by-predicted counts over the class grid, empty cells as 0."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")
    counts = pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def weighted_metrics(pred: DataFrame, actual: str, predicted: str, classes: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 of each class taken as positive, averaged with the class
    supports as weights. One aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(classes):
        a, p = F.col(actual) == F.lit(c), F.col(predicted) == F.lit(c)
        aggs += [
            F.count_if(a & p).alias(f"tp{i}"),
            F.count_if(~a & p).alias(f"fp{i}"),
            F.count_if(a & ~p).alias(f"fn{i}"),
            F.count_if(a).alias(f"s{i}"),
        ]
    row = pred.agg(*aggs)
    wp = wr = wf = F.lit(0.0)
    total = F.lit(0)
    for i in range(len(classes)):
        tp, fp, fn, s = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}"), F.col(f"s{i}")
        wp = wp + s * _safe_ratio(tp, tp + fp)
        wr = wr + s * _safe_ratio(tp, tp + fn)
        wf = wf + s * _safe_ratio(2 * tp, 2 * tp + fp + fn)
        total = total + s
    return row.select(
        _safe_ratio(wp, total).alias("weighted_precision"),
        _safe_ratio(wr, total).alias("weighted_recall"),
        _safe_ratio(wf, total).alias("weighted_f1"),
    )


def log_loss(pred: DataFrame, actual: str, score: str, positive: str, eps: float = 1e-15) -> DataFrame:
    """Mean of ``-ln q`` with ``q`` the probability given to the true class, clipped to
    ``[eps, 1 - eps]``."""
    q = F.when(F.col(actual) == F.lit(positive), F.col(score)).otherwise(F.lit(1.0) - F.col(score))
    # least/greatest skip NULLs, so a missing score is kept missing explicitly.
    q = F.when(q.isNotNull(), F.least(F.lit(1.0 - eps), F.greatest(F.lit(eps), q)))
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg(-F.log(q)).alias("log_loss"))


def score_counts(pred: DataFrame, actual: str, score: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score of a group: positives and negatives at that score, and the running counts of
    positives and negatives scoring at or above it (``tp`` and ``fp`` at that threshold).

    The counted scores are stored in ranges of about equal size, however scores and groups are spread.
    A large group lies in many ranges, and each task takes the running counts of one."""
    is_pos = F.col(actual) == F.lit(positive)
    per_score = pred.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(is_pos).alias("pos"), F.count_if(~is_pos).alias("neg")
    )
    order = F.col("threshold").desc()
    ranges = materialize(per_score.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()))
    running = {"tp": (F.col("pos"), "sum"), "fp": (F.col("neg"), "sum")}
    return windows.running(ranges, by, F.col("_range"), [order], running).drop("_range")


def _with_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds each group's positives ``P`` and negatives ``N``."""
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return join_null_safe(counts, totals, by) if by else counts.withColumns({c: totals.select(c).scalar() for c in ("P", "N")})


def _auc(by: Sequence[str]) -> tuple[list[Column], list[Column]]:
    """What to sum over a group's scores, and P, N and the AUC from these sums."""
    sums = [
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
        F.sum(F.col("pos") * (F.col("fp") - F.col("neg") / F.lit(2.0))).alias("_above"),
    ]
    p, n = F.col("_p"), F.col("_n")
    # Negatives strictly below a score = N - (negatives at or above it), so
    # sum(pos * (N - fp + neg/2)) = P*N - sum(pos*(fp - neg/2)).
    auc = F.when((p > 0) & (n > 0), (p * n - F.col("_above")) / (p * n))
    return sums, [
        *map(F.col, by),
        F.coalesce(p, F.lit(0)).cast("long").alias("positives"),
        F.coalesce(n, F.lit(0)).cast("long").alias("negatives"),
        auc.alias("auc"),
    ]


def roc_auc(pred: DataFrame, actual: str, score: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """P, N and the exact AUC: the share of (positive, negative) pairs ordered correctly, ties
    counting one half; NULL when either class is absent. With ``by``: one row per group."""
    sums, columns = _auc(by)
    return score_counts(pred, actual, score, positive, by).groupBy(*by).agg(*sums).select(*columns)


def separation(pred: DataFrame, actual: str, score: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """``roc_auc`` with ``max_gap``: the largest difference, over all cuts, between the shares of positives
    and of negatives on one side of the cut; NULL when either class is absent."""
    counts = _with_totals(score_counts(pred, actual, score, positive, by), by)
    sums, columns = _auc(by)
    gap = F.abs(F.try_divide("tp", "P") - F.try_divide("fp", "N"))
    return counts.groupBy(*by).agg(*sums, F.max(gap).alias("max_gap")).select(*columns, "max_gap")


def roc_curve(pred: DataFrame, actual: str, score: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """A (+Infinity, 0, 0) point and one point per distinct score: tp, fp, fpr, tpr. With ``by``: a curve
    for each group."""
    counts = _with_totals(score_counts(pred, actual, score, positive, by), by)
    points = counts.select(*by, "threshold", "tp", "fp", "P", "N")
    start = {"threshold": F.lit(float("inf")), "tp": F.lit(0).cast("long"), "fp": F.lit(0).cast("long")}
    if by:
        top = points.select(*by, "P", "N").distinct().withColumns(start)
    else:
        totals = pred.select(F.count_if(F.col(actual) == F.lit(positive)).alias("P"), F.count_if(F.col(actual) != F.lit(positive)).alias("N"))
        top = totals.withColumns(start)
    return points.unionByName(top).select(
        *by,
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        F.try_divide("fp", "N").alias("fpr"),
        F.try_divide("tp", "P").alias("tpr"),
    )


def pr_curve(pred: DataFrame, actual: str, score: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: tp, fp, precision and recall at that threshold. With ``by``: for each group."""
    counts = _with_totals(score_counts(pred, actual, score, positive, by), by)
    return counts.select(
        *by,
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide("tp", "P").alias("recall"),
    )


def calibration(pred: DataFrame, actual: str, score: str, positive: str, bins: int = 10) -> DataFrame:
    """Reliability table: scores cut into ``bins`` equal bins over [0, 1]; per non-empty bin
    the rows, the mean score and the observed share of the positive class."""
    b = F.when(F.col(score).isNotNull(), F.least(F.lit(bins - 1), F.floor(F.col(score) * F.lit(bins))).cast("int"))
    return pred.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias("mean_predicted"),
        F.avg((F.col(actual) == F.lit(positive)).cast("double")).alias("observed_share"),
    ).withColumn("lower", F.col("bin") / F.lit(float(bins))).withColumn("upper", (F.col("bin") + 1) / F.lit(float(bins)))
