"""Jobs that clean, encode, split and scale the grain table.

Each job takes the Spark session and the folder holding the input tables and returns a
DataFrame; jobs that persist results write them under the dataset's workspace.
"""

from __future__ import annotations

import posixpath
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.functions.columns import present_value
from millstone.operators import cleaning, features, splitting
from millstone.operators.prepare import Prepared, clean, prepare
from millstone.operators.profile import cleaning_report
from millstone.sources import files
from millstone.sources.tables import FEATURES, KEY, LABEL, grain_samples
from millstone.sources.workspace import input_fingerprint, materialize, path_has_data, workspace

TEST_SIZE = 0.2
SPLIT_SEED = 10
FOLD_SEED = 10
FOLDS = 5
SAMPLE_SEED = 0


def cleaned_samples(spark: SparkSession, source: str) -> DataFrame:
    return clean(grain_samples(spark, source), FEATURES, LABEL, KEY)


def drop_incomplete_samples(spark: SparkSession, source: str) -> DataFrame:
    """Labelled rows with every feature and the label present (not NULL, not NaN)."""
    return cleaning.drop_missing(grain_samples(spark, source), [*FEATURES, LABEL])


def impossible_measurement() -> Column:
    """True where a present value contradicts what it measures."""
    value = {name: present_value(name) for name in FEATURES}
    eccentricity = value["eccentricity"]
    tests = [value[name] <= 0 for name in FEATURES if name != "eccentricity"] + [
        (eccentricity < 0) | (eccentricity >= 1),
        value["extent"] > 1,
        value["minor_axis_length"] > value["major_axis_length"],
        value["convex_area"] < value["area"],
    ]
    return reduce(or_, [F.coalesce(test, F.lit(False)) for test in tests])


def quarantine_raw_samples(spark: SparkSession, source: str) -> DataFrame:
    """Rows not to train on, with the reasons. They are written in full to the ``quarantine`` table, the
    others unchanged to the ``clean`` table."""
    raw = grain_samples(spark, source)
    checked = materialize(cleaning.with_reasons(raw, FEATURES, LABEL, KEY, impossible_measurement()))
    folder = workspace(spark, source, "checked")
    files.save_table(checked.where(F.size("reasons") == 0).drop("reasons"), posixpath.join(folder, "clean"))
    quarantine = posixpath.join(folder, "quarantine")
    files.save_table(checked.where(F.size("reasons") > 0), quarantine)
    return spark.read.parquet(quarantine).select(KEY, "reasons")


def drop_duplicate_samples(spark: SparkSession, source: str) -> DataFrame:
    """One row per group of rows equal in all features and the label: the smallest key."""
    return cleaning.drop_duplicates(grain_samples(spark, source), [*FEATURES, LABEL], KEY)


def first_samples(spark: SparkSession, source: str) -> DataFrame:
    """The five raw rows with the smallest keys."""
    return cleaning.first_rows(grain_samples(spark, source), [KEY], 5)


def label_index(spark: SparkSession, source: str) -> DataFrame:
    """The label dictionary: each class name and its index in sorted order."""
    return features.fit_label_index(grain_samples(spark, source), LABEL)


def binarize_label(spark: SparkSession, source: str) -> DataFrame:
    """1 for rows of the positive (second sorted) class, 0 for others, NULL without a label."""
    raw = grain_samples(spark, source)
    positive = features.positive_label(raw, LABEL)
    return features.binarize_label(raw, LABEL, positive).select(KEY, "is_positive")


def assemble_features(spark: SparkSession, source: str) -> DataFrame:
    """The seven ordered features of each cleaned row as one array."""
    return features.assemble_features(cleaned_samples(spark, source), FEATURES).select(
        KEY, "features", LABEL
    )


def fit_scaler(spark: SparkSession, source: str) -> DataFrame:
    """Mean and population deviation per feature over all cleaned rows."""
    return features.fit_scaler(cleaned_samples(spark, source), FEATURES)


def apply_scaler(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned rows standardised with statistics fitted on all cleaned rows."""
    cleaned = materialize(cleaned_samples(spark, source))
    stats = features.fit_scaler(cleaned, FEATURES)
    return features.apply_scaler(cleaned, stats).select(KEY, *FEATURES, LABEL)


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """80/20 train/test split of the cleaned rows with exact per-class quotas."""
    cleaned = materialize(cleaned_samples(spark, source))
    return splitting.stratified_split(cleaned, LABEL, KEY, TEST_SIZE, SPLIT_SEED).select(
        KEY, LABEL, "split"
    )


def stratified_folds(spark: SparkSession, source: str) -> DataFrame:
    """Five shuffled folds of the cleaned rows that keep each class's share."""
    cleaned = materialize(cleaned_samples(spark, source))
    return splitting.stratified_folds(cleaned, LABEL, KEY, FOLDS, FOLD_SEED).select(KEY, LABEL, "fold")


def prepared_samples(spark: SparkSession, source: str) -> Prepared:
    """The prepared split of the grain table (not written anywhere)."""
    return prepare(grain_samples(spark, source), FEATURES, LABEL, KEY, TEST_SIZE, SPLIT_SEED)


def split_feature_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean and population deviation of each scaled feature per split and class."""
    rows = prepared_samples(spark, source).rows
    long = rows.unpivot([KEY, "split", LABEL], FEATURES, "feature", "value")
    return long.groupBy("split", LABEL, "feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )


def prepared_folder(spark: SparkSession, source: str) -> str:
    return workspace(spark, source, "prepared")


def prepare_training_data(spark: SparkSession, source: str) -> DataFrame:
    """Clean, split and scale the grain table, then persist the splits (partitioned by split),
    the scaler statistics and the label dictionary, and the row-count report."""
    raw = grain_samples(spark, source)
    prepared = prepare(raw, FEATURES, LABEL, KEY, TEST_SIZE, SPLIT_SEED)
    folder = prepared_folder(spark, source)
    files.write_splits(prepared.rows, posixpath.join(folder, "splits"))
    files.save_transforms(prepared.scaler, prepared.labels, posixpath.join(folder, "transforms"))
    written = spark.read.parquet(posixpath.join(folder, "splits"))
    report = cleaning_report(raw, FEATURES, LABEL, KEY, written)
    files.save_table(report.coalesce(1), posixpath.join(folder, "report"))
    return written.select(KEY, "split", *FEATURES, LABEL)


def cleaning_report_job(spark: SparkSession, source: str) -> DataFrame:
    """Row and class counts as loaded, complete, deduplicated, and per split."""
    raw = grain_samples(spark, source)
    prepared = prepare(raw, FEATURES, LABEL, KEY, TEST_SIZE, SPLIT_SEED)
    return cleaning_report(raw, FEATURES, LABEL, KEY, prepared.rows)


def default_request_sample(spark: SparkSession, source: str) -> DataFrame:
    """The five prepared test rows (features only) that an empty scoring request is answered
    with: seeded, so every scorer and every run picks the same rows."""
    rows = prepared_samples(spark, source).rows
    test = rows.where(F.col("split") == "test").select(KEY, *FEATURES)
    return cleaning.sample_rows(test, KEY, 5, SAMPLE_SEED)


def default_sample_path(spark: SparkSession, source: str) -> str:
    key = f"{input_fingerprint(spark, source, 'grain_samples')}-t{TEST_SIZE}-s{SPLIT_SEED}-d{SAMPLE_SEED}"
    return workspace(spark, source, "default_sample", key)


def default_rows_of(spark: SparkSession, source: str) -> list[list[float]]:
    """The five default rows as values (a fixed-size table, collected once per job). They
    are an artifact of preparing this input: stored once per input fingerprint and split
    settings, and read back by every scoring job."""
    path = default_sample_path(spark, source)
    if not path_has_data(spark, path):
        default_request_sample(spark, source).coalesce(1).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path).orderBy(KEY).collect()
    return [[float(r[c]) for c in FEATURES] for r in rows]


# Reference SQL (DuckDB) for the cleaning steps. A NaN is tested through its text form,
# which also catches NaN payloads that DuckDB's isnan misses.
_COMPLETE_SQL = """
SELECT * FROM grain_samples
WHERE area IS NOT NULL AND convex_area IS NOT NULL AND variety IS NOT NULL
  AND perimeter::VARCHAR NOT ILIKE '%nan%' AND major_axis_length::VARCHAR NOT ILIKE '%nan%'
  AND minor_axis_length::VARCHAR NOT ILIKE '%nan%' AND eccentricity::VARCHAR NOT ILIKE '%nan%'
  AND extent::VARCHAR NOT ILIKE '%nan%'
"""

DROP_INCOMPLETE_SAMPLES_SQL = _COMPLETE_SQL

DROP_DUPLICATE_SAMPLES_SQL = """
SELECT arg_min(sample_id, sample_id) AS sample_id, area, perimeter, major_axis_length, minor_axis_length,
       eccentricity, convex_area, extent, variety
FROM grain_samples
GROUP BY area, perimeter, major_axis_length, minor_axis_length, eccentricity, convex_area, extent, variety
"""

FIRST_SAMPLES_SQL = "SELECT * FROM grain_samples ORDER BY sample_id LIMIT 5"

LABEL_INDEX_SQL = """
SELECT variety AS label, CAST(row_number() OVER (ORDER BY variety) - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT variety FROM grain_samples WHERE variety IS NOT NULL)
"""

FIT_SCALER_SQL = """
WITH c AS (""" + _COMPLETE_SQL + """),
d AS (
  SELECT area, perimeter, major_axis_length, minor_axis_length, eccentricity, convex_area, extent
  FROM c GROUP BY area, perimeter, major_axis_length, minor_axis_length, eccentricity, convex_area, extent, variety
), l AS (UNPIVOT d ON COLUMNS(*) INTO NAME feature VALUE value)
SELECT feature, count(*) AS n, avg(value) AS mean,
       CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM l GROUP BY feature
"""

_CLEANED_SQL = """
WITH c AS (""" + _COMPLETE_SQL + """),
cleaned AS (
  SELECT min(sample_id) AS sample_id, area, perimeter, major_axis_length, minor_axis_length,
         eccentricity, convex_area, extent, variety
  FROM c GROUP BY area, perimeter, major_axis_length, minor_axis_length, eccentricity, convex_area, extent, variety
)
"""

# Exact train quotas per class (largest remainder, ties to the earlier label) and the seeded
# rank of each row inside its class.
_SPLIT_SQL = _CLEANED_SQL + """
, counts AS (SELECT variety, count(*) AS n_c FROM cleaned GROUP BY variety),
-- ceil(0.2 * n) in exact integer arithmetic
tot AS (SELECT sum(n_c) AS n, sum(n_c) - (sum(n_c) * 2 + 9) // 10 AS n_train FROM counts),
base AS (
  SELECT variety, n_c, (n_c * n_train) // n AS q, (n_c * n_train) % n AS rem, n_train FROM counts, tot
), ranked_classes AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, variety) AS rk,
         n_train - sum(q) OVER () AS leftover FROM base
), quotas AS (SELECT variety, q + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS quota FROM ranked_classes),
split AS (
  SELECT cleaned.*, CASE WHEN row_number() OVER (PARTITION BY cleaned.variety ORDER BY md5('10:' || sample_id::VARCHAR), sample_id) <= quota
                         THEN 'train' ELSE 'test' END AS split
  FROM cleaned JOIN quotas USING (variety)
)
"""

STRATIFIED_SPLIT_SQL = _SPLIT_SQL + "SELECT sample_id, variety, split FROM split"

STRATIFIED_FOLDS_SQL = _CLEANED_SQL + """
, counts AS (SELECT variety, count(*) AS n_c FROM cleaned GROUP BY variety),
offsets AS (SELECT variety, coalesce(sum(n_c) OVER (ORDER BY variety ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 5 AS off FROM counts)
SELECT sample_id, variety,
       CAST((row_number() OVER (PARTITION BY variety ORDER BY md5('fold-10:' || sample_id::VARCHAR), sample_id) - 1 + off) % 5 AS INTEGER) AS fold
FROM cleaned JOIN offsets USING (variety)
"""

_SCALED_SQL = _SPLIT_SQL + """
, stats AS (
  SELECT avg(area) AS m1, coalesce(nullif(stddev_pop(area), 0), 1) AS s1,
         avg(perimeter) AS m2, coalesce(nullif(stddev_pop(perimeter), 0), 1) AS s2,
         avg(major_axis_length) AS m3, coalesce(nullif(stddev_pop(major_axis_length), 0), 1) AS s3,
         avg(minor_axis_length) AS m4, coalesce(nullif(stddev_pop(minor_axis_length), 0), 1) AS s4,
         avg(eccentricity) AS m5, coalesce(nullif(stddev_pop(eccentricity), 0), 1) AS s5,
         avg(convex_area) AS m6, coalesce(nullif(stddev_pop(convex_area), 0), 1) AS s6,
         avg(extent) AS m7, coalesce(nullif(stddev_pop(extent), 0), 1) AS s7
  FROM split WHERE split = 'train'
), scaled AS (
  SELECT sample_id, split, (area - m1) / s1 AS area, (perimeter - m2) / s2 AS perimeter,
         (major_axis_length - m3) / s3 AS major_axis_length, (minor_axis_length - m4) / s4 AS minor_axis_length,
         (eccentricity - m5) / s5 AS eccentricity, (convex_area - m6) / s6 AS convex_area, (extent - m7) / s7 AS extent,
         variety
  FROM split, stats
)
"""

PREPARE_TRAINING_DATA_SQL = _SCALED_SQL + "SELECT * FROM scaled"

SPLIT_FEATURE_SUMMARY_SQL = _SCALED_SQL + """
, l AS (UNPIVOT scaled ON area, perimeter, major_axis_length, minor_axis_length, eccentricity, convex_area, extent
        INTO NAME feature VALUE value)
SELECT split, variety, feature, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS std FROM l GROUP BY ALL
"""

DEFAULT_REQUEST_SAMPLE_SQL = _SCALED_SQL + """
SELECT sample_id, area, perimeter, major_axis_length, minor_axis_length, eccentricity, convex_area, extent
FROM scaled WHERE split = 'test' ORDER BY md5('0:' || sample_id::VARCHAR), sample_id LIMIT 5
"""

CLEANING_REPORT_SQL = _SPLIT_SQL + """
, stages AS (
  SELECT 'loaded' AS stage, variety FROM grain_samples
  UNION ALL SELECT 'complete', variety FROM c
  UNION ALL SELECT 'deduplicated', variety FROM cleaned
  UNION ALL SELECT split, variety FROM split
)
SELECT stage, count(*) AS rows, count(*) FILTER (WHERE variety = 'Corvana') AS corvana,
       count(*) FILTER (WHERE variety = 'Talisa') AS talisa
FROM stages GROUP BY stage
"""

APPLY_SCALER_SQL = _CLEANED_SQL + """
, stats AS (
  SELECT avg(area) AS m1, coalesce(nullif(stddev_pop(area), 0), 1) AS s1,
         avg(perimeter) AS m2, coalesce(nullif(stddev_pop(perimeter), 0), 1) AS s2,
         avg(major_axis_length) AS m3, coalesce(nullif(stddev_pop(major_axis_length), 0), 1) AS s3,
         avg(minor_axis_length) AS m4, coalesce(nullif(stddev_pop(minor_axis_length), 0), 1) AS s4,
         avg(eccentricity) AS m5, coalesce(nullif(stddev_pop(eccentricity), 0), 1) AS s5,
         avg(convex_area) AS m6, coalesce(nullif(stddev_pop(convex_area), 0), 1) AS s6,
         avg(extent) AS m7, coalesce(nullif(stddev_pop(extent), 0), 1) AS s7
  FROM cleaned
)
SELECT sample_id, (area - m1) / s1 AS area, (perimeter - m2) / s2 AS perimeter,
       (major_axis_length - m3) / s3 AS major_axis_length, (minor_axis_length - m4) / s4 AS minor_axis_length,
       (eccentricity - m5) / s5 AS eccentricity, (convex_area - m6) / s6 AS convex_area, (extent - m7) / s7 AS extent,
       variety
FROM cleaned, stats
"""

BINARIZE_LABEL_SQL = """
SELECT sample_id, CASE WHEN variety IS NULL THEN NULL WHEN variety = (
  SELECT variety FROM (SELECT DISTINCT variety FROM grain_samples WHERE variety IS NOT NULL) ORDER BY variety LIMIT 1 OFFSET 1
) THEN 1 ELSE 0 END AS is_positive
FROM grain_samples
"""

ASSEMBLE_FEATURES_SQL = _CLEANED_SQL + """
SELECT sample_id,
       [area::DOUBLE, perimeter, major_axis_length, minor_axis_length, eccentricity, convex_area::DOUBLE, extent] AS features,
       variety
FROM cleaned
"""
