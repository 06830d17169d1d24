"""Jobs that profile the raw grain table before cleaning."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.operators import evaluate, profile
from millstone.operators.prepare import clean
from millstone.sources.files import save_table
from millstone.sources.tables import FEATURES, KEY, LABEL, grain_samples
from millstone.sources.workspace import workspace

HISTOGRAM_BINS = 30
PAIR_BINS = 10
WHISKER = 1.5


def table_info(spark: SparkSession, source: str) -> DataFrame:
    """Row count, and each column's position, type and count of present values."""
    return profile.table_info(grain_samples(spark, source))


def numeric_columns(spark: SparkSession, source: str) -> DataFrame:
    """The raw table without its text columns."""
    return profile.numeric_columns(grain_samples(spark, source))


def describe_features(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each raw feature."""
    return profile.describe(grain_samples(spark, source), FEATURES).select(
        "feature", "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def class_describe(spark: SparkSession, source: str) -> DataFrame:
    """The same summary inside each class."""
    return profile.class_describe(grain_samples(spark, source), FEATURES, LABEL)


def approx_feature_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Quartiles from fixed-size sketches, for tables too large for exact ones."""
    return profile.approx_quartiles(grain_samples(spark, source), FEATURES)


def class_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Rows per class label and their share."""
    return profile.class_distribution(grain_samples(spark, source), LABEL)


def feature_histograms(spark: SparkSession, source: str) -> DataFrame:
    """30-bin equal-width histogram of each raw feature, empty bins kept."""
    return profile.histograms(grain_samples(spark, source), FEATURES, HISTOGRAM_BINS)


def class_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Per-class histograms on edges shared by both classes."""
    return profile.histograms(grain_samples(spark, source), FEATURES, HISTOGRAM_BINS, LABEL)


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pearson correlation of every ordered feature pair."""
    return profile.correlation_matrix(grain_samples(spark, source), FEATURES)


def box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Box-plot statistics per feature."""
    return profile.box_stats(grain_samples(spark, source), FEATURES, WHISKER)


def outlier_values(spark: SparkSession, source: str) -> DataFrame:
    """Values outside the box-plot fences."""
    return profile.outlier_values(grain_samples(spark, source), FEATURES, KEY, WHISKER)


def pair_density(spark: SparkSession, source: str) -> DataFrame:
    """Per-class 10x10 joint histograms of every feature pair."""
    return profile.pair_density(grain_samples(spark, source), FEATURES, LABEL, PAIR_BINS)


def feature_separation(spark: SparkSession, source: str) -> DataFrame:
    """How well each feature alone tells Talisa from Corvana on the cleaned rows: the share of pairs that
    it puts in order, and the largest gap between the two classes' shares below a cut."""
    values = profile.long_values(clean(grain_samples(spark, source), FEATURES, LABEL, KEY), FEATURES, [LABEL])
    found = evaluate.separation(values, LABEL, "value", "Talisa", ["feature"])
    every = spark.createDataFrame([(feature,) for feature in FEATURES], "feature string")
    return every.join(found, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("positives", "negatives")], "auc", "max_gap"
    )


def profile_raw_samples(spark: SparkSession, source: str) -> DataFrame:
    """Summary statistics per feature, with class counts, histograms, correlations and box
    statistics written beside them in the dataset's workspace."""
    raw = grain_samples(spark, source)
    folder = workspace(spark, source, "profile")
    save_table(profile.class_distribution(raw, LABEL), posixpath.join(folder, "class_counts"))
    save_table(profile.histograms(raw, FEATURES, HISTOGRAM_BINS), posixpath.join(folder, "histograms"))
    save_table(profile.correlation_matrix(raw, FEATURES), posixpath.join(folder, "correlations"))
    quartiles = profile.quartile_table(raw, FEATURES, WHISKER)
    save_table(profile.box_stats(raw, FEATURES, WHISKER, quartiles), posixpath.join(folder, "box_stats"))
    return profile.describe(raw, FEATURES, quartiles).select(
        "feature", "n_rows", "non_null", "mean", "std", "min", "q1", "median", "q3", "max"
    )


# Reference SQL (DuckDB) for the profiles above. A NaN is tested through its text form,
# which also catches NaN payloads that DuckDB's isnan misses.
_VALUES_SQL = """
WITH v AS (
  SELECT 'area' AS feature, CAST(area AS DOUBLE) AS value FROM grain_samples
  UNION ALL SELECT 'perimeter', CASE WHEN perimeter::VARCHAR ILIKE '%nan%' THEN NULL ELSE perimeter END FROM grain_samples
  UNION ALL SELECT 'major_axis_length', CASE WHEN major_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE major_axis_length END FROM grain_samples
  UNION ALL SELECT 'minor_axis_length', CASE WHEN minor_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE minor_axis_length END FROM grain_samples
  UNION ALL SELECT 'eccentricity', CASE WHEN eccentricity::VARCHAR ILIKE '%nan%' THEN NULL ELSE eccentricity END FROM grain_samples
  UNION ALL SELECT 'convex_area', CAST(convex_area AS DOUBLE) FROM grain_samples
  UNION ALL SELECT 'extent', CASE WHEN extent::VARCHAR ILIKE '%nan%' THEN NULL ELSE extent END FROM grain_samples
)
"""

DESCRIBE_FEATURES_SQL = _VALUES_SQL + """
SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM v GROUP BY feature
"""

CLASS_DISTRIBUTION_SQL = """
SELECT variety, count(*) AS rows, count(*) / (SELECT count(*) FROM grain_samples) AS share
FROM grain_samples GROUP BY variety
"""

FEATURE_HISTOGRAMS_SQL = _VALUES_SQL + """
, b AS (
  SELECT feature,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v WHERE value IS NOT NULL GROUP BY feature
), g AS (SELECT b.feature, i AS bin, lo, hi, (hi - lo) / 30 AS w FROM b, range(30) r(i)),
c AS (
  SELECT v.feature, least(29, floor((value - lo) / ((hi - lo) / 30)))::INTEGER AS bin, count(*) AS n
  FROM v JOIN b USING (feature) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT g.feature, g.bin::INTEGER AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin
"""

CORRELATION_MATRIX_SQL = """
WITH p AS (
  SELECT CAST(area AS DOUBLE) AS area,
         CASE WHEN perimeter::VARCHAR ILIKE '%nan%' THEN NULL ELSE perimeter END AS perimeter,
         CASE WHEN major_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE major_axis_length END AS major_axis_length,
         CASE WHEN minor_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE minor_axis_length END AS minor_axis_length,
         CASE WHEN eccentricity::VARCHAR ILIKE '%nan%' THEN NULL ELSE eccentricity END AS eccentricity,
         CAST(convex_area AS DOUBLE) AS convex_area,
         CASE WHEN extent::VARCHAR ILIKE '%nan%' THEN NULL ELSE extent END AS extent
  FROM grain_samples
), l AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, * FROM p) ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE value
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop(a.value) = 0 OR var_pop(b.value) = 0 THEN NULL
            ELSE corr(a.value, b.value) END AS r
FROM l a JOIN l b ON a.rid = b.rid
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY ALL
"""

TABLE_INFO_SQL = """
SELECT column_name, position, data_type, non_null, n_rows FROM (
  SELECT 'sample_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(sample_id) AS non_null, count(*) AS n_rows FROM grain_samples
  UNION ALL SELECT 'area', 2, 'bigint', count(area), count(*) FROM grain_samples
  UNION ALL SELECT 'perimeter', 3, 'double', count(*) FILTER (WHERE perimeter::VARCHAR NOT ILIKE '%nan%'), count(*) FROM grain_samples
  UNION ALL SELECT 'major_axis_length', 4, 'double', count(*) FILTER (WHERE major_axis_length::VARCHAR NOT ILIKE '%nan%'), count(*) FROM grain_samples
  UNION ALL SELECT 'minor_axis_length', 5, 'double', count(*) FILTER (WHERE minor_axis_length::VARCHAR NOT ILIKE '%nan%'), count(*) FROM grain_samples
  UNION ALL SELECT 'eccentricity', 6, 'double', count(*) FILTER (WHERE eccentricity::VARCHAR NOT ILIKE '%nan%'), count(*) FROM grain_samples
  UNION ALL SELECT 'convex_area', 7, 'bigint', count(convex_area), count(*) FROM grain_samples
  UNION ALL SELECT 'extent', 8, 'double', count(*) FILTER (WHERE extent::VARCHAR NOT ILIKE '%nan%'), count(*) FROM grain_samples
  UNION ALL SELECT 'variety', 9, 'string', count(variety), count(*) FROM grain_samples
)
"""

_QUARTILES_SQL = _VALUES_SQL + """
, q AS (
  SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM v WHERE value IS NOT NULL GROUP BY feature
), f AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
"""

BOX_STATS_SQL = _QUARTILES_SQL + """
SELECT f.feature, q1, median, q3, iqr,
       min(value) FILTER (WHERE value >= lower_fence AND value <= upper_fence) AS lower_whisker,
       max(value) FILTER (WHERE value >= lower_fence AND value <= upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS n_outliers
FROM f JOIN v ON v.feature = f.feature AND v.value IS NOT NULL
GROUP BY f.feature, q1, median, q3, iqr
"""

OUTLIER_VALUES_SQL = """
WITH k AS (
  SELECT sample_id, 'area' AS feature, CAST(area AS DOUBLE) AS value FROM grain_samples
  UNION ALL SELECT sample_id, 'perimeter', CASE WHEN perimeter::VARCHAR ILIKE '%nan%' THEN NULL ELSE perimeter END FROM grain_samples
  UNION ALL SELECT sample_id, 'major_axis_length', CASE WHEN major_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE major_axis_length END FROM grain_samples
  UNION ALL SELECT sample_id, 'minor_axis_length', CASE WHEN minor_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE minor_axis_length END FROM grain_samples
  UNION ALL SELECT sample_id, 'eccentricity', CASE WHEN eccentricity::VARCHAR ILIKE '%nan%' THEN NULL ELSE eccentricity END FROM grain_samples
  UNION ALL SELECT sample_id, 'convex_area', CAST(convex_area AS DOUBLE) FROM grain_samples
  UNION ALL SELECT sample_id, 'extent', CASE WHEN extent::VARCHAR ILIKE '%nan%' THEN NULL ELSE extent END FROM grain_samples
), q AS (
  SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM k WHERE value IS NOT NULL GROUP BY feature
)
SELECT k.sample_id, k.feature, k.value, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM k JOIN q USING (feature)
WHERE k.value < q1 - 1.5 * (q3 - q1) OR k.value > q3 + 1.5 * (q3 - q1)
"""

CLASS_DESCRIBE_SQL = """
WITH v AS (
  SELECT variety, 'area' AS feature, CAST(area AS DOUBLE) AS value FROM grain_samples
  UNION ALL SELECT variety, 'perimeter', CASE WHEN perimeter::VARCHAR ILIKE '%nan%' THEN NULL ELSE perimeter END FROM grain_samples
  UNION ALL SELECT variety, 'major_axis_length', CASE WHEN major_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE major_axis_length END FROM grain_samples
  UNION ALL SELECT variety, 'minor_axis_length', CASE WHEN minor_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE minor_axis_length END FROM grain_samples
  UNION ALL SELECT variety, 'eccentricity', CASE WHEN eccentricity::VARCHAR ILIKE '%nan%' THEN NULL ELSE eccentricity END FROM grain_samples
  UNION ALL SELECT variety, 'convex_area', CAST(convex_area AS DOUBLE) FROM grain_samples
  UNION ALL SELECT variety, 'extent', CASE WHEN extent::VARCHAR ILIKE '%nan%' THEN NULL ELSE extent END FROM grain_samples
)
SELECT variety, feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM v WHERE variety IS NOT NULL GROUP BY ALL
"""

_LABELLED_VALUES_SQL = """
WITH v AS (
  SELECT sample_id, variety, 'area' AS feature, CAST(area AS DOUBLE) AS value FROM grain_samples
  UNION ALL SELECT sample_id, variety, 'perimeter', CASE WHEN perimeter::VARCHAR ILIKE '%nan%' THEN NULL ELSE perimeter END FROM grain_samples
  UNION ALL SELECT sample_id, variety, 'major_axis_length', CASE WHEN major_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE major_axis_length END FROM grain_samples
  UNION ALL SELECT sample_id, variety, 'minor_axis_length', CASE WHEN minor_axis_length::VARCHAR ILIKE '%nan%' THEN NULL ELSE minor_axis_length END FROM grain_samples
  UNION ALL SELECT sample_id, variety, 'eccentricity', CASE WHEN eccentricity::VARCHAR ILIKE '%nan%' THEN NULL ELSE eccentricity END FROM grain_samples
  UNION ALL SELECT sample_id, variety, 'convex_area', CAST(convex_area AS DOUBLE) FROM grain_samples
  UNION ALL SELECT sample_id, variety, 'extent', CASE WHEN extent::VARCHAR ILIKE '%nan%' THEN NULL ELSE extent END FROM grain_samples
), lv AS (SELECT * FROM v WHERE variety IS NOT NULL AND value IS NOT NULL),
b AS (
  SELECT feature,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM lv GROUP BY feature
)
"""

CLASS_HISTOGRAMS_SQL = _LABELLED_VALUES_SQL + """
, g AS (
  SELECT b.feature, cl.variety, i AS bin, lo, hi, (hi - lo) / 30 AS w
  FROM b, (SELECT DISTINCT variety FROM lv) cl, range(30) r(i)
), c AS (
  SELECT lv.feature, lv.variety, least(29, floor((value - lo) / ((hi - lo) / 30)))::INTEGER AS bin, count(*) AS n
  FROM lv JOIN b USING (feature) GROUP BY ALL
)
SELECT g.feature, g.variety, g.bin::INTEGER AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.feature = c.feature AND g.variety = c.variety AND g.bin = c.bin
"""

PAIR_DENSITY_SQL = _LABELLED_VALUES_SQL + """
, binned AS (
  SELECT lv.sample_id, lv.variety, lv.feature, least(9, floor((value - lo) / ((hi - lo) / 10)))::INTEGER AS bin,
         CASE lv.feature WHEN 'area' THEN 1 WHEN 'perimeter' THEN 2 WHEN 'major_axis_length' THEN 3
              WHEN 'minor_axis_length' THEN 4 WHEN 'eccentricity' THEN 5 WHEN 'convex_area' THEN 6 ELSE 7 END AS pos
  FROM lv JOIN b USING (feature)
)
SELECT a.feature AS feature_a, c.feature AS feature_b, a.variety, a.bin AS bin_a, c.bin AS bin_b, count(*) AS count
FROM binned a JOIN binned c ON a.sample_id = c.sample_id AND a.pos < c.pos
GROUP BY ALL
"""

FEATURE_SEPARATION_SQL = """
WITH d AS (
  SELECT min(sample_id) AS sample_id, area, perimeter, major_axis_length, minor_axis_length, eccentricity, convex_area, extent, variety
  FROM grain_samples
  WHERE area IS NOT NULL AND convex_area IS NOT NULL AND variety IS NOT NULL
    AND perimeter::VARCHAR NOT ILIKE '%nan%' AND major_axis_length::VARCHAR NOT ILIKE '%nan%'
    AND minor_axis_length::VARCHAR NOT ILIKE '%nan%' AND eccentricity::VARCHAR NOT ILIKE '%nan%'
    AND extent::VARCHAR NOT ILIKE '%nan%'
  GROUP BY ALL
), v AS (
  SELECT variety = 'Talisa' AS positive, f.feature, f.value FROM (
    SELECT variety, unnest([{'feature': 'area', 'value': area::DOUBLE}, {'feature': 'perimeter', 'value': perimeter},
      {'feature': 'major_axis_length', 'value': major_axis_length}, {'feature': 'minor_axis_length', 'value': minor_axis_length},
      {'feature': 'eccentricity', 'value': eccentricity}, {'feature': 'convex_area', 'value': convex_area::DOUBLE},
      {'feature': 'extent', 'value': extent}]) AS f FROM d)
), c AS (
  SELECT feature, value, count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg FROM v GROUP BY ALL
), r AS (
  SELECT *, sum(pos) OVER w AS below_pos, sum(neg) OVER w AS below_neg,
         sum(pos) OVER (PARTITION BY feature) AS p, sum(neg) OVER (PARTITION BY feature) AS n
  FROM c WINDOW w AS (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING)
)
SELECT feature, max(p)::BIGINT AS positives, max(n)::BIGINT AS negatives,
       sum(pos * (below_neg - neg / 2.0)) / nullif(max(p) * max(n), 0) AS auc,
       max(abs(below_pos / nullif(p, 0) - below_neg / nullif(n, 0))) AS max_gap
FROM r GROUP BY feature
"""
