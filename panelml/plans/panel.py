"""Statement-panel jobs: each reads the tables in ``data_dir`` and returns a DataFrame.

These are the batch entry points a data team schedules: label joins, class filters,
de-duplication, zero-fill, rollups, splits, samples, folds and data profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelml.operators import history
from panelml.operators import profile, rollup, sampling, statements as st
from panelml.sources import tables as T
from panelml.spec import PanelSpec


def _inputs(spark: SparkSession, data_dir: str):
    spec = T.load_spec(spark, data_dir)
    return spec, T.read_table(spark, data_dir, T.STATEMENTS), T.read_table(spark, data_dir, T.LABELS)


def _head(spec: PanelSpec) -> tuple[str, str, str]:
    return spec.entity, spec.row_id, spec.order


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled statements with their feature values as arrays and the 0/1 label."""
    spec, s, lab = _inputs(spark, data_dir)
    j = st.attach_labels(s.select(*spec.statement_columns), lab, spec)
    return st.as_arrays(j, spec, extra=(spec.label,))


def filter_class(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """Labelled statements of one class (the per-class input of splitting and sampling)."""
    spec, s, lab = _inputs(spark, data_dir)
    j = st.attach_labels(s.select(*_head(spec)), lab, spec)
    return st.filter_class(j, spec, value).select(*_head(spec), spec.label)


def zero_fill_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, _ = _inputs(spark, data_dir)
    return profile.zero_fill_statements(s, spec)


def dedupe_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, _ = _inputs(spark, data_dir)
    return st.as_arrays(st.dedupe_statements(s.select(*spec.statement_columns)), spec)


def latest_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, _ = _inputs(spark, data_dir)
    return st.as_arrays(st.latest_statement(s.select(*spec.statement_columns), spec), spec)


def label_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    return st.label_join_coverage(s, lab, spec)


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled customer: label, 907 rollup statistics and 11 last codes."""
    spec, s, lab = _inputs(spark, data_dir)
    return rollup.customer_rollup(s, lab, spec)


def monthly_rollup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each customer at the end of every month, for back-tests."""
    return history.monthly_snapshots(T.read_table(spark, data_dir, T.STATEMENTS), T.load_spec(spark, data_dir))


def customer_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each labelled customer is heading: latest change, distance from the mean, slope."""
    return history.trend_features(T.read_table(spark, data_dir, T.STATEMENTS),
                                  T.read_table(spark, data_dir, T.LABELS), T.load_spec(spark, data_dir))


def customer_rollup_per_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    roll = rollup.customer_rollup(s, lab, spec)
    return rollup.rollup_per_statement(roll, s, spec)


def continuous_rollup_long(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    return rollup.continuous_rollup_long(s, lab, spec)


def categorical_rollup_long(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    return rollup.categorical_rollup_long(s, lab, spec)


def approx_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    return rollup.approx_distinct_categories(s, lab, spec)


def _labelled_keys(spark: SparkSession, data_dir: str):
    spec, s, lab = _inputs(spark, data_dir)
    return spec, st.attach_labels(s.select(*_head(spec)), lab, spec)


def stratified_split_by_customer(spark: SparkSession, data_dir: str, weights=(0.8, 0.2),
                                 seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    spec, j = _labelled_keys(spark, data_dir)
    return sampling.stratified_split(j, spec, weights, seed, unit="entity").select(
        spec.entity, spec.row_id, spec.label, "split")


def stratified_split_by_row(spark: SparkSession, data_dir: str, weights=(0.8, 0.2),
                            seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    spec, j = _labelled_keys(spark, data_dir)
    return sampling.stratified_split(j, spec, weights, seed, unit="row").select(
        spec.entity, spec.row_id, spec.label, "split")


def stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                      seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    spec, j = _labelled_keys(spark, data_dir)
    return sampling.stratified_sample(j, spec, fraction, seed).select(spec.entity, spec.row_id, spec.label)


def sample_and_split(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                     seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    spec, j = _labelled_keys(spark, data_dir)
    return sampling.sample_and_split(j, spec, fraction, (0.8, 0.2), seed).select(
        spec.entity, spec.row_id, spec.label, "split")


def cv_fold_assignment(spark: SparkSession, data_dir: str, k: int = 3,
                       seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    spec, _, lab = _inputs(spark, data_dir)
    s = T.read_table(spark, data_dir, T.STATEMENTS).select(spec.entity).distinct()
    ents = s.join(st.usable_labels(lab, spec), spec.entity, "inner")
    return sampling.assign_folds(ents, spec.entity, k, seed).select(spec.entity, spec.label, "fold")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_null_profile(T.read_table(spark, data_dir, T.STATEMENTS),
                                       T.read_table(spark, data_dir, T.ROLES), T.STATEMENTS)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, _ = _inputs(spark, data_dir)
    return profile.category_value_counts(s, spec)


def statement_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    return profile.statement_count_histogram(s, lab, spec)


def monthly_statement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    return profile.monthly_statement_counts(s, lab, spec)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, _ = _inputs(spark, data_dir)
    return profile.approx_feature_quantiles(s, spec)


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    return profile.default_rate_by_category(rollup.customer_rollup(s, lab, spec), spec)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    roll = rollup.customer_rollup(s, lab, spec)
    return profile.feature_target_correlation(roll, rollup.rollup_feature_names(spec), spec)


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, s, lab = _inputs(spark, data_dir)
    return profile.class_feature_means(rollup.customer_rollup(s, lab, spec), spec)


def prepare_assignment(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                       seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Labelled statements with ``split`` (by customer, 80/20 per class) and ``small``."""
    spec, j = _labelled_keys(spark, data_dir)
    return sampling.dataset_assignment(j, spec, fraction=fraction, seed=seed).select(
        spec.entity, spec.row_id, spec.order, spec.label, "split", "small")




# Reference SQL (DuckDB, over views named after the tables) stating what some of the jobs
# above return; tests compare the Spark jobs with it.
_LABELS = """usable AS (SELECT customer_ID, MIN(target) AS target FROM default_labels
                    WHERE target IN (0, 1) GROUP BY customer_ID HAVING MIN(target) = MAX(target))"""

FILTER_CLASS_SQL = """
WITH """ + _LABELS + """,
st AS (SELECT DISTINCT customer_ID, statement_id, S_2 FROM card_statements)
SELECT st.customer_ID, statement_id, S_2, target FROM st JOIN usable USING (customer_ID) WHERE target = 1
"""

STATEMENT_COUNT_HISTOGRAM_SQL = """
WITH """ + _LABELS + """,
n AS (SELECT customer_ID, COUNT(DISTINCT statement_id) AS statements FROM card_statements GROUP BY customer_ID)
SELECT statements, usable.customer_ID IS NOT NULL AS labelled, COUNT(*) AS customers
FROM n LEFT JOIN usable USING (customer_ID) GROUP BY 1, 2
"""

MONTHLY_STATEMENT_COUNTS_SQL = """
WITH """ + _LABELS + """,
st AS (SELECT DISTINCT customer_ID, statement_id, S_2 FROM card_statements)
SELECT CAST(date_trunc('month', S_2) AS DATE) AS month, COUNT(*) AS statements,
       COUNT(DISTINCT st.customer_ID) AS customers,
       COUNT(DISTINCT CASE WHEN usable.target IS NOT NULL THEN st.customer_ID END) AS labelled_customers,
       COUNT(DISTINCT CASE WHEN usable.target = 1 THEN st.customer_ID END) AS class1_customers
FROM st LEFT JOIN usable USING (customer_ID) GROUP BY 1
"""

CV_FOLD_ASSIGNMENT_SQL = """
WITH """ + _LABELS + """,
c AS (SELECT DISTINCT customer_ID FROM card_statements)
SELECT customer_ID, target,
       CAST(LEAST(FLOOR(('0x' || substr(md5('fold:2024:' || customer_ID), 1, 8))::BIGINT / 4294967296.0 * 3), 2)
            AS INTEGER) AS fold
FROM c JOIN usable USING (customer_ID)
"""

STRATIFIED_SPLIT_BY_CUSTOMER_SQL = """
WITH """ + _LABELS + """,
st AS (SELECT DISTINCT customer_ID, statement_id FROM card_statements)
SELECT customer_ID, statement_id, target,
       CASE WHEN ('0x' || substr(md5('split:2024:' || customer_ID), 1, 8))::BIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM st JOIN usable USING (customer_ID)
"""

LABEL_JOIN_COVERAGE_SQL = """
WITH st AS (SELECT customer_ID, COUNT(DISTINCT statement_id) AS n FROM card_statements GROUP BY customer_ID),
lab AS (SELECT customer_ID, MIN(CASE WHEN target IN (0, 1) THEN target END) AS lo,
               MAX(CASE WHEN target IN (0, 1) THEN target END) AS hi
        FROM default_labels GROUP BY customer_ID),
j AS (SELECT st.customer_ID IS NOT NULL AS has_stmt,
             COALESCE(lo IS NOT NULL AND lo = hi, FALSE) AS usable,
             lab.customer_ID IS NOT NULL AND lo IS NULL AS unusable,
             COALESCE(lo = 1 AND hi = 1, FALSE) AS class1, n
      FROM st FULL OUTER JOIN lab ON st.customer_ID = lab.customer_ID)
SELECT COUNT(*) FILTER (WHERE has_stmt) AS stmt_customers,
       COUNT(*) FILTER (WHERE has_stmt AND usable) AS labelled_customers,
       COUNT(*) FILTER (WHERE has_stmt AND NOT usable) AS unlabelled_customers,
       COUNT(*) FILTER (WHERE NOT has_stmt AND usable) AS label_only_customers,
       COUNT(*) FILTER (WHERE unusable) AS unusable_labels,
       COALESCE(SUM(n) FILTER (WHERE has_stmt AND usable), 0) AS labelled_statements,
       COALESCE(SUM(n) FILTER (WHERE has_stmt AND NOT usable), 0) AS unlabelled_statements,
       COUNT(*) FILTER (WHERE has_stmt AND usable AND class1) AS class1_customers
FROM j
"""
