"""Jobs over a table of scored test predictions (``model_scores``).

Each job collapses exact re-run repeats and then computes per-model quality, ROC data,
calibration, the voters' prediction matrix, the majority vote and the text report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelml.operators import comparison, evaluation as ev
from panelml.session import new_run_path
from panelml.sources import tables as T

ENTITY = "customer_ID"


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.distinct_scores(T.read_table(spark, data_dir, T.SCORES))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored_rows(spark, data_dir)).select(
        "model_name", "tn", "fp", "fn", "tp", "n")


def _quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.quality_from_confusion(ev.confusion_matrix(scored_rows(spark, data_dir)))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quality(spark, data_dir).select("model_name", "accuracy")


def class0_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quality(spark, data_dir).select("model_name", "precision")


def class0_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quality(spark, data_dir).select("model_name", "recall")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quality(spark, data_dir).select("model_name", "f1")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.per_class_metrics(ev.confusion_matrix(scored_rows(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(scored_rows(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binned_roc_auc(scored_rows(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve_points(scored_rows(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.compare_models(scored_rows(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.calibration_table(scored_rows(spark, data_dir))


def prediction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.prediction_matrix(scored_rows(spark, data_dir), ENTITY)


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.majority_vote(prediction_matrix(spark, data_dir), ENTITY)


def evaluate_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.evaluate_votes(majority_vote(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_agreement(prediction_matrix(spark, data_dir))


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.gains_table(scored_rows(spark, data_dir), ENTITY)


def auc_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.auc_differences(scored_rows(spark, data_dir), ENTITY)


def metrics_report_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Report lines for every model in declared order, then the ensemble's line.

    They are also written as one text file to ``path`` (by default a new one in the work folder);
    an existing path is an error.
    """
    lines = ev.report_lines(compare_models(spark, data_dir), evaluate_ensemble(spark, data_dir))
    report = spark.createDataFrame(lines.collect(), lines.schema)  # one line per model family
    T.write_report(report, path or new_run_path(spark, "metrics-report"))
    return report


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs above
# return; tests compare the Spark jobs with it.
_SCORED = "WITH s AS (SELECT DISTINCT * FROM model_scores WHERE target IN (0, 1))"

CONFUSION_MATRIX_SQL = _SCORED + """
SELECT model_name,
       COUNT(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn,
       COUNT(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
       COUNT(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
       COUNT(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
       COUNT(*) AS n
FROM s GROUP BY model_name
"""

_QUALITY = """
WITH c AS ({confusion}),
r AS (SELECT *,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1
      FROM c),
f AS (SELECT *,
        CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
        CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1c
      FROM r)
SELECT model_name, (tp + tn) / n AS accuracy, p0 AS precision, r0 AS recall,
       ((tn + fp) * f0 + (tp + fn) * f1c) / n AS f1
FROM f
""".format(confusion=CONFUSION_MATRIX_SQL)

MODEL_ACCURACY_SQL = "SELECT model_name, accuracy FROM (" + _QUALITY + ")"
CLASS0_PRECISION_SQL = "SELECT model_name, precision FROM (" + _QUALITY + ")"
CLASS0_RECALL_SQL = "SELECT model_name, recall FROM (" + _QUALITY + ")"
WEIGHTED_F1_SQL = "SELECT model_name, f1 FROM (" + _QUALITY + ")"

ROC_AUC_SQL = _SCORED + """,
b AS (SELECT model_name, CASE WHEN probability IS NOT NULL THEN probability ELSE raw_score END AS score,
             target FROM s),
m AS (SELECT model_name, COUNT(*) FILTER (WHERE target = 1) AS p, COUNT(*) FILTER (WHERE target = 0) AS q
      FROM b GROUP BY model_name),
u AS (SELECT a.model_name,
             SUM(CASE WHEN a.score > z.score THEN 1.0 WHEN a.score = z.score THEN 0.5 ELSE 0.0 END) AS u
      FROM b a JOIN b z ON a.model_name = z.model_name AND a.target = 1 AND z.target = 0
      GROUP BY a.model_name)
SELECT m.model_name, CASE WHEN p > 0 AND q > 0 THEN u.u / (p * q) END AS auc
FROM m LEFT JOIN u ON m.model_name = u.model_name
"""

PREDICTION_MATRIX_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores)
SELECT customer_ID,
       CASE WHEN MIN(target) = MAX(target) THEN MIN(target) END AS target,
       MAX(prediction) FILTER (WHERE model_name = 'GBTClassifier') AS prediction_0,
       MAX(prediction) FILTER (WHERE model_name = 'LinearSVC') AS prediction_1,
       MAX(prediction) FILTER (WHERE model_name = 'LogisticRegression') AS prediction_2,
       MAX(prediction) FILTER (WHERE model_name = 'DecisionTreeClassifier') AS prediction_3,
       MAX(prediction) FILTER (WHERE model_name = 'RandomForestClassifier') AS prediction_4
FROM s GROUP BY customer_ID
"""

MAJORITY_VOTE_SQL = """
WITH m AS ({matrix}),
v AS (SELECT customer_ID, target,
             CAST(prediction_0 + prediction_1 + prediction_2 + prediction_3 + prediction_4 AS INTEGER) AS votes
      FROM m WHERE prediction_0 IS NOT NULL AND prediction_1 IS NOT NULL AND prediction_2 IS NOT NULL
                 AND prediction_3 IS NOT NULL AND prediction_4 IS NOT NULL)
SELECT customer_ID, target, votes, votes / 5.0 AS ensemble_prediction,
       CASE WHEN votes / 5.0 > 0.5 THEN 1.0 ELSE 0.0 END AS final_prediction
FROM v
""".format(matrix=PREDICTION_MATRIX_SQL)

CALIBRATION_TABLE_SQL = _SCORED + """
SELECT model_name, CAST(LEAST(FLOOR(probability * 10), 9) AS INTEGER) AS bin, COUNT(*) AS rows,
       AVG(probability) AS mean_probability, AVG(CASE WHEN target = 1 THEN 1.0 ELSE 0.0 END) AS default_rate
FROM s WHERE probability IS NOT NULL AND NOT isnan(probability) GROUP BY 1, 2
"""

GAINS_TABLE_SQL = _SCORED + """,
r AS (SELECT model_name, target, COUNT(*) OVER (PARTITION BY model_name) AS n,
             ROW_NUMBER() OVER (PARTITION BY model_name
                                ORDER BY COALESCE(probability, raw_score) DESC, customer_ID) AS place
      FROM s),
t AS (SELECT model_name, CAST(10 * (place - 1) // n + 1 AS INTEGER) AS tenth, COUNT(*) AS customers,
             COUNT(*) FILTER (WHERE target = 1) AS defaulters
      FROM r GROUP BY 1, 2)
SELECT model_name, tenth, customers, defaulters,
       SUM(defaulters) OVER (PARTITION BY model_name ORDER BY tenth)
         / NULLIF(SUM(defaulters) OVER (PARTITION BY model_name), 0) AS captured,
       defaulters / customers / NULLIF(SUM(defaulters) OVER (PARTITION BY model_name)
         / SUM(customers) OVER (PARTITION BY model_name), 0) AS lift
FROM t
"""

AUC_DIFFERENCES_SQL = _SCORED + """,
m AS (SELECT DISTINCT model_name FROM model_scores),
pairs AS (SELECT a.model_name AS model_a, b.model_name AS model_b FROM m a JOIN m b ON a.model_name < b.model_name),
c AS (SELECT a.model_name AS model_a, b.model_name AS model_b, a.customer_ID, a.target,
             COALESCE(a.probability, a.raw_score) AS x, COALESCE(b.probability, b.raw_score) AS y
      FROM s a JOIN s b ON a.customer_ID = b.customer_ID AND a.target = b.target AND a.model_name < b.model_name),
placed AS (SELECT c.model_a, c.model_b, c.customer_ID, c.target,
                  AVG(CASE WHEN c.x = o.x THEN 0.5 WHEN (c.x > o.x) = (c.target = 1) THEN 1.0 ELSE 0.0 END) AS u,
                  AVG(CASE WHEN c.y = o.y THEN 0.5 WHEN (c.y > o.y) = (c.target = 1) THEN 1.0 ELSE 0.0 END) AS v
           FROM c LEFT JOIN c o ON c.model_a = o.model_a AND c.model_b = o.model_b AND c.target <> o.target
           GROUP BY 1, 2, 3, 4),
g AS (SELECT model_a, model_b, COUNT(*) AS customers,
             COUNT(*) FILTER (WHERE target = 1) AS p, COUNT(*) FILTER (WHERE target = 0) AS q,
             AVG(u) FILTER (WHERE target = 1) AS auc_a, AVG(v) FILTER (WHERE target = 1) AS auc_b,
             VAR_SAMP(u - v) FILTER (WHERE target = 1) AS vp, VAR_SAMP(u - v) FILTER (WHERE target = 0) AS vq
      FROM placed GROUP BY 1, 2)
SELECT pairs.model_a, pairs.model_b, COALESCE(customers, 0) AS customers,
       CASE WHEN p > 0 AND q > 0 THEN auc_a END AS auc_a, CASE WHEN p > 0 AND q > 0 THEN auc_b END AS auc_b,
       CASE WHEN p > 0 AND q > 0 THEN auc_a - auc_b END AS difference,
       CASE WHEN p > 1 AND q > 1 THEN SQRT(vp / p + vq / q) END AS std_error
FROM pairs LEFT JOIN g ON pairs.model_a = g.model_a AND pairs.model_b = g.model_b
"""
