"""Spark jobs against their DuckDB reference SQL, on the regular and the irregular tables."""

import math
import os

import duckdb
import pytest

from panelml.plans import panel, scores

CASES = [
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.model_accuracy, scores.MODEL_ACCURACY_SQL),
    (scores.class0_precision, scores.CLASS0_PRECISION_SQL),
    (scores.class0_recall, scores.CLASS0_RECALL_SQL),
    (scores.weighted_f1, scores.WEIGHTED_F1_SQL),
    (scores.roc_auc, scores.ROC_AUC_SQL),
    (scores.prediction_matrix, scores.PREDICTION_MATRIX_SQL),
    (scores.majority_vote, scores.MAJORITY_VOTE_SQL),
    (scores.calibration_table, scores.CALIBRATION_TABLE_SQL),
    (scores.gains_table, scores.GAINS_TABLE_SQL),
    (scores.auc_differences, scores.AUC_DIFFERENCES_SQL),
    (panel.filter_class, panel.FILTER_CLASS_SQL),
    (panel.statement_count_histogram, panel.STATEMENT_COUNT_HISTOGRAM_SQL),
    (panel.monthly_statement_counts, panel.MONTHLY_STATEMENT_COUNTS_SQL),
    (panel.cv_fold_assignment, panel.CV_FOLD_ASSIGNMENT_SQL),
    (panel.label_join_coverage, panel.LABEL_JOIN_COVERAGE_SQL),
    (panel.stratified_split_by_customer, panel.STRATIFIED_SPLIT_BY_CUSTOMER_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(data_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    got = _rows(fn(spark, data_dir).collect())
    want = _rows(_duck(data_dir, sql))
    assert got == want
