"""Jobs that write: their files and tables, and what they do when an input is missing or a path is taken."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelml.plans import delivery, scores, training
from panelml.session import new_run_path
from panelml.sources.tables import write_csv
from panelml.sources.versioned import current_version, write_version, read_current


def test_metrics_report_is_written_once(spark, odd):
    path = new_run_path(spark, "test-report")
    lines = [r.line for r in scores.metrics_report_lines(spark, odd, path).orderBy("line_no").collect()]
    assert [r.value for r in spark.read.text(path).collect()] == lines
    assert lines[-1].startswith("Model: Ensemble Classifier") and "AUC" not in lines[-1]
    with pytest.raises(AnalysisException):
        scores.metrics_report_lines(spark, odd, path)


def test_missing_models_are_an_error(spark, odd):
    # No job saves models for this number of folds.
    with pytest.raises(FileNotFoundError):
        training.run_ensemble(spark, odd, k=97)
    with pytest.raises(FileNotFoundError):
        delivery.score_new_statements(spark, odd, k=97)


def test_readers_see_the_last_complete_version(spark):
    root = new_run_path(spark, "test-table")
    write_version(spark, spark.range(3), root)
    write_version(spark, spark.range(5), root)
    assert current_version(spark, root) == 2 and read_current(spark, root).count() == 5


def test_rows_of_a_single_csv_are_read_by_many_tasks(spark):
    path = new_run_path(spark, "test-csv")
    write_csv(spark.range(0, 40, 1, 4).select(F.spark_partition_id().alias("task")), path)
    written = spark.read.option("header", True).csv(path)
    assert written.distinct().count() == 4 and len(written.inputFiles()) == 1
