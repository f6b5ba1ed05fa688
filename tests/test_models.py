"""Model tuning, the crash-safe store and scoring on a small learnable table built here."""

import threading
import uuid

import numpy as np
import panel as made
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from panelml.models import store
from panelml.models.families import ALL_FAMILIES, score
from panelml.models.tuning import compact, cross_validate, train_or_load
from panelml.operators import evaluation as ev
from panelml.plans import stages, training
from panelml.session import work_path
from panelml.sources import tables as T


def _data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] + 0.3 * rng.normal(size=300) > 0).astype(int)
    rows = [(f"c{i}", int(y[i]), *map(float, x[i])) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_ID string, target int, a double, b double, c double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def test_tune_save_reuse_and_reload(spark):
    data = _data(spark)
    grid = spark.createDataFrame([("LogisticRegression", "regParam", 0.1), ("LogisticRegression", "regParam", 0.01),
                                  ("LogisticRegression", "maxIter", 20.0)], "family string, param string, value double")
    mdir = work_path(spark, "test-models", uuid.uuid4().hex)
    first = train_or_load(spark, data, "LogisticRegression", mdir, grid, k=2, width=3)
    assert not first.reused
    assert first.params["regParam"] in {"0.1", "0.01"} and first.params["maxIter"] == "20"
    assert first.cv.count() == 2 and first.cv.where("best").count() == 1
    again = train_or_load(spark, data, "LogisticRegression", mdir, grid, k=2, width=3)
    assert again.reused and again.params == first.params
    a = score(first.model, data, "LogisticRegression").collect()
    b = score(again.model, data, "LogisticRegression").collect()
    assert sorted(a) == sorted(b)
    with pytest.raises(FileExistsError):
        store.save_model(spark, first.model, mdir, "LogisticRegression")
    quality = ev.compare_models(score(first.model, data, "LogisticRegression")).collect()[0]
    assert quality.auc > 0.9 and 0 <= quality.f1 <= 1


def test_converged_models_are_not_fitted_again(spark, monkeypatch):
    """Two folds, one search over limits that are never reached, and one last fit on all rows."""
    fits, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, *a: fits.append(a) or fit(self, *a))
    grid = spark.createDataFrame([("LogisticRegression", "maxIter", v) for v in (1.0, 500.0, 200.0)],
                                 "family string, param string, value double")
    _, quality, points = cross_validate(_data(spark), "LogisticRegression", grid, k=2, width=3)
    assert len(fits) == 2 * 2 + 1
    assert len(points) == 3 and quality[1] == quality[2]


def test_scores_follow_the_threshold(spark):
    data = _data(spark)
    grid = spark.createDataFrame([("LinearSVC", "maxIter", 20.0)], "family string, param string, value double")
    mdir = work_path(spark, "test-models", uuid.uuid4().hex)
    svc = train_or_load(spark, data, "LinearSVC", mdir, grid, k=2, width=3)
    s = score(svc.model, data, "LinearSVC")
    assert s.where(F.col("probability").isNotNull()).count() == 0
    assert s.where((F.col("raw_score") > 0) != (F.col("prediction") == 1.0)).count() == 0


@pytest.mark.parametrize("family, values", [
    ("GBTClassifier", {"maxDepth": [1, 2], "maxIter": [5]}), ("DecisionTreeClassifier", {"maxDepth": [1, 4]}),
    ("RandomForestClassifier", {"numTrees": [3, 9], "maxDepth": [3]}),
    ("MultilayerPerceptronClassifier", {"maxIter": [30], "blockSize": [32, 64]})])
def test_families_train_with_their_grid_values(spark, family, values):
    rows = [(family, name, float(v)) for name, options in values.items() for v in options]
    grid = spark.createDataFrame(rows, "family string, param string, value double")
    data = _data(spark)
    tuned = train_or_load(spark, data, family, work_path(spark, "test-models", uuid.uuid4().hex), grid, k=2, width=3)
    points = [r.params for r in tuned.cv.collect()]
    assert len({str(sorted(p.items())) for p in points}) == len(points) == 2
    assert tuned.params in points
    assert all(tuned.model.getOrDefault(name) in options for name, options in values.items())
    quality = ev.compare_models(score(tuned.model, data, family)).first()
    assert quality.accuracy > 0.75 and quality.auc > 0.75


def test_vote_pairs_predictions_of_the_same_customer(spark):
    votes = {"a": (1, [1, 1, 0]), "b": (0, [1, 0, 0]), "c": (1, [0, 0, 1]), "d": (0, [1, 1, 1])}
    rows = [(who, f"m{k}", float(v), late) for who, (late, given) in votes.items() for k, v in enumerate(given)]
    scored = spark.createDataFrame(rows, "who string, model_name string, prediction double, target int")
    matrix = ev.prediction_matrix(scored, "who", ["m0", "m1", "m2"])
    voted = ev.majority_vote(matrix, "who", 3)
    assert {r.who: r.final_prediction for r in voted.collect()} == {"a": 1.0, "b": 0.0, "c": 0.0, "d": 1.0}
    quality = ev.evaluate_votes(voted).first()
    assert (quality.accuracy, quality.precision, quality.recall, quality.f1) == (0.5, 0.5, 0.5, 0.5)


def test_importances_need_only_the_tree_models(spark, tmp_path):
    grid = [("GBTClassifier", "maxIter", 2.0), ("GBTClassifier", "maxDepth", 2.0), ("RandomForestClassifier", "numTrees", 3.0)]
    folder = made.write_panel(spark, str(tmp_path), grid=grid)
    rows = training.tree_feature_importance(spark, folder).collect()
    trees = {"GBTClassifier", "RandomForestClassifier"}
    assert {r.model for r in rows} == trees
    assert all(abs(sum(r.importance for r in rows if r.model == m) - 1) < 1e-9 for m in trees)
    saved = training.model_dir_for(spark, folder, 2)
    assert {f for f in ALL_FAMILIES if store.model_exists(spark, saved, f)} == trees


def meeting(count):
    """A stand-in for tuning that fails unless ``count`` families are tuned at the same time."""
    barrier = threading.Barrier(count)

    def tune(*args, **named):
        barrier.wait(timeout=30)
        raise InterruptedError("families met")
    return tune


def test_families_are_tuned_side_by_side(spark, tmp_path, monkeypatch):
    folder = made.write_panel(spark, str(tmp_path), customers=30)
    monkeypatch.setattr(training, "train_or_load", meeting(2))
    with pytest.raises(InterruptedError):
        training.tune_families(spark, training.feature_tables(spark, folder), folder, ALL_FAMILIES[:2], 2)


def test_stages_tune_families_side_by_side(spark, tmp_path, monkeypatch):
    folder = made.write_panel(spark, str(tmp_path / "in"), customers=30)
    inputs = stages.InputPaths(*[T.table_path(folder, n) for n in (T.STATEMENTS, T.LABELS, T.ROLES, T.GRID)])
    monkeypatch.setattr(stages, "cross_validate", meeting(2))
    with pytest.raises(InterruptedError):
        stages.run_stages(spark, inputs, stages.ArtefactPaths.below(str(tmp_path / "out"), ALL_FAMILIES[:2]), fraction=0.5)


def test_perceptron_rows_are_spread_over_the_cores(spark):
    rows = VectorAssembler(inputCols=["id"], outputCol="features").transform(spark.range(1500))
    parts = {f: compact(rows, f, 1)[0].rdd.getNumPartitions() for f in ("MultilayerPerceptronClassifier", "LinearSVC")}
    assert parts == {"MultilayerPerceptronClassifier": min(3, spark.sparkContext.defaultParallelism), "LinearSVC": 1}
