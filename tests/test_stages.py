"""The staged workflow on a small made-up panel: artefacts, reuse, changes and missing inputs."""

import pytest
from panel import GRID, statement_rows, write_panel
from pyspark.ml import PipelineModel

from panelml.plans import stages as S
from panelml.sources import tables as T

FAMILIES = ("LogisticRegression", "DecisionTreeClassifier")


def inputs_of(folder):
    return S.InputPaths(*[T.table_path(folder, n) for n in (T.STATEMENTS, T.LABELS, T.ROLES, T.GRID)])


def made_from(out):
    return {n: open(f"{p}/{S.MADE_FROM}").read() for n, p in out.named().items()}


def test_stages_write_reuse_and_renew_artefacts(spark, tmp_path):
    inputs = inputs_of(write_panel(spark, str(tmp_path / "in")))
    out = S.ArtefactPaths.below(str(tmp_path / "out"), FAMILIES)
    rows = {r.artefact: r.rows for r in S.run_stages(spark, inputs, out, fraction=0.5).collect()}
    assert list(rows) == ["train", "test", "small_train", "small_test", "train_features", "test_features", "feature_model",
                          "LogisticRegression_model", "DecisionTreeClassifier_model", "model_report", "ensemble_report"]
    assert (rows["model_report"], rows["ensemble_report"], rows["feature_model"]) == (4, 1, None)
    train, test = spark.read.parquet(out.train), spark.read.parquet(out.test)
    assert rows["train"] + rows["test"] == len(set(map(str, statement_rows())))
    assert train.join(test, "who").count() == 0
    assert rows["train_features"] == train.select("who").distinct().count()
    assert "Accuracy" in spark.read.text(out.ensemble_report).first()[0]

    first = made_from(out)
    before = PipelineModel.load(out.models["LogisticRegression"]).stages[0].uid
    S.run_stages(spark, inputs, out, fraction=0.5)
    assert made_from(out) == first
    assert PipelineModel.load(out.models["LogisticRegression"]).stages[0].uid == before

    write_panel(spark, str(tmp_path / "in"), grid=[*GRID, ("LogisticRegression", "regParam", 0.1)])
    S.train_models(spark, inputs.roles, inputs.grid, out)  # one stage alone, with another grid
    assert PipelineModel.load(out.models["LogisticRegression"]).stages[0].uid != before
    assert {n for n, v in made_from(out).items() if v != first[n]} == {*[f"{f}_model" for f in FAMILIES], "model_report"}

    write_panel(spark, str(tmp_path / "in"), customers=80)
    again = {r.artefact: r.rows for r in S.run_stages(spark, inputs, out, fraction=0.5).collect()}
    assert again["train"] + again["test"] == len(set(map(str, statement_rows(80))))
    assert not set(made_from(out).values()) & set(first.values())


def test_stages_name_missing_inputs(spark, tmp_path):
    inputs = inputs_of(write_panel(spark, str(tmp_path / "in"), customers=10))
    out = S.ArtefactPaths.below(str(tmp_path / "out"), FAMILIES)
    with pytest.raises(FileNotFoundError, match="out/train"):
        S.build_feature_tables(spark, inputs.roles, out)
    with pytest.raises(FileNotFoundError, match="train_features"):
        S.train_models(spark, inputs.roles, inputs.grid, out)
    with pytest.raises(FileNotFoundError, match="test_features"):
        S.report_vote(spark, inputs.roles, out)
    with pytest.raises(FileNotFoundError, match="none.parquet"):
        S.run_stages(spark, S.InputPaths("none.parquet", inputs.labels, inputs.roles, inputs.grid), out)
