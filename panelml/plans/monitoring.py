"""Jobs around saved models: why a score is high, how scores developed, and whether new data still fits."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from panelml.models import store
from panelml.models.families import DEFAULT_SEED, has_probability
from panelml.operators import features as fx
from panelml.operators.drift import column_drift
from panelml.operators.explanation import top_contributions
from panelml.operators.history import monthly_snapshots
from panelml.operators.statements import dedupe_statements
from panelml.plans import training as TR
from panelml.plans.delivery import merge_statements
from panelml.session import new_run_path
from panelml.sources import delivery as D
from panelml.sources import tables as T
from panelml.spec import PanelSpec


def explain_scores(spark: SparkSession, data_dir: str, k: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """The five features that raise each test customer's logistic regression score most."""
    ft = TR.feature_tables(spark, data_dir, seed)
    _, (tuned,) = TR.tune_families(spark, ft, data_dir, ["LogisticRegression"], k, seed)
    means = ft.train.agg(Summarizer.mean(F.col("features"))).first()[0]
    names = [name for _, name, _ in fx.slot_names(ft.spec)]
    return top_contributions(fx.as_array(ft.test), ft.spec.entity, names, tuned.model.coefficients.toArray().tolist(),
                             means.toArray().tolist())


def score_snapshots(snapshots: DataFrame, feature_model: PipelineModel, classifier, spec: PanelSpec) -> DataFrame:
    """Each snapshot's probability (null for a model without one), its change since the entity's
    previous snapshot, and the prediction."""
    scored = classifier.transform(fx.apply_features(feature_model, snapshots, spec, (spec.entity, "month")))
    probability = vector_to_array("probability")[1] if has_probability(classifier) else F.lit(None).cast("double")
    before = F.lag("probability").over(Window.partitionBy(spec.entity).orderBy("month"))
    return (scored.select(spec.entity, "month", probability.alias("probability"), F.col("prediction").cast("double").alias("prediction"))
            .select(spec.entity, "month", "probability", (F.col("probability") - before).alias("change"), "prediction"))


def score_history(spark: SparkSession, data_dir: str, family: str = "LogisticRegression", k: int = 2,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Every customer's score as of each month in which they have a statement.

    Uses the feature model and classifier saved for these tables, and raises FileNotFoundError when one
    is missing; nothing is fitted here.
    """
    ft = TR.saved_feature_tables(spark, data_dir, seed)
    model_dir = TR.model_dir_for(spark, data_dir, k, seed)
    TR.require_saved(spark, ft.model_path, model_dir, [family])
    snapshots = monthly_snapshots(T.read_table(spark, data_dir, T.STATEMENTS), ft.spec)
    out = new_run_path(spark, "score-history")
    T.write_parquet(score_snapshots(snapshots, PipelineModel.load(ft.model_path), store.load_model(model_dir, family), ft.spec), out)
    return spark.read.parquet(out)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far newly delivered statements differ from the stored ones, for every feature column."""
    spec = T.load_spec(spark, data_dir)
    stored = new_run_path(spark, "old-statements")  # read several times
    T.write_parquet(dedupe_statements(T.read_table(spark, data_dir, T.STATEMENTS).select(*spec.statement_columns)), stored)
    old = spark.read.parquet(stored)
    valid, _ = D.ingest(T.read_table(spark, data_dir, T.FILES), old.schema, spec, new_run_path(spark, "staged-lines"))
    latest = merge_statements(old.where("false"), valid, spec)
    staged = new_run_path(spark, "new-statements")
    T.write_parquet(latest.join(old.select(spec.row_id), spec.row_id, "left_anti"), staged)
    return column_drift(old, spark.read.parquet(staged), spec)
