"""Feature building, model training, evaluation, voting and batch scoring jobs.

Feature tables and models are written under the session's shared work folder (from
``spark.checkpoint.dir``), keyed by the input folder and settings, so the expensive steps
run once: later jobs over the same inputs reuse the saved feature tables and
``<family>_model`` entries instead of recomputing them. Every write lands in a fresh
temporary folder and is renamed into place, so a stopped run leaves nothing half-written.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelml.models import store
from panelml.models.families import ALL_FAMILIES, DEFAULT_SEED, VOTING_FAMILIES, score
from panelml.models.tuning import cross_validate, cv_table, train_or_load, tune_side_by_side
from panelml.operators import evaluation as ev
from panelml.operators import features as fx
from panelml.operators.rollup import customer_rollup, entity_rollup, rollup_per_statement
from panelml.operators.sampling import SPLIT_SALT, split_label
from panelml.functions.columns import unit_hash
from panelml.session import files_version, path_exists, remove_own_path, rename_path, work_path, new_run_path
from panelml.sources import tables as T
from panelml.spec import PanelSpec

# Part of every cache key: bump it when the layout or meaning of cached tables or models
# changes, so outputs of older code are never reused.
CACHE_FORMAT = 3


def cache_key(*parts) -> str:
    return hashlib.sha1("|".join(str(p) for p in (CACHE_FORMAT,) + parts).encode()).hexdigest()[:16]


def source_id(spark: SparkSession, data_dir: str, *more: str) -> str:
    """Stands for the statements, labels and ``more`` tables as they are now, so that results saved
    for an input are reused only while its files stay the same."""
    tables = (T.STATEMENTS, T.LABELS, T.ROLES, *more)
    return files_version(spark, [T.table_path(data_dir, name) for name in tables])


def with_split(rollup: DataFrame, spec: PanelSpec, seed: int = DEFAULT_SEED, weights=(0.8, 0.2)) -> DataFrame:
    """Add the customer-level train/test split (the same draw as the dataset split)."""
    return rollup.withColumn("split", split_label(unit_hash(F.col(spec.entity), SPLIT_SALT, seed), weights))


def write_once(spark: SparkSession, base: str, write) -> None:
    """Call ``write(folder)`` unless ``base`` exists; the finished folder appears there at once."""
    if not path_exists(spark, base):
        tmp = f"{base}.tmp-{uuid.uuid4().hex[:8]}"
        write(tmp)
        if not rename_path(spark, tmp, base):
            remove_own_path(spark, tmp)


def labelled_rollup(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED):
    """(spec, rollup of labelled customers with their split): written once per input, then read."""
    spec = T.load_spec(spark, data_dir)
    base = work_path(spark, "rollups", cache_key(source_id(spark, data_dir)))
    write_once(spark, base, lambda out: T.write_parquet(
        customer_rollup(T.read_table(spark, data_dir, T.STATEMENTS),
                        T.read_table(spark, data_dir, T.LABELS), spec), out))
    return spec, with_split(spark.read.parquet(base), spec, seed)


class FeatureTables:
    """Saved train/test feature tables and the fitted feature model for one input."""

    def __init__(self, spark: SparkSession, base: str, spec: PanelSpec):
        self.spark, self.base, self.spec = spark, base, spec

    @property
    def model_path(self) -> str:
        return f"{self.base}/feature_model"

    def table(self, split: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{split}")

    @property
    def train(self) -> DataFrame:
        return self.table("train")

    @property
    def test(self) -> DataFrame:
        return self.table("test")

    @property
    def width(self) -> int:
        return fx.feature_width(self.spec)


def write_feature_tables(spark: SparkSession, rollup: DataFrame, spec: PanelSpec, out: str,
                         keep: tuple[str, ...] | None = None) -> None:
    """Fit indexing and scaling on train rows only; write train/test tables and the fit."""
    train_roll = rollup.where(F.col("split") == "train")
    model = fx.fit_features(train_roll, spec)
    model.write().save(f"{out}/feature_model")
    feats = fx.apply_features(model, rollup, spec, keep or (spec.entity, spec.label, "split"))
    for split in ("train", "test"):
        T.write_parquet(feats.where(F.col("split") == split), f"{out}/{split}")


def feature_tables(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> FeatureTables:
    """Build (once) and return the customer-grain feature tables for ``data_dir``."""
    spec, roll = labelled_rollup(spark, data_dir, seed)
    ft = saved_feature_tables(spark, data_dir, seed)
    write_once(spark, ft.base, lambda out: write_feature_tables(spark, roll, spec, out))
    return ft


def saved_feature_tables(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> FeatureTables:
    """The feature tables that :func:`feature_tables` saves for ``data_dir``; builds nothing."""
    base = work_path(spark, "features", cache_key(source_id(spark, data_dir), "entity", seed))
    return FeatureTables(spark, base, T.load_spec(spark, data_dir))


def require_saved(spark: SparkSession, feature_model_path: str, model_dir: str, families) -> None:
    """Raise FileNotFoundError unless the feature model and all ``families`` are saved."""
    if not path_exists(spark, feature_model_path):
        raise FileNotFoundError(f"no saved feature model at {feature_model_path}")
    missing = [f for f in families if not store.model_exists(spark, model_dir, f)]
    if missing:
        raise FileNotFoundError(f"no saved {', '.join(missing)} in {model_dir}")


def model_dir_for(spark: SparkSession, data_dir: str, k: int, seed: int = DEFAULT_SEED,
                  features: str = "entity") -> str:
    """Where models of these tables, this grid and these ``features`` are saved."""
    return work_path(spark, "models", cache_key(source_id(spark, data_dir, T.GRID), features, seed, f"k={k}"))


def metrics_of(spark: SparkSession, tuned: list, test: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per tuned family: its quality on ``test`` and the chosen parameters."""
    path = new_run_path(spark, "test-scores")
    for t in tuned:
        score(t.model, test, t.family, spec.entity, spec.label).write.mode("append").parquet(path)
    m = ev.compare_models(spark.read.parquet(path), target=spec.label)
    params = spark.createDataFrame([(t.family, t.params) for t in tuned],
                                   "model_name string, params map<string,string>")
    return m.join(params, "model_name", "inner").select(
        F.col("model_name").alias("model"), "accuracy", "precision", "recall", "f1", "auc", "params")


def ordered(df: DataFrame, families) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("model"))
    return df.orderBy(order)


def tune_families(spark: SparkSession, ft: FeatureTables, data_dir: str, families, k: int,
                  seed: int = DEFAULT_SEED, force: bool = False, features: str = "entity"):
    grid = T.read_table(spark, data_dir, T.GRID)
    mdir = model_dir_for(spark, data_dir, k, seed, features)
    train = ft.train
    tune = lambda family: train_or_load(spark, train, family, mdir, grid, k, ft.width, seed, force,
                                        ft.spec.entity, ft.spec.label)
    return mdir, tune_side_by_side(spark, train, ft.width, tune, families)


def report_text_lines(metrics: DataFrame, families) -> DataFrame:
    """Per model: a metrics line, a parameters line and a blank line."""
    order = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("model"))
    params = F.array_join(F.transform(F.array_sort(F.map_entries("params")),
                                      lambda e: F.concat(e["key"], F.lit(": "), e["value"])), ", ")
    num = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("None"))
    line = F.concat(F.lit("Model: "), F.col("model"), F.lit(", Accuracy: "), num("accuracy"),
                    F.lit(", Precision: "), num("precision"), F.lit(", Recall: "), num("recall"),
                    F.lit(", F1 Score: "), num("f1"), F.lit(", AUC: "), num("auc"))
    rows = metrics.select(order.alias("_k"), F.array(
        F.struct(F.lit(0).alias("_j"), line.alias("line")),
        F.struct(F.lit(1).alias("_j"), F.concat(F.lit("Best Parameters: "), params).alias("line")),
        F.struct(F.lit(2).alias("_j"), F.lit("").alias("line"))).alias("_l"))
    rows = rows.select("_k", F.inline("_l"))
    return rows.select((F.col("_k") * 3 + F.col("_j")).alias("line_no"), "line")


def train_and_evaluate(spark: SparkSession, data_dir: str, k: int = 2, families=VOTING_FAMILIES,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Tune the five voting families by k-fold CV, score the test customers, report quality."""
    ft = feature_tables(spark, data_dir, seed)
    _, tuned = tune_families(spark, ft, data_dir, families, k, seed)
    metrics = metrics_of(spark, tuned, ft.test, ft.spec)
    T.write_report(report_text_lines(metrics, families), new_run_path(spark, "report"))
    return ordered(metrics, families)


def train_family(spark: SparkSession, data_dir: str, family: str, k: int = 3,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    ft = feature_tables(spark, data_dir, seed)
    _, tuned = tune_families(spark, ft, data_dir, [family], k, seed)
    return metrics_of(spark, tuned, ft.test, ft.spec)


def train_gradient_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "GBTClassifier")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "LinearSVC")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "LogisticRegression")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "DecisionTreeClassifier")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "RandomForestClassifier")


def train_multilayer_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "MultilayerPerceptronClassifier")


def resume_model_training(spark: SparkSession, data_dir: str, k: int = 2, force: bool = False,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Reuse every saved model, tune only the missing ones, and report all with a reuse flag."""
    ft = feature_tables(spark, data_dir, seed)
    _, tuned = tune_families(spark, ft, data_dir, VOTING_FAMILIES, k, seed, force)
    metrics = metrics_of(spark, tuned, ft.test, ft.spec)
    reused = spark.createDataFrame([(t.family, t.reused) for t in tuned], "model string, reused boolean")
    return ordered(metrics.join(reused, "model").select(
        "model", "reused", "accuracy", "precision", "recall", "f1", "auc"), VOTING_FAMILIES)


def cross_validate_grid(spark: SparkSession, data_dir: str, family: str = "LogisticRegression",
                        k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean held-out weighted F1 of every grid point of ``family``; the best is flagged."""
    ft = feature_tables(spark, data_dir, seed)
    mdir = model_dir_for(spark, data_dir, k, seed)
    grid = T.read_table(spark, data_dir, T.GRID)
    tuned = train_or_load(spark, ft.train, family, mdir, grid, k, ft.width, seed,
                          entity=ft.spec.entity, label=ft.spec.label)
    if tuned.cv is not None:
        return tuned.cv
    _, quality, points = cross_validate(ft.train, family, grid, k, seed, ft.width, ft.spec.entity, ft.spec.label)
    return cv_table(spark, points, quality)


def _tuned_models(spark: SparkSession, data_dir: str, families, k: int = 2, seed: int = DEFAULT_SEED):
    ft = feature_tables(spark, data_dir, seed)
    mdir, _ = tune_families(spark, ft, data_dir, families, k, seed)
    return ft, mdir


def score_customers(spark: SparkSession, data_dir: str, family: str = "LogisticRegression",
                    k: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Class-1 score and 0/1 prediction of every test customer from a saved classifier."""
    ft = feature_tables(spark, data_dir, seed)
    _, (tuned,) = tune_families(spark, ft, data_dir, [family], k, seed)
    scored = score(tuned.model, ft.test, family, ft.spec.entity, ft.spec.label)
    return scored.select(ft.spec.entity, ft.spec.label, "raw_score", "probability", "prediction")


def run_ensemble_job(spark: SparkSession, test: DataFrame, spec: PanelSpec, model_dir: str, report_path: str | None = None,
                     families=VOTING_FAMILIES) -> DataFrame:
    """Load the saved voters, vote per customer and evaluate the vote."""
    scored = None
    for f in families:
        s = score(store.load_model(model_dir, f), test, f, spec.entity, spec.label)
        scored = s if scored is None else scored.unionByName(s)
    result = ev.evaluate_votes(votes_of(scored, spec.entity, families, spec.label), spec.label)
    if report_path:
        T.write_report(vote_report(result), report_path)
    return result


def votes_of(scored: DataFrame, entity: str, families, label: str = "target") -> DataFrame:
    """Each entity's majority vote over long-form scores."""
    matrix = ev.prediction_matrix(scored, entity, families, target=label)
    return ev.majority_vote(matrix, entity, len(families), label)


def vote_report(quality: DataFrame) -> DataFrame:
    """The single report line of a vote's quality, without AUC."""
    return ev.report_lines(quality.limit(0).select(
        F.col("model").alias("model_name"), "accuracy", "precision", "recall", "f1",
        F.lit(None).cast("double").alias("auc")), quality)


def run_ensemble(spark: SparkSession, data_dir: str, k: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Quality of the vote of the five models saved by :func:`train_and_evaluate`.

    Raises FileNotFoundError when one is missing; nothing is trained here.
    """
    ft = saved_feature_tables(spark, data_dir, seed)
    mdir = model_dir_for(spark, data_dir, k, seed)
    require_saved(spark, ft.model_path, mdir, VOTING_FAMILIES)
    return run_ensemble_job(spark, ft.test, ft.spec, mdir, new_run_path(spark, "ensemble-report"))


def tree_feature_importance(spark: SparkSession, data_dir: str, k: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Non-zero feature importances of the saved tree ensembles, by slot and feature name."""
    families = ("GBTClassifier", "RandomForestClassifier")
    ft, mdir = _tuned_models(spark, data_dir, families, k, seed)
    names = {s: n for s, n, _ in fx.slot_names(ft.spec)}
    rows = []
    for f in families:
        imp = store.load_model(mdir, f).featureImportances
        for slot, v in zip(imp.indices.tolist(), imp.values.tolist()):
            if v != 0:
                rows.append((f, int(slot), names[int(slot)], float(v)))
    return spark.createDataFrame(rows, "model string, slot int, feature_name string, importance double")


def save_and_reload_models(spark: SparkSession, data_dir: str, k: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Save each tuned voter to a fresh directory, reload it and compare its scores row by row."""
    ft, mdir = _tuned_models(spark, data_dir, VOTING_FAMILIES, k, seed)
    out_dir = new_run_path(spark, "saved-models")
    test, entity = ft.test, ft.spec.entity
    results = None
    for f in VOTING_FAMILIES:
        original = store.load_model(mdir, f)
        store.save_model(spark, original, out_dir, f)
        saved = store.model_exists(spark, out_dir, f)
        reloaded = store.load_model(out_dir, f)
        a = score(original, test, f, entity, ft.spec.label).select(entity, F.col("raw_score").alias("r1"), F.col("prediction").alias("p1"))
        b = score(reloaded, test, f, entity, ft.spec.label).select(entity, F.col("raw_score").alias("r2"), F.col("prediction").alias("p2"))
        j = a.join(b, entity, "full_outer")
        same = (F.col("r1").eqNullSafe(F.col("r2")) & F.col("p1").eqNullSafe(F.col("p2")))
        r = j.agg(F.count("*").alias("rows"), F.count_if(~same).alias("_bad")).select(
            F.lit(f).alias("model"), F.lit(saved).alias("saved"), F.col("rows").cast("bigint"),
            (F.col("_bad") == 0).alias("same"))
        results = r if results is None else results.unionByName(r)
    return results


def build_features(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """918-slot feature vectors of every labelled customer, fitted on train customers only."""
    ft = feature_tables(spark, data_dir, seed)
    both = ft.train.unionByName(ft.test)
    return fx.as_array(both).select(ft.spec.entity, "split", ft.spec.label, "features")


def save_feature_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit, save, reload in a new session, and apply the feature model to all labelled rollups."""
    spec, roll = labelled_rollup(spark, data_dir, seed)
    model = fx.fit_features(roll.where(F.col("split") == "train"), spec)
    path = store.save_pipeline(spark, model, new_run_path(spark, "feature-model"))
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    spec2, roll2 = labelled_rollup(other, data_dir, seed)
    return fx.as_array(fx.apply_features(reloaded, roll2, spec2, (spec2.entity,)))


def feature_vectors_per_statement(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Statement-grain vectors: fitted on the rollup repeated per labelled statement.

    A customer's statements share one vector, so it is computed once and then joined to them.
    """
    spec, roll = labelled_rollup(spark, data_dir, seed)
    statements = T.read_table(spark, data_dir, T.STATEMENTS)
    model = fx.fit_features(rollup_per_statement(roll.where(F.col("split") == "train"), statements, spec), spec)
    vectors = fx.as_array(fx.apply_features(model, roll, spec, (spec.entity, "split", spec.label)))
    return rollup_per_statement(vectors, statements, spec)


def category_index_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, roll = labelled_rollup(spark, data_dir)
    return fx.category_dictionary(roll, spec)


def category_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, roll = labelled_rollup(spark, data_dir)
    return fx.category_indices(roll, spec, spec.entity)


def feature_scaling_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, roll = labelled_rollup(spark, data_dir)
    return fx.scaling_bounds(roll, spec)


def scaled_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, roll = labelled_rollup(spark, data_dir)
    return fx.scaled_long(roll, spec, spec.entity)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, roll = labelled_rollup(spark, data_dir)
    return fx.unseen_categories(roll, spec, spec.entity)


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = T.load_spec(spark, data_dir)
    return spark.createDataFrame(fx.slot_names(spec), "slot int, feature_name string, kind string")


def feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = T.load_spec(spark, data_dir)
    w = fx.feature_width(spec)
    return spark.createDataFrame([(w, fx.mlp_layers(w))], "width int, layers array<int>")


def score_rollups(spark: SparkSession, rollup: DataFrame, spec: PanelSpec, feature_model_path: str,
                  model_dir: str, family: str = "LogisticRegression") -> DataFrame:
    """Score entity rollups (labelled or not) with a saved feature model and classifier."""
    require_saved(spark, feature_model_path, model_dir, [family])
    fm = PipelineModel.load(feature_model_path)
    clf = store.load_model(model_dir, family)
    feats = fx.apply_features(fm, rollup.withColumn(spec.label, F.lit(None).cast("int")), spec, (spec.entity, spec.label))
    s = score(clf, feats, family, spec.entity, spec.label)
    return s.select(spec.entity, "probability", "prediction")


