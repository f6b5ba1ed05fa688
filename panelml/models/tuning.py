"""k-fold grid search per family, and resumable training.

Folds come from the entity hash (:func:`panelml.operators.sampling.assign_folds`), so no
entity reaches two folds and the folds are independent of the train/test split. Candidates
are ranked by weighted F1, the best is refit on all training rows, saved atomically, and
reused on later runs.

An iteration of a learner is a small job over all partitions, so on small tables most of its
time goes into starting tasks. Training rows therefore lie in as few partitions as their size
allows, and models of all folds are fitted side by side, as are families while the table is small.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, MapType, StringType, StructField, StructType

from panelml.models import store
from panelml.models.families import (DEFAULT_SEED, FAMILY_CLASSES, chosen_params, grid_points, grid_rows,
                                     make_estimator, param_text)
from panelml.operators.features import max_category_values
from panelml.operators.sampling import assign_folds
from panelml.session import path_exists, remove_own_path, rename_path

# Training rows of one partition, as dense vectors.
PARTITION_BYTES = 64 * 2 ** 20
TREES = (DecisionTreeClassifier, GBTClassifier, RandomForestClassifier)
# Models fitted at once, however large the table is.
LEAST_FITS = 4
# A perceptron passes each row through all its weights, so fewer rows than this are not worth a task.
PERCEPTRON_ROWS = 512

CV_SCHEMA = StructType([
    StructField("params", MapType(StringType(), StringType())),
    StructField("mean_f1", DoubleType()),
    StructField("best", BooleanType()),
])


@dataclass
class Tuned:
    family: str
    model: object
    params: dict[str, str]
    reused: bool
    cv: DataFrame | None = None


def partitions_for(rows: int, width: int) -> int:
    return max(1, math.ceil(rows * width * 8 / PARTITION_BYTES))


def compact(rows: DataFrame, family: str, width: int) -> tuple[DataFrame, int]:
    """``rows`` in partitions of about ``PARTITION_BYTES``, and how many models to fit on them at once.

    Every iteration sends the rows' plan to its tasks again, so the rows are checkpointed, and the names of
    the slots, which only tree learners read, are left out for other families. Rows of a perceptron are
    spread over the cores.
    """
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    parts = partitions_for(count, width)
    at_once = max(LEAST_FITS, cores // parts)
    if not issubclass(FAMILY_CLASSES[family], TREES):
        rows = rows.withColumn("features", F.col("features").alias("features", metadata={}))
    spread = min(cores, math.ceil(count / PERCEPTRON_ROWS))
    if FAMILY_CLASSES[family] is MultilayerPerceptronClassifier and spread > parts:
        return rows.repartition(spread).checkpoint(), at_once
    return rows.coalesce(parts).checkpoint(), at_once


def run_at_once(spark: SparkSession, work, items: list, at_once: int) -> list:
    """``work(*item)`` for every item, some at a time; results in the order of ``items``."""
    with ThreadPool(max(1, min(at_once, len(items)))) as pool:
        return pool.starmap(inheritable_thread_target(spark)(work), items, chunksize=1)


def tune_side_by_side(spark: SparkSession, train: DataFrame, width: int, tune, families) -> list:
    """``tune(family)`` of every family, in their order: at once on a small table, one by one on a large one.

    A perceptron comes after the others, as its long tasks would hold up their many short ones.
    """
    cores = spark.sparkContext.defaultParallelism
    quick = [f for f in families if FAMILY_CLASSES[f] is not MultilayerPerceptronClassifier]
    done = dict(zip(quick, run_at_once(spark, tune, [(f,) for f in quick], cores // partitions_for(train.count(), width))))
    return [done[f] if f in done else tune(f) for f in families]


def longer_runs(points: list[dict]) -> list[list[int]]:
    """Numbers of the grid points, those together that differ in ``maxIter`` only, the fewest iterations first."""
    groups = defaultdict(list)
    for i, point in enumerate(points):
        groups[tuple((p.name, v) for p, v in point.items() if p.name != "maxIter")].append(i)
    iterations = lambda i: next((v for p, v in points[i].items() if p.name == "maxIter"), 0)
    return [sorted(group, key=iterations) for group in groups.values()]


def converged(model) -> bool:
    """Whether training ended before ``maxIter``, so that more iterations give the same model."""
    if not (model.hasParam("maxIter") and getattr(model, "hasSummary", False)):
        return False
    summary = model.summary() if callable(model.summary) else model.summary
    return summary.totalIterations < model.getOrDefault("maxIter")


def cross_validate(train: DataFrame, family: str, param_grid: DataFrame, k: int,
                   seed: int = DEFAULT_SEED, width: int = 0, entity: str = "customer_ID",
                   label: str = "target"):
    """Run the grid search; returns (best model, mean F1 of every grid point, grid points)."""
    spark = train.sparkSession
    est = make_estimator(family, width, seed, label=label)
    points = grid_points(est, grid_rows(param_grid, family), max_category_values(train))
    evaluator = MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction",
                                                  metricName="f1")
    folded, at_once = compact(assign_folds(train, entity, k, seed, "fold"), family, width)

    def judge(fold: int, group: list[int]) -> dict[int, float]:
        others, own, found, model = folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold), {}, None
        for i in group:
            if model is None or not converged(model):
                model = est.fit(others, points[i])
                quality = evaluator.evaluate(model.transform(own))
            found[i] = quality
        return found

    # Grids list small values first. The points that take longest start first, so that none is left alone at the end.
    work = [(fold, group) for group in reversed(longer_runs(points)) for fold in range(k)]
    judged = run_at_once(spark, judge, work, at_once)
    means = [sum(found[i] for found in judged if i in found) / k for i in range(len(points))]
    return est.fit(folded, points[means.index(max(means))]), means, points


def cv_table(spark: SparkSession, points, metrics) -> DataFrame:
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i)) if metrics else -1
    rows = [({p.name: param_text(v) for p, v in pt.items()}, float(m), i == best)
            for i, (pt, m) in enumerate(zip(points, metrics))]
    return spark.createDataFrame(rows, CV_SCHEMA)


def cv_path(model_dir: str, family: str) -> str:
    return f"{model_dir.rstrip('/')}/{family}_cv"


def train_or_load(spark: SparkSession, train: DataFrame, family: str, model_dir: str,
                  param_grid: DataFrame, k: int, width: int, seed: int = DEFAULT_SEED,
                  force: bool = False, entity: str = "customer_ID", label: str = "target") -> Tuned:
    """Reuse ``<family>_model`` when it exists and loads; otherwise tune, refit and save it.

    A saved model that fails to load is an error unless ``force``; then it is replaced by a
    fresh fit (the broken copy is moved aside, never deleted).
    """
    names = [n for n, _ in grid_rows(param_grid, family)]
    if store.model_exists(spark, model_dir, family):
        try:
            model = store.load_model(model_dir, family)
            cvp = cv_path(model_dir, family)
            cv = spark.read.parquet(cvp) if path_exists(spark, cvp) else None
            return Tuned(family, model, chosen_params(model, names), True, cv)
        except Exception:
            if not force:
                raise
            rename_path(spark, store.model_path(model_dir, family),
                        store.model_path(model_dir, family) + ".unloadable")
    best, quality, points = cross_validate(train, family, param_grid, k, seed, width, entity, label)
    cv = cv_table(spark, points, quality)
    cvp = cv_path(model_dir, family)
    if not path_exists(spark, cvp):
        tmp = f"{cvp}.tmp-{uuid.uuid4().hex[:8]}"
        cv.coalesce(1).write.mode("errorifexists").parquet(tmp)
        if not rename_path(spark, tmp, cvp):
            remove_own_path(spark, tmp)
    store.save_model(spark, best, model_dir, family)
    return Tuned(family, best, chosen_params(best, names), False, cv)
