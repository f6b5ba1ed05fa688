"""Classifier families, their tuning grids and batch scoring.

The six families are MLlib estimators. A grid is the cross product of a family's rows in
a ``param_grid`` table (``family, param, value``), bound to the estimator instance so that
each candidate really trains with its values. Grid points a tree learner cannot train
(``maxBins`` below a categorical slot's number of values) are dropped with a warning.
"""

from __future__ import annotations

import itertools
import warnings

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, functions as F

from panelml.operators.features import mlp_layers

FAMILY_CLASSES = {
    "GBTClassifier": GBTClassifier,
    "LinearSVC": LinearSVC,
    "LogisticRegression": LogisticRegression,
    "DecisionTreeClassifier": DecisionTreeClassifier,
    "RandomForestClassifier": RandomForestClassifier,
    "MultilayerPerceptronClassifier": MultilayerPerceptronClassifier,
}
VOTING_FAMILIES = ("GBTClassifier", "LinearSVC", "LogisticRegression", "DecisionTreeClassifier",
                   "RandomForestClassifier")
ALL_FAMILIES = VOTING_FAMILIES + ("MultilayerPerceptronClassifier",)
DEFAULT_SEED = 2024


def make_estimator(family: str, width: int, seed: int = DEFAULT_SEED, features: str = "features",
                   label: str = "target"):
    est = FAMILY_CLASSES[family](featuresCol=features, labelCol=label)
    if est.hasParam("seed"):
        est.setSeed(seed)
    if family == "MultilayerPerceptronClassifier":
        est.setLayers(mlp_layers(width))
    return est


def grid_rows(param_grid: DataFrame, family: str) -> list[tuple[str, list[float]]]:
    """(param, values) for a family, params and values in table order.

    The grid table has a fixed, small size, so it is collected.
    """
    rows = param_grid.where(F.col("family") == family).select("param", "value").collect()
    out: dict[str, list[float]] = {}
    for r in rows:
        vals = out.setdefault(r.param, [])
        if r.value not in vals:
            vals.append(r.value)
    return list(out.items())


def grid_points(est, rows: list[tuple[str, list[float]]], max_categories: int = 0) -> list[dict[Param, object]]:
    """Cross product of grid values bound to ``est``; infeasible tree points are skipped."""
    bound = []
    for name, values in rows:
        if not est.hasParam(name):
            warnings.warn(f"{type(est).__name__} has no parameter {name!r}; ignored")
            continue
        p = est.getParam(name)
        bound.append((p, [p.typeConverter(v) for v in values]))
    points = []
    for combo in itertools.product(*[vals for _, vals in bound]):
        point = {p: v for (p, _), v in zip(bound, combo)}
        bins = next((v for p, v in point.items() if p.name == "maxBins"), None)
        if bins is not None and max_categories and bins < max_categories:
            warnings.warn(f"skipping {type(est).__name__} grid point maxBins={bins}: a categorical "
                          f"slot has {max_categories} values")
            continue
        points.append(point)
    return points or [{}]


def param_text(value) -> str:
    if isinstance(value, float) and value.is_integer() and abs(value) < 1e15:
        return repr(value)
    return str(value)


def chosen_params(model, names: list[str]) -> dict[str, str]:
    """The values a fitted model used for the grid's parameter names, as text."""
    out = {}
    for n in names:
        if model.hasParam(n):
            out[n] = param_text(model.getOrDefault(model.getParam(n)))
    return out


def has_probability(model) -> bool:
    return model.hasParam("probabilityCol") and not type(model).__name__.startswith("LinearSVC")


def score(model, df: DataFrame, name: str, entity: str = "customer_ID", label: str = "target") -> DataFrame:
    """Long-form scores: entity, model_name, raw_score (class-1 margin), probability, prediction, target."""
    out = model.transform(df)
    raw = vector_to_array(F.col("rawPrediction"))[1]
    prob = vector_to_array(F.col("probability"))[1] if has_probability(model) else F.lit(None).cast("double")
    return out.select(entity, F.lit(name).alias("model_name"), raw.alias("raw_score"),
                      prob.alias("probability"), F.col("prediction").cast("double").alias("prediction"),
                      F.col(label).cast("int").alias(label))
