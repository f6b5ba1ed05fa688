"""Saving and loading fitted models under a model directory as ``<name>_model``.

A model is written to a hidden temporary folder and then renamed into place, so a stopped
run never leaves a half-written ``<name>_model`` that a later run would count as saved.
An existing model is never overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from panelml.session import path_exists, remove_own_path, rename_path


def model_path(model_dir: str, name: str) -> str:
    return f"{model_dir.rstrip('/')}/{name}_model"


def model_exists(spark: SparkSession, model_dir: str, name: str) -> bool:
    return path_exists(spark, model_path(model_dir, name))


def save_model(spark: SparkSession, model, model_dir: str, name: str) -> str:
    """Save ``model`` (wrapped as a one-stage pipeline); raises if the target exists."""
    target = model_path(model_dir, name)
    if path_exists(spark, target):
        raise FileExistsError(f"model already saved at {target}")
    tmp = f"{model_dir.rstrip('/')}/.{name}_model.tmp-{uuid.uuid4().hex[:8]}"
    PipelineModel(stages=[model]).write().save(tmp)
    if not rename_path(spark, tmp, target):
        remove_own_path(spark, tmp)
        raise FileExistsError(f"model already saved at {target}")
    return target


def load_model(model_dir: str, name: str):
    """Load a saved model (the single stage of its pipeline)."""
    return PipelineModel.load(model_path(model_dir, name)).stages[0]


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, path: str) -> str:
    """Save a fitted pipeline (for example the feature model) atomically at ``path``."""
    if path_exists(spark, path):
        raise FileExistsError(f"already saved at {path}")
    tmp = f"{path.rstrip('/')}.tmp-{uuid.uuid4().hex[:8]}"
    pipeline.write().save(tmp)
    if not rename_path(spark, tmp, path):
        remove_own_path(spark, tmp)
        raise FileExistsError(f"already saved at {path}")
    return path
