"""Repeatable stratified splits, samples and cross-validation folds.

Assignments come from a per-key hash draw (:func:`panelml.functions.columns.unit_hash`),
so they are one projection with no shuffle, depend only on the key and the seed (never on
partitioning or cluster size), and keep every statement of an entity on the same side when
the key is the entity. The draw does not depend on the label, so each class receives the
requested shares in expectation: a per-class Bernoulli split, as a per-class
``randomSplit`` would be, but repeatable. Different salts make the split, the sample, the split inside
the sample and the folds independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from panelml.functions.columns import unit_hash
from panelml.spec import PanelSpec

SPLIT_SALT = "split"
SAMPLE_SALT = "sample"
SMALL_SPLIT_SALT = "small"
FOLD_SALT = "fold"
ROW_SPLIT_SALT = "row-split"
DEFAULT_SEED = 2024


def split_label(u: Column, weights=(0.8, 0.2), names=("train", "test")) -> Column:
    """Map a uniform draw to a split name by cumulative (normalised) weights."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for b, name in reversed(list(zip(bounds, names))):
        expr = F.when(u < F.lit(b), F.lit(name)).otherwise(expr)
    return expr


def random_split(df: DataFrame, key: str, weights=(0.8, 0.2), seed: int = DEFAULT_SEED,
                 salt: str = SPLIT_SALT, column: str = "split", names=("train", "test")) -> DataFrame:
    """Disjoint, exhaustive split by a hash of ``key``; adds a ``split`` column."""
    return df.withColumn(column, split_label(unit_hash(F.col(key), salt, seed), weights, names))


def stratified_split(labelled: DataFrame, spec: PanelSpec, weights=(0.8, 0.2),
                     seed: int = DEFAULT_SEED, unit: str = "entity") -> DataFrame:
    """Split each class by ``weights``; ``unit='entity'`` keeps entities whole, ``'row'`` splits rows.

    Rows whose label is not 0 or 1 are removed first.
    """
    rows = labelled.where(F.col(spec.label).isin(0, 1))
    if unit == "entity":
        return random_split(rows, spec.entity, weights, seed, SPLIT_SALT)
    if unit == "row":
        return random_split(rows, spec.row_id, weights, seed, ROW_SPLIT_SALT)
    raise ValueError(f"unit must be 'entity' or 'row', not {unit!r}")


def sample_flag(key: Column, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    return unit_hash(key, SAMPLE_SALT, seed) < F.lit(float(fraction))


def stratified_sample(labelled: DataFrame, spec: PanelSpec, fraction: float = 0.01,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """About ``fraction`` of each class's entities, with all their rows."""
    rows = labelled.where(F.col(spec.label).isin(0, 1))
    return rows.where(sample_flag(F.col(spec.entity), fraction, seed))


def sample_and_split(labelled: DataFrame, spec: PanelSpec, fraction: float = 0.01,
                     weights=(0.8, 0.2), seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample entities per class, then split the sample by ``weights`` with its own draw."""
    sample = stratified_sample(labelled, spec, fraction, seed)
    return random_split(sample, spec.entity, weights, seed, SMALL_SPLIT_SALT)


def assign_folds(df: DataFrame, key: str, k: int, seed: int = DEFAULT_SEED,
                 column: str = "fold") -> DataFrame:
    """Fold 0 .. k-1 per key, by the fold draw; rows of one key never reach two folds."""
    u = unit_hash(F.col(key), FOLD_SALT, seed)
    return df.withColumn(column, F.least(F.floor(u * F.lit(k)), F.lit(k - 1)).cast("int"))


def dataset_assignment(labelled: DataFrame, spec: PanelSpec, weights=(0.8, 0.2),
                       fraction: float = 0.01, small_weights=(0.8, 0.2),
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` (full train/test) and ``small`` (sample train/test, null outside it)."""
    key = F.col(spec.entity)
    small = F.when(sample_flag(key, fraction, seed),
                   split_label(unit_hash(key, SMALL_SPLIT_SALT, seed), small_weights))
    return (labelled.where(F.col(spec.label).isin(0, 1))
            .withColumn("split", split_label(unit_hash(key, SPLIT_SALT, seed), weights))
            .withColumn("small", small))
