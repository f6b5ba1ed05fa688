"""Per-entity rollup of statement histories.

For each continuous column: mean, sample standard deviation, min, max and the last value
(on the statement with the greatest (order, row_id)). For each categorical column: the
non-null count, the last value (null kept) and the number of distinct non-null values.

One grouped aggregate computes them all: a vector summary of the continuous columns, the
whole last statement as one ``max_by``, and counts and distinct sets of the categorical
codes. Each map task sends one partial row per entity, so an entity holding a large share of
the statements arrives pre-aggregated, and the number of shuffled rows does not depend on
the number of columns. The long forms are unpivoted from the finished rollup.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

from panelml.operators.statements import (categorical_array, continuous_array, dedupe_statements,
                                          fill_statements, usable_labels)
from panelml.spec import PanelSpec

CONTINUOUS_STATS = ("mean", "std", "min", "max", "last")
CATEGORICAL_STATS = ("count", "nunique")


def rollup_feature_names(spec: PanelSpec) -> list[str]:
    """Names of the numeric rollup columns, in stats-array order."""
    return ([f"{c}_{s}" for c in spec.continuous for s in CONTINUOUS_STATS]
            + [f"{c}_{s}" for c in spec.categorical for s in CATEGORICAL_STATS])


def rollup_by(statements: DataFrame, spec: PanelSpec, keys: tuple[str, ...],
              counts: dict[str, Column] | None = None) -> DataFrame:
    """Statistics of zero-filled, de-duplicated statements per ``keys``: keys, counts, stats, last_codes.

    ``counts`` names further columns, each the number of statements for which a condition holds.
    """
    counts = counts or {}
    s = statements.select(*keys, *[c.alias(name) for name, c in counts.items()],
                          F.struct(spec.order, spec.row_id).alias("_ord"),
                          continuous_array(statements, spec).alias("_x"),
                          categorical_array(statements, spec).alias("_codes"))
    summary = Summarizer.metrics("mean", "std", "min", "max").summary(array_to_vector(F.col("_x")))
    codes = [F.col("_codes")[j] for j in range(spec.n_categorical)]
    g = s.groupBy(*keys).agg(
        *[F.count_if(F.col(name)).alias(name) for name in counts],
        summary.alias("_m"), F.max_by(F.struct("_x", "_codes"), "_ord").alias("_last"),
        *[F.count(c).alias(f"_count{j}") for j, c in enumerate(codes)],
        *[F.collect_set(c).alias(f"_set{j}") for j, c in enumerate(codes)])
    per_column = F.arrays_zip(*[vector_to_array(F.col(f"_m.{k}")).alias(k) for k in CONTINUOUS_STATS[:-1]],
                              F.col("_last._x").alias("last"))
    stats = F.flatten(F.transform(per_column, lambda c: F.array(*[c[k] for k in CONTINUOUS_STATS])))
    category_counts = [v.cast("double") for j in range(spec.n_categorical)
                       for v in (F.col(f"_count{j}"), F.size(f"_set{j}"))]
    return g.select(*keys, *counts, F.concat(stats, F.array(*category_counts)).alias("stats"),
                    F.col("_last._codes").alias("last_codes"))


def entity_rollup(statements: DataFrame, spec: PanelSpec, dedupe: bool = True) -> DataFrame:
    """Rollup of every entity (labelled or not): entity, stats, last_codes.

    Null and NaN count as 0 in numeric columns; the deviation of a single statement is 0.
    """
    s = statements.select(*spec.statement_columns)
    s = fill_statements(dedupe_statements(s) if dedupe else s, spec)
    return rollup_by(s, spec, (spec.entity,))


def customer_rollup(statements: DataFrame, labels: DataFrame, spec: PanelSpec) -> DataFrame:
    """Rollup of labelled entities plus the label: the model input table.

    The rollup runs before the label join, so the join sees one row per entity on both
    sides and never a skewed statement-level key.
    """
    return entity_rollup(statements, spec).join(usable_labels(labels, spec), spec.entity, "inner").select(
        spec.entity, spec.label, "stats", "last_codes")


def rollup_per_statement(rollup: DataFrame, statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Repeat each entity's row once per distinct statement (statement grain, so entities with more statements weigh more)."""
    keys = statements.select(spec.entity, spec.row_id).distinct()
    return keys.join(rollup, spec.entity, "inner").select(spec.row_id, *rollup.columns)


def _names(columns: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(c) for c in columns])


def continuous_long(rollup: DataFrame, spec: PanelSpec, keys: tuple[str, ...]) -> DataFrame:
    """One row per rollup row and continuous column: keys, column_name, mean, std, min, max, last."""
    width = len(CONTINUOUS_STATS)
    cells = F.transform(_names(spec.continuous), lambda name, i: F.struct(
        name.alias("column_name"),
        *[F.get("stats", i * width + j).alias(k) for j, k in enumerate(CONTINUOUS_STATS)]))
    return rollup.select(*keys, F.inline(cells))


def categorical_long(rollup: DataFrame, spec: PanelSpec, keys: tuple[str, ...]) -> DataFrame:
    """One row per rollup row and categorical column: keys, column_name, count, last, nunique."""
    first = len(CONTINUOUS_STATS) * spec.n_continuous
    cells = F.transform(_names(spec.categorical), lambda name, i: F.struct(
        name.alias("column_name"),
        F.get("stats", i * 2 + first).cast("bigint").alias("count"),
        F.get("last_codes", i).alias("last"),
        F.get("stats", i * 2 + first + 1).cast("bigint").alias("nunique")))
    return rollup.select(*keys, F.inline(cells))


def continuous_rollup_long(statements: DataFrame, labels: DataFrame, spec: PanelSpec) -> DataFrame:
    return continuous_long(customer_rollup(statements, labels, spec), spec, (spec.entity,))


def categorical_rollup_long(statements: DataFrame, labels: DataFrame, spec: PanelSpec) -> DataFrame:
    return categorical_long(customer_rollup(statements, labels, spec), spec, (spec.entity,))


def approx_distinct_categories(statements: DataFrame, labels: DataFrame, spec: PanelSpec) -> DataFrame:
    """Sketch-based estimate of each labelled entity's distinct categorical values.

    The sketch holds few values exactly in a few bytes and has a fixed size beyond that.
    Copies of a statement do not change it, so no de-duplication is needed first.
    """
    s = fill_statements(statements.select(*spec.statement_columns), spec)
    cells = s.select(spec.entity, F.inline(F.arrays_zip(_names(spec.categorical).alias("column_name"),
                                                        categorical_array(s, spec).alias("code"))))
    est = cells.groupBy(spec.entity, "column_name").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("code", F.lit(14))), F.lit(0))
        .cast("bigint").alias("approx_nunique"))
    return est.join(usable_labels(labels, spec).select(spec.entity), spec.entity, "left_semi")
