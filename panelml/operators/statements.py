"""Statement-level operators: de-duplication, label joins, class filters and zero-fill.

Repeated deliveries of a statement are exact copies, so de-duplication is a plain
``distinct()`` over the (pruned) columns a job needs: a hash aggregate with map-side
combine whose shuffle key is the whole row, so no single entity can skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from panelml.functions.columns import category_text, zero_filled
from panelml.spec import PanelSpec


def dedupe_statements(statements: DataFrame) -> DataFrame:
    """One row per statement id. Repeats are exact copies (NaN equals NaN, null equals null)."""
    return statements.distinct()


def usable_labels(labels: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per entity with a usable 0/1 label.

    Exact repeats collapse; rows whose label is null or outside {0, 1} are ignored. An
    entity whose usable rows disagree has no usable label.
    """
    y = F.col(spec.label)
    return (labels.where(y.isin(0, 1))
            .groupBy(spec.entity)
            .agg(F.min(y).alias("_lo"), F.max(y).alias("_hi"))
            .where(F.col("_lo") == F.col("_hi"))
            .select(spec.entity, F.col("_lo").cast("int").alias(spec.label)))


def attach_labels(statements: DataFrame, labels: DataFrame, spec: PanelSpec,
                  dedupe: bool = True) -> DataFrame:
    """Inner join of statements to usable labels on the entity key (many-to-one).

    Unlabelled entities, and labels without statements, are dropped. The label side has
    one row per entity; Catalyst broadcasts it when its size is under the broadcast
    threshold and otherwise shuffles both sides (AQE splits a skewed entity).
    """
    s = dedupe_statements(statements) if dedupe else statements
    return s.join(usable_labels(labels, spec), spec.entity, "inner")


def filter_class(labelled: DataFrame, spec: PanelSpec, value: int) -> DataFrame:
    """Keep rows of one class; nulls and other labels never match."""
    return labelled.where(F.col(spec.label) == F.lit(value))


def fill_statements(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Null and NaN become 0 in every numeric feature column; text columns keep nulls."""
    feats = set(spec.feature_columns)
    return statements.select(*[
        zero_filled(F.col(f.name), f.dataType).alias(f.name) if f.name in feats else F.col(f.name)
        for f in statements.schema.fields
    ])


def continuous_array(df: DataFrame, spec: PanelSpec) -> Column:
    return F.array(*[F.col(c).cast("double") for c in spec.continuous])


def categorical_array(df: DataFrame, spec: PanelSpec) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.array(*[category_text(F.col(c), types[c]) for c in spec.categorical])


def as_arrays(df: DataFrame, spec: PanelSpec, keep: tuple[str, ...] | None = None,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Pack feature columns into ``continuous`` (doubles) and ``categorical`` (text) arrays."""
    head = keep if keep is not None else (spec.entity, spec.row_id, spec.order)
    return df.select(*head, continuous_array(df, spec).alias("continuous"),
                     categorical_array(df, spec).alias("categorical"), *extra)


def latest_statement(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Each entity's statement with the greatest (order, row_id).

    A grouped ``max_by`` with partial aggregation: each map task sends one candidate per
    entity, so an entity holding a large share of rows does not overload one task. Copies
    of a statement are identical, so no de-duplication shuffle is needed first.
    """
    cols = [c for c in statements.columns if c != spec.entity]
    pick = F.max_by(F.struct(*cols), F.struct(spec.order, spec.row_id)).alias("_row")
    return statements.groupBy(spec.entity).agg(pick).select(spec.entity, "_row.*")


def statement_keys(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Distinct (entity, row_id, order) triples: a narrow de-duplication of the statements."""
    return statements.select(spec.entity, spec.row_id, spec.order).distinct()


def label_join_coverage(statements: DataFrame, labels: DataFrame, spec: PanelSpec) -> DataFrame:
    """How statements and labels match, at entity grain (one full outer join of per-entity rows)."""
    per_entity = (statement_keys(statements, spec)
                  .groupBy(spec.entity).agg(F.count("*").alias("n_statements")))
    y = F.col(spec.label)
    lab = (labels.groupBy(spec.entity)
           .agg(F.min(F.when(y.isin(0, 1), y)).alias("_lo"),
                F.max(F.when(y.isin(0, 1), y)).alias("_hi")))
    lab = lab.select(spec.entity,
                     (F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi"))).alias("usable"),
                     F.col("_lo").isNull().alias("unusable"),
                     ((F.col("_lo") == 1) & (F.col("_hi") == 1)).alias("class1"))
    j = per_entity.join(lab, spec.entity, "full_outer")
    has_stmt = F.col("n_statements").isNotNull()
    usable = F.coalesce(F.col("usable"), F.lit(False))
    return j.agg(
        F.count_if(has_stmt).alias("stmt_customers"),
        F.count_if(has_stmt & usable).alias("labelled_customers"),
        F.count_if(has_stmt & ~usable).alias("unlabelled_customers"),
        F.count_if(~has_stmt & usable).alias("label_only_customers"),
        F.count_if(F.coalesce(F.col("unusable"), F.lit(False))).alias("unusable_labels"),
        F.coalesce(F.sum(F.when(has_stmt & usable, F.col("n_statements"))), F.lit(0)).cast("bigint")
        .alias("labelled_statements"),
        F.coalesce(F.sum(F.when(has_stmt & ~usable, F.col("n_statements"))), F.lit(0)).cast("bigint")
        .alias("unlabelled_statements"),
        F.count_if(has_stmt & usable & F.coalesce(F.col("class1"), F.lit(False))).alias("class1_customers"),
    )
