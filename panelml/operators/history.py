"""How entities develop over time: what was known at each month's end, and recent trends."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window, functions as F

from panelml.operators.rollup import rollup_by
from panelml.operators.statements import (continuous_array, dedupe_statements, fill_statements,
                                          usable_labels)
from panelml.spec import PanelSpec


def monthly_snapshots(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Each entity's rollup as of every month in which it has a statement.

    Returns entity, month (its first day), statements (so far), stats, last_codes. A statement
    counts towards its own month and all later ones, so the rows to aggregate grow with the
    number of months in the panel. Partial aggregation shuffles one row per entity, month and
    task; ranges of (entity, row id) keep an entity in one task, or in several if it is large.
    """
    ranged = statements.select(*spec.statement_columns).repartitionByRange(spec.entity, spec.row_id)
    s = fill_statements(dedupe_statements(ranged), spec)
    own = F.trunc(spec.order, "month")
    last = statements.select(F.max(own)).first()[0]  # one date
    months = F.sequence(own, F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    known = s.withColumn("month", F.explode(months))
    counts = {"statements": F.lit(True), "_own": own == F.col("month")}
    return rollup_by(known, spec, (spec.entity, "month"), counts).where("_own > 0").drop("_own")


def trend_features(statements: DataFrame, labels: DataFrame, spec: PanelSpec) -> DataFrame:
    """entity, label and ``trends``: per continuous column the last value minus the one before,
    the last value minus the mean, and the least-squares slope per day.

    All are 0 for a single statement, and the slope is 0 when all dates are equal.
    """
    s = fill_statements(dedupe_statements(statements.select(*spec.statement_columns)), spec)
    first = statements.select(F.min(spec.order)).first()[0]  # one date; keeps day numbers small
    day = F.datediff(spec.order, F.lit(first).cast("date")).cast("double")
    s = s.select(spec.entity, F.struct(spec.order, spec.row_id).alias("_ord"), day.alias("_day"),
                 continuous_array(s, spec).alias("_x"))

    # Spark keeps only the two newest rows per entity and task before it shuffles them.
    newest = Window.partitionBy(spec.entity).orderBy(F.desc("_ord"))
    two = (s.withColumn("_n", F.row_number().over(newest)).where("_n <= 2").groupBy(spec.entity)
           .agg(F.max_by("_x", -F.col("_n")).alias("last"), F.max_by("_x", "_n").alias("before")))

    both = F.concat("_x", F.transform("_x", lambda v: v * F.col("_day")))
    moments = s.groupBy(spec.entity).agg(
        Summarizer.mean(array_to_vector(both)).alias("m"), F.avg("_day").alias("mean_t"),
        F.var_pop("_day").alias("var_t"), (F.min("_day") < F.max("_day")).alias("spread"))
    k = spec.n_continuous
    moments = moments.withColumn("m", vector_to_array("m")).select(
        spec.entity, "mean_t", "var_t", "spread", F.slice("m", 1, k).alias("mean"),
        F.slice("m", k + 1, k).alias("mean_tx"))
    slope = lambda c: F.when(F.col("spread"), (c["mean_tx"] - F.col("mean_t") * c["mean"]) / F.col("var_t")).otherwise(0.0)
    trends = F.flatten(F.transform(F.arrays_zip("last", "before", "mean", "mean_tx"), lambda c: F.array(
        c["last"] - c["before"], c["last"] - c["mean"], slope(c))))
    return (two.join(moments, spec.entity).join(usable_labels(labels, spec), spec.entity)
            .select(spec.entity, spec.label, trends.alias("trends")))
