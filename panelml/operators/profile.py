"""Data profiles of the statement panel: missing values, category frequencies, history
lengths, the monthly time profile and approximate quantiles.

Per-column profiles unpivot each statement into one cell per column and aggregate by
column, so the plan does not grow with the schema width and map-side partial aggregates
keep the shuffle to one small row per (task, column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from panelml.functions.columns import category_text, is_floating, is_numeric, safe_ratio
from panelml.operators.statements import (dedupe_statements, fill_statements, statement_keys,
                                          usable_labels)
from panelml.spec import PanelSpec

QUANTILE_PROBABILITIES = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0)


def column_null_profile(statements: DataFrame, roles: DataFrame, table: str = "card_statements") -> DataFrame:
    """Per column: rows, nulls, NaNs, zeros, empty strings and the null share."""
    s = dedupe_statements(statements)
    cells = []
    for f in s.schema.fields:
        c = F.col(f.name)
        nan = F.isnan(c) if is_floating(f.dataType) else F.lit(False)
        zero = (c == 0) if is_numeric(f.dataType) else F.lit(False)
        empty = (c == "") if isinstance(f.dataType, StringType) else F.lit(False)
        cells.append(F.struct(F.lit(f.name).alias("column_name"),
                              c.isNull().alias("n"), F.coalesce(nan, F.lit(False)).alias("nan"),
                              F.coalesce(zero & ~nan, F.lit(False)).alias("zero"),
                              F.coalesce(empty, F.lit(False)).alias("empty")))
    long = s.select(F.inline(F.array(*cells)))
    prof = long.groupBy("column_name").agg(
        F.count("*").alias("rows"), F.count_if("n").alias("nulls"), F.count_if("nan").alias("nans"),
        F.count_if("zero").alias("zeros"), F.count_if("empty").alias("empties"))
    role = (roles.where(F.col("table_name") == table)
            .dropDuplicates(["table_name", "column_name"]).select("column_name", "role"))
    return prof.join(role, "column_name", "left").select(
        "column_name", "role", "rows", "nulls", "nans", "zeros", "empties",
        safe_ratio(F.col("nulls"), F.col("rows")).alias("null_share"))


def category_value_counts(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Statements and distinct entities per categorical value (null included), no fill."""
    s = dedupe_statements(statements.select(spec.entity, spec.row_id, *spec.categorical))
    types = {f.name: f.dataType for f in s.schema.fields}
    cells = s.select(spec.entity, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), category_text(F.col(c), types[c]).alias("value"))
        for c in spec.categorical])))
    return cells.groupBy("column_name", "value").agg(
        F.count("*").alias("statements"), F.count_distinct(spec.entity).alias("customers"))


def statement_count_histogram(statements: DataFrame, labels: DataFrame, spec: PanelSpec) -> DataFrame:
    """Entities by number of distinct statements and by whether they have a usable label."""
    n = statement_keys(statements, spec).groupBy(spec.entity).agg(F.count("*").alias("statements"))
    lab = usable_labels(labels, spec).select(spec.entity, F.lit(True).alias("labelled"))
    j = n.join(lab, spec.entity, "left").select(
        "statements", F.coalesce(F.col("labelled"), F.lit(False)).alias("labelled"))
    return j.groupBy("statements", "labelled").agg(F.count("*").alias("customers"))


def monthly_statement_counts(statements: DataFrame, labels: DataFrame, spec: PanelSpec) -> DataFrame:
    """Statements, entities, labelled entities and class-1 entities per calendar month.

    Statements are first reduced to (month, entity) rows, so the label join works at that
    grain and an entity with many statements adds only one row per month.
    """
    keys = statement_keys(statements, spec)
    per = (keys.groupBy(F.trunc(spec.order, "month").cast("date").alias("month"), spec.entity)
           .agg(F.count("*").alias("n")))
    lab = usable_labels(labels, spec)
    j = per.join(lab, spec.entity, "left")
    return j.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("statements"),
        F.count("*").alias("customers"),
        F.count(spec.label).alias("labelled_customers"),
        F.count_if(F.col(spec.label) == 1).alias("class1_customers"))


def approx_feature_quantiles(statements: DataFrame, spec: PanelSpec,
                             probabilities=QUANTILE_PROBABILITIES, accuracy: int = 20000) -> DataFrame:
    """Approximate quantiles per continuous column (null and NaN ignored).

    ``percentile_approx`` keeps a mergeable sketch per column, so the work is one pass with
    a rank error of at most n / accuracy; probabilities 0 and 1 use the exact min and max.
    """
    s = dedupe_statements(statements.select(spec.row_id, *spec.continuous))
    cells = s.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in spec.continuous]))
                     .alias("pos", "x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    probs = [float(p) for p in probabilities]
    q = cells.groupBy("pos").agg(
        F.percentile_approx("x", probs, accuracy).alias("q"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))
    names = F.array(*[F.lit(c) for c in spec.continuous])
    allpos = statements.sparkSession.range(spec.n_continuous).select(F.col("id").cast("int").alias("pos"))
    full = allpos.join(q, "pos", "left")
    exploded = full.select("pos", "lo", "hi", F.posexplode(F.array(*[F.lit(p) for p in probs]))
                           .alias("i", "probability"), "q")
    value = (F.when(F.col("probability") == 0.0, F.col("lo"))
             .when(F.col("probability") == 1.0, F.col("hi"))
             .otherwise(F.element_at("q", F.col("i") + 1)))
    return exploded.select(F.element_at(names, F.col("pos") + 1).alias("column_name"),
                           "probability", value.alias("value"))


def default_rate_by_category(rollup: DataFrame, spec: PanelSpec) -> DataFrame:
    """Entities, defaulters and default rate by each categorical column's last value."""
    cells = rollup.select(spec.label, F.inline(F.arrays_zip(
        F.array(*[F.lit(c) for c in spec.categorical]).alias("column_name"),
        F.col("last_codes").alias("value"))))
    agg = cells.groupBy("column_name", "value").agg(
        F.count("*").alias("customers"), F.count_if(F.col(spec.label) == 1).alias("defaulters"))
    return agg.select("column_name", "value", "customers", "defaulters",
                      safe_ratio(F.col("defaulters"), F.col("customers")).alias("default_rate"))


def feature_target_correlation(rollup: DataFrame, names: list[str], spec: PanelSpec) -> DataFrame:
    """Pearson correlation of each numeric rollup column with the label (null when constant).

    Computed from mergeable moments per column (a long-form grouped aggregate), never by
    collecting rows.
    """
    cells = rollup.select(F.col(spec.label).cast("double").alias("y"),
                          F.posexplode("stats").alias("pos", "x"))
    m = cells.groupBy("pos").agg(
        F.count("*").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    corr = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                  F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    nm = F.array(*[F.lit(n) for n in names])
    return m.select(F.element_at(nm, F.col("pos") + 1).alias("feature_name"), corr.alias("correlation"))


def class_feature_means(rollup: DataFrame, spec: PanelSpec) -> DataFrame:
    """Per continuous column and class: entity count, average c_mean and average c_last."""
    k = len(spec.continuous)
    cells = rollup.select(spec.label, F.posexplode(F.slice("stats", 1, 5 * k)).alias("i", "v"))
    cells = cells.where((F.col("i") % 5 == 0) | (F.col("i") % 5 == 4)).select(
        spec.label, (F.col("i") / 5).cast("int").alias("pos"), (F.col("i") % 5).alias("stat"), "v")
    agg = cells.groupBy("pos", spec.label).agg(
        F.count_if(F.col("stat") == 0).alias("customers"),
        F.avg(F.when(F.col("stat") == 0, F.col("v"))).alias("avg_mean"),
        F.avg(F.when(F.col("stat") == 4, F.col("v"))).alias("avg_last"))
    names = F.array(*[F.lit(c) for c in spec.continuous])
    return agg.select(F.element_at(names, F.col("pos") + 1).alias("column_name"),
                      F.col(spec.label).cast("int").alias(spec.label), "customers", "avg_mean", "avg_last")


def zero_fill_statements(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """All rows (repeats kept) with numeric nulls and NaN set to 0, as arrays."""
    from panelml.operators.statements import as_arrays
    return as_arrays(fill_statements(statements.select(*spec.statement_columns), spec), spec)
