"""How well models rank: gains over the riskiest tenths, and whether two areas differ by more than chance.

Both need each row's place among all rows of a model. Places come from counts per score and
range running totals (:mod:`panelml.operators.ranking`), so no task sorts a whole model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelml.functions.columns import safe_ratio
from panelml.operators.evaluation import MODEL, binary_rows, score_value
from panelml.operators.ranking import running_totals

PAIR = ["model_a", "model_b"]


def _ranked(scored: DataFrame, entity: str) -> DataFrame:
    """Add ``rank`` from 1 within each model: highest score first, ties by ``entity``.

    Many rows may share a score, so ties are first counted by the start of the entity's name.
    """
    rows = scored.withColumn("_start", F.substring(entity, 1, 2))
    counts = rows.groupBy(MODEL, "score", "_start").agg(F.count("*").alias("n"))
    scores = running_totals(counts.groupBy(MODEL, "score").agg(F.sum("n").alias("n")),
                            [MODEL], "score", ["n"], descending=True)
    earlier = Window.partitionBy(MODEL, "score").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_ties", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
               .join(scores.select(MODEL, "score", (F.col("cum_n") - F.col("n")).alias("_above")),
                     [MODEL, "score"], "inner"))
    inside = Window.partitionBy(MODEL, "score", "_start").orderBy(entity)
    return (rows.join(offsets, [MODEL, "score", "_start"], "inner")
            .withColumn("rank", F.col("_above") + F.col("_ties") + F.row_number().over(inside)))


def gains_table(scored: DataFrame, entity: str) -> DataFrame:
    """Per model and tenth of its entities, riskiest first: defaulters, share captured so far, and lift."""
    rows = binary_rows(scored).select(MODEL, entity, "target", score_value(scored).alias("score"))
    rows = rows.where(F.col("score").isNotNull())
    sizes = rows.groupBy(MODEL).agg(F.count("*").alias("_n"))
    tenth = (F.floor(10 * (F.col("rank") - 1) / F.col("_n")) + 1).cast("int")
    tenths = (_ranked(rows, entity).join(sizes, MODEL, "inner").groupBy(MODEL, tenth.alias("tenth"))
              .agg(F.count("*").alias("customers"), F.count_if(F.col("target") == 1).alias("defaulters")))
    # At most ten rows per model from here on.
    model = Window.partitionBy(MODEL)
    so_far = model.orderBy("tenth").rowsBetween(Window.unboundedPreceding, 0)
    bad, all_rows = F.sum("defaulters").over(model), F.sum("customers").over(model)
    return tenths.select(
        MODEL, "tenth", "customers", "defaulters",
        safe_ratio(F.sum("defaulters").over(so_far), bad, None).alias("captured"),
        safe_ratio(F.col("defaulters") / F.col("customers"), bad / all_rows, None).alias("lift"))


def _placements(rows: DataFrame, side: str) -> DataFrame:
    """Per pair and score of one side: the share of the other class that it ranks rightly against."""
    score = f"score_{side}"
    counts = rows.groupBy(*PAIR, score).agg(F.count_if(F.col("target") == 1).alias("pos"),
                                            F.count_if(F.col("target") == 0).alias("neg"))
    totals = counts.groupBy(*PAIR).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_q"))
    r = running_totals(counts, PAIR, score, ["pos", "neg"]).join(totals, PAIR, "inner")
    return r.select(
        *PAIR, score,
        safe_ratio(F.col("cum_neg") - F.col("neg") / 2, F.col("_q"), None).alias(f"_pos_{side}"),
        safe_ratio(F.col("_p") - F.col("cum_pos") + F.col("pos") / 2, F.col("_p"), None).alias(f"_neg_{side}"))


def _snap(value: Column) -> Column:
    return F.when(F.abs(value) < 1e-12, 0.0).otherwise(value)


def auc_differences(scored: DataFrame, entity: str) -> DataFrame:
    """ROC areas of each pair of models over their common entities, and the standard error of the gap.

    The error follows from the variance of each entity's placement under one model minus that
    under the other (DeLong's method). Areas are null without both classes; the error is null
    with fewer than two entities of a class.
    """
    def pairs(items: str, row) -> Column:
        one_with_all = F.transform(items, lambda a: F.transform(items, lambda b: row(a, b)))
        return F.filter(F.flatten(one_with_all), lambda p: p["model_a"] < p["model_b"])

    models = scored.agg(F.collect_set(MODEL).alias("_m")).select(F.inline(pairs(
        "_m", lambda a, b: F.struct(a.alias("model_a"), b.alias("model_b")))))
    # An entity has one row per model, so its list is as short as the list of models.
    by_entity = (binary_rows(scored).withColumn("score", score_value(scored)).where(F.col("score").isNotNull())
                 .groupBy(entity, "target").agg(F.collect_list(F.struct(MODEL, "score")).alias("_s")))
    rows = by_entity.select(entity, "target", F.inline(pairs("_s", lambda a, b: F.struct(
        a[MODEL].alias("model_a"), b[MODEL].alias("model_b"),
        a["score"].alias("score_a"), b["score"].alias("score_b")))))
    placed = (rows.join(_placements(rows, "a"), [*PAIR, "score_a"], "inner")
              .join(_placements(rows, "b"), [*PAIR, "score_b"], "inner"))
    pos, neg = F.col("target") == 1, F.col("target") == 0
    gaps = placed.groupBy(*PAIR).agg(
        F.count("*").alias("customers"), F.count_if(pos).alias("_p"), F.count_if(neg).alias("_q"),
        F.avg(F.when(pos, F.col("_pos_a"))).alias("auc_a"), F.avg(F.when(pos, F.col("_pos_b"))).alias("auc_b"),
        F.var_samp(F.when(pos, F.col("_pos_a") - F.col("_pos_b"))).alias("_vp"),
        F.var_samp(F.when(neg, F.col("_neg_a") - F.col("_neg_b"))).alias("_vq"))
    error = F.when((F.col("_p") > 1) & (F.col("_q") > 1),
                   F.sqrt(F.col("_vp") / F.col("_p") + F.col("_vq") / F.col("_q")))
    return models.join(gaps, PAIR, "left").select(
        *PAIR, F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), "auc_a", "auc_b",
        _snap(F.col("auc_a") - F.col("auc_b")).alias("difference"), _snap(error).alias("std_error"))
