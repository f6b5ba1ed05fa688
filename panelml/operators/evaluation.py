"""Quality of scored predictions, for any number of models at once.

Input is long-form scored rows: ``(entity, model_name, raw_score, probability, prediction,
target)``, one row per entity and model. Class 1 is positive. Every metric comes from
grouped aggregates keyed by model, so one pass serves all models, and ROC areas use range
running totals (:mod:`panelml.operators.ranking`) rather than a per-model global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelml.functions.columns import safe_ratio
from panelml.operators.ranking import running_totals

MODEL = "model_name"
VOTERS = ("GBTClassifier", "LinearSVC", "LogisticRegression", "DecisionTreeClassifier",
          "RandomForestClassifier")
FAMILIES = VOTERS + ("MultilayerPerceptronClassifier",)
ENSEMBLE_NAME = "Ensemble Classifier"


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Collapse exact re-run repeats: one row per (entity, model)."""
    return scores.distinct()


def binary_rows(scored: DataFrame, target: str = "target") -> DataFrame:
    return scored.where(F.col(target).isin(0, 1))


def score_value(scored: DataFrame) -> Column:
    """The class-1 score: the probability where there is one, else the raw margin."""
    return F.when(F.col("probability").isNotNull(), F.col("probability")).otherwise(F.col("raw_score"))


def confusion_matrix(scored: DataFrame, model: str = MODEL, prediction: str = "prediction",
                     target: str = "target") -> DataFrame:
    y, p = F.col(target), F.col(prediction)
    return binary_rows(scored, target).groupBy(model).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count("*").alias("n"))


def _f1(p: Column, r: Column) -> Column:
    return safe_ratio(2 * p * r, p + r)


def quality_from_confusion(conf: DataFrame, model: str = MODEL) -> DataFrame:
    """Accuracy, class-0 precision and recall, and F1 weighted by true class share."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    f1 = safe_ratio((tn + fp) * _f1(p0, r0) + (tp + fn) * _f1(p1, r1), n)
    return conf.select(model, safe_ratio(tp + tn, n).alias("accuracy"), p0.alias("precision"),
                       r0.alias("recall"), f1.alias("f1"))


def per_class_metrics(conf: DataFrame, model: str = MODEL) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = F.array(
        F.struct(F.lit(0).alias("class"), safe_ratio(tn, tn + fn).alias("precision"),
                 safe_ratio(tn, tn + fp).alias("recall"), (tn + fp).alias("support")),
        F.struct(F.lit(1).alias("class"), safe_ratio(tp, tp + fp).alias("precision"),
                 safe_ratio(tp, tp + fn).alias("recall"), (tp + fn).alias("support")))
    out = conf.select(model, F.inline(rows))
    return out.select(model, "class", "precision", "recall",
                      _f1(F.col("precision"), F.col("recall")).alias("f1"),
                      F.col("support").cast("bigint").alias("support"))


def _score_counts(scored: DataFrame, score: Column, model: str, target: str) -> DataFrame:
    y = F.col(target)
    return (binary_rows(scored, target).where(score.isNotNull())
            .groupBy(model, score.alias("score"))
            .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))


def roc_auc(scored: DataFrame, score: Column | None = None, model: str = MODEL,
            target: str = "target") -> DataFrame:
    """Exact ROC area: P(score of a class-1 row > score of a class-0 row), ties counting half.

    Null when a model lacks one of the classes.
    """
    g = _score_counts(scored, score if score is not None else score_value(scored), model, target)
    r = running_totals(g, [model], "score", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    a = r.groupBy(model).agg(
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_u") / (F.col("_p").cast("double") * F.col("_n")))
    return a.select(model, auc.alias("auc"))


def roc_curve_points(scored: DataFrame, model: str = MODEL, target: str = "target") -> DataFrame:
    """True and false positive counts and rates at each distinct score threshold."""
    g = _score_counts(scored, score_value(scored), model, target)
    r = running_totals(g, [model], "score", ["pos", "neg"], descending=True)
    totals = g.groupBy(model).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    r = r.join(totals, model, "inner")
    return r.select(model, F.col("score").alias("threshold"),
                    F.col("cum_pos").cast("bigint").alias("tp"), F.col("cum_neg").cast("bigint").alias("fp"),
                    safe_ratio(F.col("cum_pos"), F.col("P"), None).alias("tpr"),
                    safe_ratio(F.col("cum_neg"), F.col("N"), None).alias("fpr"))


def binned_roc_auc(scored: DataFrame, num_bins: int = 1000, model: str = MODEL,
                   target: str = "target") -> DataFrame:
    """ROC area from at most about ``num_bins`` thresholds of the raw score.

    Distinct scores, from the highest, are merged into runs of ``D // num_bins`` when that
    is at least 2 (D distinct scores), as MLlib's ``BinaryClassificationMetrics(numBins)`` does;
    the area is the trapezoid rule over the binned curve from (0, 0) to (1, 1). With at
    most ``num_bins`` distinct scores this is the exact area with ties counting half.
    """
    g = _score_counts(scored, F.col("raw_score"), model, target).withColumn("one", F.lit(1))
    r = running_totals(g, [model], "score", ["one"], descending=True)
    d = r.groupBy(model).agg(F.count("*").alias("_d"))
    r = r.join(d, model, "inner")
    grouping = F.floor(F.col("_d") / F.lit(num_bins))
    rank0 = F.col("cum_one") - 1
    r = r.withColumn("bin", F.when(grouping >= 2, F.floor(rank0 / grouping)).otherwise(rank0))
    bins = r.groupBy(model, "bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.partitionBy(model).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(model)
    c = bins.select(model, "bin", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"),
                    F.sum("pos").over(tot).alias("P"), F.sum("neg").over(tot).alias("N"))
    c = (c.withColumn("tpr", safe_ratio(F.col("tp"), F.col("P"), None))
         .withColumn("fpr", safe_ratio(F.col("fp"), F.col("N"), None)))
    prev = Window.partitionBy(model).orderBy("bin")
    c = c.withColumn("area", (F.col("fpr") - F.lag("fpr", 1, 0.0).over(prev))
                     * (F.col("tpr") + F.lag("tpr", 1, 0.0).over(prev)) / 2.0)
    a = c.groupBy(model).agg(F.sum("area").alias("_a"), F.first("P").alias("P"), F.first("N").alias("N"))
    return a.select(model, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a")).alias("auc"))


def compare_models(scored: DataFrame, model: str = MODEL, target: str = "target") -> DataFrame:
    q = quality_from_confusion(confusion_matrix(scored, model, target=target), model)
    return q.join(roc_auc(scored, model=model, target=target), model, "left").select(
        model, "accuracy", "precision", "recall", "f1", "auc")


def calibration_table(scored: DataFrame, bins: int = 10, model: str = MODEL,
                      target: str = "target") -> DataFrame:
    p = F.col("probability")
    rows = binary_rows(scored, target).where(p.isNotNull() & ~F.isnan(p))
    b = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy(model, b.alias("bin")).agg(
        F.count("*").alias("rows"), F.avg(p).alias("mean_probability"),
        F.avg((F.col(target) == 1).cast("double")).alias("default_rate"))


def prediction_matrix(scored: DataFrame, entity: str, voters=VOTERS, model: str = MODEL,
                      target: str = "target") -> DataFrame:
    """One row per entity: its label (null when its rows disagree) and each voter's prediction.

    Predictions are paired by entity in one grouped aggregate, never by label value.
    """
    m = F.col(model)
    cols = [F.max(F.when(m == F.lit(v), F.col("prediction"))).alias(f"prediction_{i}")
            for i, v in enumerate(voters)]
    agg = scored.groupBy(entity).agg(F.min(target).alias("_lo"), F.max(target).alias("_hi"), *cols)
    y = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).cast("int").alias(target)
    return agg.select(entity, y, *[f"prediction_{i}" for i in range(len(voters))])


def majority_vote(matrix: DataFrame, entity: str, n_voters: int = len(VOTERS),
                  target: str = "target") -> DataFrame:
    """Unweighted hard vote: 1.0 when more than half the voters predict 1."""
    preds = [F.col(f"prediction_{i}") for i in range(n_voters)]
    complete = matrix
    for p in preds:
        complete = complete.where(p.isNotNull())
    votes = sum(preds[1:], preds[0])
    share = votes / F.lit(float(n_voters))
    return complete.select(entity, target, votes.cast("int").alias("votes"),
                           share.alias("ensemble_prediction"),
                           (share > 0.5).cast("double").alias("final_prediction"))


def evaluate_votes(votes: DataFrame, target: str = "target", name: str = ENSEMBLE_NAME) -> DataFrame:
    named = votes.withColumn(MODEL, F.lit(name))
    q = quality_from_confusion(confusion_matrix(named, MODEL, "final_prediction", target))
    return q.select(F.col(MODEL).alias("model"), "accuracy", "precision", "recall", "f1")


def model_agreement(matrix: DataFrame, voters=VOTERS) -> DataFrame:
    pairs = []
    for a in range(len(voters)):
        for b in range(a + 1, len(voters)):
            pa, pb = F.col(f"prediction_{a}"), F.col(f"prediction_{b}")
            both = pa.isNotNull() & pb.isNotNull()
            pairs.append(F.struct(F.lit(voters[a]).alias("model_a"), F.lit(voters[b]).alias("model_b"),
                                  both.alias("both"), (both & (pa == pb)).alias("same")))
    cells = matrix.select(F.inline(F.array(*pairs)))
    agg = cells.groupBy("model_a", "model_b").agg(F.count_if("both").alias("customers"),
                                                  F.count_if("same").alias("agree"))
    return agg.select("model_a", "model_b", "customers", "agree",
                      safe_ratio(F.col("agree"), F.col("customers")).alias("agreement"))


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def report_lines(metrics: DataFrame, ensemble: DataFrame | None = None, order=FAMILIES,
                 model: str = MODEL) -> DataFrame:
    """Text report: a metrics line per model in ``order`` (absent ones skipped), then the
    ensemble's line without AUC. Numbers use the shortest round-tripping decimal."""
    rank = F.array_position(F.array(*[F.lit(m) for m in order]), F.col(model))
    lines = metrics.where(rank > 0).select(
        rank.cast("int").alias("_k"),
        F.concat(F.lit("Model: "), F.col(model), F.lit(", Accuracy: "), _num(F.col("accuracy")),
                 F.lit(", Precision: "), _num(F.col("precision")), F.lit(", Recall: "),
                 _num(F.col("recall")), F.lit(", F1 Score: "), _num(F.col("f1")),
                 F.lit(", AUC: "), _num(F.col("auc"))).alias("line"))
    if ensemble is not None:
        e = ensemble.select(
            F.lit(len(order) + 1).alias("_k"),
            F.concat(F.lit("Model: "), F.col("model"), F.lit(", Accuracy: "), _num(F.col("accuracy")),
                     F.lit(", Precision: "), _num(F.col("precision")), F.lit(", Recall: "),
                     _num(F.col("recall")), F.lit(", F1 Score: "), _num(F.col("f1"))).alias("line"))
        lines = lines.unionByName(e)
    w = Window.orderBy("_k")
    return lines.select(F.row_number().over(w).cast("int").alias("line_no"), "line")
