"""Operators against brute-force answers on small inputs built here (odd rows included)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelml.operators import evaluation as ev
from panelml.operators import features as fx
from panelml.operators import rollup, sampling
from panelml.plans import panel
from panelml.sources import tables as T
from panelml.spec import PanelSpec

SPEC = PanelSpec(entity="k", row_id="id", order="t", continuous=("x",), categorical=("cn", "cs"))


def _small(spark):
    rows = [("a", 3, 3, 4.0, 1, None), ("a", 1, 1, 2.0, 1, "x"), ("a", 2, 2, None, None, "y"),
            ("b", 4, 1, 5.0, 2, "x"), ("c", 5, 1, float("nan"), None, None), ("c", 6, 2, 6.0, 2, "x"),
            ("c", 6, 2, 6.0, 2, "x")]  # the last row repeats a statement, as a re-delivery would
    return spark.createDataFrame(rows, "k string, id long, t int, x double, cn int, cs string")


def test_rollup_edge_cases(spark):
    out = {r.k: r for r in rollup.entity_rollup(_small(spark), SPEC).collect()}
    a, b, c = out["a"], out["b"], out["c"]
    assert a.stats[:5] == pytest.approx([2.0, 2.0, 0.0, 4.0, 4.0])
    assert a.stats[5:] == [3.0, 2.0, 2.0, 2.0]
    assert a.last_codes == ["1", None]
    assert b.stats == pytest.approx([5.0, 0.0, 5.0, 5.0, 5.0, 1.0, 1.0, 1.0, 1.0])
    assert c.stats[:5] == pytest.approx([3.0, math.sqrt(18.0), 0.0, 6.0, 6.0])
    assert c.stats[5:] == [2.0, 2.0, 1.0, 1.0]
    assert c.last_codes == ["2", "x"]


def test_rollup_matches_pandas_on_irregular_tables(spark, odd):
    spec = T.load_spec(spark, odd)
    st, lab = T.read_table(spark, odd, T.STATEMENTS), T.read_table(spark, odd, T.LABELS)
    got = {r.customer_ID: r for r in rollup.customer_rollup(st, lab, spec).collect()}
    p = st.toPandas().drop_duplicates("statement_id")
    labels = lab.toPandas()
    labels = labels[labels.target.isin([0, 1])].drop_duplicates()
    labels = labels.groupby("customer_ID").filter(lambda g: g.target.nunique() == 1).drop_duplicates("customer_ID")
    p = p[p.customer_ID.isin(labels.customer_ID)].sort_values(["customer_ID", "S_2", "statement_id"])
    assert set(got) == set(p.customer_ID)
    for cid, g in p.groupby("customer_ID"):
        exp = []
        for c in spec.continuous:
            v = g[c].astype(float).fillna(0.0)
            s = v.std(ddof=1)
            exp += [v.mean(), 0.0 if np.isnan(s) else s, v.min(), v.max(), v.iloc[-1]]
        for c in spec.categorical:
            v = g[c] if g[c].dtype == object else g[c].astype(float).fillna(0.0)
            exp += [float(v.notna().sum()), float(v.dropna().nunique())]
        np.testing.assert_allclose(got[cid].stats, exp, rtol=1e-9, atol=1e-9)


GOLDEN = [(7676, 717, 788, 2024, 0.8656849620705043, 0.8651091547517185),
          (7767, 626, 791, 2021, 0.8735385988398037, 0.8722429147167934),
          (7791, 602, 811, 2001, 0.8738955823293173, 0.8722373876360492),
          (7562, 831, 826, 1986, 0.852119589468987, 0.8521632364621854),
          (7751, 642, 947, 1865, 0.8581883087907184, 0.8553878146462047),
          (7684, 709, 753, 2059, 0.8695225345827755, 0.8691786660780918)]


def test_golden_confusion_matrices(spark):
    rows = [(f"m{i}", tn, fp, fn, tp, tn + fp + fn + tp) for i, (tn, fp, fn, tp, _, _) in enumerate(GOLDEN)]
    conf = spark.createDataFrame(rows, "model_name string, tn long, fp long, fn long, tp long, n long")
    got = {r.model_name: r for r in ev.quality_from_confusion(conf).collect()}
    for i, (tn, fp, fn, tp, acc, f1) in enumerate(GOLDEN):
        assert got[f"m{i}"].accuracy == pytest.approx(acc, abs=1e-15)
        assert got[f"m{i}"].f1 == pytest.approx(f1, abs=1e-15)
        assert got[f"m{i}"].precision == pytest.approx(tn / (tn + fn), abs=1e-15)


def _scored(spark, pairs, name="m"):
    rows = [(f"c{i}", name, float(s), None, float(s > 0.5), y) for i, (s, y) in enumerate(pairs)]
    return spark.createDataFrame(rows, "customer_ID string, model_name string, raw_score double, "
                                       "probability double, prediction double, target int")


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


def test_auc_with_ties(spark):
    pairs = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]
    assert ev.roc_auc(_scored(spark, pairs)).collect()[0].auc == pytest.approx(5 / 6)
    assert ev.binned_roc_auc(_scored(spark, pairs)).collect()[0].auc == pytest.approx(5 / 6)


def test_auc_many_ranges_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pairs = [(float(round(s, 2)), int(y)) for s, y in zip(rng.random(3000), rng.random(3000) < 0.3)]
    got = ev.roc_auc(_scored(spark, pairs)).collect()[0].auc
    assert got == pytest.approx(_brute_auc(pairs), abs=1e-12)
    binned = ev.binned_roc_auc(_scored(spark, pairs)).collect()[0].auc
    assert abs(binned - _brute_auc(pairs)) < 0.01


def test_auc_single_class_is_null(spark):
    assert ev.roc_auc(_scored(spark, [(0.2, 1), (0.4, 1)])).collect()[0].auc is None


def test_votes(spark):
    rows = []
    for cust, votes in (("a", "11100"), ("b", "11000"), ("c", "01100")):
        for i, v in enumerate(votes):
            rows.append((cust, ev.VOTERS[i], 0.0, None, float(v), 1))
    scored = spark.createDataFrame(rows, "customer_ID string, model_name string, raw_score double, "
                                         "probability double, prediction double, target int")
    votes = {r.customer_ID: r for r in ev.majority_vote(ev.prediction_matrix(scored, "customer_ID"),
                                                         "customer_ID").collect()}
    assert [votes[c].final_prediction for c in "abc"] == [1.0, 0.0, 0.0]
    assert votes["a"].votes == 3


def test_splits_are_disjoint_and_repeatable(spark, sf001):
    a = panel.stratified_split_by_customer(spark, sf001)
    b = panel.stratified_split_by_customer(spark, sf001).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    per = a.groupBy("customer_ID").agg(F.countDistinct("split").alias("n")).where("n > 1")
    assert per.count() == 0


def test_folds_cover_every_customer_once(spark, sf001):
    f = panel.cv_fold_assignment(spark, sf001, k=3)
    assert f.select("customer_ID").distinct().count() == f.count()
    assert {r.fold for r in f.collect()} <= {0, 1, 2}


def test_index_dictionary_matches_string_indexer(spark):
    rows = [("p", "train", [5.0], ["b"]), ("q", "train", [1.0], ["a"]), ("r", "train", [2.0], ["c"]),
            ("s", "train", [2.0], ["c"]), ("t", "train", [3.0], [None]), ("u", "test", [9.0], ["z"]),
            ("v", "test", [0.0], [None])]
    spec = PanelSpec(entity="customer_ID", row_id="id", order="t", continuous=(), categorical=("cs",))
    roll = spark.createDataFrame(rows, "customer_ID string, split string, stats array<double>, "
                                       "last_codes array<string>")
    roll = roll.withColumn("stats", F.array(F.col("stats")[0], F.col("stats")[0]))
    d = {r["value"]: r["index"] for r in fx.category_dictionary(roll, spec).collect()}
    assert d == {"c": 0, "a": 1, "b": 2}
    model = fx.fit_features(roll.where("split = 'train'"), spec)
    feats = {r.customer_ID: r.features for r in fx.as_array(fx.apply_features(model, roll, spec, ("customer_ID",))).collect()}
    idx = {r.customer_ID: r["index"] for r in fx.category_indices(roll, spec, "customer_ID").collect()}
    for cust, vec in feats.items():
        assert vec[0] == idx[cust]
    assert feats["u"][0] == 3.0 and feats["v"][0] == 3.0
    assert feats["u"][1] == pytest.approx(0.1 + 0.8 * (9 - 1) / 4)
    assert feats["v"][1] == pytest.approx(0.1 - 0.8 / 4)


def test_feature_width_and_layers(spark, sf001):
    spec = T.load_spec(spark, sf001)
    assert fx.feature_width(spec) == 918
    assert fx.mlp_layers(918) == [918, 460, 230, 2]
    names = fx.slot_names(spec)
    assert names[0][1] == "B_30_last_indexed" and names[11][1] == "P_2_mean" and len(names) == 918
