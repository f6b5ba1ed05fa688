"""Drift, explanations, score history, stacking and calibration on small made-up panels."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict

import panel
import pytest
from panelml.operators.drift import _decile_bins, column_drift
from panelml.operators.explanation import top_contributions
from panelml.plans import monitoring as M
from panelml.plans import training as TR
from panelml.spec import spec_from_roles

FAMILIES = ("LogisticRegression", "LinearSVC")
GRID = [("LogisticRegression", "maxIter", 20.0), ("LogisticRegression", "regParam", 0.01), ("LinearSVC", "maxIter", 10.0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return panel.write_panel(spark, str(tmp_path_factory.mktemp("panel")), 200, GRID)


def known(value):
    return value is not None and value == value


def plain_psi(old, new, continuous):
    """The stability index of one column by sorting its values."""
    ordered = sorted(v for v in old if known(v))
    edges = sorted({ordered[max(0, math.ceil(k * len(ordered) / 10) - 1)] for k in range(1, 10)}) if continuous and ordered else []
    place = lambda v: None if not known(v) else bisect_left(edges, v) if continuous else v
    p, q = Counter(map(place, old)), Counter(map(place, new))
    total = 0.0
    for b in p.keys() | q.keys():
        x, y = max(p[b] / len(old), 1e-4), max(q[b] / len(new), 1e-4)
        total += (y - x) * math.log(y / x)
    return total


def test_drift_matches_sorted_columns(spark):
    spec = spec_from_roles(spark.createDataFrame(panel.ROLES, "table_name string, column_name string, ordinal int, role string"))
    rows = panel.statement_rows(150)
    moved = [(*r[:3], r[3] + 0.5, r[4], 3 if r[5] == 1 else r[5], r[6]) for r in panel.statement_rows(40, seed=9)]
    old, new = (spark.createDataFrame(r, panel.STATEMENTS) for r in (rows, moved))
    found = {r.column_name: r for r in column_drift(old, new, spec).collect()}
    assert set(found) == {"x", "y", "code", "mark"}
    for name, at in (("x", 3), ("y", 4), ("code", 5), ("mark", 6)):
        a, b = [r[at] for r in rows], [r[at] for r in moved]
        r = found[name]
        assert (r.old_rows, r.new_rows) == (len(rows), len(moved))
        assert r.old_missing == pytest.approx(sum(not known(v) for v in a) / len(a))
        assert r.psi == pytest.approx(plain_psi(a, b, name in "xy")), name
    assert found["x"].psi > 0.2
    for one, other in ((old, new.where("false")), (old.where("false"), new), (old.where("false"), new.where("false"))):
        assert all(r.psi is None and (r.old_missing is None or r.new_missing is None) for r in column_drift(one, other, spec).collect())


@pytest.mark.parametrize("bounds", [[], [0.5], [-9.0, 3.0, 3.5, 90.0]])
def test_deciles_are_exact_whatever_the_ranges(spark, bounds):
    values = [float(v * v % 101) for v in range(300)]
    cells = spark.createDataFrame([(False, "x", v) for v in values] + [(True, "x", 50.0)], "_new boolean, column_name string, value double")
    near = spark.createDataFrame([("x", bounds)], "column_name string, _bounds array<double>")
    found = {r["_bin"]: (r.old, r.new) for r in _decile_bins(cells, near).collect()}
    edges = sorted({sorted(values)[k * 30 - 1] for k in range(1, 10)})
    old = Counter(bisect_left(edges, v) for v in values)
    assert found == {b: (n, int(b == bisect_left(edges, 50.0))) for b, n in old.items()}


def test_contributions_in_order(spark):
    rows = spark.createDataFrame([("a", [3.0, 1.0, 1.0, 0.0]), ("b", [0.0, 0.0, 0.0, 9.0])], "who string, features array<double>")
    found = top_contributions(rows, "who", ["p", "q", "r", "s"], [1.0, 2.0, 2.0, -1.0], [1.0, 0.0, 0.0, 1.0], count=3).collect()
    assert [tuple(r) for r in found] == [("a", 1, 0, "p", 3.0, 2.0), ("a", 2, 1, "q", 1.0, 2.0), ("a", 3, 2, "r", 1.0, 2.0)]


def test_explanations_and_history_use_the_saved_model(spark, folder):
    with pytest.raises(FileNotFoundError):
        M.score_history(spark, folder, k=7)
    rows = M.explain_scores(spark, folder).collect()
    assert rows and all(r.contribution > 0 for r in rows)
    assert sum(r.feature_name.startswith("x_") for r in rows if r.rank == 1) > len({r.who for r in rows}) / 2
    history = M.score_history(spark, folder)
    last = {r.who: r for r in history.orderBy("month").collect()}
    assert history.count() == len({(r[0], r[2].strftime("%Y-%m")) for r in panel.statement_rows(200)})
    for r in TR.score_customers(spark, folder).collect():
        assert last[r.who].probability == pytest.approx(r.probability) and last[r.who].prediction == r.prediction
    by_customer = defaultdict(list)
    for r in history.orderBy("who", "month").collect():
        before = by_customer[r.who][-1] if by_customer[r.who] else None
        assert r.change is None if before is None else r.change == pytest.approx(r.probability - before)
        by_customer[r.who].append(r.probability)
