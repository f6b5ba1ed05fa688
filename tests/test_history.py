"""Snapshots and trends against plain calculations, and streams that go on after a stop."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelml.operators import history, rollup
from panelml.spec import PanelSpec

SPEC = PanelSpec(entity="k", row_id="id", order="t", continuous=("x", "y"), categorical=("c",))

# Statements made up for the test: a late row, a repeated row, missing values, one date twice.
ROWS = [("a", 3, date(2025, 3, 9), 4.0, 1e5, "p"), ("a", 1, date(2025, 1, 31), 2.0, 1e5, None),
        ("a", 2, date(2025, 1, 2), None, 1e5, "q"), ("a", 3, date(2025, 3, 9), 4.0, 1e5, "p"),
        ("b", 4, date(2025, 2, 1), float("nan"), 5.0, "p"), ("c", 5, date(2025, 2, 3), 1.0, 2.0, ""),
        ("c", 6, date(2025, 2, 3), 3.0, 1.0, "q")]


@pytest.fixture()
def statements(spark):
    return spark.createDataFrame(ROWS, "k string, id long, t date, x double, y double, c string")


def test_snapshots_equal_rollups_of_earlier_statements(spark, statements):
    got = {(r.k, r.month): r for r in history.monthly_snapshots(statements, SPEC).collect()}
    assert set(got) == {("a", date(2025, 1, 1)), ("a", date(2025, 3, 1)), ("b", date(2025, 2, 1)), ("c", date(2025, 2, 1))}
    assert [got["a", date(2025, m, 1)].statements for m in (1, 3)] == [2, 3]
    for (k, month), row in got.items():
        known = statements.where((F.col("k") == k) & (F.trunc("t", "month") <= F.lit(month)))
        want = rollup.entity_rollup(known, SPEC).first()
        assert row.stats == pytest.approx(want.stats) and row.last_codes == want.last_codes


def test_trends_equal_a_fitted_line(spark, statements):
    labels = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0), ("z", 1)], "k string, target int")
    got = {r.k: r.trends for r in history.trend_features(statements, labels, SPEC).collect()}
    days, x = [0, 29, 66], [0.0, 2.0, 4.0]
    assert got["a"] == pytest.approx([2.0, 2.0, np.polyfit(days, x, 1)[0], 0.0, 0.0, 0.0], abs=1e-4 * 1e-5)
    assert got["b"] == [0.0] * 6
    assert got["c"] == pytest.approx([2.0, 1.0, 0.0, -1.0, -0.5, 0.0])


def test_snapshots_keep_an_entity_together(spark, monkeypatch):
    """Before statements are repeated for later months, those of an entity meet in one task, or in two at a boundary."""
    rows = [(f"e{i % 40}", i, date(2025, 1 + i // 40, 5), 1.0, 2.0, "p") for i in range(240)]
    statements = spark.createDataFrame(rows, "k string, id long, t date, x double, y double, c string").repartition(8)
    seen, rollup_by = [], history.rollup_by
    monkeypatch.setattr(history, "rollup_by", lambda known, *a: seen.append(known) or rollup_by(known, *a))
    small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(small, "false")
    try:
        assert history.monthly_snapshots(statements, SPEC).count() == 240
        assert seen[0].select("k", F.spark_partition_id()).distinct().count() < 40 + 8
    finally:
        spark.conf.unset(small)
