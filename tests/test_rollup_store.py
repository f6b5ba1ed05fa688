"""A stored rollup equals one that is made anew, whatever order deliveries come in."""

import datetime as dt

import panel
import pytest

from panelml.operators.rollup import entity_rollup
from panelml.plans.delivery import merge_statements
from panelml.plans.rollup_store import RollupStore, apply_deliveries
from panelml.sources.versioned import committed_versions
from panelml.spec import spec_from_roles

DAY = dt.date(2025, 9, 30)
FIRST, SECOND = dt.datetime(2026, 4, 2), dt.datetime(2026, 4, 9)
DELIVERIES = {
    ("f1", FIRST): [(1, "c0", 0, DAY, 5.0, 1.0, 2, "z"), (2, "new", 900, DAY, 1.0, None, None, None), (3, "c3", 901, DAY, 9.0, 2.0, 1, "a")],
    # A correction of a correction, a statement that moves to another customer, and one given back.
    ("f2", SECOND): [(1, "c0", 0, DAY, None, None, None, None), (2, "c5", 900, DAY, 2.0, 3.0, 1, "b"), (3, "alone", 902, DAY, 3.0, 1.0, 1, "a")],
}


def _by_entity(rollup) -> dict:
    return {r[0]: (r.stats, r.last_codes) for r in rollup.collect()}


@pytest.mark.parametrize("order", [[0, 1], [1, 0, 1]])
def test_equals_a_new_rollup(spark, tmp_path, order):
    spec = spec_from_roles(spark.createDataFrame(panel.ROLES, "table_name string, column_name string, ordinal int, role string"))
    base = spark.createDataFrame(panel.statement_rows(12), panel.STATEMENTS)
    schema = "line_no long, " + panel.STATEMENTS
    merged = None
    for (name, at), rows in DELIVERIES.items():
        part = spark.createDataFrame([(name, at, *r) for r in rows], "file_name string, received_at timestamp, " + schema)
        merged = part if merged is None else merged.unionByName(part)
    want = _by_entity(entity_rollup(merge_statements(base, merged, spec), spec))

    store = RollupStore(base, spec, str(tmp_path))
    assert _by_entity(store.current()) == _by_entity(entity_rollup(base, spec))
    for (name, at), rows in [list(DELIVERIES.items())[k] for k in order]:
        store.apply(spark.createDataFrame(rows, schema), name, at)
    got = _by_entity(RollupStore(base, spec, str(tmp_path)).current())
    assert got.keys() == want.keys() and "new" not in got and "alone" in got
    for who, (stats, codes) in want.items():
        assert got[who][0] == pytest.approx(stats, rel=1e-9, abs=1e-9) and got[who][1] == codes
    changed = spark.read.parquet(f"{tmp_path}/rollups/v-2").select("who").distinct().count()
    assert changed < 6


def test_waiting_deliveries_share_one_update(spark, tmp_path):
    """Three deliveries wait, the third with the same lines as the second; nothing is left to do afterwards."""
    spec = spec_from_roles(spark.createDataFrame(panel.ROLES, "table_name string, column_name string, ordinal int, role string"))
    base = spark.createDataFrame(panel.statement_rows(12), panel.STATEMENTS)
    names = base.columns
    text = lambda row: ",".join("" if v is None else str(v) for v in row)
    rows = [(name, n + 1, at + dt.timedelta(days=late), line) for (name, at), data in DELIVERIES.items()
            for late in ([0, 1] if name == "f2" else [0])
            for n, line in enumerate([",".join(names), *[text(r[1:]) for r in data], f"TRAILER,{len(data)}"])]
    files = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string")
    store = RollupStore(base, spec, str(tmp_path))
    for _ in range(2):
        apply_deliveries(store, files, base.schema)
        assert committed_versions(spark, store.rollups) == [1, 2]
    assert {tuple(r) for r in store.applied().collect()} == set(DELIVERIES)

    one_by_one = RollupStore(base, spec, f"{tmp_path}/other")
    for (name, at), data in DELIVERIES.items():
        one_by_one.apply(spark.createDataFrame(data, "line_no long, " + panel.STATEMENTS), name, at)
    assert _by_entity(store.current()) == _by_entity(one_by_one.current())
