"""Samples, splits and statement grain on a made-up panel."""

import panel
import pytest
from pyspark.sql import functions as F

from panelml.operators import sampling
from panelml.operators.rollup import customer_rollup, rollup_per_statement
from panelml.operators.statements import attach_labels
from panelml.spec import spec_from_roles


@pytest.fixture(scope="module")
def labelled(spark):
    spec = spec_from_roles(spark.createDataFrame(panel.ROLES, "table_name string, column_name string, ordinal int, role string"))
    statements = spark.createDataFrame(panel.statement_rows(2000), panel.STATEMENTS)
    labels = spark.createDataFrame(panel.label_rows(2000), "who string, late int")
    return spec, statements, labels, attach_labels(statements, labels, spec)


def customers(df):
    return {r.who: r.late for r in df.select("who", "late").distinct().collect()}


def test_samples_take_whole_customers_of_both_classes(labelled):
    spec, _, _, rows = labelled
    sample = sampling.stratified_sample(rows, spec, 0.2)
    drawn = customers(sample)
    for late in (0, 1):
        assert 0.15 < sum(v == late for v in drawn.values()) / 1000 < 0.25
    assert sample.count() == rows.where(F.col("who").isin(list(drawn))).count()
    assert drawn == customers(sampling.stratified_sample(rows.repartition(7), spec, 0.2))
    parts = sampling.sample_and_split(rows, spec, 0.2)
    train, test = (customers(parts.where(F.col("split") == s)) for s in ("train", "test"))
    assert not train.keys() & test.keys() and train | test == drawn
    assert 0.7 < len(train) / len(drawn) < 0.9
    # The sample isn't a part of the full split's train side.
    full = customers(sampling.stratified_split(rows, spec).where("split = 'test'"))
    assert 0.1 < len(full.keys() & drawn.keys()) / len(drawn) < 0.3


def test_rows_split_within_customers(labelled):
    spec, _, _, rows = labelled
    split = sampling.stratified_split(rows, spec, unit="row")
    train, test = (customers(split.where(F.col("split") == s)) for s in ("train", "test"))
    assert train.keys() & test.keys() and split.count() == rows.count()


def test_statement_grain_repeats_each_rollup(labelled):
    spec, statements, labels, rows = labelled
    repeated = rollup_per_statement(customer_rollup(statements, labels, spec), statements, spec)
    assert repeated.count() == repeated.select("no").distinct().count() == rows.count()
    assert repeated.select("who", F.to_json(F.struct("stats"))).distinct().count() == len(customers(rows))
