"""Delivered-file parsing on lines made up for the test, with every kind of irregular line."""

import datetime as dt
import uuid

from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from panelml.plans.delivery import merge_statements
from panelml.spec import PanelSpec

SPEC = PanelSpec(entity="customer_ID", row_id="statement_id", order="S_2", continuous=("x",),
                 categorical=("c", "s"))
SCHEMA = StructType([StructField("customer_ID", StringType()), StructField("statement_id", LongType()),
                     StructField("S_2", DateType()), StructField("x", DoubleType()),
                     StructField("c", IntegerType()), StructField("s", StringType())])
T1, T2, T3 = (dt.datetime(2026, 4, d) for d in (2, 7, 3))
F1 = ["\ufeffcustomer_ID,statement_id,S_2,x,c,s", "a,1,2026-04-01,1.5,3,RV\r", '"b",2,2026-04-02,,4,"E "',
      "c,3,2026-13-05,1.0,1,x", "d,4,2026-04-03,n/a,1,x", "e,5,2026-04", ",6,2026-04-03,1.0,1,x", "",
      "TRAILER,6"]
F2 = ["statement_id,customer_ID,S_2,s,c,x", "7,g,2026-04-05,IN,2,0.25", "TRAILER,1"]


def _files(spark):
    rows = [("f1", i + 1, T1, line) for i, line in enumerate(F1)]
    rows += [("f1", i + 1, T2, line) for i, line in enumerate(F1)]  # the same file delivered again
    rows += [("f2", i + 1, T3, line) for i, line in enumerate(F2)]
    return spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string")


def test_merge_prefers_latest_delivery(spark):
    base = spark.createDataFrame([("a", 1, dt.date(2026, 3, 1), 9.0, 1, "x"), ("z", 9, dt.date(2026, 3, 1), 1.0, 1, "y")],
                                 SCHEMA)
    d = spark.createDataFrame([("f1", 2, T1, "a", 1, dt.date(2026, 4, 1), 1.0, 2, None),
                               ("f2", 5, T2, "a", 1, dt.date(2026, 4, 1), 2.0, 3, "late"),
                               ("f1", 3, T1, "n", 5, dt.date(2026, 4, 1), 3.0, 1, "new")],
                              "file_name string, line_no long, received_at timestamp, customer_ID string, "
                              "statement_id long, S_2 date, x double, c int, s string")
    merged = {r.statement_id: r for r in merge_statements(base, d, SPEC).collect()}
    assert set(merged) == {1, 5, 9}
    assert merged[1].x == 2.0 and merged[1].s == "late"
    assert merged[9].s == "y"
    again = {r.statement_id: r for r in merge_statements(merge_statements(base, d, SPEC), d, SPEC).collect()}
    assert again == merged
