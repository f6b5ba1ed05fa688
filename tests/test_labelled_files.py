"""Existing CSV files of labelled statements; all lines are made up for the test."""

import panel
import pytest
from panelml.sources import tables as T

HEADER = "who,no,day,x,y,code,mark,late"
LINES = [
    ("b", "train", 1, "﻿" + HEADER + "\r"),
    ("b", "train", 2, "ann,1,2025-01-31,1.5,nan,2, RV,1\r"),
    ("b", "train", 3, "ann,2,2025-02-30,1.5,,2,a,1"),  # no such date
    ("b", "train", 4, "ann,3,2025-02-28,n/a,,2,a,1"),
    ("b", "train", 5, "ann,4,2025-02-28,1,,2,a"),
    ("b", "train", 6, "ann,5,2025-02-28,1,,2,a,2"),
    ("b", "train", 7, ",6,2025-02-28,1,,2,a,1"),
    ("b", "train", 8, ""),
    ("b", "train", 9, 'ann,7,2025-02-28,1,,2,"a,1'),
    ("b", "train", 10, "ann,8,2025-03-31,,,,,0"),
    ("a", "train", 1, '"remark","late","mark","who","no","day","x"'),
    ("a", "train", 2, '"he said ""no"", twice","0","a ""b"", c","ann","1","2025-01-30","2.5"'),
    ("a", "train", 3, '"","1","","bob","9","2025-01-30",""'),
    ("c", "test", 1, HEADER),
    ("c", "test", 2, "ann,1,2025-01-31,7,0,2,a,1"),
    ("d", "test", 2, "ann,77,2025-01-31,7,0,2,a,1"),  # a file without line 1
]


def test_written_tables_and_csv_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, " RV", 0.1), (2, None, float("nan"))], "a int, b string, c double")
    T.write_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 1
    back = T.read_csv(spark, str(tmp_path / "csv"))
    assert back.dtypes == rows.dtypes and [r.b for r in back.orderBy("a").collect()] == [" RV", None]
    T.write_parquet(rows, str(tmp_path / "table"))
    T.write_parquet(rows.where("a = 1"), str(tmp_path / "table"))
    assert T.read_parquet(spark, str(tmp_path / "table")).collect() == rows.where("a = 1").collect()
