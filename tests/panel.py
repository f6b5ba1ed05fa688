"""A small made-up panel in which column ``x`` tells defaulters from others."""

import random
from datetime import date, timedelta

from panelml.sources import tables as T

STATEMENTS = "who string, no long, day date, x double, y double, code int, mark string"
ROLES = [("card_statements", "who", 1, "entity"), ("card_statements", "no", 2, "row_id"), ("card_statements", "day", 3, "order"),
         ("card_statements", "x", 4, "continuous"), ("card_statements", "y", 5, "continuous"),
         ("card_statements", "code", 6, "categorical"), ("card_statements", "mark", 7, "categorical"),
         ("default_labels", "who", 1, "entity"), ("default_labels", "late", 2, "label")]
GRID = [("LogisticRegression", "maxIter", 20.0), ("LogisticRegression", "regParam", 0.01), ("DecisionTreeClassifier", "maxDepth", 2.0)]


def statement_rows(customers: int = 120, seed: int = 1) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for c in range(customers):
        for k in range(draw.randint(1, 5)):
            x = draw.gauss(c % 2, 0.4)
            rows.append((f"c{c}", len(rows), date(2025, 1, 31) + timedelta(31 * k), x, draw.choice([None, float("nan"), draw.random()]),
                         draw.choice([1, 2, None]), draw.choice(["a", "b", ""])))
    return [*rows, rows[0]]


def label_rows(customers: int = 120) -> list[tuple]:
    return [(f"c{c}", c % 2) for c in range(customers)] + [("c0", 0), ("nobody", 1), ("c1", None)]


def write_panel(spark, folder: str, customers: int = 120, grid: list[tuple] = GRID, seed: int = 1) -> str:
    tables = {T.STATEMENTS: (statement_rows(customers, seed), STATEMENTS), T.LABELS: (label_rows(customers), "who string, late int"),
              T.ROLES: (ROLES, "table_name string, column_name string, ordinal int, role string"),
              T.GRID: (grid, "family string, param string, value double")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(T.table_path(folder, name))
    return folder
