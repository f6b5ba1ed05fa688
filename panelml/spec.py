"""Column roles of a statement panel.

A panel has one entity key, a unique row id, an order column, continuous and categorical
feature columns, and (in the label table) a binary label. Roles are read from a
``column_roles`` table (``table_name, column_name, ordinal, role``) so that every job
works for any panel with the same shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class PanelSpec:
    entity: str
    row_id: str
    order: str
    continuous: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str = "target"

    @property
    def feature_columns(self) -> tuple[str, ...]:
        return self.continuous + self.categorical

    @property
    def n_continuous(self) -> int:
        return len(self.continuous)

    @property
    def n_categorical(self) -> int:
        return len(self.categorical)

    @property
    def statement_columns(self) -> tuple[str, ...]:
        return (self.entity, self.row_id, self.order) + self.feature_columns


def spec_from_roles(roles: DataFrame, table: str = "card_statements",
                    label_table: str = "default_labels") -> PanelSpec:
    """Build a spec from a column-role table.

    The role table has a fixed, schema-sized number of rows, so it is collected.
    Repeated (table_name, column_name) rows are copies and collapse; columns are taken
    in ``ordinal`` order.
    """
    rows = (roles.where(F.col("table_name").isin(table, label_table))
            .dropDuplicates(["table_name", "column_name"])
            .select("table_name", "column_name", "ordinal", "role")
            .collect())
    main = sorted((r for r in rows if r.table_name == table), key=lambda r: r.ordinal)

    def one(role: str) -> str:
        names = [r.column_name for r in main if r.role == role]
        if len(names) != 1:
            raise ValueError(f"expected one {role!r} column in {table}, found {names}")
        return names[0]

    labels = [r.column_name for r in rows if r.table_name == label_table and r.role == "label"]
    return PanelSpec(
        entity=one("entity"),
        row_id=one("row_id"),
        order=one("order"),
        continuous=tuple(r.column_name for r in main if r.role == "continuous"),
        categorical=tuple(r.column_name for r in main if r.role == "categorical"),
        label=labels[0] if labels else "target",
    )
