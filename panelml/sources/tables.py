"""Readers and writers for the panel tables.

Every reader takes the folder that holds ``<name>.parquet`` tables; nothing here names a
particular data set. Writers overwrite (datasets), write one headed CSV part (samples), or
refuse an existing path (reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelml.spec import PanelSpec, spec_from_roles

STATEMENTS = "card_statements"
LABELS = "default_labels"
ROLES = "column_roles"
GRID = "param_grid"
SCORES = "model_scores"
FILES = "statement_files"
LABELLED_FILES = "labelled_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_spec(spark: SparkSession, data_dir: str) -> PanelSpec:
    return spec_from_roles(read_table(spark, data_dir, ROLES), STATEMENTS, LABELS)


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = True,
             null_value: str | None = None) -> DataFrame:
    """Headed CSV; with no schema the column types are inferred by a pass over the data.

    ``null_value`` names the null marker when empty strings must stay distinct from nulls.
    """
    reader = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path``; vector columns keep their ML attribute metadata."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True, null_value: str | None = None) -> None:
    """Overwrite ``path`` with a headed CSV; ``single_file`` makes one part (small samples only).

    Whitespace in text fields is kept, so codes such as ' RV' survive a round trip.
    """
    # Rows are read and filtered by many tasks; only what is left goes to the one that writes.
    out = df.repartition(1) if single_file else df
    writer = (out.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def write_report(lines: DataFrame, path: str, column: str = "line", order: str = "line_no",
                 mode: str = "errorifexists") -> None:
    """Write report lines as one text file; by default it fails when ``path`` already exists."""
    lines.orderBy(order).select(column).coalesce(1).write.mode(mode).text(path)
