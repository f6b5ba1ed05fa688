"""Tables read by the corpus jobs, and intermediate results kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelml.session import new_run_path


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and returns the written table.

    This cuts the lineage, so a lost executor costs a re-read and not a re-run, and keeps
    results that several later steps read from being computed for each of them.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
