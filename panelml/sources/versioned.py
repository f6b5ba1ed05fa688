"""A table folder whose versions are replaced atomically.

Each version is a complete Parquet folder ``v-<n>``; Spark's job commit writes its
``_SUCCESS`` marker last, and readers open the highest committed version. Writing a new
version therefore swaps the whole table at once: readers see the old or the new table,
never a mix. Old versions stay in place for readers still using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelml.session import list_children, path_exists


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions, the oldest first."""
    out = []
    for name in list_children(spark, root):
        if name.startswith("v-") and name[2:].isdigit():
            if path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    v = committed_versions(spark, root)
    return v[-1] if v else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, root, v)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/v-{version}")


def read_versions(spark: SparkSession, root: str, versions: list[int] | None = None) -> DataFrame:
    """The rows of several complete versions (by default all), each with its number in ``version``."""
    chosen = committed_versions(spark, root) if versions is None else versions
    rows = spark.read.parquet(*[f"{root.rstrip('/')}/v-{v}" for v in chosen])
    number = F.regexp_extract("_metadata.file_path", r"/v-(\d+)/[^/]*$", 1).cast("int")
    return rows.select("*", number.alias("version"))


def write_version(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version and return its number."""
    names = list_children(spark, root)
    used = [int(n[2:]) for n in names if n.startswith("v-") and n[2:].isdigit()]
    nxt = (max(used) + 1) if used else 1
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/v-{nxt}")
    return nxt
