"""Jobs over delivered statement files: ingestion with quarantine, file audit, upsert merge,
batch scoring of the merged table, and a CSV read with inferred column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelml.operators.rollup import entity_rollup
from panelml.operators.statements import as_arrays, dedupe_statements
from panelml.plans import training as TR
from panelml.session import new_run_path, work_path
from panelml.sources import delivery as D
from panelml.sources import tables as T
from panelml.sources.versioned import read_current, read_version, write_version
from panelml.spec import PanelSpec

KEEP = ("file_name", "line_no", "received_at")


def _inputs(spark: SparkSession, data_dir: str):
    spec = T.load_spec(spark, data_dir)
    schema = T.read_table(spark, data_dir, T.STATEMENTS).select(*spec.statement_columns).schema
    return spec, schema, T.read_table(spark, data_dir, T.FILES)


def ingest_deliveries(spark: SparkSession, files: DataFrame, schema, spec: PanelSpec,
                      table_root: str, quarantine_root: str, audit_root: str | None = None):
    """Write valid rows to a typed statement table and rejects (with reasons) to a quarantine.

    Each run writes complete new versions, so re-running after a stop adds no duplicates.
    Returns (valid, rejects, audit) as read back from the written tables.
    """
    parsed = D.staged_lines(files, schema, spec, new_run_path(spark, "staged-lines"))
    valid, rejects = D.split_lines(D.originals_only(parsed, files))
    write_version(spark, valid.select(*KEEP, *[f.name for f in schema.fields]), table_root)
    write_version(spark, rejects, quarantine_root)
    audit = D.delivery_summary(files, parsed)
    if audit_root:
        write_version(spark, audit, audit_root)
    return read_current(spark, table_root), read_current(spark, quarantine_root), audit


def ingest_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered statements, typed, from the earliest copy of each delivery."""
    spec, schema, files = _inputs(spark, data_dir)
    run = new_run_path(spark, "ingest")
    valid, _, _ = ingest_deliveries(spark, files, schema, spec, f"{run}/statements",
                                    f"{run}/quarantine", f"{run}/audit")
    return D.typed_arrays(valid, schema, spec, KEEP)


def statement_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, schema, files = _inputs(spark, data_dir)
    return D.ingest(files, schema, spec, new_run_path(spark, "staged-lines"))[1]


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, schema, files = _inputs(spark, data_dir)
    return D.delivery_summary(files, D.staged_lines(files, schema, spec, new_run_path(spark, "staged-lines")))


def merge_statements(base: DataFrame, delivered: DataFrame, spec: PanelSpec) -> DataFrame:
    """Upsert by row id: the delivered row with the latest (received_at, file_name, line_no)
    replaces the base row; base rows without a delivery are kept.

    One grouped ``max_by`` over the union, keyed by the (unskewed) row id, with map-side
    partial aggregation. Merging the same delivery again gives the same table.
    """
    cols = [c for c in base.columns]
    rest = [c for c in cols if c != spec.row_id]
    prio_base = F.struct(F.lit(0).alias("k"), F.lit(None).cast("timestamp").alias("t"),
                         F.lit(None).cast("string").alias("f"), F.lit(None).cast("bigint").alias("l"))
    prio_new = F.struct(F.lit(1).alias("k"), F.col("received_at").alias("t"),
                        F.col("file_name").alias("f"), F.col("line_no").cast("bigint").alias("l"))
    u = base.select(*cols, prio_base.alias("_p")).unionByName(delivered.select(*cols, prio_new.alias("_p")))
    picked = u.groupBy(spec.row_id).agg(F.max_by(F.struct(*rest), "_p").alias("_r"))
    return picked.select(spec.row_id, "_r.*").select(*cols)


def latest_versions(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per row id: the one delivered last, by (received_at, file_name, line_no); rows that
    weren't delivered have nulls there and give way to all others."""
    rest = [c for c in rows.columns if c != spec.row_id]
    newest = F.max_by(F.struct(*rest), F.struct("received_at", "file_name", "line_no"))
    return rows.groupBy(spec.row_id).agg(newest.alias("_r")).select(spec.row_id, "_r.*").select(*rows.columns)


def statement_table_root(spark: SparkSession, data_dir: str) -> str:
    """Where the merged statement table of ``data_dir`` is kept from run to run."""
    return work_path(spark, "statement-tables", TR.cache_key(T.table_path(data_dir, T.STATEMENTS)))


def merged_statements(spark: SparkSession, data_dir: str,
                      table_root: str | None = None) -> tuple[PanelSpec, DataFrame]:
    """Merge all deliveries and put the result in place of the table's last version."""
    spec, schema, files = _inputs(spark, data_dir)
    root = table_root or statement_table_root(spark, data_dir)
    base = dedupe_statements(T.read_table(spark, data_dir, T.STATEMENTS).select(*schema.fieldNames()))
    valid, _ = D.ingest(files, schema, spec, new_run_path(spark, "staged-lines"))
    version = write_version(spark, merge_statements(base, valid, spec), root)
    return spec, read_version(spark, root, version)


def merge_statement_delivery(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The statement table after upserting every valid delivered statement.

    The table stays in ``table_root``, by default one folder per input. Each run adds a complete
    version; readers (:func:`panelml.sources.versioned.read_current`) see the last complete one.
    """
    spec, merged = merged_statements(spark, data_dir, table_root)
    return as_arrays(merged, spec)


def score_new_statements(spark: SparkSession, data_dir: str, family: str = "LogisticRegression",
                         k: int = 2) -> DataFrame:
    """Score every customer of the merged statement table with the saved feature model and classifier.

    Raises FileNotFoundError when either was not saved for these tables; nothing is trained here.
    """
    ft = TR.saved_feature_tables(spark, data_dir)
    mdir = TR.model_dir_for(spark, data_dir, k)
    TR.require_saved(spark, ft.model_path, mdir, [family])
    spec, merged = merged_statements(spark, data_dir)
    roll = entity_rollup(merged, spec, dedupe=False)
    scored = TR.score_rollups(spark, roll, spec, ft.model_path, mdir, family)
    out = new_run_path(spark, "scored")
    write_version(spark, scored, out)
    return read_current(spark, out)


def export_delivered_csv(spark: SparkSession, files: DataFrame, out_dir: str) -> list[tuple[str, list[str]]]:
    """Write the data lines of each original delivery as CSV text, one folder per header layout.

    Returns (folder, column names) per layout; the number of layouts is small (column
    orders), so that list is collected.
    """
    kinds = D.line_kinds(files)
    orig = D.deliveries(files).where("original").select(*D.DELIVERY)
    kinds = kinds.join(orig, D.DELIVERY, "left_semi")
    headers = (kinds.where(F.col("kind") == "header")
               .select(*D.DELIVERY, F.regexp_replace("text", "^" + D.BOM, "").alias("header")))
    layouts = headers.select("header").distinct().withColumn("layout", F.abs(F.xxhash64("header")))
    data = (kinds.where(F.col("kind") == "data").join(headers, D.DELIVERY, "inner")
            .join(layouts, "header", "inner").select("layout", "text"))
    data.write.partitionBy("layout").text(out_dir)
    return [(f"{out_dir}/layout={r.layout}", [c.strip('"') for c in r.header.split(",")])
            for r in layouts.collect()]


def read_statement_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered statement CSV with column names from each header and inferred types.

    Layouts are read separately (their column orders differ) and combined by name; a
    column whose inferred type differs between layouts is kept as text.
    """
    files = T.read_table(spark, data_dir, T.FILES)
    out = new_run_path(spark, "delivered-csv")
    parts = [spark.read.option("header", False).option("inferSchema", True).csv(folder).toDF(*names)
             for folder, names in export_delivered_csv(spark, files, out)]
    types: dict[str, set] = {}
    for p in parts:
        for f in p.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    mixed = {n for n, t in types.items() if len(t) > 1}
    parts = [p.select(*[F.col(c).cast("string").alias(c) if c in mixed else F.col(c) for c in p.columns])
             for p in parts]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p, allowMissingColumns=True)
    return result
