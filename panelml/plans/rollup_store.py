"""Customer rollups that are kept up to date, delivery after delivery.

A store is a folder with two tables that only grow: ``delivered`` holds the delivered statements,
``rollups`` a version for each update with the rollups that it changed (and, first, those of all
customers). An entity's newest row counts. An update takes one delivery, or all that are waiting at
once, and summarises only the entities whose statements they add, replace or move to another entity;
their history comes from the base table and from ``delivered``.

Both tables take rows more than once without harm: a statement's newest version wins, whenever it
was applied. So deliveries may come in any order, and one that was stopped halfway is applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelml.operators.rollup import entity_rollup
from panelml.operators.statements import usable_labels
from panelml.plans import training as TR
from panelml.plans.delivery import latest_versions
from panelml.session import new_run_path, work_path
from panelml.sources import delivery as D
from panelml.sources import tables as T
from panelml.sources.versioned import current_version, read_versions, write_version
from panelml.spec import PanelSpec


class RollupStore:
    """The rollups of ``base`` (statements as first stored, repeats allowed) and of later deliveries."""

    def __init__(self, base: DataFrame, spec: PanelSpec, root: str):
        self.spark, self.spec = base.sparkSession, spec
        self.base = base.select(*spec.statement_columns)
        self.delivered, self.rollups = f"{root}/delivered", f"{root}/rollups"
        if current_version(self.spark, self.rollups) is None:
            self._write(entity_rollup(self.base, spec), None)

    def _write(self, rollups: DataFrame, update: int | None) -> None:
        write_version(self.spark, rollups.select(
            self.spec.entity, "stats", "last_codes", F.lit(update).cast("int").alias("update")), self.rollups)

    def applied(self) -> DataFrame:
        """The deliveries (file_name, received_at) that changed a rollup."""
        if current_version(self.spark, self.delivered) is None:
            return self.spark.createDataFrame([], "file_name string, received_at timestamp")
        # An update that was stopped halfway has delivered rows without rollups.
        done = read_versions(self.spark, self.rollups).select(F.col("update").alias("version")).distinct()
        return read_versions(self.spark, self.delivered).join(done, "version", "left_semi").select(*D.DELIVERY).distinct()

    def apply(self, rows: DataFrame, file_name: str, received_at) -> None:
        """Bring the rollups up to date with one delivery's valid ``rows`` (statement columns and line_no)."""
        self.apply_all(rows.withColumns({"file_name": F.lit(file_name), "received_at": F.lit(received_at).cast("timestamp")}))

    def apply_all(self, rows: DataFrame) -> None:
        """Bring the rollups up to date with the valid ``rows`` of any number of deliveries, which name theirs."""
        entity, row_id = self.spec.entity, self.spec.row_id
        version = write_version(self.spark, rows.select(*D.DELIVERY, "line_no", *self.spec.statement_columns), self.delivered)
        log = read_versions(self.spark, self.delivered)
        ids = read_versions(self.spark, self.delivered, [version]).select(row_id).distinct()
        # Whoever has or had one of these statements: by the base table, or by any delivery.
        owners = self.base.select(entity, row_id).unionByName(log.select(entity, row_id))
        touched = owners.join(ids, row_id, "left_semi").select(entity).distinct()
        kept = self.base.join(touched, entity, "left_semi").join(log.select(row_id).distinct(), row_id, "left_anti")
        newest = latest_versions(log, self.spec).join(touched, entity, "left_semi")
        history = kept.select(*self.spec.statement_columns).unionByName(newest.select(*self.spec.statement_columns))
        # An entity without statements keeps a row without statistics.
        self._write(touched.join(entity_rollup(history, self.spec), entity, "left"), version)

    def current(self) -> DataFrame:
        """The rollup of every entity that has statements: entity, stats, last_codes."""
        newest = F.max_by(F.struct("stats", "last_codes"), "version").alias("_r")
        return (read_versions(self.spark, self.rollups).groupBy(self.spec.entity).agg(newest)
                .where("_r.stats is not null").select(self.spec.entity, "_r.*"))


def apply_deliveries(store: RollupStore, files: DataFrame, schema) -> None:
    """Apply the deliveries of ``files`` (lines) that the store lacks, all in one update.

    A statement's newest version wins within an update as it does between them, so a customer whom
    several deliveries touch is summarised once.
    """
    new = D.deliveries(files).where("original").select(*D.DELIVERY).join(store.applied(), D.DELIVERY, "left_anti")
    if new.isEmpty():
        return
    lines = files.join(new, D.DELIVERY, "left_semi")
    valid, _ = D.split_lines(D.staged_lines(lines, schema, store.spec, new_run_path(files.sparkSession, "staged-lines")))
    store.apply_all(valid)


def incremental_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rollups of labelled customers after all deliveries, brought up to date from the stored ones.

    The store stays in ``root``, by default one folder per state of the statement table. A later run
    applies only deliveries that arrived since.
    """
    spec = T.load_spec(spark, data_dir)
    base = T.read_table(spark, data_dir, T.STATEMENTS).select(*spec.statement_columns)
    root = root or work_path(spark, "rollup-stores", TR.cache_key(TR.source_id(spark, data_dir), "updates"))
    store = RollupStore(base, spec, root)
    apply_deliveries(store, T.read_table(spark, data_dir, T.FILES), base.schema)
    labels = usable_labels(T.read_table(spark, data_dir, T.LABELS), spec)
    return store.current().join(labels, spec.entity).select(spec.entity, spec.label, "stats", "last_codes")
