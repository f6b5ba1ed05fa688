"""How far new statements differ from old ones, column by column.

Rows are counted by ranges of values whose bounds lie closely around the deciles. Only the values of the
ranges that hold a decile are then counted one by one, so the edges are exact and few values are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelml.functions.columns import category_text, is_floating
from panelml.spec import PanelSpec

TENTHS = 10
LEAST_SHARE = 0.0001
# Share of the values between a decile and the bounds around it.
NEAR = 0.002


def _cells(rows: DataFrame, names: tuple[str, ...], values: list[Column]) -> DataFrame:
    """(_new, column_name, value): one row per row and column."""
    return rows.select("_new", F.inline(F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("column_name"),
                                                      F.array(*values).alias("value"))))


def _counts(cells: DataFrame, *keys: str) -> DataFrame:
    """How many old and new rows there are per ``keys``."""
    return cells.groupBy(*keys).agg(F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new"))


def _placed(cells: DataFrame, bounds: DataFrame, place: str) -> DataFrame:
    """Adds to each cell the number of its column's ``_bounds`` below its value; 0 for columns without any."""
    below = F.size(F.filter("_bounds", lambda b: b < F.col("value")))
    return (cells.join(F.broadcast(bounds), "column_name", "left")
            .withColumn(place, F.when(F.col("_bounds").isNull(), 0).otherwise(below)).drop("_bounds"))


def _with_decile(counts: DataFrame, order: str, within: list[str], start: Column) -> DataFrame:
    """The rows in which the running number of old values, from ``start`` on, reaches a tenth of all."""
    upto = F.sum("old").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)) + start
    reached = F.exists(F.array(*[F.lit(k) for k in range(1, TENTHS)]),
                       lambda k: (k * F.col("_all") > TENTHS * F.col("_before")) & (k * F.col("_all") <= TENTHS * F.col("_upto")))
    return counts.withColumn("_upto", upto).withColumn("_before", F.col("_upto") - F.col("old")).where(reached)


def _decile_bins(cells: DataFrame, near: DataFrame) -> DataFrame:
    """Counts by bin. Edge k is the least value at or below which k tenths of the old values lie; a value's
    bin is the number of distinct edges below it. ``near`` has bounds of ranges for each column; any will do,
    and the closer they are to the edges, the fewer values are counted one by one."""
    ranged = _placed(cells, near, "_range").where(~F.col("_new"))
    ranges = _counts(ranged, "column_name", "_range").withColumn("_all", F.sum("old").over(Window.partitionBy("column_name")))
    held = _with_decile(ranges, "_range", ["column_name"], F.lit(0)).select("column_name", "_range", "_all", F.col("_before").alias("_start"))
    values = _counts(ranged.join(F.broadcast(held), ["column_name", "_range"]), "column_name", "_range", "_all", "_start", "value")
    edges = (_with_decile(values, "value", ["column_name", "_range"], F.col("_start"))
             .groupBy("column_name").agg(F.collect_set("value").alias("_bounds")))
    return _counts(_placed(cells, edges, "_bin"), "column_name", "_bin")


def _near_deciles(old: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column_name, _bounds): values just below and just above each decile of ``old``."""
    shares = [k / TENTHS + side * NEAR for k in range(1, TENTHS) for side in (-1, 1)]
    found = old.approxQuantile(list(columns), shares, NEAR / 2)
    return old.sparkSession.createDataFrame([(c, sorted(set(b))) for c, b in zip(columns, found, strict=True) if b],
                                            "column_name string, _bounds array<double>")


def column_drift(old: DataFrame, new: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per feature column: old_rows, new_rows, the shares of missing values, and ``psi``.

    The population stability index compares the shares of old and new rows in each bin: deciles of the
    old values for continuous columns, single values for categorical ones, and one bin for null and NaN.
    Shares count as at least 0.0001. Without old or without new rows it is null, as are that side's shares.
    """
    rows = old.select(*spec.feature_columns, F.lit(False).alias("_new")).unionByName(
        new.select(*spec.feature_columns, F.lit(True).alias("_new")))
    types = {f.name: f.dataType for f in old.schema.fields}
    # nullif takes NaN for equal to itself.
    known = lambda c: F.nullif(F.col(c), F.lit(float("nan"))) if is_floating(types[c]) else F.col(c)
    numbers = _cells(rows, spec.continuous, [known(c).cast("double") for c in spec.continuous])
    codes = _cells(rows, spec.categorical, [category_text(known(c), types[c]) for c in spec.categorical])
    missing = F.col("value").isNull()
    bins = _decile_bins(numbers.where(~missing), _near_deciles(old, spec.continuous)).select(
        "column_name", "old", "new", F.lit(False).alias("missing"))
    for counts in (_counts(numbers.where(missing), "column_name", "value"), _counts(codes, "column_name", "value")):
        bins = bins.unionByName(counts.select("column_name", "old", "new", missing.alias("missing")))
    sides = {s: F.sum(s).over(Window.partitionBy("column_name")) for s in ("old", "new")}
    shares = bins.select("*", *[n.alias(f"{s}_rows") for s, n in sides.items()]).withColumns(
        {f"{s}_share": F.when(F.col(f"{s}_rows") > 0, F.col(s) / F.col(f"{s}_rows")) for s in sides})
    p, q = (F.when(F.col(f"{s}_share").isNotNull(), F.greatest(f"{s}_share", F.lit(LEAST_SHARE))) for s in sides)
    # A sum of nulls only is null: every bin of a column lacks the same side's share.
    of_missing = [F.when(F.max(f"{s}_rows") > 0, F.coalesce(F.sum(F.when(F.col("missing"), F.col(f"{s}_share"))), F.lit(0.0)))
                  .alias(f"{s}_missing") for s in sides]
    found = shares.groupBy("column_name").agg(F.max("old_rows").alias("old_rows"), F.max("new_rows").alias("new_rows"), *of_missing,
                                              F.sum((q - p) * F.log(q / p)).alias("psi"))
    # Columns of two empty tables still get their row.
    names = old.sparkSession.createDataFrame([(c,) for c in spec.feature_columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["old_rows", "new_rows"])

