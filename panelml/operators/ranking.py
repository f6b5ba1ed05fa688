"""Running totals over an ordered column without a single-partition window.

A window ``ORDER BY score`` over all rows of a model puts every row of that model in one
task. Instead the order values are cut into ranges by approximate quantiles (a small
per-group sketch); range totals give each range an offset (a window over at most
``buckets`` rows per group), and the running total inside a range is a window partitioned
by (group, range). Work per task is then about rows / buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str],
                   descending: bool = False, buckets: int = 1024) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the group ordered at or before this row.

    With ``descending`` the order is reversed (rows with order value >= this row's). Order
    values must be distinct within a group and not null.
    """
    d = df.withColumn("_o", -F.col(order_col) if descending else F.col(order_col))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = d.groupBy(*group_cols).agg(
        F.percentile_approx("_o", probs, max(10000, 10 * buckets)).alias("_b"))
    d = d.join(bounds, group_cols, "left")
    d = d.withColumn("_bucket", F.size(F.filter("_b", lambda b: b < F.col("_o")))).drop("_b")
    totals = d.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols])
    d = d.join(offsets, group_cols + ["_bucket"], "left")
    inside = (Window.partitionBy(*group_cols, "_bucket").orderBy("_o")
              .rowsBetween(Window.unboundedPreceding, 0))
    for v in value_cols:
        d = d.withColumn(f"cum_{v}", F.col(f"_off_{v}") + F.sum(v).over(inside))
    return d.drop("_o", "_bucket", *[f"_off_{v}" for v in value_cols])
