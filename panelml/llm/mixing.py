"""Mixing sources to target weights by Pareto order sampling.

A source that is to give ``f`` times its words gives every document ``floor(f)`` times, and draws
the rest without replacement. The draw plans an inclusion probability p for each document whose odds
p / (1 - p) are ``level * sqrt(size)``; the source's level makes the planned words meet what is left
of its target. Documents are taken in the order of random odds divided by these inclusion odds, until
the target is reached. The level is the same for all documents of a source, so it changes nothing in
their order and needn't be computed.

The order is cut into ranges, and only sums per range are run up. So the place where a source's
draw ends is found without sorting the source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents, staged

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
RANGES = 4096


def count_words(text: str) -> Column:
    """Longest runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to (source, source_size), one row per source.

    Sources take the weights in turn, by code point and null last, and share the sum of all sizes.
    A target stops at ``most_copies`` times the source's size. What is cut off is shared out again
    by weight, so all other targets are one level times their weight: the highest level that is left
    over when the sources that fill up first are served in turn.
    """
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    cap = most_copies * F.col("source_size")
    served = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("room", cap / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - served) / sharing)
        .withColumn("target", F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _draw_order(id_column: str, seed: int) -> Column:
    """Random odds by inclusion odds up to the source's level, mapped from 0 to 1; empty texts come last."""
    random = (F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = random / (1 - random) / F.sqrt(F.col("size"))
    return F.when(F.col("size") > 0, odds / (odds + F.lit(0.05))).otherwise(1.0)


def mix_sources(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 11
) -> DataFrame:
    """Adds source_size, target and copies to rows (id, source, size).

    ``copies`` is how often the mix takes the row, from 0 to ``most_copies``. A draw ends before it
    would pass the target; then the document whose size comes nearest to what is missing is added.
    A null source is a source of its own, and null ids are drawn like others. Equal input gives
    equal results. Rows that repeat an id are drawn one after the other. Sources without words have
    target 0.
    """
    ordered = sized.withColumn("order", _draw_order("id", seed)).withColumn(
        "range", F.least(F.floor(F.col("order") * RANGES), F.lit(RANGES - 1)).cast("int")
    )
    ranges = staged(ordered.groupBy("source", "range").agg(F.sum("size").alias("held")), "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("held").alias("source_size")), weights, most_copies)
    share = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        ranges.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(F.round(share, 12)))
        .select("of", F.col("range").alias("part"), "before", "source_size", "target", "whole")
    )
    inside = Window.partitionBy("of", "part").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("size").over(inside) + F.col("whole") * F.col("source_size")
    drawn = staged(
        ordered.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part"))).select(
            "id", "source", "size", "order", "source_size", "target",
            (F.col("whole") + F.when((F.col("size") > 0) & (reached <= F.col("target")), 1).otherwise(0)).cast("int").alias("copies"),
        ),
        "drawn",
    )
    missing = drawn.groupBy(F.col("source").alias("of")).agg(
        (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing")
    )
    nearest = (
        drawn.where((F.col("copies") < most_copies) & (F.col("size") > 0))
        .join(missing, F.col("source").eqNullSafe(F.col("of")))
        .where(F.col("size") < 2 * F.col("missing"))
        .groupBy("of")
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("missing")).alias("off"), "order", "id")).alias("last"))
    )
    added = F.coalesce((F.col("last.id") == F.col("id")) & (F.col("copies") < most_copies), F.lit(False)).cast("int")
    return drawn.join(nearest, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "id", "source", "size", "source_size", "target", (F.col("copies") + added).alias("copies")
    )


def _sized(docs: DataFrame, id_column: str, source_column: str, text_column: str) -> DataFrame:
    return staged(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), count_words(text_column).alias("size")), "sizes"
    )


def take_mix(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken, with their columns.

    Rows without an id are taken once.
    """
    mixed = mix_sources(_sized(docs, id_column, source_column, text_column))
    copies = mixed.where("id is not null").groupBy("id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row")).join(copies, "id", "left")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target and taken words."""
    docs = read_documents(spark, data_dir, "doc_id", "source", "text")
    return mix_sources(_sized(docs, "doc_id", "source", "text")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
