"""Which features raise an entity's score in a linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def top_contributions(vectors: DataFrame, entity: str, names: list[str], weights: list[float], means: list[float],
                      count: int = 5, features: str = "features") -> DataFrame:
    """(entity, rank, slot, feature_name, value, contribution) of each row's ``count`` greatest contributions.

    A slot contributes weight * (value - mean), so all contributions of a row add up to its margin
    minus the margin of the mean vector. Contributions of 0 or less are left out, and ties go to the
    lower slot. ``vectors`` holds arrays as long as ``names``.
    """
    cell = lambda x, slot: F.struct((F.get(F.lit(weights), slot) * (x - F.get(F.lit(means), slot))).alias("contribution"),
                                    (-slot).alias("order"), x.alias("value"))
    raising = F.filter(F.transform(features, cell), lambda c: c["contribution"] > 0)
    top = F.slice(F.sort_array(raising, asc=False), 1, count)
    slot = -F.col("c.order")
    return vectors.select(entity, F.posexplode(top).alias("at", "c")).select(
        entity, (F.col("at") + 1).cast("int").alias("rank"), slot.cast("int").alias("slot"),
        F.get(F.lit(names), slot).alias("feature_name"), "c.value", "c.contribution")
