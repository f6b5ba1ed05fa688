"""Feature vectors from entity rollups.

Slot order: the index of each categorical column's last value (in role order), then every
numeric rollup statistic (``c_mean .. c_last`` per continuous column, then ``c_count,
c_nunique`` per categorical column) min-max scaled into [0.1, 0.9] with train bounds.

The fitted transform is an MLlib :class:`~pyspark.ml.PipelineModel` (one multi-column
``StringIndexer``, a ``MinMaxScaler`` over the statistics as one vector, and an assembler),
so it can be saved and re-applied to new rollups. Indices rank train values by descending
frequency, ties by ascending code-point order; null and unseen values share the index k.
Index slots carry nominal metadata, so tree learners treat them as categories.

The dictionary, bounds and long-form views below are the same fit expressed as grouped
aggregates, for inspection and reports.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from panelml.operators.rollup import rollup_feature_names
from panelml.spec import PanelSpec

SCALE_MIN, SCALE_MAX = 0.1, 0.9


def feature_width(spec: PanelSpec) -> int:
    return spec.n_categorical + 2 * spec.n_categorical + 5 * spec.n_continuous


def mlp_layers(width: int) -> list[int]:
    """Perceptron layer sizes derived from the feature width."""
    return [width, width // 2 + 1, width // 4 + 1, 2]


def slot_names(spec: PanelSpec) -> list[tuple[int, str, str]]:
    """(slot, feature_name, kind) for every slot of the feature vector."""
    names = [(f"{c}_last_indexed", "index") for c in spec.categorical]
    names += [(n, "scaled") for n in rollup_feature_names(spec)]
    return [(i, n, k) for i, (n, k) in enumerate(names)]


def code_columns(spec: PanelSpec) -> list[str]:
    return [f"{c}_last" for c in spec.categorical]


def index_columns(spec: PanelSpec) -> list[str]:
    return [f"{c}_last_indexed" for c in spec.categorical]


def feature_pipeline(spec: PanelSpec, output: str = "features") -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=code_columns(spec), outputCols=index_columns(spec),
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        MinMaxScaler(inputCol="numeric_raw", outputCol="numeric_scaled", min=SCALE_MIN, max=SCALE_MAX),
        VectorAssembler(inputCols=index_columns(spec) + ["numeric_scaled"], outputCol=output),
    ])


def indexer_input(rollup: DataFrame, spec: PanelSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """The statistics as one vector, and each categorical column's last value by name."""
    return rollup.select(*keep, array_to_vector(F.col("stats")).alias("numeric_raw"),
                         *[F.col("last_codes")[j].alias(c) for j, c in enumerate(code_columns(spec))])


def fit_features(train_rollup: DataFrame, spec: PanelSpec) -> PipelineModel:
    """Fit indexing and scaling on train rollup rows only (``stats`` / ``last_codes`` arrays)."""
    return feature_pipeline(spec).fit(indexer_input(train_rollup, spec))


def apply_features(model: PipelineModel, rollup: DataFrame, spec: PanelSpec,
                   keep: tuple[str, ...]) -> DataFrame:
    """Feature vectors for rollup rows; ``keep`` columns are carried through."""
    out = model.transform(indexer_input(rollup, spec, keep))
    return out.select(*keep, "features")


def as_array(df: DataFrame, column: str = "features") -> DataFrame:
    return df.withColumn(column, vector_to_array(F.col(column)))


def _code_cells(rollup: DataFrame, spec: PanelSpec, keep: tuple[str, ...]) -> DataFrame:
    names = F.array(*[F.lit(c) for c in spec.categorical])
    return rollup.select(*keep, F.inline(F.arrays_zip(names.alias("column_name"),
                                                       F.col("last_codes").alias("value"))))


def category_dictionary(rollup: DataFrame, spec: PanelSpec, split: str = "split",
                        train: str = "train") -> DataFrame:
    """(column_name, value, frequency, index) over train rows' non-null last codes."""
    cells = _code_cells(rollup.where(F.col(split) == train), spec, ())
    freq = cells.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count("*").alias("frequency"))
    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return freq.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def category_indices(rollup: DataFrame, spec: PanelSpec, entity: str, split: str = "split") -> DataFrame:
    """Each entity's last code per categorical column and its fitted index (k for null/unseen)."""
    d = category_dictionary(rollup, spec, split)
    k = d.groupBy("column_name").agg(F.count("*").alias("k"))
    cells = _code_cells(rollup, spec, (entity, split))
    j = (cells.join(d.select("column_name", "value", "index"), ["column_name", "value"], "left")
         .join(k, "column_name", "left"))
    idx = F.coalesce(F.col("index"), F.col("k"), F.lit(0)).cast("double")
    return j.select(entity, split, "column_name", "value", idx.alias("index"))


def scaling_bounds(rollup: DataFrame, spec: PanelSpec, split: str = "split", train: str = "train") -> DataFrame:
    """(slot, feature_name, lo, hi): train min and max of every numeric slot."""
    cells = rollup.where(F.col(split) == train).select(F.posexplode("stats").alias("pos", "x"))
    b = cells.groupBy("pos").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    names = F.array(*[F.lit(n) for n in rollup_feature_names(spec)])
    return b.select((F.col("pos") + spec.n_categorical).cast("int").alias("slot"),
                    F.element_at(names, F.col("pos") + 1).alias("feature_name"), "lo", "hi")


def scaled_long(rollup: DataFrame, spec: PanelSpec, entity: str, split: str = "split") -> DataFrame:
    """(entity, split, slot, value) with value = 0.1 + 0.8 (x - lo) / (hi - lo), 0.5 when hi = lo."""
    b = scaling_bounds(rollup, spec, split)
    cells = rollup.select(entity, split, F.posexplode("stats").alias("pos", "x")).withColumn(
        "slot", (F.col("pos") + spec.n_categorical).cast("int"))
    j = cells.join(b.select("slot", "lo", "hi"), "slot", "inner")
    span = F.col("hi") - F.col("lo")
    value = F.when(span == 0, F.lit((SCALE_MIN + SCALE_MAX) / 2)).otherwise(
        F.lit(SCALE_MIN) + F.lit(SCALE_MAX - SCALE_MIN) * (F.col("x") - F.col("lo")) / span)
    return j.select(entity, split, "slot", value.alias("value"))


def unseen_categories(rollup: DataFrame, spec: PanelSpec, entity: str, split: str = "split") -> DataFrame:
    """Non-null test last codes never seen on train rows, with their test entity counts."""
    cells = _code_cells(rollup, spec, (entity, split)).where(F.col("value").isNotNull())
    seen = cells.where(F.col(split) == "train").select("column_name", "value").distinct()
    test = cells.where(F.col(split) == "test").join(seen, ["column_name", "value"], "left_anti")
    return test.groupBy("column_name", "value").agg(F.count_distinct(entity).alias("test_customers"))


def max_category_values(df: DataFrame, column: str = "features") -> int:
    """Largest number of values of a nominal slot (from the vector's ML attribute metadata)."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    attrs = meta.get("attrs", {})
    best = 0
    for a in attrs.get("nominal", []):
        n = a.get("num_vals") or len(a.get("vals", []))
        best = max(best, int(n))
    return best
