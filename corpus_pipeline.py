"""From raw documents to shards of a training mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Its result is written before the
next stage reads it, so a lost executor costs one stage at most. All stages but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelml.llm.decontamination import drop_contaminated, read_benchmark
from panelml.llm.language import drop_unknown_languages
from panelml.llm.mixing import take_mix
from panelml.llm.near_duplicates import keep_one_of_each_class
from panelml.llm.sharding import add_shards
from panelml.llm.staging import read_documents, staged


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters, and texts unlike any language of the corpus."""
    return drop_unknown_languages(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the smallest id of each class of near duplicates."""
    return keep_one_of_each_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark table in ``data_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, data_dir))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes sources by weight; a document that is taken several times becomes as many rows."""
    return take_mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard of each row."""
    return add_shards(docs)


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", source_mix),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
