"""Saved results follow their input; streams read tables that are folders."""

from panelml.plans.training import source_id, model_dir_for
from panelml.sources import tables as T


def write_tables(spark, folder, rows):
    for name in (T.STATEMENTS, T.LABELS, T.ROLES, T.GRID):
        spark.range(rows).repartition(3).write.mode("overwrite").parquet(T.table_path(folder, name))


def test_keys_change_with_the_input(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder, 10)
    features, models = source_id(spark, folder), model_dir_for(spark, folder, 2)
    assert (features, models) == (source_id(spark, folder), model_dir_for(spark, folder, 2))
    spark.range(5).write.mode("overwrite").parquet(T.table_path(folder, T.GRID))
    assert features == source_id(spark, folder)
    assert models != model_dir_for(spark, folder, 2)
    write_tables(spark, folder, 11)
    assert features != source_id(spark, folder)
