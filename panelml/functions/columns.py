"""Column expressions shared by the operators (all built-in, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def category_text(col: Column, dtype: DataType) -> Column:
    """A categorical code as text: ints as '10', doubles as '-1.0', strings unchanged."""
    if isinstance(dtype, StringType):
        return col
    return col.cast("string")


def zero_filled(col: Column, dtype: DataType) -> Column:
    """Null and NaN become 0 in numeric columns; other types are returned unchanged."""
    if is_floating(dtype):
        return F.nanvl(F.coalesce(col, F.lit(0.0)), F.lit(0.0))
    if is_numeric(dtype):
        return F.coalesce(col, F.lit(0).cast(dtype))
    return col


def fill_missing(df: DataFrame, columns=None) -> DataFrame:
    """Replace null and NaN with 0 in the numeric columns of ``df`` (strings keep nulls)."""
    names = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if (names is None or f.name in names) and is_numeric(f.dataType):
            out.append(zero_filled(c, f.dataType).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def safe_ratio(num: Column, den: Column, zero: Column | float | None = 0.0) -> Column:
    """num / den, with ``zero`` (0 by default, or null) when the denominator is 0."""
    fallback = F.lit(zero) if not isinstance(zero, Column) else zero
    return F.when(den == 0, fallback.cast("double")).otherwise(num.cast("double") / den)


def unit_hash(key: Column, salt: str, seed: int) -> Column:
    """A repeatable uniform draw in [0, 1) per key.

    The first 8 hex digits of md5('<salt>:<seed>:<key>') divided by 2^32. It depends only on
    the key, so it does not change with partitioning or cluster size, and different salts
    give independent draws for the split, the sample and the folds.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
