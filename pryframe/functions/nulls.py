"""Missing-value normalisation.

pandas skips NaN in every statistic while Spark treats it as an ordinary value that
poisons ``avg`` and ``max``.  Operators therefore turn NaN into NULL on entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """NULL where the floating value is NaN, else the value."""
    return F.when(~F.isnan(c), c)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer or floating types; booleans and decimals of text origin are not numeric."""
    return isinstance(dt, T.NumericType)


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping names and order."""
    cols = []
    for f in df.schema.fields:
        if is_float_type(f.dataType):
            cols.append(nan_to_null(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)
