"""Helpers for selecting and transforming columns in bulk, by name or by type."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring``."""
    return [name for name in df.columns if substring in name]


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns with any of the given SQL types."""
    return [name for name, dtype in df.dtypes if dtype in types]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = columns_of_type(df, "double", "float")
    return df.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in float_columns}
    )


def rename_columns(df: DataFrame, pattern: str, keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column not in ``keep`` using a pattern such as ``home_{}`` or ``{}_off``."""
    excluded = set(keep)
    return df.toDF(
        *[name if name in excluded else pattern.format(name) for name in df.columns]
    )
