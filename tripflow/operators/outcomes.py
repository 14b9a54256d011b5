"""Split validated rows into valid and rejected. Every check adds an ``error`` column, which is null for valid rows."""

from pyspark.sql import DataFrame


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the ``error`` column."""
    return validated_df.filter("error IS NULL").drop("error")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``error``."""
    return validated_df.filter("error IS NOT NULL")
