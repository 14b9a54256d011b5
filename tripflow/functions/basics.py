"""General-purpose column expressions for numbers and strings."""

from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(*conditions: Column) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def is_in_values(
    name: str, values: Collection[str | None], data_type: DataType
) -> Column:
    """Build an IN predicate that supports Parquet pushdown, from values given as strings or None."""
    column = F.col(name)
    # Pushed filters are rebased to the hybrid Julian calendar, which skips ten days of October 1582.
    # Compare that month's values as strings to prevent pushdown.
    unsafe_values = {
        value for value in values if value and value.startswith("1582-10-")
    }
    predicate = column.isin(
        [F.lit(value).cast(data_type) for value in set(values) - unsafe_values - {None}]
    )
    if unsafe_values:
        predicate |= column.cast("string").isin(*unsafe_values)
    return predicate | column.isNull() if None in values else predicate


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is finite, propagating nulls. NaN yields false because Spark orders it above infinity."""
    return F.abs(as_column(number)) < float("inf")


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(number), as_column(number))


def floor_div(number: ColumnOrName, divisor: Column | int) -> Column:
    """Perform floor division. The result is exact for inputs below 2**53."""
    return F.floor(as_column(number) / divisor)


def constant_array(numbers: Iterable[float]) -> Column:
    """Build an array literal of finite numbers in a single JVM call, regardless of its length."""
    literals = ", ".join(f"{float(number)!r}D" for number in numbers)
    return F.expr(f"array({literals})")


def look_up(numbers: Iterable[float], index: ColumnOrName) -> Column:
    """Return the element of ``numbers`` at the zero-based ``index``, or null if it is out of bounds."""
    return F.get(constant_array(numbers), as_column(index).cast("int"))


def file_stem(filename: ColumnOrName) -> Column:
    """Return the part of a filename before the first dot, which may be empty."""
    return F.substring_index(filename, ".", 1)


def fill_template(template: str, *values: ColumnOrName) -> Column:
    """Fill the ``{}`` placeholders in ``template`` in order. Return null if any value is null."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [as_column(value).cast("string"), F.lit(suffix)]
    return F.concat(*parts)
