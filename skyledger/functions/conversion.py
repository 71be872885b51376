"""Convert values to declared types, reporting errors as data instead of failing the job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema.spec import NOW, ColumnSpec

TOO_LONG = "too_long"
UNREADABLE = "unreadable"
OVERFLOW = "overflow"

# Accepted literal formats. Spark's casts are more lenient, accepting e.g. '1e3' or '2024-1'.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": rf"{_INTEGER_PATTERN}(\.[0-9]+)?",
}
DATETIME_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + "( ([01][0-9]|2[0-3])(:[0-5][0-9]){1,2})?",
}


class ConversionResult(NamedTuple):
    """The result of a type conversion. On failure, `value` is null and `problem` holds the reason."""

    value: Column
    problem: Column


def convert(source: Column, source_type: str, target: ColumnSpec) -> ConversionResult:
    """Convert a value from `source_type` to the target column's type. Null input is always valid."""
    if target.max_length is not None:
        return _enforce_max_length(source.cast("string"), target.max_length)
    if source_type == target.type:
        return ConversionResult(source, F.lit(None).cast("string"))

    base_type = target.type.partition("(")[0]
    error_code = F.lit(OVERFLOW if base_type in NUMERIC_PATTERNS else UNREADABLE)
    pattern = (NUMERIC_PATTERNS | DATETIME_PATTERNS).get(base_type)
    if source_type != "string" or pattern is None:
        value = source.try_cast(target.type)
    else:
        matches_pattern = source.rlike(rf"\A *{pattern} *\z")
        value = F.when(matches_pattern, F.trim(source).try_cast(target.type))
        error_code = F.when(matches_pattern, error_code).otherwise(UNREADABLE)
    return ConversionResult(
        value, F.when(value.isNull() & source.isNotNull(), error_code)
    )


def _enforce_max_length(text: Column, max_length: int) -> ConversionResult:
    """Truncate trailing spaces beyond `max_length`, and report any other excess as `TOO_LONG`."""
    within_limit = F.length(F.rtrim(text)) <= max_length
    return ConversionResult(
        F.when(within_limit, F.substring(text, 1, max_length)),
        F.when(~within_limit, TOO_LONG),
    )


def default_value(column: ColumnSpec, now: Column) -> Column:
    """Return the default value to use when a write omits the column."""
    return (
        now if column.default == NOW else F.lit(column.default).cast(column.spark_type)
    )
