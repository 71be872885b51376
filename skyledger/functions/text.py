"""String helpers. Lengths are in code points, a space is U+0020, and case folding is ASCII-only."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only; `lower` would also convert the Kelvin sign to 'k'."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowercased).otherwise(text)


def equals_normalized(text: Column, expected: str) -> Column:
    """Compare `text` to `expected`, ignoring surrounding spaces and ASCII case. Return false for null."""
    return F.coalesce(text.rlike(rf"(?i)\A *{re.escape(expected)} *\z"), F.lit(False))


def concat_skip_nulls(*parts: Column | str) -> Column:
    """Concatenate string literals and columns of any type, skipping nulls instead of propagating them."""
    return F.concat_ws("", *(F.lit(part).cast("string") for part in parts))


def quote(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
