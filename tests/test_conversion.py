"""Tests for converting string literals to declared column types."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions.conversion import OVERFLOW, TOO_LONG, UNREADABLE, convert
from skyledger.schema.spec import ColumnSpec
from skyledger.sources.values import literal_rows
from tests.building import timestamp_at
from tests.comparing import collect_sorted_rows

# Expected value or conversion error for each literal. The malformed literals are synthetic.
CASES = {
    "varchar(3)": {
        "": "",
        "🛫é ": "🛫é ",
        "ab    ": "ab ",
        " abc": TOO_LONG,
        "abc\t": TOO_LONG,
    },
    "int": {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "0" * 50 + "1": 1,
        "2147483648": OVERFLOW,
        **dict.fromkeys(["", "1.0", "1e3", "３", "1\n", "\t1", "- 1"], UNREADABLE),
    },
    "bigint": {"9223372036854775807": 2**63 - 1, "9223372036854775808": OVERFLOW},
    "decimal(4,2)": {
        "99.994": Decimal("99.99"),
        "-0.125": Decimal("-0.13"),
        "0.004" + "9" * 50: Decimal(0),
        **dict.fromkeys(["99.995", "100", "9" * 50], OVERFLOW),
        **dict.fromkeys([".5", "5.", "1,5", "NaN"], UNREADABLE),
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-2-1", "2024-02-01 00:00"], UNREADABLE
        ),
    },
    "timestamp": {
        "2024-02-01": timestamp_at(),
        " 2024-02-01 07:05 ": timestamp_at(hours=7, minutes=5),
        "2024-02-01 23:59:59": timestamp_at(days=1, seconds=-1),
        "now": UNREADABLE,
        **dict.fromkeys(
            ["2024-02-01 24:00", "2024-02-01T07:05", "2024-02-01 07"], UNREADABLE
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES)
def test_convert_returns_expected_value_or_error(spark, set_conf, kind, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    expected = CASES[kind] | {None: None}
    value, error = convert(F.col("text"), "string", ColumnSpec("target", kind))
    input_df = literal_rows(
        spark, [(text,) for text in expected], "text string"
    ).repartition(1)
    converted = collect_sorted_rows(
        input_df.select("text", value.alias("value"), error.alias("problem"))
    )
    assert {text: error or value for text, value, error in converted} == expected
    assert all(value is None for _, value, error in converted if error)
