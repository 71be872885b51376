"""Seed data for the lookup tables of every environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema.tables import DISCOUNT_CODE, LOYALTY_PROGRAM
from skyledger.sources.environment import Draft
from skyledger.sources.values import literal_rows
from skyledger.writes.inserts import insert_rows

# Loyalty programs: name and points multiplier.
LOYALTY_PROGRAMS = (("Silver", "1.00"), ("Gold", "1.50"), ("Platinum", "2.00"))

# Default discount codes: code, percentage and expiry date.
DISCOUNT_CODES = (("FLY20", "20.00", "2024-12-31"), ("NEWYEAR", "10.00", "2025-01-04"))


def build_loyalty_programs(spark: SparkSession) -> DataFrame:
    return _create_seed_df(
        spark, LOYALTY_PROGRAMS, "program_name string, points_multiplier decimal(3,2)"
    )


def build_discount_codes(spark: SparkSession) -> DataFrame:
    ddl = "code string, discount_percentage decimal(4,2), expiry_date timestamp"
    return _create_seed_df(spark, DISCOUNT_CODES, ddl)


def seed_lookups(draft: Draft) -> None:
    """Insert any missing loyalty programs and discount codes, with generated ids."""
    draft.create(LOYALTY_PROGRAM)
    draft.create(DISCOUNT_CODE)
    existing_programs = draft.read(LOYALTY_PROGRAM.name)
    new_programs = build_loyalty_programs(draft.spark).join(
        existing_programs, "program_name", "left_anti"
    )
    insert_rows(draft, LOYALTY_PROGRAM.name, new_programs)
    # The unique constraint rejects codes that already exist.
    insert_rows(draft, DISCOUNT_CODE.name, build_discount_codes(draft.spark))


def _create_seed_df(
    spark: SparkSession, rows: tuple[tuple[str, ...], ...], ddl: str
) -> DataFrame:
    return literal_rows(
        spark, [(seq, *row) for seq, row in enumerate(rows)], f"seq bigint, {ddl}"
    )
