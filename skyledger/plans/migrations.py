"""Versioned migrations from the baseline schema to the declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from skyledger.plans.steps import (
    AddCheck,
    AddColumn,
    CreateTable,
    CreateOrReplaceDefinition,
    Step,
)
from skyledger.schema import views
from skyledger.schema.tables import JOIN_DATE, PROMOTIONS, SEATS_POSITIVE


@dataclass(frozen=True)
class Migration:
    """A versioned migration step. Versions are zero-padded so they sort correctly as strings."""

    version: str
    description: str
    step: Step


BASELINE_VERSION = Migration("001", "baseline", Step())

ADD_PROMOTIONS = CreateTable(PROMOTIONS)
ADD_JOIN_DATE = AddColumn("customer_account", JOIN_DATE)
ADD_TICKETS_TO_VIEW = CreateOrReplaceDefinition(
    views.CUSTOMER_ORDERS_WITH_TICKETS, replaces=views.CUSTOMER_ORDERS
)
ADD_SEATS_CHECK = AddCheck("flight", SEATS_POSITIVE)

RELEASE = (
    Migration("002", "prove the release path with an empty change", Step()),
    Migration("003", "create the promotions table", ADD_PROMOTIONS),
    Migration("004", "add join_date to customers", ADD_JOIN_DATE),
    Migration(
        "005", "add ticket_quantity to the customer orders view", ADD_TICKETS_TO_VIEW
    ),
    Migration("006", "require available seats above zero", ADD_SEATS_CHECK),
    Migration(
        "007",
        "create the upcoming flights function",
        CreateOrReplaceDefinition(views.UPCOMING_FLIGHTS),
    ),
)


def up_to(version: str | None) -> tuple[Migration, ...]:
    """Return the migrations up to and including `version`, or all of them if it is None."""
    return tuple(m for m in RELEASE if version is None or m.version <= version)
