"""Cutoffs, dates parsed from table names, and name clean-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def lit_ts(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def minus_age(ref: Column, age: Column, unit: Column) -> Column:
    """``ref`` less ``age`` units of DAY, MONTH or YEAR; month ends clamp (08-31 less 6 months is 02-29).

    An unknown unit or a NULL age gives NULL, so such a policy selects nothing.
    """
    return (
        F.when(unit == "DAY", F.date_sub(ref, age))
        .when(unit == "MONTH", F.add_months(ref, -age))
        .when(unit == "YEAR", F.add_months(ref, -age * 12))
    )


def policy_cutoff(as_of: dt.date | str, age: str = "age", unit: str = "age_unit") -> Column:
    """The policy cutoff: ``as_of`` minus the policy's age.  Due means strictly before it."""
    return minus_age(lit_date(as_of), F.col(age), F.col(unit))


def unquote(name: Column) -> Column:
    """Drop one pair of surrounding double quotes (``"INV_1"`` becomes ``INV_1``); case is kept."""
    quoted = name.startswith('"') & name.endswith('"') & (F.length(name) >= 2)
    return F.when(quoted, name.substr(F.lit(2), F.length(name) - 2)).otherwise(name)


def name_date(table_name: Column, regex: Column, fmt: Column) -> Column:
    """Date encoded in a table name: first match of ``regex`` parsed with ``fmt`` (Spark pattern letters).

    A name without a match, or with an impossible date (20240230, month 13), gives NULL.
    """
    return F.call_function("try_to_date", F.call_function("regexp_substr", table_name, regex), fmt)


def name_reference_date(as_of: dt.date | str, fmt: Column) -> Column:
    """``as_of`` when the name format has a day (``d`` or ``D``), else the first of ``as_of``'s month.

    A name dated by month alone is measured from the month start, so only whole months qualify.
    """
    has_day = F.lower(fmt).contains("d")
    return F.when(has_day, lit_date(as_of)).otherwise(F.trunc(lit_date(as_of), "month"))

