"""Measures computed on read from the stored fact columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.convert import SENTINEL_DATE
from starloom.functions.text import _col

# Age bands, first match wins: (lowest age, highest age or None, label).
AGE_BANDS = [
    (15, 19, "15-19"),
    (20, 29, "20-29"),
    (30, 39, "30-39"),
    (40, 49, "40-49"),
    (50, 59, "50-59"),
    (60, 69, "60-69"),
    (70, 79, "70-79"),
    (80, None, ">80"),
]
AGE_DEFAULT = "Not Informed"

# Retention group labels, spelled as the warehouse has always spelled them.
STILL_EMPLOYED = "Still Employeed"
LESS_THAN_60 = "Less than 60 days"
BETWEEN_60_AND_365 = "Between 60 and 365 days"
GREATER_THAN_365 = "Greater than 365 days"

BAD_HIRE_DAYS = 60
FIRED_SITUATION = 4


def band_values(c: Column | str, bands: list[tuple], default: str | None = None) -> Column:
    """Label ordered ranges; ``(lo, hi, label)`` with ``hi`` None for open-ended.

    Ranges are closed, the first match wins, and values matching no band get
    ``default`` (NULL when it is None).
    """
    c = _col(c)
    expr = None
    for lo, hi, label in bands:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr if default is None else expr.otherwise(default)


def as_of_date(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def retention_days(hire: Column | str, termination: Column | str) -> Column:
    """Signed days from hire to termination; NULL when either is NULL."""
    return F.datediff(_col(termination), _col(hire))


def age_years(birth: Column | str, as_of: dt.date | str | None) -> Column:
    """Whole years as floor(days / 365.25); can read a year low on a birthday."""
    return F.floor(F.datediff(as_of_date(as_of), _col(birth)) / F.lit(365.25)).cast("int")


def age_group(age: Column | str) -> Column:
    return band_values(age, AGE_BANDS, AGE_DEFAULT)


def retention_group(termination: Column | str, days: Column | str) -> Column:
    """Still employed (sentinel termination date) first, then by days; else NULL."""
    days = _col(days)
    return (
        F.when(_col(termination) == F.lit(SENTINEL_DATE), STILL_EMPLOYED)
        .when(days < 60, LESS_THAN_60)
        .when(days.between(60, 365), BETWEEN_60_AND_365)
        .when(days > 365, GREATER_THAN_365)
    )


def bad_hiring(days: Column | str, situation: Column | str) -> Column:
    """1 when retention is under 60 days and the person was fired, else 0."""
    cond = (_col(days) < BAD_HIRE_DAYS) & (_col(situation) == FIRED_SITUATION)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def is_still_employed(termination: Column | str) -> Column:
    return _col(termination) == F.lit(SENTINEL_DATE)


def is_leaver(termination: Column | str) -> Column:
    """Termination known and not the still-employed sentinel."""
    t = _col(termination)
    return t.isNotNull() & (t != F.lit(SENTINEL_DATE))
