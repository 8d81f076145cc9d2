"""Column expressions: text normalisation, lenient conversion and measures."""

from starloom.functions.convert import (
    SENTINEL_DATE,
    conversion_failed,
    names_where,
    parse_decimal_comma,
    parse_dmy_date,
    parse_emp_id,
    parse_smallint,
)
from starloom.functions.measures import (
    age_group,
    age_years,
    bad_hiring,
    band_values,
    is_leaver,
    is_still_employed,
    retention_days,
    retention_group,
)
from starloom.functions.text import is_blank, member_key, nfc, norm, reason_key, spelling

__all__ = [
    "SENTINEL_DATE",
    "age_group",
    "age_years",
    "bad_hiring",
    "band_values",
    "conversion_failed",
    "is_blank",
    "is_leaver",
    "is_still_employed",
    "member_key",
    "names_where",
    "nfc",
    "norm",
    "parse_decimal_comma",
    "parse_dmy_date",
    "parse_emp_id",
    "parse_smallint",
    "reason_key",
    "retention_days",
    "retention_group",
    "spelling",
]
