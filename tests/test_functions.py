"""Column expressions: lenient conversion, key normalisation and computed measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import (
    age_group,
    age_years,
    bad_hiring,
    member_key,
    norm,
    parse_decimal_comma,
    parse_dmy_date,
    parse_emp_id,
    parse_smallint,
    reason_key,
    retention_group,
)

AS_OF = dt.date(2022, 11, 18)


def _values(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_accept_separators_padding_and_blank_sentinel(spark):
    got = _values(spark, ["01/03/2021", "1/3/2021", "1-3-2021", "01.03.2021", " 1/3/2021 ", "   ", "", None],
                  parse_dmy_date)
    d = dt.date(2021, 3, 1)
    assert got == [d, d, d, d, d, dt.date(1900, 1, 1), dt.date(1900, 1, 1), None]


def test_dates_reject_impossible_and_other_shapes(spark):
    got = _values(spark, ["31/02/2020", "2020-03-01", "1/3/21", "01/13/2020", "x"], parse_dmy_date)
    assert got == [None, None, None, None, None]


def test_salary_decimal_comma_rules(spark):
    got = _values(spark, ["1 234,56", "2500", "2500.5", "1,234", "900,00", " ", "1.234,56", "1d", "4 1d0,00", None],
                  parse_decimal_comma)
    assert got == [1234.56, 2500.0, 2500.5, 1.234, 900.0, 0.0, None, None, None, None]


def test_ids(spark):
    assert _values(spark, ["0010000263", " 42 ", "abc", "", "1234567890123456789"], parse_emp_id) == [
        10000263, 42, None, None, None]
    assert _values(spark, ["4", "004", "32767", "32768", "-1", "x"], parse_smallint) == [4, 4, 32767, None, None, None]


def test_norm_ignores_case_and_trailing_spaces_only(spark):
    got = _values(spark, ["Sales ", "SALES", " Sales", "", "   ", None], member_key)
    assert got == ["sales", "sales", " sales", None, None, None]
    assert _values(spark, ["Ab  "], norm) == ["ab"]


def test_age_is_floor_of_days_over_365_25(spark):
    # Born on 18/11/1992, 29 on the thirtieth birthday by the 365.25 rule.
    births = [dt.date(1990, 3, 5), dt.date(1992, 11, 18), dt.date(1942, 11, 18), dt.date(2007, 11, 18), None]
    ages = _values(spark, births, lambda c: age_years(c, AS_OF), "date")
    assert ages == [32, 29, 80, 15, None]
    groups = _values(spark, [14, 15, 19, 20, 79, 80, None], age_group, "int")
    assert groups == ["Not Informed", "15-19", "15-19", "20-29", "70-79", ">80", "Not Informed"]


def test_retention_group_and_bad_hiring(spark):
    rows = [
        (dt.date(1900, 1, 1), -43829, 1),
        (dt.date(2021, 3, 1), 59, 4),
        (dt.date(2021, 3, 2), 60, 4),
        (dt.date(2022, 1, 1), 365, 3),
        (dt.date(2022, 1, 2), 366, 3),
        (None, None, 2),
        (dt.date(1900, 1, 1), -43829, 4),
    ]
    df = spark.createDataFrame(rows, "t date, d int, s int")
    got = df.select(retention_group("t", "d").alias("g"), bad_hiring("d", "s").alias("b")).collect()
    assert [(r.g, r.b) for r in got] == [
        ("Still Employeed", 0),
        ("Less than 60 days", 1),
        ("Between 60 and 365 days", 0),
        ("Between 60 and 365 days", 0),
        ("Greater than 365 days", 0),
        (None, 0),
        ("Still Employeed", 1),
    ]


def test_reason_key_composes_unicode_and_collapses_space(spark):
    decomposed = "Cafe\u0301 closed."  # an accent written as a combining mark
    got = _values(spark, ["  Better  offer. ", "better offer", decomposed, "Café closed", "", None], reason_key)
    assert got == ["better offer", "better offer", "café closed", "café closed", None, None]
