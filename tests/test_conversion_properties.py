"""Lenient conversions agree with a plain-Python statement of the same rules.

Random strings mix digits, the three date separators, spaces, commas,
points and junk characters, so most shapes (valid, padded, impossible
dates, wrong separators, overflowing ids) occur many times.
"""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from starloom.functions import parse_decimal_comma, parse_dmy_date, parse_emp_id, parse_smallint

ALPHABET = "0123456789/-. ,x"


def py_date(s):
    if s is None:
        return None
    if re.fullmatch(r"\s*", s):
        return dt.date(1900, 1, 1)
    m = re.fullmatch(r" *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *", s)
    if not m:
        return None
    d, mo, y = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d) if y > 0 else None
    except ValueError:
        return None


def py_salary(s):
    if s is None:
        return None
    t = s.replace(" ", "").replace(",", ".")
    if t == "":
        return 0.0
    return float(t) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", t) else None


def py_emp(s):
    if s is None:
        return None
    m = re.fullmatch(r" *([0-9]{1,18}) *", s)
    return int(m.group(1)) if m else None


def py_small(s):
    if s is None:
        return None
    m = re.fullmatch(r" *([0-9]+) *", s)
    return int(m.group(1)) if m and int(m.group(1)) <= 32767 else None


def samples(n=600, seed=3):
    rnd = random.Random(seed)
    out = [None, "", " ", "   "]
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.4:
            d, m, y = rnd.randint(0, 35), rnd.randint(0, 14), rnd.randint(1890, 2030)
            sep = rnd.choice("/-.")
            pad = rnd.random() < 0.5
            s = f"{d:02d}{sep}{m:02d}{rnd.choice('/-.')}{y}" if pad else f"{d}{sep}{m}{sep}{y}"
            out.append(rnd.choice(["", " "]) + s + rnd.choice(["", " ", "x"]))
        else:
            out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 22))))
    return out


def test_conversions_match_python_rules(spark):
    values = samples()
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        "v",
        parse_dmy_date("v").alias("d"),
        parse_decimal_comma("v").alias("s"),
        parse_emp_id("v").alias("e"),
        parse_smallint("v").alias("i"),
    ).collect()
    for r in got:
        assert r.d == py_date(r.v), r.v
        assert (r.s is None and py_salary(r.v) is None) or abs(r.s - py_salary(r.v)) < 1e-9, r.v
        assert r.e == py_emp(r.v), r.v
        assert r.i == py_small(r.v), r.v
    assert sum(1 for r in got if r.d is not None) > 100
    assert df.filter(F.col("v").isNull()).count() == 1
