"""Text normalisation used for matching natural keys and grouping free text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spelling(c: Column | str) -> Column:
    """A description as it is kept: trailing spaces removed, nothing else."""
    return F.rtrim(_col(c))


def norm(c: Column | str) -> Column:
    """Matching form of a natural key: trailing spaces removed, then lower-case.

    Leading spaces and every other character still count, so only case and
    trailing spaces never split a member.
    """
    return F.lower(F.rtrim(_col(c)))


def member_key(c: Column | str) -> Column:
    """``norm`` with empty results turned into NULL (no member is made of them)."""
    k = norm(c)
    return F.when(k != "", k)


def is_blank(c: Column | str) -> Column:
    """True for non-NULL text that is empty or only spaces."""
    return F.trim(_col(c)) == ""


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode composed form (NFC), Arrow-batched; NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def reason_key(c: Column | str) -> Column:
    """Grouping key of a free-text termination reason.

    Composed Unicode form, surrounding white space removed, inner runs of
    white space made one space, one final '.' dropped, lower-cased; NULL or
    empty gives NULL.
    """
    t = F.regexp_replace(nfc(_col(c)), r"^\s+|\s+$", "")
    t = F.regexp_replace(t, r"\s+", " ")
    t = F.lower(F.regexp_replace(t, r"\.$", ""))
    return F.when(t != "", t)
