"""Rows that single nobody out: rare details are blanked until enough rows share what is shown."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.sizing import bounded_broadcast

BLANK = "*"


def _same(left: str, right: str, columns: Sequence[str]) -> Column:
    """Whether all columns agree; NULL equals NULL."""
    return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def blank_rare_details(rows: DataFrame, order: Sequence[str], always: Sequence[str] = (), least: int = 10) -> DataFrame:
    """``rows`` with details blanked so that at least ``least`` rows show the same; rows that stay too rare are left out.

    The details are the text columns ``order`` and ``always``. Rows that
    enough others match are released first. Each further round blanks the next
    detail of ``order`` in the remaining rows, which then only count among
    themselves. The rounds work on one row per combination of details.
    """
    details = [*always, *order]
    shown = [f"_shown_{c}" for c in details]
    combos = rows.groupBy(*details).agg(F.count("*").alias("_n"))
    waiting = combos.withColumns({s: F.col(c) for s, c in zip(shown, details, strict=True)}).checkpoint()
    released = []
    for blank in [None, *order]:
        if blank:
            waiting = waiting.withColumn(f"_shown_{blank}", F.lit(BLANK))
        sizes = waiting.groupBy(*shown).agg((F.sum("_n") >= least).alias("_enough"))
        judged = waiting.alias("w").join(sizes.alias("s"), _same("w", "s", shown)).select("w.*", "_enough").checkpoint()
        released.append(judged.filter("_enough"))
        waiting = judged.filter("not _enough").drop("_enough")
    kept = bounded_broadcast(reduce(DataFrame.unionByName, released).select(*details, *shown))
    out = rows.alias("r").join(kept.alias("k"), _same("r", "k", details))
    return out.select(*[F.col(f"k._shown_{c}").alias(c) if c in details else F.col(f"r.{c}") for c in rows.columns])
