"""Size-checked broadcasting and shuffling.

A side is broadcast only when its row count is known to be under a bound;
otherwise the plan falls back to a shuffle join chosen by the optimizer.
Rows that are gathered by a key go to more tasks the more there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default broadcast bound: the member lists of eight smallint-keyed
#: dimensions (8 x 32767 rows of a key, an id and a short description).
SMALLINT_ROWS = 8 * 32767
#: Rows that one task should sort or gather at a time.
TASK_ROWS = 250_000


def bounded_broadcast(df: DataFrame, max_rows: int = SMALLINT_ROWS, rows: int | None = None) -> DataFrame:
    """Return ``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows.

    ``rows`` is the count when the caller already knows it; otherwise one
    counting job runs (cheap for the small tables this is meant for, and it
    stops before reading more than ``max_rows + 1`` rows).
    """
    if rows is None:
        rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def spread_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` with the rows of each ``key`` together, in as many tasks as keep one of ``rows`` rows in all at ``TASK_ROWS``.

    There are never fewer tasks than the session's number of shuffle partitions.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, -(-rows // TASK_ROWS)), key)
