"""Small helpers that the text and vector operators share."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, which ``spark.checkpoint.dir`` names, and read from there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def join_spread(rows: DataFrame, table: DataFrame, key: str, size: str, share: int = 1000) -> DataFrame:
    """``rows`` joined to ``table``, which has each ``key`` once and in ``size`` how many of the rows hold it.

    Keys that hold more than one in ``share`` rows, fewer than ``share`` keys
    then, are broadcast, so no task gathers their rows. The others are shuffled.
    """
    most = (table.agg(F.sum(size)).first()[0] or 0) / share
    heavy = F.broadcast(table.filter(F.col(size) > most).drop(size))
    light = table.filter(F.col(size) <= most).drop(size)
    return rows.join(heavy, key).unionByName(rows.join(heavy.select(key), key, "left_anti").join(light, key))


def by_bytes(texts: list[str], most: int) -> Iterator[list[str]]:
    """Runs of consecutive texts with about ``most`` characters each; a longer text is a run of its own."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run
