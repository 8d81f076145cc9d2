"""Searches of vectors: blocks of queries meet shards of candidates, and the best hits of all shards are merged."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: (query ids, query vectors, candidate ids, candidate vectors, k) -> (query row, candidate row, score) of the k best of each query.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have an id and a vector without null or non-finite components."""
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.filter(F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~bad).select(F.col(id_col).alias("id"), x.alias("vector"))


def best_first(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best hits of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -score, query))
    q = query[order]
    first = np.searchsorted(q, q)
    return order[np.arange(len(q)) - first < k]


def search_in_blocks(queries: DataFrame, candidates: DataFrame, search: Search, k: int, score_type: str, shard_rows: int = 16384, block_rows: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score``: the k best candidates of each query, but not its own row.

    Both sides have ``id`` (unique) and ``vector``. Candidates are dealt to shards and
    queries to blocks of bounded size; each pair of a shard and a block is
    one group. The groups' hits, k a query at most, are merged by a window.
    Vectors whose length differs from the query's are never its hits.
    """

    def units(rows: DataFrame, size: int) -> int:
        return max(1, math.ceil(rows.count() / size))

    shards, blocks = units(candidates, shard_rows), units(queries, block_rows)

    def deal(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return rows.select("id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own), every.alias(other))

    keys = ["dim", "shard", "block"]

    def hits(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        held = held.sort_values("id")
        q_ids, ids = asked["id"].to_numpy(), held["id"].to_numpy()
        q, c, score = search(q_ids, np.stack(asked["vector"].to_numpy()), ids, np.stack(held["vector"].to_numpy()), k)
        return pd.DataFrame({"query_id": q_ids[q], "id": ids[c], "score": score})

    id_type = candidates.schema["id"].dataType.simpleString()
    found = (
        deal(queries, "block", blocks, "shard", shards)
        .groupBy(*keys)
        .cogroup(deal(candidates, "shard", shards, "block", blocks).groupBy(*keys))
        .applyInPandas(hits, f"query_id {id_type}, id {id_type}, score {score_type}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


