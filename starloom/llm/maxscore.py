"""Exact top-k search by integer inner product with MaxScore.

A vector is a document whose terms are its components. For each query the
terms are ordered by the most they can add to a score. The weakest ones,
which together cannot lift a document into the results, are non-essential:
only the postings of the others are traversed, and the non-essential ones
are probed, strongest first, for documents that can still get in.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import best_first, search_in_blocks, usable_vectors

#: Documents that are traversed before the entry score is raised again.
CHUNK = 2048


def maxscore(query: np.ndarray, own: int, ids: np.ndarray, chunks: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the k best documents of one query, without the one called ``own``.

    A chunk has its first row, its postings (a row of weights for each term)
    and the least and greatest weight of each term.
    """
    rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for start, postings, low, high in chunks:
        entry = scores[-1] if len(scores) == k else None
        bounds = np.maximum(query * low, query * high)  # may be negative: then every document loses at least that much
        terms = np.argsort(bounds, kind="stable")
        reach = np.concatenate(([0], np.cumsum(bounds[terms])))  # most that the weakest terms add together
        if entry is not None and reach[-1] < entry:
            continue
        weakest = 0 if entry is None else int(np.argmax(np.maximum.accumulate(reach) >= entry)) - 1
        weakest = max(weakest, 0)
        essential = terms[weakest:]
        score = query[essential] @ postings[essential]
        left = np.arange(postings.shape[1])
        for probed in range(weakest - 1, -1, -1):
            keep = score + reach[probed + 1] >= entry
            left, score = left[keep], score[keep]
            if not len(left):
                break
            score = score + query[terms[probed]] * postings[terms[probed], left]
        if entry is not None:
            left, score = left[score >= entry], score[score >= entry]
        fresh = ids[start + left] != own
        rows, scores = np.concatenate([rows, start + left[fresh]]), np.concatenate([scores, score[fresh]])
        best = best_first(np.zeros(len(rows), dtype=np.int64), ids[rows], scores, k)
        rows, scores = rows[best], scores[best]
    return rows, scores


def _search(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weights = x.astype(np.int64)
    chunks = []
    for start in range(0, len(ids), CHUNK):
        postings = np.ascontiguousarray(weights[start : start + CHUNK].T)
        chunks.append((start, postings, postings.min(axis=1), postings.max(axis=1)))
    found = [maxscore(v, own, ids, chunks, k) for own, v in zip(q_ids, q.astype(np.int64), strict=True)]
    return (
        np.repeat(np.arange(len(found)), [len(rows) for rows, _ in found]),
        np.concatenate([rows for rows, _ in found]),
        np.concatenate([scores for _, scores in found]),
    )


def top_matches(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (long): the k rows with the highest integer inner product.

    Each component x counts as ``floor(scale * x)``. ``is_query`` is an SQL
    condition on ``id`` that picks the queries; all other rows are candidates
    of each, ties go to the smaller id. ``id_col`` is unique. Rows with a null id, or with a
    vector that is null, empty, or has null or non-finite components, take no
    part. Fewer than k candidates give fewer rows, an empty table none.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    rows = rows.select("id", F.transform("vector", lambda v: F.floor(v * scale).cast("double")).alias("vector"))
    return search_in_blocks(rows.filter(is_query), rows, _search, k, "long")
