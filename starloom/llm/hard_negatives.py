"""Hard negatives: rows of another label that an anchor likes almost as much as its positives.

Each vector is rotated and kept as one bit for each dimension, together with
its alignment: the share of the vector that points along its own code. Bit
counts estimate how well an anchor fits a code. What the code leaves out is
orthogonal to it, so by the Cauchy-Schwarz inequality the true score lies in
an interval around the estimate. Rows whose interval can't matter are left
out; the others are scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import checkpointed
from starloom.llm.vectors import best_first, usable_vectors

#: Vectors in a shard, and anchors in a block; each pair of them is one group.
SHARD_ROWS, BLOCK_ROWS = 32768, 8192
#: Bits for each component of a rotated anchor.
PLANES = 8


@lru_cache(maxsize=2)
def rotation(dimensions: int) -> np.ndarray:
    """The same random orthogonal matrix everywhere."""
    return np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, filled up with zeros."""
    data = np.packbits(bits, axis=1)
    return np.pad(data, ((0, 0), (0, -data.shape[1] % 8))).view(np.uint64)


class Codes:
    """One-bit codes of whole-number vectors, with what is needed to bound a score."""

    def __init__(self, codes: np.ndarray, alignment: np.ndarray, rest: np.ndarray) -> None:
        self.codes, self.alignment, self.rest = codes, alignment, rest

    @classmethod
    def of(cls, x: np.ndarray) -> Codes:
        turned = x @ rotation(x.shape[1])
        alignment = np.abs(turned).sum(axis=1) / math.sqrt(x.shape[1])
        return cls(_packed(turned > 0), alignment, np.sqrt(np.maximum((x * x).sum(axis=1) - alignment**2, 0)))

    def bounds(self, anchor: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that each of ``rows`` can have with ``anchor``."""
        size = len(anchor)
        turned = anchor @ rotation(size)
        half = 1 << (PLANES - 1)
        step = max(np.abs(turned).max() / (half - 1), 1e-300)
        levels = np.round(turned / step).astype(np.int64)
        codes = self.codes[rows]
        planes = _packed((levels + half >> np.arange(PLANES)[:, None]) & 1)
        inside = sum((np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << p for p, plane in enumerate(planes)), np.zeros(len(rows), dtype=np.int64))
        inside -= half * np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        along = (2 * inside - levels.sum()) * step / math.sqrt(size)
        blur = np.linalg.norm(turned - levels * step)
        across = np.sqrt(np.maximum(anchor @ anchor - np.maximum(np.abs(along) - blur, 0) ** 2, 0))
        alignment, rest = self.alignment[rows], self.rest[rows]
        reach = alignment * blur + rest * across
        reach += 1e-9 * (1 + (alignment + rest) * np.linalg.norm(anchor))  # rounding
        return alignment * along - reach, alignment * along + reach


def _shard(held: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, Codes]:
    codes = Codes(np.stack(held["code"]).view(np.uint64), held["alignment"].to_numpy(), held["rest"].to_numpy())
    return held["id"].to_numpy(), held["label"].to_numpy(), np.stack(held["vector"]), codes


def _best_positives(anchors: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of each anchor's label in one shard."""
    ids, labels, x, codes = _shard(held)
    places = pd.Series(labels).groupby(labels, sort=False).indices
    out = [np.zeros((0, 3), dtype=np.int64)]
    for anchor, label, vector in zip(anchors["id"], anchors["label"], anchors["vector"], strict=True):
        rows = places.get(label, np.zeros(0, dtype=np.int64))
        rows = rows[ids[rows] != anchor]
        if len(rows) > k:
            low, high = codes.bounds(vector, rows)
            rows = rows[high >= np.partition(low, -k)[-k]]
        scores = (x[rows] @ vector).astype(np.int64)
        best = best_first(np.zeros(len(rows), dtype=np.int64), ids[rows], scores, k)
        out.append(np.stack([np.full(len(best), anchor), ids[rows[best]], scores[best]], axis=1))
    return pd.DataFrame(np.concatenate(out), columns=["anchor_id", "id", "score"])


def _best_negatives(anchors: pd.DataFrame, held: pd.DataFrame, k: int, least_percent: int) -> pd.DataFrame:
    """For each anchor and positive, the k best rows of other labels in one shard that score close enough."""
    ids, labels, x, codes = _shard(held)
    out = [np.zeros((0, 5), dtype=np.int64)]
    for anchor, label, vector, positives in zip(anchors["id"], anchors["label"], anchors["vector"], anchors["positives"], strict=True):
        wanted = [(p["id"], p["score"]) for p in positives if p["score"] >= 0]  # below 0 no score is close enough
        if not wanted:
            continue
        rows = np.flatnonzero(labels != label)
        low, high = codes.bounds(vector, rows)
        scores = [s for _, s in wanted]
        rows = rows[(100 * high >= least_percent * min(scores)) & (low <= max(scores))]
        found = (x[rows] @ vector).astype(np.int64)
        order = np.lexsort((ids[rows], -found))
        rows, found = rows[order], found[order]
        for positive, score in wanted:
            near = np.flatnonzero((100 * found >= least_percent * score) & (found <= score))[:k]
            out.append(np.stack([np.full(len(near), anchor), np.full(len(near), positive), ids[rows[near]], np.full(len(near), score), found[near]], axis=1))
    return pd.DataFrame(np.concatenate(out), columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Each component x counts as ``floor(scale * x)`` and a score is an inner
    product; higher ones come first, ties go to the smaller id. ``is_anchor``
    is an SQL condition on ``id``. An anchor's positives are its best other
    rows of the same label. For each of them the negatives are the best rows
    of other labels that score at most as high, and at least ``least_percent``
    hundredths of it.

    Ids and labels are whole numbers. Rows with a null id or label, or with a
    vector that is null, empty, or has null or non-finite components, take no
    part; vectors of different lengths never meet. Ids should be unique: a
    repeated one is a row of its own for others, never for itself. Fewer
    matches give fewer rows, an empty table none. Other columns are ignored.
    """
    usable = usable_vectors(rows.select(id_col, vector_col, F.col(label_col).alias("label")).filter("label is not null").withColumn("_both", F.struct(id_col, "label")), "_both", vector_col)
    usable = usable.select(F.col("id")[id_col].cast("long").alias("id"), F.col("id.label").cast("long").alias("label"), "vector").filter("id is not null")

    @F.pandas_udf("struct<vector:array<double>,code:array<long>,alignment:double,rest:double>")
    def encoded(vectors: pd.Series) -> pd.DataFrame:
        x = vectors.map(lambda v: np.floor(scale * v))
        out = pd.DataFrame({"vector": x, "code": None, "alignment": 0.0, "rest": 0.0})
        for own in x.groupby(x.map(len)).groups.values():
            codes = Codes.of(np.stack(x[own]))
            out.loc[own, "code"] = pd.Series(list(codes.codes.view(np.int64)), index=own)
            out.loc[own, "alignment"], out.loc[own, "rest"] = codes.alignment, codes.rest
        return out

    known = checkpointed(usable.select("id", "label", encoded("vector").alias("e")).select("id", "label", F.size("e.vector").alias("dim"), "e.*"))
    anchors = known.filter(is_anchor)
    shards, blocks = (max(1, math.ceil(side.count() / size)) for side, size in ((known, SHARD_ROWS), (anchors, BLOCK_ROWS)))

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    held = known.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "block": every(blocks)})
    keys = ["dim", "shard", "block"]

    def meet(asked: DataFrame, search, schema: str) -> DataFrame:
        def search_group(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            return search(a, b) if len(a) and len(b) else pd.DataFrame()

        dealt = asked.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "shard": every(shards)})
        return dealt.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search_group, schema)

    def ranked(found: DataFrame, by: list[str], score: str, own: str, k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), own)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    asked = anchors.select("id", "label", "dim", "vector")
    same = meet(asked, lambda a, b: _best_positives(a, b, positives), "anchor_id long, id long, score long")
    chosen = ranked(same, ["anchor_id"], "score", "id", positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = meet(
        checkpointed(asked.join(chosen, "id")),
        lambda a, b: _best_negatives(a, b, negatives, least_percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
