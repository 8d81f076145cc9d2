"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, each decided by the majority of a text's shingles.
Two fingerprints that differ in at most ``bits`` places differ in one place
at most within one of ``bits // 2 + 1`` parts, so each part has a tree of its
own. A level of the tree splits the fingerprints by their Hamming distance to
a vantage point, taken on bits that no other level of the tree looks at. By
the triangle inequality a partner can lie across a boundary only if the
distance is next to it, and then across that one boundary alone. So each
fingerprint lies in one leaf and visits the few leaves whose boundary it
touches, and only within a leaf are fingerprints compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from starloom.llm.frames import checkpointed, join_spread
from starloom.llm.near_copies import connected

SHINGLE = 4
SEED = 42
#: Bytes of a text whose words are held at a time.
PART = 1 << 20
_GAP = re.compile(rb"[\t-\r ]")
#: Fingerprints that a leaf holds on average, and the most that one task compares.
LEAF, CHUNK = 2048, 32768
#: Links that a member of a component has at most to later members.
FAN_OUT = 64
_VANTAGE = 0x5A17C3E96B0D84F2


def _bit_counts(words: list[bytes]) -> tuple[int, np.ndarray]:
    """Number of shingles, and for each bit how many of their hashes set it."""
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    stops = ends[SHINGLE - 1 :]
    starts = np.concatenate(([0], ends[: len(stops) - 1] + 1))
    shingles = map(line.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64, count=len(stops))
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return len(stops), set_bits.sum(axis=0, dtype=np.int64)


def fingerprint(text: str) -> int:
    """The fingerprint of ``text`` as a signed 64-bit integer; 0 if it has no words.

    A-Z are lower-cased, ASCII white space separates words, and repeated
    shingles count each time. Fewer words than a shingle has are one shingle.
    """
    data = text.encode("utf-8", "replace").lower()
    total, counts, words, at = 0, np.zeros(64, dtype=np.int64), [], 0
    while at < len(data):
        gap = _GAP.search(data, at + PART)
        end = gap.start() if gap else len(data)
        words += data[at:end].split()
        if len(words) >= SHINGLE:
            n, own = _bit_counts(words)
            total, counts, words = total + n, counts + own, words[1 - SHINGLE :]
        at = end
    if not total:
        if not words:
            return 0
        return int(np.uint64(xxh64_intdigest(b" ".join(words), SEED)).astype(np.int64))
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def components(values: np.ndarray, homes: int, bits: int) -> Iterator[np.ndarray]:
    """Positions of the values that belong together, for each group of two or more; the first ``homes`` values live here, the others visit."""
    own = values[:homes]
    linked = np.zeros(len(values), dtype=bool)
    for at in range(0, len(values), 256):
        near = np.bitwise_count(values[at : at + 256, None] ^ own[None, :]) <= bits
        inner = np.arange(at, min(at + 256, homes))
        near[inner - at, inner] = False
        linked[at : at + 256] |= near.any(axis=1)
        linked[:homes] |= near.any(axis=0)
    places = np.flatnonzero(linked)
    rest = values[places]
    while len(places):
        found, done = [places[:1]], 0
        waiting = [rest[0]]
        places, rest = places[1:], rest[1:]
        while done < len(waiting) and len(places):
            near = np.bitwise_count(rest ^ waiting[done]) <= bits
            done += 1
            if near.any():
                found.append(places[near])
                waiting.extend(rest[near])
                places, rest = places[~near], rest[~near]
        group = np.concatenate(found)
        if len(group) > 1:
            yield group


def link_fingerprints(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``bits`` bits apart, directly or through others.

    ``prints`` has each ``fingerprint`` once and is read several times. Links
    within a group are a tree with few links for each member. A leaf with more
    than ``CHUNK`` fingerprints, which only a dense family of near copies
    fills, is compared in pairs of chunks.
    """
    parts = bits // 2 + 1
    levels = max(0, math.ceil(math.log2(max(1, prints.count()) / LEAF)))
    masks = []
    for part in range(parts):
        places = list(range(part * 64 // parts, (part + 1) * 64 // parts))
        depth = min(levels, len(places))
        masks.append([sum(1 << p for p in places[i * len(places) // depth : (i + 1) * len(places) // depth]) for i in range(depth)])

    def distance(mask: int):
        signed = int(np.uint64(mask).astype(np.int64))
        return F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_VANTAGE)).bitwiseAND(F.lit(signed)))

    radii = prints.agg(*[F.percentile_approx(distance(m), 0.5).alias(f"{p}_{i}") for p, own in enumerate(masks) for i, m in enumerate(own)], F.lit(0)).first()
    cells = []
    for part, own in enumerate(masks):
        apart = [distance(m) - F.lit(radii[f"{part}_{i}"] or 0) for i, m in enumerate(own)]
        leaf = sum((F.when(d > 0, F.lit(1 << i)).otherwise(F.lit(0)) for i, d in enumerate(apart)), F.lit(0)).cast("long")
        visits = [F.when(d == 1, leaf - (1 << i)) for i, d in enumerate(apart)]
        cells.append(F.struct(F.lit(part).alias("part"), leaf.alias("leaf"), F.lit(True).alias("home")))
        cells += [F.when(v.isNotNull(), F.struct(F.lit(part).alias("part"), v.alias("leaf"), F.lit(False).alias("home"))) for v in visits]
    held = prints.select("fingerprint", F.inline(F.array_compact(F.array(*cells))))
    full = held.groupBy("part", "leaf").agg(F.count("*").alias("n")).filter(F.col("n") > CHUNK)
    full = checkpointed(full.select("part", "leaf", F.ceil(F.col("n") / CHUNK).alias("chunks")))
    if full.isEmpty():
        held = held.withColumns({"i": F.lit(0), "j": F.lit(0)})
    else:
        chunks = F.coalesce("chunks", F.lit(1))
        mine = F.pmod(F.xxhash64("fingerprint"), chunks)
        pairs = F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1), lambda k: F.struct(F.least(mine, k).alias("i"), F.greatest(mine, k).alias("j")))
        held = held.join(F.broadcast(full), ["part", "leaf"], "left").select("fingerprint", "part", "leaf", "home", F.inline(pairs))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("home", ascending=False, kind="stable")
        values = group["fingerprint"].to_numpy().view(np.uint64)
        a, b = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
        for members in components(values, int(group["home"].sum()), bits):
            own = values[members]
            a.append(own[(np.arange(1, len(own)) - 1) // FAN_OUT])
            b.append(own[1:])
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    return held.groupBy("part", "leaf", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` (smallest id reachable over links) for each document.

    Documents are linked when their fingerprints differ in at most ``bits``
    bits. A null text counts as an empty one, whose fingerprint is 0 and is
    linked like any other. Repeated rows and null ids give one row each; a
    component of null ids alone has a null ``component_id``. Other columns
    are ignored. An empty table gives no rows.
    """
    rows = checkpointed(docs.select(id_col, fingerprints(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint")))
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min(id_col).alias("_least"), F.count("*").alias("_rows")))
    classes = connected(link_fingerprints(prints.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    known = checkpointed(prints.join(classes, "fingerprint", "left").withColumn("class", F.coalesce("class", "fingerprint")))
    names = known.groupBy("class").agg(F.min("_least").alias("component_id"), F.count("*").alias("_prints"))
    named = join_spread(known, names, "class", "_prints").select("fingerprint", "component_id", "_rows")
    return join_spread(rows, named, "fingerprint", "_rows").select(id_col, "fingerprint", "component_id")
