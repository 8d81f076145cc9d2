"""Near-duplicate documents by order min-hashing.

Every run of five words is labelled with how often it has occurred before. A
hash function picks the two labelled runs with the smallest hashes and keeps
them in the order of the text, so two texts agree only where they share the
runs and their order. Texts that agree in one of several bands of such pairs
are candidates. Candidates are verified on the whole texts: at least 0.8 of
their five-word runs are common, and so is 0.8 of their words in a banded
alignment. Linked documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import checkpointed
from starloom.llm.words import mix, run_hashes, word_hashes

RUN = 5
BANDS = 20
#: Pairs of runs in a band; together they must agree.
PER_BAND = 2
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Members of a band that are compared with each other at first, and later strays with all members.
FIRST_CHUNK, CHUNK = 256, 1024
#: Texts of the wanted similarity share fewer of their 40 smallest hashes about once in 10,000 pairs.
LIKELY = 0.55
#: Members that one task takes at a time, apart from the last group's.
UNIT = 5000
#: Bins of the finer sketch, and the share of equal bins that such texts miss about as rarely.
BINS, NEARLY = 512, 0.74


def labelled_runs(text: str) -> np.ndarray:
    """Hashes of the five-word runs with their occurrence numbers; a shorter text is one run."""
    words = word_hashes(text)
    runs = run_hashes(words, min(RUN, max(1, len(words))))
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    occurrence = np.empty(len(runs), dtype=np.uint64)
    occurrence[order] = np.arange(len(runs)) - np.searchsorted(ranked, ranked)
    return mix(runs + occurrence * np.uint64(0xD6E8FEB86659FD93))


def sketch(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the bands, 16 bits of the smallest hash of each function, and 8 bits of the smallest run in each bin (0: none)."""
    runs = labelled_runs(text)
    bins = np.zeros(BINS, dtype=np.uint8)
    if not len(runs):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint16), bins
    ranked = np.sort(runs)
    filled, first = np.unique(ranked >> np.uint64(55), return_index=True)
    bins[filled] = np.maximum((ranked[first] >> np.uint64(47)).astype(np.uint8), 1)
    smallest, pairs = [], []
    step = max(1, 2_000_000 // len(runs))
    for at in range(0, len(_FACTORS), step):
        values = runs * _FACTORS[at : at + step, None]
        rows = np.arange(len(values))
        first = values.argmin(axis=1)
        smallest.append(values[rows, first])
        values[rows, first] = np.iinfo(np.uint64).max
        second = values.argmin(axis=1)
        pairs.append(mix(runs[np.minimum(first, second)]) + runs[np.maximum(first, second)])
    keys = np.concatenate(pairs).reshape(BANDS, PER_BAND)
    bands = mix(mix(keys[:, 0]) + keys[:, 1] + np.arange(BANDS, dtype=np.uint64))
    return bands.view(np.int64), (np.concatenate(smallest) >> np.uint64(48)).astype(np.uint16), bins


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Longest common subsequence of two texts' words with matches at most ``band`` places apart.

    A row of the alignment table is one long integer with a bit for each word of ``a``.
    """
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b = a[head:], b[head:]
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - n :][::-1] != b[len(b) - n :][::-1])
    tail = int(differ[0]) if len(differ) else n
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, near = (1 << len(a)) - 1, (1 << (2 * band + 1)) - 1
    row = full
    for i, word in enumerate(b):
        if match := places.get(word, 0) & (near << (i - band) if i >= band else near >> (band - i)):
            common = row & match
            row = ((row + common) | (row - common)) & full
    return head + tail + len(a) - row.bit_count()


def alike(a: str, b: str, least: float) -> bool:
    """Whether both the common five-word runs and the aligned words reach ``least``."""
    x, y = labelled_runs(a), labelled_runs(b)
    common = len(np.intersect1d(x, y, assume_unique=True))
    if common < least * (len(x) + len(y) - common):
        return False
    x, y = word_hashes(a), word_hashes(b)
    longest = max(len(x), len(y))
    return aligned_words(x, y, int((1 - least) * longest) + 1) >= least * longest


def _agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal smallest hashes for each pair of rows."""
    same = np.zeros((len(left), len(right)), dtype=np.uint8)
    for i in range(left.shape[1]):
        same += left[:, i, None] == right[None, :, i]
    return same / np.float32(left.shape[1])


def _similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either text of a pair fills."""
    same = np.zeros((len(left), len(right)), dtype=np.uint16)
    for i in range(BINS):
        if (own := left[:, i]).any():
            same += (own[:, None] == right[None, :, i]) & (own != 0)[:, None]
    both = np.float32(left != 0) @ np.float32(right != 0).T
    return same / np.maximum((left != 0).sum(axis=1)[:, None] + (right != 0).sum(axis=1)[None, :] - both, 1)


def _rows(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1)


def _pairs(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}, dtype="int64").drop_duplicates()


def _first_links(nodes: np.ndarray, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each member with the most typical one; if that is not clearly alike, also with the one most like itself."""
    same = _agreement(minima, minima)
    np.fill_diagonal(same, 0)
    rows, centre, nearest = np.arange(len(nodes)), same.sum(axis=1).argmax(), same.argmax(axis=1)
    typical = same[:, centre] >= LIKELY
    closer = (same[:, centre] < 0.85) & (same[rows, nearest] >= LIKELY)
    return np.concatenate([rows[typical], rows[closer]]), np.concatenate([np.full(typical.sum(), centre), nearest[closer]])


def _groups(table: pd.DataFrame, keys: list[str]) -> dict[tuple, np.ndarray]:
    """Row positions of each group; many small groups in one call cost less than a call for each."""
    return {k if isinstance(k, tuple) else (k,): v for k, v in table.groupby(keys, sort=False).indices.items()}


def _link_members(unit: pd.DataFrame) -> pd.DataFrame:
    nodes, minima = unit["node"].to_numpy(), _rows(unit["minima"], np.uint16)
    found = [(own[a], own[b]) for own in _groups(unit, ["band", "chunk"]).values() for a, b in [_first_links(nodes[own], minima[own])]]
    return _pairs(nodes[np.concatenate([a for a, _ in found])], nodes[np.concatenate([b for _, b in found])])


def _link_strays(strays: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """All likely pairs of a stray and a member of another class in the same band, each in the first band that both share."""
    if strays.empty or members.empty:
        return _pairs(np.zeros(0), np.zeros(0))
    left, right = _rows(strays["bins"], np.uint8), _rows(members["bins"], np.uint8)
    left_keys, right_keys = np.stack(strays["keys"]), np.stack(members["keys"])
    kind, other = strays["class"].to_numpy(), members["class"].to_numpy()
    left_node, right_node, is_stray = strays["node"].to_numpy(), members["node"].to_numpy(), members["stray"].to_numpy()
    held, a, b = _groups(members, ["band", "i", "j"]), [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for key, own in _groups(strays, ["band", "i", "j"]).items():
        met = held.get(key, a[0])
        if len(met):
            x, y = np.nonzero((kind[own][:, None] != other[met][None, :]) & (_similarity(left[own], right[met]) >= NEARLY))
            x, y = own[x], met[y]
            shared = left_keys[x] == right_keys[y]
            new = left_keys[x, shared.argmax(axis=1)] == key[0] >> 33
            new &= ~is_stray[y] | (left_node[x] < right_node[y])  # two strays meet twice
            a.append(x[new])
            b.append(y[new])
    return _pairs(left_node[np.concatenate(a)], right_node[np.concatenate(b)])


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts (``node``, ``text``) are alike."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[alike(a, b, least) for a, b in zip(batch["text_a"], batch["text_b"], strict=True)], ["a", "b"]]

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(check, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` (its component's smallest node) for all nodes of ``links`` (``a``, ``b``)."""
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("class")))
    while True:
        heard = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("class").alias("heard"))
        lower = labels.join(heard.withColumnRenamed("a", "node"), "node").select("node", F.col("class").alias("old"), F.least("class", "heard").alias("class"))
        jump = labels.select(F.col("node").alias("class"), F.col("class").alias("next"))
        new = checkpointed(lower.join(jump, "class").select("node", "old", F.least("class", "next").alias("class")))
        labels = new.select("node", "class")
        if new.filter("old != class").isEmpty():
            return labels


def merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``node``, ``class``) after joining those that ``links`` connect; only whole classes take part, not their nodes."""
    ends = between_classes(links, classes)
    joined = connected(ends.select(F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b")).distinct())
    names = joined.select(F.col("node").alias("class"), F.col("class").alias("name"))
    return checkpointed(classes.join(names, "class", "left").select("node", F.coalesce("name", "class").alias("class")))


def between_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose ends are of different classes, with ``class_a`` and ``class_b``."""
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("node").alias(end), F.col("class").alias(f"class_{end}")), end)
    return pairs.filter("class_a != class_b")


def near_copy_classes(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``class_id`` (smallest id of the class), ``text_hash`` and ``class_hash`` (both null for a null text) for each document.

    Equal texts are one class, recognised by a 64-bit hash. Texts without a
    word are copies only of equal ones. A null text has no copies and gets a
    null class. Repeated rows and null ids give one row each. Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text")).withColumn("node", F.when(F.col("text").isNotNull(), F.xxhash64("text")))

    @F.pandas_udf("struct<bands:array<long>,minima:binary,bins:binary>")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        found = [sketch(t) for t in texts]
        return pd.DataFrame({"bands": [f[0] for f in found], "minima": [f[1].tobytes() for f in found], "bins": [f[2].tobytes() for f in found]})

    known = rows.filter("text is not null")
    seen = checkpointed(known.select("node", sketches("text").alias("s")).groupBy("node").agg(F.first("s").alias("s")).select("node", "s.*"))
    keyed = seen.select("node", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = checkpointed(keyed.join(shared, "band").join(seen.select("node", "minima"), "node"))
    wanted = members.select("node").distinct()
    texts = known.select("node", "text").join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))

    chunk = F.pmod(F.xxhash64("node", "band"), F.ceil(F.col("n") / FIRST_CHUNK)).alias("chunk")
    units = members.count() // UNIT + 1

    def unit(*keys: str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(units)).alias("unit")

    first = members.select("band", chunk, "node", "minima").withColumn("unit", unit("band", "chunk"))
    first = first.groupBy("unit").applyInPandas(_link_members, "a long, b long").distinct()
    first = checkpointed(first)
    classes = wanted.join(connected(verified(first, texts, least)), "node", "left")
    classes = checkpointed(classes.select("node", F.coalesce("class", "node").alias("class")))

    short = F.transform("bands", lambda band: F.shiftright(band, 33).cast("int"))
    own = members.join(classes, "node")
    per_class = own.groupBy("band", "class").agg(F.count("*").alias("k"))
    mixed = per_class.groupBy("band").agg(F.max_by("class", F.struct("k", "class")).alias("main"), F.max("k").alias("most"), F.sum("k").alias("all")).filter("most < `all`")
    own = own.join(mixed, "band").join(seen.select("node", "bins", short.alias("keys")), "node")
    own = checkpointed(own.select("band", "node", "bins", "keys", "class", "main", (F.col("all") - F.col("most")).alias("strays"), "n"))

    def parts(total: str) -> Column:
        return F.ceil(F.col(total) / CHUNK)

    def every(total: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), parts(total) - 1))

    def place(total: str) -> Column:
        return F.pmod(F.xxhash64("node"), parts(total))

    strays = own.filter("class != main").select("band", "node", "bins", "keys", "class", place("strays").alias("i"), every("n").alias("j"))
    others = own.select("band", "node", "bins", "keys", "class", (F.col("class") != F.col("main")).alias("stray"), place("n").alias("j"), every("strays").alias("i"))
    more = strays.groupBy(unit("band", "i", "j")).cogroup(others.groupBy(unit("band", "i", "j"))).applyInPandas(_link_strays, "a long, b long").distinct()
    more = checkpointed(more.join(first, ["a", "b"], "left_anti"))
    classes = merged(classes, verified(more, texts, least))

    ids = rows.groupBy("node").agg(F.min(id_col).alias("least_id")).filter("node is not null")
    labelled = ids.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    names = labelled.groupBy("class").agg(F.min("least_id").alias("class_id"))
    named = labelled.join(names, "class").select("node", "class_id", F.col("class").alias("class_hash"))
    return rows.select(id_col, "node").join(named, "node", "left").select(id_col, "class_id", F.col("node").alias("text_hash"), "class_hash")


def drop_near_copies(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near copies: that with the smallest id.

    Of repeated rows with that id and text any one stays. Rows with a null text all stay.
    """
    classes = near_copy_classes(docs, least, id_col, text_col).filter("class_hash is not null")
    per_text = classes.groupBy("class_hash", "text_hash", F.col(id_col).alias("_id")).agg(F.count("*").alias("_n"))
    first = F.min_by(F.struct("text_hash", "_id", "_n"), F.struct(F.col("_id").isNull(), "_id", "text_hash"))
    kept = checkpointed(per_text.groupBy("class_hash").agg(first.alias("k")).select(F.col("k.text_hash").alias("_node"), "k._id", "k._n"))

    def those(of: DataFrame) -> DataFrame:
        same = (F.xxhash64(f"d.{text_col}") == F.col("k._node")) & F.col(f"d.{id_col}").eqNullSafe(F.col("k._id"))
        return docs.alias("d").join(of.alias("k"), same, "left_semi")

    out = docs.filter(F.col(text_col).isNull()).unionByName(those(kept.filter("_n = 1")))
    repeated = kept.filter("_n > 1")
    return out if repeated.isEmpty() else out.unionByName(those(repeated).dropDuplicates([id_col, text_col]))
