"""Token sequences packed from documents by a grouping genetic algorithm.

Documents are tokenized and cut into pieces no longer than a sequence. The
pieces are dealt to shards of bounded size, and each shard is packed by
several islands, tasks of their own with a population of packings. A child
takes whole well-filled sequences from one parent, keeps the sequences of the
other that share no piece with them, and places what is left where it fits
best. Between epochs the best packing of each island also moves to the next
one. Sequences that stay ill-filled are taken apart and packed again with
those of other shards.
"""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.frames import by_bytes, checkpointed



class WordIds:
    """Token ids of texts, joined from those of their words.

    For byte-pair tokenizers that drop white space and never join characters
    across it. Words are remembered, at most ``most`` at a time, so each run
    of texts only encodes those that are new.
    """

    def __init__(self, path: str, most: int = 600_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # threads cost more than a few words do
        self.tokenizer = Tokenizer.from_file(path)
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.closing = np.array([name.endswith("</w>") for name in names])
        self.most = most
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters alone: many are encoded as one text and told apart by the pieces that close a word."""
        out = []
        for at in range(0, len(words), 512):
            own = words[at : at + 512]
            data = self._encode([" ".join(own)])[0]
            ends = np.flatnonzero(self.closing[np.frombuffer(data, dtype="<u4")]) + 1
            if len(ends) != len(own):  # a tokenizer without such pieces
                out += self._encode(own)
                continue
            stops = (4 * ends).tolist()
            out += [data[a:b] for a, b in zip([0, *stops], stops, strict=False)]
        return out

    def _learn(self, words: list[str]) -> None:
        stems, tails = [], []  # lists of texts alone: many small tuples would keep the garbage collector busy
        plain, other = set(), set()
        for word in words:
            stem = word.rstrip(punctuation)  # it is split from letters before it
            if stem.isalpha() and (stem.isascii() or (stem.lower().isalpha() and is_normalized("NFC", stem))):
                tail, stem = word[len(stem) :], stem.lower()
                plain.add(stem)
            else:
                stem, tail = word, ""
                other.add(word)
            stems.append(stem)
            tails.append(tail)
        other.update(tails)
        if len(self.stems) > self.most:
            self.stems = {}
        for fresh, encode in ((plain, self._encode_plain), (other, self._encode)):
            new = [w for w in fresh if w not in self.stems]
            self.stems.update(zip(new, encode(new), strict=True))
        self.stems[""] = b""
        get = self.stems.__getitem__
        self.known.update(zip(words, map(add, map(get, stems), map(get, tails)), strict=True))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        for run in by_bytes(texts, 1 << 20):
            split = [text.replace("\n", " ").split(" ") for text in run]
            words = set().union(*split)
            if len(self.known) > self.most:
                self.known = {}
            self._learn(list(words.difference(self.known)))
            for own in split:
                yield b"".join(map(self.known.__getitem__, own))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of all documents: ``id_col``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    ``end_id`` closes each document. Only a document longer than ``capacity`` is cut.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, end, step = _word_ids(tokenizer_path), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            out = []
            for key, data in zip(batch[id_col], ids(batch["text"].tolist()), strict=True):
                data += end
                out += [(key, at // step, at // 4, min(step, len(data) - at) // 4, zlib.crc32(data[at : at + step])) for at in range(0, len(data), step)]
            yield pd.DataFrame(out, columns=[id_col, "piece", "start", "length", "ids_crc32"]).astype({id_col: batch[id_col].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Bins of item numbers, with the space left in each."""

    def __init__(self, sizes: np.ndarray, capacity: int, bins: list[list[int]], free: list[int]) -> None:
        self.sizes, self.capacity, self.bins, self.free = sizes, capacity, bins, free

    def place(self, items: list[int]) -> Packing:
        """Put each item, in the given order, where it leaves least space; open a bin if it fits nowhere."""
        room = sorted((free, b) for b, free in enumerate(self.free) if free)
        for item in items:
            size = int(self.sizes[item])
            at = bisect_left(room, (size, -1))
            if at < len(room):
                free, b = room.pop(at)
            else:
                free, b = self.capacity, len(self.bins)
                self.bins.append([])
                self.free.append(free)
            self.bins[b].append(item)
            self.free[b] = free - size
            if free > size:
                insort(room, (free - size, b))
        return self

    def worth(self) -> tuple[int, float]:
        """Fewer bins are better; among equals, unevenly filled ones, since their space is in one piece."""
        return -len(self.bins), sum(f * f for f in self.free) / self.capacity**2

    def labels(self) -> np.ndarray:
        out = np.zeros(len(self.sizes), dtype=np.int32)
        for b, items in enumerate(self.bins):
            out[items] = b
        return out


def from_labels(sizes: np.ndarray, capacity: int, labels: np.ndarray) -> Packing:
    order = np.argsort(labels, kind="stable")
    bins = [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)]
    return Packing(sizes, capacity, bins, [capacity - int(sizes[b].sum()) for b in bins])


def cross(one: Packing, other: Packing, rng: np.random.Generator) -> Packing:
    """A child of two packings that inherits whole bins from both."""
    best = np.argsort(other.free, kind="stable")[: max(1, len(other.bins) // 2)]
    chosen = [other.bins[b] for b in best[rng.random(len(best)) < 0.6]]
    injected = {item for items in chosen for item in items}
    kept = [items for items in one.bins if injected.isdisjoint(items)]
    displaced = [item for items in one.bins if not injected.isdisjoint(items) for item in items if item not in injected]
    bins = [list(b) for b in chosen + kept]
    child = Packing(one.sizes, one.capacity, bins, [one.capacity - int(one.sizes[b].sum()) for b in bins])
    return child.place(sorted(displaced, key=lambda i: -one.sizes[i]))


def evolve(sizes: np.ndarray, capacity: int, population: list[Packing], generations: int, members: int, rng: np.random.Generator) -> list[Packing]:
    """The best ``members`` packings after some generations; one is enough once no packing can have fewer bins."""
    least = math.ceil(sizes.sum() / capacity)
    if not population:
        population = [Packing(sizes, capacity, [], []).place(np.argsort(-sizes, kind="stable").tolist())]
    while len(population) < members and max(len(p.bins) for p in population[:1]) > least:
        shaken = sizes * rng.uniform(0.7, 1.3, len(sizes))
        population.append(Packing(sizes, capacity, [], []).place(np.argsort(-shaken, kind="stable").tolist()))
    for _ in range(generations):
        population.sort(key=Packing.worth, reverse=True)
        if len(population[0].bins) == least or len(population) == 1:
            return population[:1]
        pairs = [rng.choice(len(population), 2, replace=False) for _ in range(members)]
        population += [cross(population[a], population[b], rng) for a, b in pairs]
        population = sorted(population, key=Packing.worth, reverse=True)[:members]
    return population


_INDIVIDUAL = "shard long, island int, best boolean, items array<long>, sizes array<int>, labels array<int>, bins int, worth double"


def pack_shards(items: DataFrame, capacity: int, shards: int, islands: int = 3, epochs: int = 2, generations: int = 4, members: int = 4) -> DataFrame:
    """``item``, ``sequence``, ``offset`` and ``used`` (of its sequence) for ``items`` (``item``, ``length``), each shard packed by itself.

    Shards that best fit alone packs into the fewest possible sequences need no search.
    """

    def epoch(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        shard, island = key
        rng = np.random.default_rng([int(shard), int(island)])
        names, sizes = np.asarray(group["items"].iloc[0]), np.asarray(group["sizes"].iloc[0])
        population = [from_labels(sizes, capacity, np.asarray(x)) for x in group["labels"]]
        found = evolve(sizes, capacity, population, generations, members, rng)
        rows = [(shard, island, i == 0, names, sizes.astype(np.int32), p.labels(), len(p.bins), p.worth()[1]) for i, p in enumerate(found)]
        return pd.DataFrame(rows, columns=["shard", "island", "best", "items", "sizes", "labels", "bins", "worth"])

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                labels, sizes = np.asarray(row.labels), np.asarray(row.sizes, dtype=np.int64)
                order = np.argsort(labels, kind="stable")
                used = np.bincount(labels, weights=sizes).astype(np.int64)
                starts = np.cumsum(used) - used
                offsets = np.cumsum(sizes[order]) - sizes[order] - starts[labels[order]]
                sequence = row.shard * (1 << 20) + labels[order]
                yield pd.DataFrame({"item": np.asarray(row.items)[order], "sequence": sequence, "offset": offsets, "used": used[labels[order]]})

    def first_fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("item")
        names, sizes = group["item"].to_numpy(), group["length"].to_numpy()
        p = evolve(sizes, capacity, [], 0, 1, np.random.default_rng(0))[0]
        return pd.DataFrame([(key[0], 0, True, names, sizes.astype(np.int32), p.labels(), len(p.bins), p.worth()[1])], columns=["shard", "island", "best", "items", "sizes", "labels", "bins", "worth"])

    dealt = items.withColumn("shard", F.pmod(F.xxhash64("item"), F.lit(shards)))
    start = checkpointed(dealt.groupBy("shard").applyInPandas(first_fit, _INDIVIDUAL))
    least = F.ceil(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size) / capacity)
    state, best_possible = start.filter(F.col("bins") > least), start.filter(F.col("bins") <= least)
    if state.isEmpty():
        return best_possible.mapInPandas(lay_out, "item long, sequence long, offset long, used long")
    state = state.withColumn("island", F.explode(F.array(*map(F.lit, range(islands))))).groupBy("shard", "island").applyInPandas(epoch, _INDIVIDUAL)
    for _ in range(epochs - 1):
        homes = F.when(F.col("best"), F.array("island", ((F.col("island") + 1) % islands).cast("int"))).otherwise(F.array("island"))
        state = state.withColumn("island", F.explode(homes)).groupBy("shard", "island").applyInPandas(epoch, _INDIVIDUAL)
    state = state.unionByName(best_possible)
    winner = F.max_by(F.struct("items", "sizes", "labels"), F.struct(-F.col("bins"), F.col("worth"), -F.col("island")))
    best = state.filter("best").groupBy("shard").agg(winner.alias("w")).select("shard", "w.*")
    return best.mapInPandas(lay_out, "item long, sequence long, offset long, used long")


def pack_items(items: DataFrame, capacity: int, shard_items: int = 4096, well_filled: float = 0.99) -> DataFrame:
    """``item``, ``sequence`` and ``offset`` for all ``items`` (``item`` is a unique long, ``length`` is from 1 to ``capacity``).

    Sequences less than ``well_filled`` are packed again with those of other
    shards, until they fit one shard or most of them stay as they are.
    """
    whole = items.filter(F.col("length") == capacity).select("item", (-F.col("item") - 1).alias("sequence"), F.lit(0).cast("long").alias("offset"))
    done, level = [whole], 0
    rest = items.filter(F.col("length") < capacity).select("item", "length")
    count = rest.count()
    while count:
        shards = math.ceil(count / shard_items)
        placed = pack_shards(rest, capacity, shards).withColumn("sequence", F.col("sequence") + F.lit(level << 56))
        placed = checkpointed(placed)
        open_ = F.col("used") < well_filled * capacity
        left = placed.filter(open_).count() if shards > 1 else 0
        if left > 0.7 * count:
            left = 0
        done.append((placed.filter(~open_) if left else placed).drop("used"))
        if left:
            rest = rest.join(placed.filter(open_).select("item"), "item", "left_semi")
        count, level = left, level + 1
    return reduce(DataFrame.unionByName, done)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All documents in as few sequences of at most ``capacity`` tokens as the search finds; one row for each piece.

    Columns: ``id_col``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` (its place there, without gaps).

    A null or empty text is a piece of one token, ``end_id``. Repeated rows
    and null ids are packed one by one. Other columns are ignored. An empty
    table gives no rows.
    """
    pieces = checkpointed(cut_documents(docs, tokenizer_path, end_id, capacity, id_col, text_col).withColumn("item", F.monotonically_increasing_id()))
    placed = pack_items(pieces.select("item", "length"), capacity).withColumnRenamed("sequence", "sequence_id")
    return pieces.join(placed, "item").drop("item")
