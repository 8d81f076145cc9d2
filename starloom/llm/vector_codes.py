"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are learned from all vectors in integers, so the result doesn't
depend on how the rows are dealt to tasks. The parts of a batch are reduced
to distinct ones and sorted, which makes them the leaves of a trie with a
level for each dimension. A walk through the trie adds up the distances to
all entries; parts that begin alike share the sums of their common dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import usable_vectors

#: Leaves of the trie that are walked together.
SLICE = 512


@dataclass
class Codebooks:
    """``books`` has an array of entries for each part; components count as ``floor(scale * x)``."""

    books: list[np.ndarray]
    scale: int

    @property
    def dimensions(self) -> int:
        return sum(book.shape[1] for book in self.books)

    def fingerprint(self) -> str:
        """SHA-256 of all components in decimals, by part, entry and position."""
        return sha256(",".join(str(int(x)) for book in self.books for x in book.ravel()).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (ties to the lower one) and squared distance for ``parts``, which are distinct and sorted.

    Whole numbers in floating point are exact up to 2**53.
    """
    entry, distance = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts))
    for at in range(0, len(parts), SLICE):
        own = parts[at : at + SLICE]
        new = np.ones(own.shape, dtype=bool)  # whether another node starts here at each depth
        new[1:] = np.logical_or.accumulate(own[1:] != own[:-1], axis=1)
        sums, above = np.zeros((1, len(book))), np.zeros(len(own), dtype=np.int64)
        for depth in range(own.shape[1]):
            first = np.flatnonzero(new[:, depth])
            if len(first) != len(sums):
                sums = sums[above[first]]
            sums += (own[first, depth, None] - book[:, depth]) ** 2
            above = np.cumsum(new[:, depth]) - 1
        entry[at : at + SLICE] = sums.argmin(axis=1)
        distance[at : at + SLICE] = sums.min(axis=1)
    return entry, distance


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * flat).reshape(len(vectors), -1)


def _distinct(x: np.ndarray, books: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its number, the distinct values in order, the row of each vector in them, and their counts."""
    start = 0
    for part, book in enumerate(books):
        own = x[:, start : start + book.shape[1]]
        start += book.shape[1]
        order = np.lexsort(own.T[::-1])
        ranked = own[order]
        new = np.concatenate(([True], (ranked[1:] != ranked[:-1]).any(axis=1)))
        row = np.empty(len(own), dtype=np.int64)
        row[order] = np.cumsum(new) - 1
        yield part, ranked[new], row, np.diff(np.append(np.flatnonzero(new), len(own)))


def _improved(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; entries without parts stay."""
    books, scale = codebooks.books, codebooks.scale
    starts = np.cumsum([0, *(book.size + len(book) for book in books)])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the components of the parts of each entry, then their number, one row for each total."""
        held = np.zeros(starts[-1], dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            for part, values, _, counts in _distinct(_matrix(batch.column(0), scale), books):
                size, width = books[part].shape
                entry, _ = nearest_entries(values, books[part])
                own = held[starts[part] : starts[part + 1]].reshape(width + 1, size)
                for depth in range(width):
                    own[depth] += np.bincount(entry, values[:, depth] * counts, size).astype(np.int64)
                own[width] += np.bincount(entry, counts, size).astype(np.int64)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["place", "total"])

    held = np.zeros(starts[-1], dtype=np.int64)
    for row in vectors.select("vector").mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        held[row["place"]] = row["total"]
    new = []
    for part, book in enumerate(books):
        size, width = book.shape
        own = held[starts[part] : starts[part + 1]].reshape(width + 1, size)
        new.append(np.where(own[width][:, None] > 0, (own[:width] // np.maximum(own[width], 1)).T, book))
    return Codebooks(new, scale)


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Codebooks for ``vectors`` (``id``, ``vector``), all of one length that ``parts`` divides.

    They start as the parts of the ``entries`` vectors with the smallest ids
    (fewer vectors: fewer entries) and are improved in ``rounds`` rounds over
    all vectors. Only entries and their totals reach the driver.
    """
    first = np.array([r["vector"] for r in vectors.orderBy("id", "vector").limit(entries).collect()], dtype=np.float64)
    if first.ndim < 2 or first.shape[1] % parts:
        raise ValueError(f"vectors must have a length that {parts} divides, and there must be one")
    codebooks = Codebooks(np.split(np.floor(scale * first), parts, axis=1), scale)
    for _ in range(rounds):
        codebooks = _improved(vectors, codebooks)
    return codebooks


def coded(vector: Column, codebooks: Codebooks) -> Column:
    """``code`` (binary, two bytes for each part) and ``error`` (squared distance to the entries, long) of an array column."""
    books, scale = codebooks.books, codebooks.scale

    @F.arrow_udf("struct<code:binary,error:long>")
    def code(vectors: pa.Array) -> pa.Array:
        entries, error = np.zeros((len(vectors), len(books)), dtype=">u2"), np.zeros(len(vectors))
        if len(vectors):
            for part, values, row, _ in _distinct(_matrix(vectors, scale), books):
                entry, distance = nearest_entries(values, books[part])
                entries[:, part] = entry[row]
                error += distance[row]
        return pa.StructArray.from_arrays([pa.array([e.tobytes() for e in entries], pa.binary()), pa.array(error.astype(np.int64))], ["code", "error"])

    return code(vector)


def decode_vector(code: bytes, codebooks: Codebooks) -> np.ndarray:
    """The vector that a code stands for, in the components' original scale."""
    return np.concatenate([book[i] for book, i in zip(codebooks.books, np.frombuffer(code, dtype=">u2"), strict=True)]) / codebooks.scale


def compress_vectors(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Codebooks | None]:
    """``id`` , ``code`` and ``error`` of the usable vectors, and the codebooks that decode them.

    Rows with a null id, or with a vector that is null, empty, or has null or
    non-finite components, take no part, nor do vectors of another length
    than that of the smallest id. Repeated rows are coded one by one. A table
    without usable vectors gives no rows and no codebooks.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    first = vectors.select("id", F.size("vector").alias("length")).orderBy("id", "length").first()
    if first is None:
        return vectors.select("id", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), None
    vectors = vectors.filter(F.size("vector") == first["length"])
    codebooks = learn_codebooks(vectors, parts, entries, rounds, scale)
    return vectors.select("id", coded(F.col("vector"), codebooks).alias("c")).select("id", "c.code", "c.error"), codebooks
