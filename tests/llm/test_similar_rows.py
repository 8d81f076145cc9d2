"""Fingerprints, hard negatives and vector codes against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from starloom.llm import hard_negatives, packing, simhash, vector_codes
from starloom.llm.queries import compress_embeddings, fingerprint_documents


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for gap in "\t\n\x0b\x0c\r":
        words = words.replace(gap, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict, bits: int) -> dict:
    """The smallest id that each id reaches."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


@pytest.fixture(scope="module")
def texts():
    """Prose with edited copies, and odd texts: null, empty, few words, repeated ones, other white space."""
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(rng.randint(3, 200))) for _ in range(40)]
    for text in prose[:20]:
        words = text.split()
        words[rng.randrange(len(words))] = "Edited"
        prose.append(" ".join(words))
    return [None, "", "  \t", "One", "one two THREE", "É x\x1cy a b c", "same\ntext here again", "same text  here again", *prose, prose[0]]


@pytest.mark.parametrize(("leaf", "chunk"), [(2048, 32768), (4, 20)])
def test_documents_are_linked_as_by_comparing_all_pairs(spark, texts, tmp_path, monkeypatch, leaf, chunk):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    rows = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprint_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    prints = {100 - i: slow_fingerprint(t) for i, t in enumerate(texts)}
    least = slow_components(prints, 4)
    assert {tuple(r) for r in found.collect()} == {(i, f"{prints[i]:016x}", least[i]) for i in prints}
    assert len(set(least.values())) < len(texts) - 5
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_a_text_in_parts_has_the_fingerprint_of_the_whole(monkeypatch, texts):
    monkeypatch.setattr(simhash, "PART", 50)
    assert all(simhash.fingerprint(t or "") % (1 << 64) == slow_fingerprint(t) for t in texts)


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, repeated rows, equal vectors, and unusable ones; a column has the name of a result."""
    rng = np.random.default_rng(2)
    middle = rng.normal(size=(6, 16))
    rows = [(i, (middle[i % 6] + rng.normal(size=16) / 2).tolist(), i % 6 if i % 7 else (i + 1) % 6, 1.5) for i in range(400)]
    rows += [(400 + i, rows[3][1], 3, None) for i in range(30)] + [(500, [0.0] * 16, 1, None)]
    bad = [(501, None, 1, None), (502, [1.0, None] * 8, 1, None), (503, [float("nan")] * 16, 1, None), (504, [float("inf")] * 16, 1, None), (None, [1.0] * 16, 1, None)]
    return spark.createDataFrame([*rows, *bad, (505, rows[5][1], None, None)], "vec_id long, embedding array<double>, label int, error double")


def usable(vectors, labelled: bool):
    rows = [r for r in vectors.orderBy("vec_id").collect() if r.vec_id is not None and r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding)]
    return [r for r in rows if r.label is not None or not labelled]


def test_hard_negatives_are_those_of_a_full_comparison(vectors):
    rows = usable(vectors, labelled=True)
    ids, labels = np.array([r.vec_id for r in rows]), np.array([r.label for r in rows])
    x = np.floor(256 * np.array([r.embedding for r in rows])).astype(np.int64)
    want = set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            near = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            want |= {(ids[i], ids[p], rank + 1, ids[j], scores[p], scores[j]) for rank, j in enumerate(near[:5])}
    found = hard_negatives.mine_hard_negatives(vectors, "id % 10 = 0")
    assert {tuple(r) for r in found.collect()} == want and len(want) > 100
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), "id % 10 = 0").count() == 0


def test_score_bounds_hold_and_leave_rows_out():
    rng = np.random.default_rng(8)
    x = np.floor(256 * rng.normal(size=(500, 70)))
    x[:50] = x[0] + rng.integers(-9, 9, (50, 70))
    codes, rows = hard_negatives.Codes.of(x), np.arange(500)
    for anchor in x[::25]:
        low, high = codes.bounds(anchor, rows)
        assert (low <= x @ anchor).all() and (x @ anchor <= high).all()
    low, high = codes.bounds(x[0], rows)
    assert (high < np.partition(low, -5)[-5]).any()


def test_codes_and_codebooks_are_those_of_plain_clustering(spark, vectors, tmp_path):
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = usable(vectors, labelled=False)
    parts = np.split(np.floor(1024 * np.array([r.embedding for r in rows])).astype(np.int64), 4, axis=1)
    books = [p[:256].copy() for p in parts]

    def nearest(p: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = ((p[:, None] - book) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(4):
        for p, book in zip(parts, books, strict=True):
            entry, _ = nearest(p, book)
            for e in set(entry.tolist()):
                book[e] = p[entry == e].sum(axis=0) // (entry == e).sum()
    coded = [nearest(p, book) for p, book in zip(parts, books, strict=True)]
    error = sum(e for _, e in coded)
    labels = [r.label for r in rows]
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    want = {
        (r.vec_id, "".join(f"{c[i]:02x}" for c, _ in coded), error[i], sum(e for e, own in zip(error, labels, strict=True) if own == r.label), digest)
        for i, r in enumerate(rows)
    }
    found = compress_embeddings(spark, str(tmp_path))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in found.collect()} == want
    codes, codebooks = vector_codes.compress_vectors(vectors)
    row = codes.filter("id = 5").first()
    apart = np.floor(1024 * np.array(rows[5].embedding)) - 1024 * vector_codes.decode_vector(row.code, codebooks)
    assert round((apart**2).sum()) == row.error
    vectors.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert compress_embeddings(spark, f"{tmp_path}/none").count() == 0


def test_crossing_packings_beats_best_fit():
    sizes = np.random.default_rng(1).integers(1000, 2000, 1200)
    first = packing.Packing(sizes, 4096, [], []).place(np.argsort(-sizes, kind="stable").tolist())
    found = packing.evolve(sizes, 4096, [], 12, 4, np.random.default_rng(2))
    assert len(found[0].bins) < len(first.bins)
