"""Language identification by the nearest centroid.

A text becomes a TF-IDF vector of hashed byte trigrams of its lower-cased
letters. Each language has several centroids, the cluster means of a sample
of its texts, since one language is written in several manners (prose,
lists, capitals). The language of the most similar centroid wins; a text
that is far from all centroids is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a text without letters is called.
UNDETERMINED = "und"

#: ASCII bytes that are no letters count as a space; bytes of other letters stay.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [b if chr(b).isalpha() else 32 for b in range(128)]


def trigram_counts(text: str, size: int) -> np.ndarray:
    """How often each hashed trigram occurs; runs of spaces count as one."""
    b = _FOLD[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    b = b[np.concatenate(([True], (b[1:] != 32) | (b[:-1] != 32)))]
    if len(b) < 3:
        return np.zeros(size, dtype=np.int64)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(32 - size.bit_length() + 1), minlength=size)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def unit_vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one, a row for each text; zero for a text without trigrams."""
    rows = np.stack([np.sqrt(trigram_counts(t, len(idf))) for t in texts]).astype(np.float32) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has a unit vector in each row, ``languages`` the language of each row."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reject_below: float

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and cosine of the nearest centroid of each text."""
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if has_letter(t)] if self.languages else []
        for at in range(0, len(known), 256):
            rows = known[at : at + 256]
            cosine = unit_vectors([texts[i] for i in rows], self.idf) @ self.centroids.T
            names[rows] = np.array(self.languages, dtype=object)[cosine.argmax(axis=1)]
            scores[rows] = np.clip(cosine.max(axis=1), 0, 1)
        return names.tolist(), scores


def cluster(vectors: np.ndarray, most: int, rounds: int = 8) -> np.ndarray:
    """Means of up to ``most`` clusters of unit vectors by cosine, as unit vectors.

    The first centre is the mean of all; each further one starts at the
    vector that is farthest from those before it.
    """
    centres = vectors.mean(axis=0, keepdims=True)
    centres /= max(np.linalg.norm(centres), 1e-9)
    while len(centres) < min(most, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == c].sum(axis=0) for c in range(len(centres))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), centres)
    return centres


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    size: int = 4096,
    clusters: int = 3,
    sample_rows: int = 1000,
    reject_below: float = 0.05,
) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a text with letters and a language.

    The document frequencies cover all those rows. The clusters of a language
    are fitted on about ``sample_rows`` of its distinct texts, picked by hash,
    so a text with many copies weighs no more than others. ``size`` is a power of two. The model has ``clusters * size`` numbers
    for each language, and only it reaches the driver. Without labelled rows
    it knows no language and calls every text undetermined.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col, lang_col).alias("pick"))
    rows = rows.filter("text is not null and lang is not null")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, per_lang = np.zeros(size, dtype=np.int64), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                if has_letter(text):
                    found += trigram_counts(text, size) > 0
                    per_lang[lang] = per_lang.get(lang, 0) + 1
        grams = found.nonzero()[0]
        if per_lang:
            names = [*[None] * len(grams), *per_lang]
            yield pd.DataFrame({"gram": [*grams, *[-1] * len(per_lang)], "lang": names, "n": [*found[grams], *per_lang.values()]})

    counts = rows.select("text", "lang").mapInPandas(frequencies, "gram int, lang string, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n")).collect()
    per_lang = {r["lang"]: r["n"] for r in counts if r["gram"] < 0}
    idf = np.zeros(size, dtype=np.float32)
    for r in counts:
        if r["gram"] >= 0:
            idf[r["gram"]] = np.log(1 + sum(per_lang.values()) / r["n"])
    if not per_lang:
        return LanguageModel(idf, np.zeros((0, size), dtype=np.float32), [], reject_below)

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t for t in group["text"] if has_letter(t)]
        found = cluster(unit_vectors(texts, idf), clusters) if texts else []
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.astype(np.float32).tolist() for c in found]})

    lettered = rows.filter(F.col("text").rlike(r"\p{L}"))
    totals = lettered.select("lang", "pick").distinct().groupBy("lang").agg(F.count("*").alias("total"))
    picked = lettered.join(F.broadcast(totals), "lang").filter(F.pmod("pick", "total") < sample_rows)
    sample = picked.select("text", "lang").distinct()
    fitted = sample.groupBy("lang").applyInPandas(centres, "lang string, centre array<float>").collect()
    fitted.sort(key=lambda r: (r["lang"], r["centre"]))
    matrix = np.array([r["centre"] for r in fitted], dtype=np.float32).reshape(len(fitted), size)
    return LanguageModel(idf, matrix, [r["lang"] for r in fitted], reject_below)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name``: ``lang``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A null text, or one without any letter, is called ``und`` with score 0
    and rejected; so is a text whose nearest centroid has a cosine below the
    model's bound, though that keeps its language. Only the text counts, so
    repeated rows get equal answers. A column called ``name`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double,rejected:boolean>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        model = sent.value
        names, scores = model.nearest(texts.tolist())
        known = np.array([n != UNDETERMINED for n in names], dtype=bool)
        return pd.DataFrame({"lang": names, "score": scores, "rejected": ~known | (scores < model.reject_below)})

    return docs.withColumn(name, judged(F.col(text_col)))
