"""Language-model scores of documents by stupid backoff over the counts of the whole corpus.

Documents are dealt to blocks. Each block explodes its texts into n-grams and
sends every distinct one with its count to the part of the count table that
the n-gram's hash names. There the counts of all blocks are summed and joined
back to the blocks that asked, which score their documents. An n-gram crosses
the network once for each block, however often it occurs, so frequent ones
do not gather anywhere. Sorted hashes travel as the gaps between them, and
texts compressed, since what is sent between tasks lies on disk meanwhile.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import mix, run_hashes, word_hashes

#: Factor for each word of context that is given up.
BACKOFF = 0.4


def by_place(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then their second ones, and so on; the high bytes of small numbers make runs of noughts, which compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def from_places(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``by_place`` has laid out."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T.tobytes(), dtype=kind)


def block_ngrams(texts: list[str], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For n = 1 to ``order`` the hash of the n words that end at each word (0 where a text has fewer before), and each word's text number."""
    words = [word_hashes(t) for t in texts]
    grams = []
    for n in range(1, order + 1):
        parts = [np.concatenate([np.zeros(min(n - 1, len(w)), dtype=np.uint64), run_hashes(w, n)]) for w in words]
        grams.append(np.concatenate([*parts, np.zeros(0, dtype=np.uint64)]))
    return [mix(g + np.uint64(n)) * (g != 0) for n, g in enumerate(grams)], np.repeat(np.arange(len(texts)), [len(w) for w in words])


def other_counts(grams: np.ndarray, owner: np.ndarray, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs outside its own text; ``owner`` ascends."""
    order = np.argsort(grams, kind="stable")  # so what one text has of an n-gram lies together
    g, o = grams[order], owner[order]
    starts = np.flatnonzero(np.concatenate(([True], (g[1:] != g[:-1]) | (o[1:] != o[:-1]))))[: len(g)]
    own = np.diff(np.append(starts, len(g)))
    out = np.empty(len(g), dtype=np.int64)
    out[order] = np.repeat(totals[np.searchsorted(keys, g[starts])] - own, own)
    return out * (grams != 0)


def backoff_scores(texts: list[str], order: int, keys: np.ndarray, totals: np.ndarray, corpus_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the words' log scores, and number of words, for each text.

    ``totals`` are the corpus counts of the sorted ``keys``. What a text adds
    to them itself does not count, so it is judged by the other texts alone.
    """
    grams, owner = block_ngrams(texts, order)
    rest = max(1, corpus_words) - np.bincount(owner, minlength=len(texts))[owner]
    # a word that no other text has counts as half an occurrence
    context, best = np.maximum(rest, 1), None
    for n, gram in enumerate(grams):
        count = other_counts(gram, owner, keys, totals)
        if best is None:
            best = np.log(np.maximum(count, 0.5) / context)
        else:
            # the context of a word ends one word earlier
            before = np.concatenate(([1], context[:-1])) if len(context) else context
            best = np.where(count > 0, np.log(np.maximum(count, 1) / np.maximum(before, 1)), best + math.log(BACKOFF) * (gram != 0))
        context = count
    return np.bincount(owner, weights=best, minlength=len(texts)), np.bincount(owner, minlength=len(texts))


def score_documents(docs: DataFrame, order: int = 3, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 1 << 23) -> DataFrame:
    """``id_col``, ``n_words``, ``log_score`` (sum over the words) and ``mean_log_score`` for each document.

    A word's score is the share of its n-gram among those with the same
    context in all other documents; while that is nought, the context loses
    a word and the score is multiplied by 0.4. A text that is null, empty or
    without words has no words, sum 0 and a null mean. Repeated rows support
    each other, as copies do. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text)).alias("bytes")).first()["bytes"] or 0
    blocks = max(1, math.ceil(total / block_bytes))

    @F.pandas_udf("binary")
    def compressed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zlib.compress(t.encode(), 1))

    def read(texts: pd.Series) -> list[str]:
        return [zlib.decompress(t).decode() for t in texts]

    rows = docs.select(F.col(id_col).alias("id"), compressed(text).alias("text"), F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("block"))

    def ask(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        grams, owner = block_ngrams(read(group["text"]), order)
        keys, counts = np.unique(np.concatenate(grams), return_counts=True)
        part = (keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)  # successive ranges of the hash
        cuts = np.searchsorted(part, np.arange(blocks + 1, dtype=np.uint64))
        spans = list(zip(cuts, cuts[1:], strict=False))
        return pd.DataFrame(
            {
                "part": range(blocks),
                "block": key[0],
                "words": len(owner),
                "keys": [by_place(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans],
                "counts": [by_place(counts[a:b].astype(np.int32)) for a, b in spans],
            }
        )

    def total_counts(group: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(from_places(k, np.uint64), dtype=np.uint64) for k in group["keys"]]
        counts = np.concatenate([from_places(c, np.int32) for c in group["counts"]])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
        answers = np.split(sums[place], np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"block": group["block"], "part": group["part"], "words": group["words"].sum(), "totals": [by_place(a) for a in answers]})

    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = read(group["text"])
        keys = np.unique(np.concatenate(block_ngrams(texts, order)[0]))
        totals = np.concatenate([from_places(t, np.int64) for t in answers.sort_values("part")["totals"]])
        sums, words = backoff_scores(texts, order, keys, totals, int(answers["words"].iloc[0]))
        return pd.DataFrame({"id": group["id"], "n_words": words, "log_score": sums})

    asked = rows.groupBy("block").applyInPandas(ask, "part int, block int, words long, keys binary, counts binary")
    answered = asked.groupBy("part").applyInPandas(total_counts, "block int, part int, words long, totals binary")
    kind = docs.schema[id_col].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(answered.groupBy("block")).applyInPandas(score, f"id {kind}, n_words long, log_score double")
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score", mean.alias("mean_log_score"))
