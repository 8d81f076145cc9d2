"""Secrets in texts: fixed patterns, and random-looking strings found by two character models.

One first-order Markov model describes random strings (keys, tokens,
digests), another ordinary identifiers. A long word is reported when the
first explains it much better than the second. Both are trained on labelled
strings; ``labelled_strings`` takes them from texts, where the patterns say
which strings are secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Shortest value of an assignment.
_VALUE = 8
#: Words that the models judge, and shorter ones that they learn from.
_WORD = re.compile(r"(?<!\w)[A-Za-z0-9+/_=-]{20,}(?!\w)")
_LEARN = re.compile(r"(?<!\w)[A-Za-z0-9+/_=-]{8,}(?!\w)")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(256, len(ALPHABET), dtype=np.int64)
_CODE[np.frombuffer(ALPHABET.encode(), dtype=np.uint8)] = np.arange(len(ALPHABET))
_STATES = len(ALPHABET) + 1


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns; per kind leftmost and without overlaps."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= _VALUE]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def with_overlaps(words: Iterator[re.Match], spans: list[tuple[int, int, str]]) -> Iterator[tuple[re.Match, bool]]:
    """Each word, in order, and whether a span overlaps it; both lists are walked once."""
    spans, at, reach = sorted(spans), 0, 0
    for word in words:
        while at < len(spans) and spans[at][0] < word.end():
            reach = max(reach, spans[at][1])
            at += 1
        yield word, reach > word.start()


def transitions(word: str) -> np.ndarray:
    """Codes of the character pairs of an ASCII word."""
    codes = _CODE[np.frombuffer(word.encode("latin-1", "replace"), dtype=np.uint8)]
    return codes[:-1] * _STATES + codes[1:]


@dataclass(frozen=True)
class SecretModel:
    """``gain[a, b]``: how much likelier character b follows a in random strings, as a log ratio."""

    gain: np.ndarray
    threshold: float

    def score(self, word: str) -> float:
        """Mean log-likelihood ratio of a character pair of ``word``."""
        return float(self.gain[transitions(word)].mean()) if len(word) > 1 else 0.0

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """Pattern spans, then random-looking words that touch none of them; in order of start and kind."""
        base = pattern_spans(text)
        more = []
        for m, known in with_overlaps(_WORD.finditer(text), base):
            if not known and self.score(m[0]) > self.threshold:
                more.append((*m.span(), "random"))
        return sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def labelled_strings(docs: DataFrame, text_col: str = "text", sample_rows: int = 20_000) -> DataFrame:
    """Character pairs of labelled strings: ``secret``, ``pair``, ``n``.

    Strings inside pattern spans are labelled secret, the other long words
    ordinary. About ``sample_rows`` documents are read for it, picked by a
    hash of the whole row, so that the sample does not follow the input's size.
    """
    rows = max(1, docs.count())
    picked = docs.filter(F.pmod(F.xxhash64(*docs.columns), F.lit(rows)) < sample_rows).select(F.col(text_col).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, _STATES * _STATES), dtype=np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                for m, secret in with_overlaps(_LEARN.finditer(text), pattern_spans(text)):
                    np.add.at(seen[int(secret)], transitions(m[0]), 1)
        label, pair = seen.nonzero()
        yield pd.DataFrame({"secret": label == 1, "pair": pair, "n": seen[label, pair]})

    return picked.mapInPandas(count, "secret boolean, pair int, n long").groupBy("secret", "pair").agg(F.sum("n").alias("n"))


def train_secret_model(strings: DataFrame, threshold: float = 1.0) -> SecretModel:
    """The two character models from the counts of ``labelled_strings`` (at most a few thousand rows).

    Random strings start with a count of 1 for each pair, so without labelled
    secrets their model is that of evenly random characters; ordinary
    identifiers start at 0.01. Where a character was seldom seen, the chances
    of its successors lean towards those of all characters.
    """
    counts = np.stack([np.full(_STATES * _STATES, 0.01), np.ones(_STATES * _STATES)])
    for row in strings.collect():
        counts[int(row["secret"]), row["pair"]] += row["n"]
    table = counts.reshape(2, _STATES, _STATES)
    overall = table.sum(axis=1, keepdims=True) / table.sum(axis=(1, 2), keepdims=True)
    weight = table.sum(axis=(1, 2), keepdims=True) / _STATES
    logs = np.log((table + weight * overall) / (table.sum(axis=2, keepdims=True) + weight))
    return SecretModel((logs[1] - logs[0]).ravel(), threshold)


def find_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with one more column: an array of (kind, start, end) in code points, end exclusive.

    A null or empty text has no spans. Repeated rows are judged alike. A
    column that is already called ``name`` is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in model.spans(t)] if t else [] for t in texts])

    return docs.withColumn(name, spans(F.col(text_col)))


def redact_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span of its texts replaced by ``mask``; null texts stay null, other columns are kept."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for start, end, _ in model.spans(text) if text else []:
                if end > at:
                    parts += [text[at : max(at, start)], mask if start >= at else ""]
                    at = end
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, masked(F.col(text_col)))
