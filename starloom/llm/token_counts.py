"""Token counts of whole texts under a SentencePiece model, without keeping the tokens.

Texts reach Python as Arrow batches and only lengths go back. Within a batch,
texts are encoded in runs of about equal size, and a long text is encoded in
parts that are cut where no piece of the vocabulary can cross.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.frames import by_bytes

#: The mark that SentencePiece writes for a space.
SPACE = "▁"
#: A single space between two other characters.
_CUT = re.compile(f"(?<=[^ {SPACE}]) (?=[^ {SPACE}])")


@lru_cache(maxsize=2)
def load_model(path: str) -> tuple[SentencePieceProcessor, bool]:
    """The model, and whether its texts may be cut at single spaces.

    They may when no piece has a space mark after another character and a
    leading space is added to each text: the part after the cut then begins
    with exactly the mark that the cut took away.
    """
    model = SentencePieceProcessor(model_file=path)
    crossing = any(re.search(f"[^{SPACE}]{SPACE}", model.id_to_piece(i)) for i in range(model.get_piece_size()))
    return model, not crossing and model.encode("a b", out_type=str)[0].startswith(SPACE)


def safe_parts(text: str, size: int) -> list[str]:
    """``text`` cut at single spaces into parts of at least ``size`` characters; each cut drops its space."""
    parts, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 4096,
    batch_chars: int = 1 << 20,
    part_chars: int = 1 << 16,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as an empty one: no bytes, no tokens. Repeated rows
    and null ids give one row each; other columns are ignored. ``model_path``
    must be readable on every worker.
    """

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, divisible = load_model(model_path)
        for texts in batches:
            parts, owner = [], []
            for row, text in enumerate(texts):
                own = safe_parts(text, part_chars) if divisible and len(text) > part_chars else [text]
                parts += own
                owner += [row] * len(own)
            counts = [len(ids) for run in by_bytes(parts, batch_chars) for ids in model.encode(run, num_threads=1)]
            yield pd.Series(counts, index=owner, dtype="int64").groupby(level=0).sum().reindex(range(len(texts)), fill_value=0)

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.select(F.col(id_col), text.alias("_text"))
        .select(id_col, F.octet_length("_text").cast("long").alias("n_bytes"), lengths("_text").alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
