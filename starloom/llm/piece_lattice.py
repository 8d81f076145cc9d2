"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch are joined to one text and its suffixes are
sorted. A binary search finds the range of suffixes that start with a piece,
and so every place where it occurs: an edge from its first to its last
character. Edges are sorted by position and relaxed: as long as some edge
joins two neighbouring pieces of a word, the one with the best score does.
That is the order in which a byte-pair model merges, so the pieces are those
of the SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from operator import add
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.frames import by_bytes

SPACE = "▁"
#: Spaces and the characters up to the next space; no piece reaches from a character to a later space.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: The same for models whose pieces don't join a line feed to anything.
_WORD_IN_LINE = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


#: Characters whose edges are sorted together; a longer word is taken alone.
RUN_CHARS = 1 << 15
#: From this length on, joins that cannot disturb each other are made in one step.
LONG_WORD = 64
#: What an entry of the word memory takes besides its text and ids.
_ENTRY_BYTES = 200


class PieceTexts:
    """The text of each piece of a SentencePiece model with byte fallback."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.text = []
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.text.append(bytes([int(name[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text.append(b"")
            else:
                self.text.append(name.replace(SPACE, " ").encode())

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the space that encoding puts first."""
        data = b"".join(map(self.text.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


class Pieces:
    """The vocabulary of a byte-pair SentencePiece model with byte fallback, and the words encoded so far.

    The memory of words is emptied when it holds ``most`` bytes.
    """

    def __init__(self, path: str, most: int = 96 << 20) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.most, self.held, self.known = most, 0, {}
        self.texts = PieceTexts(model)
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        plain = [i for i in range(size) if i not in special]
        if any(re.search(f"[^{SPACE}]{SPACE}", names[i]) for i in plain):
            raise ValueError("a piece of this model reaches from one word into the next")
        self.longer = np.array([i for i in plain if len(names[i]) > 1], dtype=np.int32)
        #: Neighbouring characters of some piece; no piece crosses any other place.
        self.together = {names[i][k : k + 2] for i in plain for k in range(len(names[i]) - 1)}
        self.word = _WORD if any("\n" in pair for pair in self.together) else _WORD_IN_LINE
        self.width = max([len(names[i]) for i in plain], default=1)
        self.lengths = np.array([len(names[i]) for i in self.longer], dtype=np.int64)
        self.scores = np.array([model.get_score(int(i)) for i in self.longer])
        alphabet = sorted({c for i in plain for c in names[i]})
        self.codes = np.zeros(0x110000, dtype=np.uint16)  # 0: in no piece
        self.codes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.single = np.full(len(alphabet) + 1, -1, dtype=np.int32)
        for i in plain:
            if len(names[i]) == 1:
                self.single[self.codes[ord(names[i])]] = i
        padded = np.zeros((len(self.longer), self.width), dtype=np.uint16)
        for row, i in enumerate(self.longer):
            padded[row, : len(names[i])] = self.codes[[ord(c) for c in names[i]]]
        self.low = self._keys(padded)
        self.high = self._keys(np.where(np.arange(self.width) < self.lengths[:, None], padded, 0xFFFF))

    @staticmethod
    def _keys(rows: np.ndarray) -> np.ndarray:
        """Byte strings that sort like the rows of character codes."""
        return np.ascontiguousarray(rows.astype(">u2")).view(f"S{2 * rows.shape[1]}").ravel()

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and row in ``longer`` of every occurrence of a piece, sorted by start."""
        padded = np.concatenate([codes, np.zeros(self.width, dtype=np.uint16)])
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(padded, self.width)[: len(codes)])
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        first, last = np.searchsorted(ranked, self.low), np.searchsorted(ranked, self.high, side="right")
        counts = last - first
        piece = np.repeat(np.arange(len(counts)), counts)
        start = order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
        by_place = np.lexsort((piece, start))
        return start[by_place], piece[by_place]

    def _learn(self, words: list[str]) -> None:
        joined = "\0".join(words) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        codes = self.codes[points]
        sizes = np.array([len(w) + 1 for w in words])
        codes[np.cumsum(sizes) - 1] = 0
        start, piece = self._edges(codes)
        end = start + self.lengths[piece]
        word = np.repeat(np.arange(len(words)), sizes)[start]
        ids = np.full(len(codes), -1, dtype=np.int32)  # of the piece that starts here
        cut = np.ones(len(codes) + 1, dtype=bool)  # whether one starts here
        rank = np.lexsort((start, -self.scores[piece], word))  # per word: best score, then leftmost
        start, end, piece, word = start[rank], end[rank], piece[rank], word[rank]
        long = sizes > LONG_WORD
        while len(start):
            pieces_before = np.cumsum(cut)
            inner = pieces_before[end - 1] - pieces_before[start]
            joins = (inner == 1) & cut[start] & cut[end]
            at = np.flatnonzero(joins)
            at = at[np.concatenate(([True], word[at][1:] != word[at][:-1]))] if len(at) else at
            if not len(at):
                break
            if (edges := np.flatnonzero(long[word] & cut[start] & cut[end] & (inner > 0))).size:
                more = edges[_undisturbed(start[edges], end[edges], self.scores[piece[edges]], joins[edges], len(codes))]
                last = np.zeros(len(words), dtype=np.int64)
                last[word[at]] = end[at]
                first = np.full(len(words), len(codes))
                first[word[at]] = start[at]
                at = np.union1d(at, more[(start[more] >= last[word[more]]) | (end[more] <= first[word[more]])])
            longest = int((end[at] - start[at]).max())
            for step in range(1, longest):
                inside = start[at] + step
                cut[inside[inside < end[at]]] = False
            ids[start[at]] = self.longer[piece[at]]
            active = np.zeros(len(words), dtype=bool)
            active[word[at]] = True
            # an edge is spent once its word has no join left, it is one piece, or a piece crosses its ends
            open_ = active[word] & cut[start] & cut[end] & (inner > 0)
            start, end, piece, word = start[open_], end[open_], piece[open_], word[open_]
        places = np.flatnonzero(cut[:-1])
        owner = np.repeat(np.arange(len(words)), sizes)[places]
        inside = places != np.cumsum(sizes)[owner] - 1  # not the mark between two words
        places, owner = places[inside], owner[inside]
        found = np.where(ids[places] >= 0, ids[places], self.single[codes[places]])
        data, stops = found.tobytes(), (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, stops, stops[1:])), strict=True))
        starts = np.cumsum(sizes) - sizes
        for row in np.unique(owner[found < 0]).tolist():  # characters without a piece become bytes
            own, first = slice(stops[row] // 4, stops[row + 1] // 4), int(starts[row])
            spelled = [
                self.byte_ids[list(words[row][place - first].encode("utf-8", "replace"))] if i < 0 else np.array([i], dtype=np.int32)
                for place, i in zip(places[own].tolist(), found[own].tolist(), strict=True)
            ]
            self.known[words[row]] = np.concatenate(spelled).tobytes()
        self.held += len(codes) + len(data) + _ENTRY_BYTES * len(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        split = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.held > self.most:
            self.known, self.held = {}, 0
        fresh = list(set().union(*split).difference(self.known))
        stems = [w.rstrip(punctuation) for w in fresh]  # punctuation after a word is encoded by itself if no piece joins them
        stems = [s if s and len(s) < len(w) and w[len(s) - 1 : len(s) + 1] not in self.together else w for s, w in zip(stems, fresh, strict=True)]
        tails = [w[len(s) :] for s, w in zip(stems, fresh, strict=True)]
        parts = list(set(stems).union(tails).difference(self.known, [""]))
        for run in by_bytes(parts, RUN_CHARS):
            self._learn(run)
        self.known[""] = b""
        get = self.known.__getitem__
        self.known.update(zip(fresh, list(map(add, map(get, stems), map(get, tails))), strict=True))
        self.held += _ENTRY_BYTES * (len(fresh) - len(parts)) if len(fresh) > len(parts) else 0
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def _undisturbed(start: np.ndarray, end: np.ndarray, score: np.ndarray, joins: np.ndarray, size: int) -> np.ndarray:
    """Which of the edges, all still possible, join two pieces and are certain to be made before any edge that overlaps them.

    No overlapping edge has a better score. Among equal ones the leftmost
    goes first, as far as it joins two pieces already.
    """
    best = np.full(size, -np.inf)
    for step in range(int((end - start).max())):
        inside = start + step < end
        np.maximum.at(best, start[inside] + step, score[inside])
    free = np.ones(len(start), dtype=bool)
    for step in range(int((end - start).max())):
        free &= best[np.minimum(start + step, end - 1)] <= score
    free &= joins
    rows = np.flatnonzero(best[end - 1] <= score)  # any other edge equal to a free one and left of it is among these
    rows = rows[np.argsort(start[rows], kind="stable")]
    chosen, taken, waits = [], 0, 0
    for row, a, b, ready in zip(rows.tolist(), start[rows].tolist(), end[rows].tolist(), free[rows].tolist(), strict=True):
        if a < taken:
            continue
        if ready and a >= waits:
            chosen.append(row)
            taken = b
        else:
            waits = max(waits, b)
    return np.array(chosen, dtype=np.int64)


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


@lru_cache(maxsize=1)
def load_texts(path: str) -> PieceTexts:
    return PieceTexts(SentencePieceProcessor(model_file=path))


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", name: str = "piece_ids", checked: str | None = None) -> DataFrame:
    """``docs`` with the array of piece ids of each text in ``name``.

    ``checked`` names a further column that tells whether the ids decode to
    the text; the worker that encodes a text checks it. A null or empty text
    has no pieces. Repeated rows are encoded alike. Columns with these names
    are replaced.
    """

    @F.arrow_udf("struct<ids:array<int>,same:boolean>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(model_path)
        for batch in batches:
            found, same = [], []
            for run in by_bytes(batch.to_pylist(), 1 << 20):
                own = pieces.encode(run)
                found += own
                if checked:
                    same += [pieces.texts.decode(np.frombuffer(ids, dtype=np.int32)) == text for ids, text in zip(own, run, strict=True)]
            ends = np.cumsum([0, *(len(d) // 4 for d in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
            yield pa.StructArray.from_arrays([ids, pa.array(same or [None] * len(found), pa.bool_())], ["ids", "same"])

    both = docs.withColumn(name, encoded(F.coalesce(F.col(text_col), F.lit(""))))
    return both.withColumns({**({checked: F.col(name)["same"]} if checked else {}), name: F.col(name)["ids"]})


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of the ids in ``name``; no ids, or null, give an empty text. A column called ``name`` is replaced."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = load_texts(model_path)
        for batch in batches:
            values, ends = batch.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *batch.value_lengths().to_pylist()])
            yield pa.array([texts.decode(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.string())

    return encoded.withColumn(name, text(F.coalesce(F.col(ids_col), F.array().cast("array<int>"))))
