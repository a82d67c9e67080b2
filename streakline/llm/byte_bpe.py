"""Byte-level BPE encoding and decoding of whole text columns.

Instead of merging pairs again and again, a piece of text is covered from left
to right with the longest vocabulary tokens. A token may follow another only if
the merge rules would leave that border alone; otherwise a shorter token is
tried, and then the last token is taken back. Each position is left at most
once, so the time is linear in the piece, and the ids are those of the merges.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from streakline.llm import text_scan as ts

#: How texts are split before encoding; no token crosses these borders.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First two bytes of the white-space characters beyond ASCII, in UTF-8.
_WIDE_SPACES = [b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80"]


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ids, from a file of base64 tokens and ranks."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


class ByteBpe:
    """Encoder and decoder for one vocabulary, whose ids are also its merge order."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT):
        self.tokens, self.split = tokens, split
        self.id_of = {token: i for i, token in enumerate(tokens)}
        self.halves: list[tuple[int, int] | None] = [None] * len(tokens)
        self.borders: dict[tuple[int, int], bool] = {}
        for i, token in enumerate(tokens):
            self.halves[i] = (i, i) if len(token) == 1 else self._last_merge(i, token)
        self.borders = {}

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "split": self.split, "id_of": self.id_of, "halves": self.halves, "borders": {}}

    def _last_merge(self, i: int, token: bytes) -> tuple[int, int] | None:
        """The two earlier tokens that merging joins into this one, if it ever does."""
        for cut in range(1, len(token)):
            left, right = self.id_of.get(token[:cut], i), self.id_of.get(token[cut:], i)
            if left < i and right < i and self.halves[left] and self.halves[right] and self._apart(left, right, i):
                return left, right
        return None

    def _apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge earlier than ``before`` joins bytes across the border."""
        limit = before
        while True:
            joined = self.id_of.get(self.tokens[left] + self.tokens[right], limit)
            if joined < limit and self.halves[joined] == (left, right):
                return False
            # Undo the later of the two tokens' merges: the border existed before it.
            # Of equal tokens the left one merges first.
            undo_left = len(self.tokens[left]) > 1 and (left > right or len(self.tokens[right]) == 1)
            if undo_left:
                limit, left = min(limit, left), self.halves[left][1]
            elif len(self.tokens[right]) > 1:
                limit, right = min(limit, right + 1), self.halves[right][0]
            else:
                return True

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Trie of the tokens that merging can make; bytes are written as Latin-1 characters."""
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, token in enumerate(self.tokens):
            if self.halves[i]:
                found.add_word(token.decode("latin-1"), i)
        return found

    def longest(self, piece: str, at: int) -> int:
        """The longest token that the piece has at this place."""
        ahead = piece[at : at + self._most]
        length = self.matcher.longest_prefix(ahead)
        while (token := self.matcher.get(ahead[:length], -1)) < 0:
            length -= 1
        return token

    @cached_property
    def _most(self) -> int:
        return max(self.sizes)

    @cached_property
    def shorter(self) -> list[int]:
        """For each token the longest token that is a proper prefix of it, or -1."""
        return [
            next((k for n in range(len(t) - 1, 0, -1) if (k := self.id_of.get(t[:n], -1)) >= 0 and self.halves[k]), -1)
            for t in self.tokens
        ]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of split text."""
        if (whole := self.id_of.get(piece)) is not None:
            return [whole]
        text, size, borders, longest = piece.decode("latin-1"), self.sizes, self.borders, self.longest
        ids: list[int] = []
        dead: set[int] = set()
        at, last, token = 0, -1, longest(text, 0)
        while True:
            end = at + size[token]
            fits = last < 0 or borders.get((last, token))
            if fits is None:
                fits = borders[last, token] = self._apart(last, token, len(self.tokens))
            if fits and end not in dead:
                ids.append(token)
                if end == len(piece):
                    return ids
                at, last, token = end, token, longest(text, end)
                continue
            token = self.shorter[token]
            while token < 0:
                dead.add(at)
                token = self.shorter[ids[-1]]
                at -= size[ids.pop()]
                last = ids[-1] if ids else -1

    @cached_property
    def sizes(self) -> list[int]:
        return list(map(len, self.tokens))

    def encode_text(self, text: str) -> list[int]:
        """Ids of a text, each match of the split pattern encoded by itself."""
        ids: list[int] = []
        for piece in self._pattern.findall(text):
            ids += self.encode_piece(piece.encode())
        return ids

    @cached_property
    def _pattern(self) -> regex.Pattern:
        return regex.compile(self.split)

    @cached_property
    def _cache(self) -> ts.TokenCache:
        def encode(chunks: list[bytes]) -> list[bytes]:
            if len(self.borders) > 1_000_000:
                self.borders.clear()
            return [array("I", self.encode_text(x.decode())).tobytes() for x in chunks]

        return ts.TokenCache(encode)

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        length = np.array([len(x) for x in self.tokens])
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum(length) - length, length

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and the offsets at which rows begin.

        Texts are cut where white space follows another character: no match of
        the split pattern crosses such a place, so each distinct chunk is
        encoded once. Rows with white space beyond ASCII are encoded whole.
        """
        data, offsets = ts.scan(texts)
        space = ts.among(ts.SPACES)[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        for wide in _WIDE_SPACES:
            for at in np.flatnonzero((data[:-1] == wide[0]) & (data[1:] == wide[1])):
                row = np.searchsorted(offsets, at, "right") - 1
                cut[offsets[row] : offsets[row + 1]] = False
        begins = offsets[:-1][np.diff(offsets) > 0]
        cut[begins] = True
        start = np.flatnonzero(cut)
        chunks = ts.Spans(np.searchsorted(offsets, start, "right") - 1, start, np.append(start[1:], len(data)))
        return self._cache.ids(data, chunks, len(texts))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        data, start, length = self._bytes
        return ts.gathered(data, start[ids], length[ids])

    def decode_rows(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of many rows' ids, and the offsets of the rows, for ids with offsets ``ends``."""
        total = np.concatenate([[0], np.cumsum(self._bytes[2][ids])])
        return self.decode(ids), total[ends]


def encode(docs: DataFrame, tokens: list[bytes], split: str = SPLIT, key: str = "doc_id", decoded: bool = False) -> DataFrame:
    """Token ids of each row's whole ``text``: the key, and ``ids`` as binary.

    Ids are packed as little-endian unsigned 32-bit integers. With ``decoded``, the
    same task also decodes them, and the bytes they stand for come as a third
    column, to check or digest them.

    A null or empty text has no ids. Rows are encoded one by one, so repeated rows
    and null keys stay as they are; no rows give no rows, and other columns are
    dropped. The vocabulary is sent to each executor once.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokens, split))
    names = [key, "ids", "decoded"] if decoded else [key, "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ts.slices(batches, "text"):
            ids, ends = bpe.value.encode_column(batch.column("text"))
            values = [batch.column(key), ts.binary_rows(ids.astype("<u4").view(np.uint8), 4 * ends)]
            if decoded:
                values.append(ts.binary_rows(*bpe.value.decode_rows(ids, ends)))
            yield pa.RecordBatch.from_arrays(values, names)

    rows = docs.select(key, "text")
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, {' binary, '.join(names[1:])} binary")


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Adds ``decoded``, the bytes that the packed ``ids`` of each row stand for; null for null."""
    bpe = encoded.sparkSession.sparkContext.broadcast(ByteBpe(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ts.slices(batches, "ids"):
            texts = [None if x is None else bpe.value.decode(np.frombuffer(x, "<u4")).tobytes() for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(run, f"{kinds}, decoded binary")
