"""Pack tokenised documents into fixed-length training sequences.

Harmonic packing: a piece of a document belongs to class k if k such pieces,
but not k + 1, fit into a sequence, and each sequence of class k takes exactly k
pieces. So a sequence is chosen without looking at any other, and every task
packs its own documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from streakline.llm import text_scan as ts

#: A character that stands alone in a text and is one token; it parts the words encoded together.
_MARK = "\x01"

# Kinds of bytes between which the tokenizer always parts a text: letters, digits and other
# signs. Bytes of characters beyond ASCII have kind 0, since they can belong to either side.
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x80] = 3
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2


def _parts(data: np.ndarray, words: ts.Spans) -> ts.Spans:
    """Words cut into runs of letters, single digits and runs of signs, so that fewer distinct ones are left to encode.

    An apostrophe stays with what follows it, as in "it's".
    """
    kind = _KINDS[data]
    before, after = kind[:-1], kind[1:]
    cuts = ((before != after) | (before == 2)) & (before > 0) & (after > 0) & (data[:-1] != ord("'"))
    starts, ends = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    starts[1 : len(data)] = ends[1 : len(data)] = cuts
    starts[words.start] = ends[words.end] = True
    start = np.flatnonzero(starts)
    parts = np.diff(np.append(np.searchsorted(start, words.start), len(start)))
    return ts.Spans(np.repeat(words.row, parts), start, np.flatnonzero(ends))


class WordTokenizer:
    """Token ids of text columns by a tokenizer that drops white space and ignores letter case."""

    def __init__(self, definition: str):
        self.definition = definition

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = True
        (self.mark,) = self._encode(_MARK)
        self.cache = ts.TokenCache(self._encode_words)

    def _encode(self, text: str) -> list[int]:
        # Unlike ``encode``, this doesn't keep track of where tokens lie in the text.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        found: list[bytes] = []
        for k in range(0, len(words), 1000):
            part = [x.decode() for x in words[k : k + 1000]]
            ids = np.array(self._encode(f" {_MARK} ".join(part)), np.uint32)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(part) - 1:
                cuts = [0, *(marks + 1), len(ids) + 1]
                found += [ids[a : b - 1].tobytes() for a, b in zip(cuts, cuts[1:])]
            else:  # a word holds the mark itself
                found += [np.array(self._encode(x), np.uint32).tobytes() for x in part]
        return found

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and the offsets at which rows begin."""
        if "cache" not in self.__dict__:
            self._start()
        data, offsets = ts.scan(texts)
        data = ts.LOWER[data]
        return self.cache.ids(data, _parts(data, ts.spans(data, offsets, ~ts.among(b" \n\r\t"))), len(texts))


def cut_lengths(length: int, capacity: int, smallest: int = 64, slack: int = 32) -> Iterator[int]:
    """Lengths of the pieces that a document of this length is cut into.

    A piece stays whole if it leaves at most 1/slack of its share of a sequence
    empty, or if it is shorter than ``smallest``. Otherwise its head fills a share
    exactly, and the rest is cut further.
    """
    while length > 0:
        share = capacity // max(1, capacity // length)
        if length > capacity:
            piece = capacity
        elif length < smallest or slack * (share - length) <= share:
            piece = length
        else:
            piece = capacity // (capacity // length + 1)
        yield piece
        length -= piece


class _Packer:
    """The open sequences of one task: one for each class at most, so memory is bounded."""

    def __init__(self, first_id: int, capacity: int, smallest: int):
        self.next_id, self.capacity, self.smallest = first_id, capacity, smallest
        self.open: dict[int, list[tuple]] = {}
        self.short = 0

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, total in pieces:
            yield key, start, len(ids), total, self.next_id, offset, ids.tobytes()
            offset += len(ids)
        self.next_id += 1

    def add(self, key: object, start: int, ids: np.ndarray, total: int) -> Iterator[tuple]:
        # Short pieces form one class, 0, whose sequences take what fits.
        kind = self.capacity // len(ids) if len(ids) >= self.smallest else 0
        if not kind and self.short + len(ids) > self.capacity:
            yield from self.close(self.open.pop(0))
            self.short = 0
        self.short += 0 if kind else len(ids)
        self.open.setdefault(kind, []).append((key, start, ids, total))
        if kind and len(self.open[kind]) == kind:
            yield from self.close(self.open.pop(kind))

    def finish(self) -> Iterator[tuple]:
        """Lay what is left end to end, cut where a sequence is full."""
        pieces, room = [], self.capacity
        for key, start, ids, total in (x for kind in sorted(self.open) for x in self.open[kind]):
            while len(ids):
                pieces.append((key, start, ids[:room], total))
                start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                if not room:
                    yield from self.close(pieces)
                    pieces, room = [], self.capacity
        if pieces:
            yield from self.close(pieces)


_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, smallest: int = 64, key: str = "doc_id"
) -> DataFrame:
    """Tokenise each whole ``text`` and pack the ids into sequences of ``capacity`` tokens.

    ``tokenizer`` is the text of a tokenizer definition. ``end_id`` closes every
    document, so a null or empty text is one token. One row comes back for each
    piece: the document's key, where the piece starts in it, its length, the
    document's token count, the sequence, the place there, and the ids packed as
    little-endian unsigned 32-bit integers. Each id lies in exactly one piece, and
    only the last sequence of a task has noteworthy padding.

    Repeated rows and null keys are packed like any others; other columns are
    dropped; no rows give no sequences. Sequence numbers hold the task's number,
    so they can change when the input is partitioned anew.
    """
    words = docs.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer))
    rows = docs.select(key, "text")
    kind = f"`{key}` {rows.schema[key].dataType.simpleString()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, schema = _Packer(TaskContext.get().partitionId() << 33, capacity, smallest), None

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), schema.types)], schema=schema)

        for batch in ts.slices(batches, "text"):
            fields = [(n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
            schema = schema or pa.schema([batch.schema.field(key), *fields, ("ids", pa.binary())])
            flat, ends = words.value.encode_column(batch.column("text"))
            found: list[tuple] = []
            for i, value in enumerate(batch.column(key).to_pylist()):
                ids, start = np.append(flat[ends[i] : ends[i + 1]], np.uint32(end_id)), 0
                for length in cut_lengths(len(ids), capacity, smallest):
                    found += packer.add(value, start, ids[start : start + length], len(ids))
                    start += length
            if found:
                yield batch_of(found)
        if found := list(packer.finish()):
            yield batch_of(found)

    return rows.mapInArrow(run, f"{kind}, {_COLUMNS}")
