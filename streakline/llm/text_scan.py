"""Scan whole text columns as bytes: spans, hashes and token ids for many rows at once.

Tasks that read text in Python get Arrow batches. These helpers work on a
batch's byte buffer with numpy, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Spans(NamedTuple):
    """Byte ranges of a scanned column, in text order, each within one row."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def among(chars: bytes) -> np.ndarray:
    """Table that tells for each byte value whether it is one of ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def scan(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its rows; null counts as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Spans:
    """Longest runs of the bytes that the table ``inside`` names."""
    mask = inside[data]
    before, after = np.zeros_like(mask), np.zeros_like(mask)
    before[1:], after[:-1] = mask[:-1], mask[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(mask & ~before)
    return Spans(np.searchsorted(offsets, start, "right") - 1, start, np.flatnonzero(mask & ~after) + 1)


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal ranges have equal hashes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _power(_BASE, len(data)), out=total[1:])
    inverse = _power(_INVERSE, len(data) + 1)
    return mixed((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def runs(row: np.ndarray, n_rows: int) -> np.ndarray:
    """Offsets at which each row's spans begin, n_rows + 1 of them."""
    return np.searchsorted(row, np.arange(n_rows + 1))


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags between each row's offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def windows(values: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` neighbouring values within a row, and the first value's place."""
    n = max(0, len(values) - width + 1)
    place = np.flatnonzero(row[:n] == row[width - 1 :][:n])
    out = np.zeros(len(place), np.uint64)
    for k in range(width):
        out = out * _BASE + values[place + k]
    return mixed(out), place


def gathered(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenation of the ranges of ``flat`` that begin at ``start``."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(start - (ends - length), length)]


def joined(data: np.ndarray, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """The words end to end, each followed by one space, and the places where they begin."""
    length = words.end - words.start + 1
    ends = np.cumsum(length)
    found = gathered(np.append(data, np.uint8(0)), words.start, length)
    found[ends - 1] = 0x20
    return found, ends - length


def coded(data: np.ndarray, parts: Spans) -> pa.DictionaryArray:
    """The byte ranges as binary values, equal ones with the same index."""
    length = parts.end - parts.start
    ends = np.concatenate([[0], np.cumsum(length)])
    texts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(gathered(data, parts.start, length))]
    )
    return texts.dictionary_encode()


def binary_rows(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Column of binary values that lie end to end in ``data``."""
    values = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return values.cast(pa.binary())


class TokenCache:
    """Token ids of text chunks, kept in a worker process for chunks seen before.

    ``encode`` maps a list of new chunks (bytes) to their ids, each packed as
    32-bit integers. About ``2 * limit`` bytes are kept: the chunks met since the
    cache last filled up, and those met in the round before.
    """

    #: Bytes that a chunk takes beside its text and its ids.
    _ENTRY = 180

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = 40 << 20):
        self.encode, self.limit, self.size, self.known, self.older = encode, limit, 0, {}, {}

    def _look_up(self, keys: list[bytes]) -> list[bytes]:
        if self.size > self.limit:
            self.known, self.older, self.size = {}, self.known, 0
        found = list(map(self.known.get, keys))
        if unknown := [i for i, ids in enumerate(found) if ids is None]:
            for i in unknown:
                found[i] = self.older.get(keys[i])
            new = [i for i in unknown if found[i] is None]
            for i, ids in zip(new, self.encode([keys[i] for i in new])):
                found[i] = ids
            self.known.update((keys[i], found[i]) for i in unknown)
            self.size += sum(len(keys[i]) + len(found[i]) + self._ENTRY for i in unknown)
        return found

    def ids(self, data: np.ndarray, chunks: Spans, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in order, and the n_rows + 1 offsets of the rows' ids."""
        distinct = coded(data, chunks)
        code, found = distinct.indices.to_numpy(), self._look_up(distinct.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        ids = gathered(flat, (np.cumsum(sizes) - sizes)[code], sizes[code])
        total = np.concatenate([[0], np.cumsum(sizes[code])])
        return ids, total[runs(chunks.row, n_rows)]
