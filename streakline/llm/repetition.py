"""Find stretches in which a text says the same few words again and again.

A run is a stretch of words with a period: every word equals the one a period
before it. Runs are found on a grammar of the texts. The word pairs that come most
often are replaced by new symbols, round after round, so every repeated passage is
written once; what is left of each text is joined into a tree. Any run crosses the
middle of the smallest symbol that holds all of it. So each symbol is searched once,
for runs across its middle only, and what it holds is carried over to every place
where the symbol stands.

Texts are handled many at a time, so copies and common passages share their symbols.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from streakline.llm import text_scan as ts

#: Two primes and a base for each, to compare stretches of words by sums of powers.
_FIELDS = [(np.uint64(2**31 - 1), np.uint64(1_103_515_245)), (np.uint64(2**31 - 19), np.uint64(1_812_433_253))]
#: Pairs of a symbol and a period that are looked at together.
_CHUNK = 1 << 18


class Symbols(NamedTuple):
    """Distinct symbols, each by one place where it stands: word numbers of its beginning, middle and end."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


class _Equal:
    """Tells whether stretches of words are equal to those a period later."""

    def __init__(self, words: np.ndarray):
        self.fields = []
        for prime, base in _FIELDS:
            power = np.ones(1, np.uint64)
            while len(power) <= len(words):
                power = np.concatenate([power, power * (power[-1] * base % prime) % prime])
            terms = ts.mixed(words.astype(np.uint64) + np.uint64(1)) % prime * power[: len(words)] % prime
            self.fields.append((prime, power, np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % prime])))

    def __call__(self, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
        same = np.ones(len(start), bool)
        for prime, power, total in self.fields:
            first = (total[start + length] + prime - total[start]) % prime
            later = (total[start + period + length] + prime - total[start + period]) % prime
            same &= first * power[period] % prime == later
        return same


def _most(fits: Callable[[np.ndarray, np.ndarray], np.ndarray], limit: np.ndarray) -> np.ndarray:
    """The largest number from 0 to ``limit`` that fits each item, where all smaller numbers fit too."""
    low, high = np.zeros_like(limit), limit.copy()
    while (left := np.flatnonzero(low < high)).size:
        middle = (low[left] + high[left] + 1) // 2
        good = fits(left, middle)
        low[left[good]] = middle[good]
        high[left[~good]] = middle[~good] - 1
    return low


def _grammar(words: np.ndarray, row: np.ndarray) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Symbols over the words of many rows, and all places where they stand: symbol numbers and first words."""
    symbol, start = words.astype(np.int64), np.arange(len(words))
    end, unused = start + 1, int(words.max(initial=0)) + 1
    none = np.zeros(0, np.int64)
    symbols, places = [Symbols(none, none, none)], [(none, none)]
    count = 0

    def join(at: np.ndarray, kind: np.ndarray) -> None:
        """Make one symbol of the two from each ``at`` on; equal kinds are the same symbol."""
        nonlocal symbol, start, end, row, count
        number, distinct = pd.factorize(kind)
        first = np.zeros(len(distinct), np.int64)
        first[number[::-1]] = at[::-1]
        symbols.append(Symbols(start[first], end[first], end[first + 1]))
        places.append((count + number, start[at]))
        symbol[at], end[at] = unused + count + number, end[at + 1]
        count += len(distinct)
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        symbol, start, end, row = symbol[keep], start[keep], end[keep], row[keep]

    while len(symbol) > 1:
        within = np.flatnonzero(row[1:] == row[:-1])
        pair, distinct = pd.factorize(symbol[within] * (unused + count) + symbol[within + 1])
        often = np.bincount(pair, minlength=len(distinct))
        # Of overlapping pairs the most frequent one is joined; chance decides between equal ones.
        rank = np.zeros(len(symbol) + 1, np.int64)
        chance = (ts.mixed(np.arange(len(distinct), dtype=np.uint64)) >> np.uint64(33)).astype(np.int64)
        rank[within + 1] = np.where(often > 1, (often << 31) + chance, 0)[pair]
        best = np.flatnonzero((rank[1:-1] > 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:]))
        if not best.size:
            break
        # Where the same word comes again and again, every other pair is joined.
        chain = np.concatenate([[True], np.diff(best) > 1])
        best = best[(best - np.maximum.accumulate(np.where(chain, best, 0))) % 2 == 0]
        join(best, pair[np.searchsorted(within, best)])

    # What is left of each row is joined two by two.
    while (row[1:] == row[:-1]).any():
        even = (np.arange(len(row)) - np.searchsorted(row, row)) % 2 == 0
        at = np.flatnonzero(even[:-1] & (row[1:] == row[:-1]))
        join(at, at)
    number, place = (np.concatenate(x) for x in zip(*places))
    return Symbols(*(np.concatenate(x) for x in zip(*symbols))), number, place


def _across(words: np.ndarray, symbols: Symbols, times: int, least: int) -> pd.DataFrame:
    """Runs across the middle of each ``symbol``, as far as it reaches: start (from the symbol's own), length, period."""
    equal, (start, middle, end), found = _Equal(words), symbols, []
    # One side of the middle holds half of the run or more, and so two of its periods.
    for right in (True, False):
        reach = np.minimum((end - start) // times, (end - middle if right else middle - start) // 2)
        wide = np.flatnonzero((end - start >= least) & (reach > 0))
        total = np.cumsum(reach[wide])
        for some in np.split(wide, np.searchsorted(total, np.arange(_CHUNK, total[-1] if wide.size else 0, _CHUNK))):
            n = reach[some]
            of, period = np.repeat(some, n), np.arange(1, int(n.sum()) + 1) - np.repeat(np.cumsum(n) - n, n)
            word = middle[of] if right else middle[of] - period - 1
            near = words[word] == words[word + period]
            of, period = of[near], period[near]
            at = middle[of] if right else middle[of] - 2 * period
            good = equal(at, period, period)
            found.append((of[good], period[good], at[good]))
    of, period, at = (np.concatenate(x) for x in zip(*found))
    after = _most(lambda i, n: equal(at[i], n, period[i]), end[of] - at - period)
    before = _most(lambda i, n: equal(at[i] - n, n, period[i]), at - start[of])
    runs = pd.DataFrame({"symbol": of, "start": at - before - start[of], "length": before + after + period, "period": period})
    runs = runs[runs.length >= np.maximum(least, times * runs.period)]
    # The same stretch also has the multiples of its smallest period.
    return runs.groupby(["symbol", "start", "length"], as_index=False).period.min()


def runs_of(words: np.ndarray, row: np.ndarray, times: int, least: int) -> pd.DataFrame:
    """Start, length and period of every run, by start and then period; starts are places in ``words``."""
    symbols, number, place = _grammar(words, row)
    inside = _across(words, symbols, times, least)
    used = np.zeros(len(symbols.start), bool)
    used[inside.symbol] = True
    everywhere = pd.DataFrame({"symbol": number[used[number]], "place": place[used[number]]})
    runs = inside.merge(everywhere, on="symbol")
    runs["start"] += runs.place
    # A run that a symbol cuts off lies within the whole run, which a larger symbol has.
    runs["end"] = runs.start + runs.length
    runs = runs.sort_values(["period", "start", "end"], ascending=[True, True, False])
    before = runs.groupby("period").end.cummax().groupby(runs.period).shift(fill_value=-1)
    return runs.loc[runs.end > before, ["start", "length", "period"]].sort_values(["start", "period"])


def _search(texts: pa.Array, times: int, least: int) -> list[pa.Array]:
    data, offsets = ts.scan(texts)
    n, words = len(texts), ts.spans(data, offsets, ~ts.among(ts.SPACES))
    runs = runs_of(ts.coded(data, words).indices.to_numpy(), words.row, times, least)
    start, length, period = (runs[x].to_numpy(np.int64) for x in ("start", "length", "period"))

    size = len(words.row)
    again = np.bincount(start + period, minlength=size + 1) - np.bincount(start + length, minlength=size + 1)
    kept = ts.Spans(*(x[np.cumsum(again[:size]) == 0] for x in words))
    joined, begin = ts.joined(data, kept)
    last = np.append(kept.row[1:] != kept.row[:-1], True)[: len(begin)]
    drop = (begin + kept.end - kept.start)[last]
    ends = np.append(begin, len(joined))[ts.runs(kept.row, n)]
    ends -= np.searchsorted(drop, ends)  # No space follows a text's last word.

    first = ts.runs(words.row, n)
    row = words.row[start]
    values = [pa.array(start - first[row]), pa.array(length), pa.array(period)]
    return [
        pa.array(np.diff(first)),
        pa.ListArray.from_arrays(pa.array(ts.runs(row, n), pa.int32()), pa.StructArray.from_arrays(values, ["start", "length", "period"])),
        ts.binary_rows(np.delete(joined, drop), ends).cast(pa.string()),
    ]


def find_repetition(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """Runs of repeated words in each whole ``text``, and the text with every run told once.

    A run is a stretch of at least ``least`` words and ``times`` periods (4 or more) that
    can't be extended, and its period is the smallest one. Gives ``doc_id``, n_words, ``runs``
    (start as a word number from 0, length, period; by start, then period) and
    ``collapsed``: the words joined by single spaces, without those that lie in a run
    after its first period.

    A null or empty text has no words, no runs and an empty ``collapsed``. Each row is
    searched by itself, so repeated rows and null ids stay as they are; other columns
    are dropped.
    """
    if times < 4:
        raise ValueError("runs of fewer than 4 periods aren't found")
    rows = docs.select("doc_id", "text")
    names = ["doc_id", "n_words", "runs", "collapsed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ts.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_search(batch.column("text"), times, least)], names)

    kinds = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {kinds}")
