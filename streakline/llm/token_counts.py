"""Keep the token counts of documents up to date while they are edited.

A document is cut into segments at places that no token crosses. A tree over the
segments holds the sums of their characters and tokens, so an edit finds its place
in a few steps, only the segments it touches are encoded again, and only the sums
above them change. Touched segments are encoded after the last edit, those of many
documents together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streakline.llm import text_scan as ts
from streakline.llm.byte_bpe import ByteBpe

#: White space after another character: tokens never reach across.
_BORDER = re.compile(r"(?<=\S)(?=[ \t\n\r\v\f])")


def segments(text: str, size: int) -> list[str]:
    """The text cut at token borders into segments of about ``size`` characters."""
    cuts = [0]
    while match := _BORDER.search(text, cuts[-1] + size):
        cuts.append(match.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountTree:
    """Sums of characters and tokens over the segments of one document."""

    def __init__(self, parts: list[str], counts: list[int]):
        self.width = 1 << max(0, len(parts) - 1).bit_length()
        self.parts = parts + [""] * (self.width - len(parts))
        self.touched: set[int] = set()
        self.chars = [0] * self.width + [len(x) for x in self.parts]
        self.tokens = [0] * self.width + counts + [0] * (self.width - len(parts))
        for k in range(self.width - 1, 0, -1):
            self._sum(k)

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def total(self) -> int:
        """Tokens of the document; touched segments count as 0 until ``settle``."""
        return self.tokens[1]

    def to_encode(self) -> list[str]:
        """Texts of the touched segments."""
        return [self.parts[i] for i in sorted(self.touched)]

    def settle(self, counts: list[int]) -> None:
        """Take over the token counts of the texts in ``to_encode``."""
        for i, tokens in zip(sorted(self.touched), counts):
            self._set(i, self.parts[i], tokens)
        self.touched.clear()

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds the character ``at``, and the place where it begins."""
        k, begin = 1, 0
        while k < self.width:
            k *= 2
            if at >= begin + self.chars[k] and self.chars[k + 1]:
                begin += self.chars[k]
                k += 1
        return k - self.width, begin

    def _set(self, i: int, text: str, tokens: int) -> None:
        k = i + self.width
        self.parts[i], self.chars[k], self.tokens[k] = text, len(text), tokens
        while k > 1:
            k //= 2
            self._sum(k)

    def replace(self, start: int, length: int, new: str) -> None:
        """Put ``new`` in the place of ``length`` characters from ``start``; what lies beyond the text is ignored."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(length, 0), self.chars[1])
        (first, begin), (last, _) = self._find(start), self._find(max(start, end - 1))
        text = "".join(self.parts[first : last + 1])
        text = text[: start - begin] + new + text[end - begin :]
        # Take in neighbours until both ends are token borders again.
        while (before := self._near(first, -1)) is not None and not (text and _BORDER.match(self.parts[before][-1] + text[0], 1)):
            text, first = self.parts[before] + text, before
        while (after := self._near(last, 1)) is not None and not (text and _BORDER.match(text[-1] + self.parts[after][0], 1)):
            text, last = text + self.parts[after], after
        for i in range(first + 1, last + 1):
            if self.parts[i]:
                self._set(i, "", 0)
        self.touched -= set(range(first, last + 1))
        self.touched.add(first)
        self._set(first, text, 0)

    def _near(self, i: int, step: int) -> int | None:
        """The next segment that has text."""
        i += step
        while 0 <= i < self.width and not self.parts[i]:
            i += step
        return i if 0 <= i < self.width else None


def count_after_edits(docs: DataFrame, tokens: list[bytes], key: str = "doc_id", size: int = 250) -> DataFrame:
    """Token counts of each whole ``text`` before and after its ``edits``.

    ``edits`` is an array of (start, length, text), applied in order: each puts a
    text in the place of some characters of what the edits before have left. Gives
    the key, n_tokens_before, n_tokens, n_chars after the edits, and n_chars_encoded,
    the characters that had to be encoded again. A null text is empty; null edits
    and nulls in them count as none, 0 or "". Rows are counted one by one, so
    repeated rows get equal counts; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokens))
    rows = docs.select(key, "text", "edits")
    names = ["n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts(texts: list[list[str]]) -> Iterator[list[int]]:
            """Token counts of the texts of each document, all encoded together."""
            ends = shared.value.encode_column(pa.array([x for own in texts for x in own], pa.string()))[1]
            each = iter(np.diff(ends).tolist())
            return (list(islice(each, len(own))) for own in texts)

        for batch in ts.slices(batches, "text"):
            parts = [segments(text or "", size) for text in batch.column("text").to_pylist()]
            trees = [CountTree(own, found) for own, found in zip(parts, counts(parts))]
            before = [tree.total for tree in trees]
            for tree, edits in zip(trees, batch.column("edits").to_pylist()):
                for edit in edits or []:
                    if edit:
                        start, length, text = edit.values()
                        tree.replace(start or 0, length or 0, text or "")
            touched = [tree.to_encode() for tree in trees]
            for tree, found in zip(trees, counts(touched)):
                tree.settle(found)
            values = [before, [x.total for x in trees], [x.chars[1] for x in trees], [sum(map(len, x)) for x in touched]]
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(x, pa.int64()) for x in values)], [key, *names])

    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, {' long, '.join(names)} long")
