"""Reject low-quality documents by word statistics and by lines that recur across a host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.functions.sizing import broadcast_if_small
from streakline.llm import text_scan as ts
from streakline.llm.storage import stored

SYMBOLS = b"#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_LINES = "lines array<struct<line: long, words: long>>, sketch binary"
#: Parts of a sketch. At a similarity of 0.75, estimates from so many deviate by 0.04.
_PARTS = 128
_DIGITS = ts.LOWER.copy()
_DIGITS[ord("0") : ord("9") + 1] = ord("0")


def _distinct_lines(row: np.ndarray, line: np.ndarray, words: np.ndarray) -> pd.DataFrame:
    found = pd.DataFrame({"row": row, "line": line, "words": words})
    return found.groupby(["row", "line"], sort=False, as_index=False).words.sum()


def _measure(texts: pa.Array) -> dict[str, pa.Array]:
    data, offsets = ts.scan(texts)
    n = len(texts)
    space = ts.among(ts.SPACES)
    words = ts.spans(data, offsets, ~space)
    word = ts.hashes(data, words.start, words.end)

    lines = ts.spans(data, offsets, ~ts.among(b"\n"))
    inside = np.searchsorted(words.start, lines.end) - np.searchsorted(words.start, lines.start)
    lines, inside = ts.Spans(*(x[inside > 0] for x in lines)), inside[inside > 0]
    exact = pd.DataFrame({"row": lines.row, "line": ts.hashes(data, lines.start, lines.end)})

    triple, place = ts.windows(word, words.row, 3)
    again = pd.DataFrame({"row": words.row[place], "triple": triple}).duplicated(keep=False).to_numpy()
    repeated = np.zeros(len(word), bool)
    for k in range(3):
        repeated[place[again] + k] = True

    # A line counts by its words alone: letter case, digits and spacing don't matter.
    plain = ts.hashes(_DIGITS[data], words.start, words.end)
    first = np.searchsorted(words.start, lines.start)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(plain * (2 * _rank(first, inside) + np.uint64(1)))])
    normal = _distinct_lines(lines.row, ts.mixed(total[first + inside] - total[first]).view(np.int64), inside)
    cuts = ts.runs(normal.row.to_numpy(), n)
    return {
        "n_words": np.bincount(words.row, minlength=n),
        "word_chars": ts.per_row(~space[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": ts.per_row(ts.among(SYMBOLS)[data], offsets),
        "n_dup_lines": np.bincount(exact.row[exact.duplicated()], minlength=n),
        "n_repeat_words": np.bincount(words.row[repeated], minlength=n),
        "lines": pa.ListArray.from_arrays(
            pa.array(cuts, pa.int32()),
            pa.StructArray.from_arrays([pa.array(normal.line), pa.array(normal.words, pa.int64())], ["line", "words"]),
        ),
        "sketch": pa.array(_sketches(triple, words.row[place], n), pa.binary()),
    }


def _sketches(triple: np.ndarray, row: np.ndarray, n: int) -> list[bytes]:
    """The smallest hash in each part of the hash range, as one byte from 1 to 255, or 0 for an empty part."""
    part = row * _PARTS + (triple >> np.uint64(57)).astype(np.int64)
    smallest = pd.Series(triple).groupby(part).min()
    found = np.zeros((n, _PARTS), np.uint8)
    found.reshape(-1)[smallest.index.to_numpy()] = ts.mixed(smallest.to_numpy()) % np.uint64(255) + np.uint64(1)
    return [x.tobytes() for x in found]


def _rank(first: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Place of every word within its line."""
    return (np.arange(int(inside.sum())) - np.repeat(first, inside)).astype(np.uint64)


def text_measures(docs: DataFrame) -> DataFrame:
    """Word statistics and normalised lines of each document's whole text.

    Adds to ``doc_id`` and ``source``: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, the distinct normalised lines with their word
    counts, and a sketch of the text's three-word windows, from which the similarity
    of two texts can be estimated. A null text has no words.
    """
    keys = docs.select("doc_id", "source", "text")
    kinds = ", ".join(f"`{c}` {keys.schema[c].dataType.simpleString()}" for c in ("doc_id", "source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ts.slices(batches, "text"):
            found = _measure(batch.column("text"))
            values = [batch.column("doc_id"), batch.column("source"), *(pa.array(x) if isinstance(x, np.ndarray) else x for x in found.values())]
            yield pa.RecordBatch.from_arrays(values, ["doc_id", "source", *found])

    return keys.mapInArrow(run, f"{kinds}, {' long, '.join(_COUNTS)} long, {_LINES}")


def _unrelated(sketches: list[bytes], enough: int, percent: int = 75) -> list[bytes]:
    """Sketches of which no two are similar, one for each group of near copies; the search ends at ``enough``."""
    left = np.frombuffer(b"".join(sorted(sketches)), np.uint8).reshape(-1, _PARTS)
    found: list[bytes] = []
    while len(left) and len(found) < enough:
        found.append(left[0].tobytes())
        same = ((left == left[0]) & (left > 0)).sum(1)
        left = left[100 * same < percent * ((left | left[0]) > 0).sum(1)]
    return found


def _one_of_each_group(holders: DataFrame, enough: int) -> DataFrame:
    """``line`` and ``sketches``, reduced to one sketch for each group of near copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_unrelated(x, enough) for x in batch.column("sketches").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("line"), pa.array(found, pa.list_(pa.binary()))], ["line", "sketches"])

    return holders.select("line", "sketches").mapInArrow(run, "line long, sketches array<binary>")


def boilerplate_lines(measured: DataFrame, line_limit: int = 20, block: int = 500) -> DataFrame:
    """Lines that more than ``line_limit`` unrelated documents of one host share.

    Copies don't make a line boilerplate: documents whose texts have an estimated
    similarity of 0.75 or more count once. So a menu is found by the pages that
    have a text of their own beside it, however many copies hold it too.

    The holders of a line are compared in blocks of about ``block`` different
    sketches, and then what is left of the blocks.
    """
    held = measured.select("source", "sketch", F.explode("lines").alias("l")).select(F.xxhash64("source", "l.line").alias("line"), "sketch")
    common = stored(
        held.select("line", F.xxhash64("sketch").alias("version")).distinct()
        .groupBy("line").agg(F.count("*").alias("versions"))
        .where(F.col("versions") > line_limit)
    )
    part = F.pmod(F.xxhash64("sketch"), F.ceil(F.col("versions") / block))
    blocks = held.join(broadcast_if_small(common), "line").groupBy("line", part.alias("part")).agg(F.collect_set("sketch").alias("sketches"))
    first = _one_of_each_group(blocks, line_limit + 1)
    # A block with enough unrelated documents settles its line.
    few = F.when(F.size("sketches") <= line_limit, F.col("sketches"))
    lines = first.groupBy("line").agg(F.max(F.size("sketches")).alias("most"), F.flatten(F.collect_list(few)).alias("rest"))
    settled = F.col("most") > line_limit
    lines = stored(lines.select("line", settled.alias("settled"), F.when(~settled, F.col("rest")).alias("sketches")))
    merged = _one_of_each_group(lines.where("NOT settled"), line_limit + 1).where(F.size("sketches") > line_limit)
    return lines.where("settled").select("line").union(merged.select("line"))


def quality_verdicts(
    docs: DataFrame,
    line_limit: int = 20,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_left_percent: int = 30,
) -> DataFrame:
    """Word statistics of each document and whether it is kept.

    A document fails the base rules with fewer than ``min_words`` words, or
    when more than ``max_repeat_percent`` of them stand in repeated three-word
    windows. Beyond that, boilerplate lines of the document's host
    (``source``) are removed, and a document left with under
    ``min_left_percent`` of its words is depleted and rejected. Near copies of one
    text count once when a line's documents are counted, so a group of copies isn't
    rejected for the lines that only its members share.

    A null or empty text has no words and fails. Null sources form one host.
    Each row is judged by itself, so repeated rows get equal verdicts. Other
    columns are ignored, and no rows give no rows.
    """
    measured = stored(text_measures(docs).withColumn("_row", F.monotonically_increasing_id()))
    boilerplate = stored(boilerplate_lines(measured, line_limit))
    lost = (
        measured.select("_row", "source", F.explode("lines").alias("l"))
        .select("_row", F.xxhash64("source", "l.line").alias("line"), "l.words")
        .join(broadcast_if_small(boilerplate), "line")
        .groupBy("_row")
        .agg(F.sum("words").alias("n_boilerplate_words"))
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (
        measured.drop("lines", "sketch", "source")
        .join(lost, "_row", "left")
        .fillna(0, ["n_boilerplate_words"])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (100 * left >= min_left_percent * F.col("n_words")))
        .select("doc_id", *_COUNTS, "base_failed", "kept", "n_boilerplate_words")
    )
