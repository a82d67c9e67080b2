"""Choose the documents that are most like a target collection, with some chance.

Importance resampling: words are hashed into buckets, and a bucket's gain says how
much more often its words come in the target texts than in the documents. A
document's weight is the mean gain of its words. A random part, fixed by the seed
and the document's id, is added to the weight, so that taking the highest scores
is a draw without replacement in which likelier documents come first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions.sizing import broadcast_if_small
from streakline.llm import text_scan as ts
from streakline.llm.storage import stored

#: Bytes that belong to words once A-Z are lower-cased: digits, letters and all beyond ASCII.
_WORD = ts.among(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)))
_POLYNOMIAL = 0xEDB88320
#: Bytes whose contributions are tabled; longer spans are put together from blocks of so many.
_BLOCK = 64
_ONES = 0xFFFFFFFF


def _contributions() -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """What each byte adds to a CRC-32 by its distance from the end, what the start value adds
    by the length, and a block's effect on each byte of the register before it."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ _POLYNOMIAL, step >> 1).astype(np.uint32)
    further = lambda register: step[register & 0xFF] ^ register >> 8
    by_distance, start = [step], [np.uint32(_ONES)]
    for _ in range(_BLOCK):
        by_distance.append(further(by_distance[-1]))
        start.append(further(start[-1]))
    register = np.arange(256, dtype=np.uint32)[None] << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(_BLOCK):
        register = further(register)
    return np.concatenate(by_distance[:_BLOCK]), np.array(start, np.uint32), register.tolist()


_BY_DISTANCE, _START, _ACROSS = _contributions()


def crc32(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``. Spans may overlap, but none is empty.

    A CRC is the XOR of what its bytes add, which depends only on the byte and its
    distance from the end. So all spans are looked up and summed at once.
    """
    if not len(start):
        return np.zeros(0, np.uint32)
    ends = np.cumsum(length)
    distance = (np.repeat(ends, length) - np.arange(1, ends[-1] + 1)) % _BLOCK
    parts = _BY_DISTANCE[distance * 256 + ts.gathered(data, start, length)]

    # Blocks are counted from the end, so only a span's first block can be shorter.
    first = (length - 1) % _BLOCK + 1
    blocks = (length - first) // _BLOCK + 1
    own = np.cumsum(blocks) - blocks
    place = np.arange(int(blocks.sum())) - np.repeat(own, blocks)
    within = np.where(place > 0, np.repeat(first, blocks) + (place - 1) * _BLOCK, 0)
    values = np.bitwise_xor.reduceat(parts, np.repeat(ends - length, blocks) + within)

    found = values[own] ^ _START[first]
    a, b, c, d = _ACROSS
    for i in np.flatnonzero(blocks > 1):
        register = int(found[i])
        for value in values[own[i] + 1 : own[i] + blocks[i]].tolist():
            register = a[register & 255] ^ b[register >> 8 & 255] ^ c[register >> 16 & 255] ^ d[register >> 24] ^ value
        found[i] = register
    return found ^ np.uint32(_ONES)


def _features(texts: pa.Array, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of up to ``max_words`` words."""
    data, offsets = ts.scan(texts)
    data = ts.LOWER[data]
    words = ts.spans(data, offsets, _WORD)
    joined, start = ts.joined(data, words)
    end = start + words.end - words.start
    rows, found = [], []
    for n in range(1, max_words + 1):
        last = np.arange(n - 1, len(start))
        last = last[words.row[last] == words.row[last - n + 1]]
        first = last - n + 1
        rows.append(words.row[first])
        found.append(crc32(joined, start[first], end[last] - start[first]) % np.uint32(buckets))
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; every task sends its sums only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in ts.slices(batches, "text"):
            total += np.bincount(_features(batch.column("text"), max_words, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():  # at most one row a bucket
        total[row.bucket] = row.n
    return total


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the documents, each count raised by 1."""
    size = len(documents)
    own, wanted = float(documents.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * own / ((s + 1.0) * wanted))) for s, t in zip(documents.tolist(), target.tolist())])


def weights(docs: DataFrame, gain: np.ndarray, max_words: int = 1) -> DataFrame:
    """Number of features and mean gain (rounded down) of each whole ``text``, beside ``doc_id``."""
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ts.slices(batches, "text"):
            row, bucket = _features(batch.column("text"), max_words, len(gain))
            n = np.bincount(row, minlength=batch.num_rows)
            total = np.bincount(row, gain[bucket], batch.num_rows).astype(np.int64)
            values = [batch.column("doc_id"), pa.array(n), pa.array(total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays(values, ["doc_id", "n_features", "weight"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_features long, weight long")


def drawn(scored: DataFrame, eligible: F.Column, percent: int) -> DataFrame:
    """Adds ``rank``, from 1 by descending ``score`` and ascending ``doc_id``, to the best ``percent`` of the eligible rows.

    Scores are whole numbers in a narrow range, so counting rows by score shows how
    many rows are ahead of each score. Only rows with equal scores are sorted.
    """
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    quota = percent * (counts.agg(F.sum("n")).first()[0] or 0) // 100
    ahead = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("score", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead")).where(F.col("ahead") < quota)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    rank = F.col("ahead") + place
    lowest = ahead.agg(F.min("score")).first()[0]
    near = eligible & (F.col("score") >= F.lit(lowest)) if lowest is not None else F.lit(False)
    best = scored.where(near).join(broadcast_if_small(ahead), "score").withColumn("rank", rank)
    best = best.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
    return best.select(*scored.columns, "rank").union(scored.where(~near).select("*", F.lit(None).cast("long")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Score every document by its likeness to the target's texts and draw ``percent`` of them.

    Features are all runs of up to ``max_words`` words of the lower-cased text. Gives
    ``doc_id``, n_features, weight, score, and the rank of the drawn documents (null for
    the others). Only documents with ``min_words`` words or more can be drawn.

    A null or empty text has no features and weight 0. Repeated rows are scored alike,
    and each takes a rank of its own. Null ids share one random part and come last
    among equal scores. With an empty target, the commonest words weigh least. Other
    columns are ignored.
    """
    gain = gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(chance, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weights(docs, gain, max_words).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))
    # With n words, a text has n + (n - 1) + ... features.
    least = sum(max(0, min_words - k) for k in range(max_words))
    return drawn(stored(scored), F.col("n_features") >= least, percent)
