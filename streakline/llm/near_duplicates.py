"""Group documents whose sets of word shingles are nearly equal, without comparing all pairs.

Two sets with a Jaccard similarity of 0.75 differ in at most a seventh of their
joint size. The range of shingle hashes is divided into more parts than that, so
most parts of such sets hold the same shingles. Each part's content is a signature
(the subsets of parts enumerated here have one part each), and similar sets share
a known number of them. Sets are only compared within bands of like size, whose
number of parts fits that size.

Signatures that many sets share, such as those of a common passage, are the last
to be used: a set looks for partners by its rarest signatures, and by just so many
that every similar set must share one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions.sizing import broadcast_if_small
from streakline.llm import text_scan as ts
from streakline.llm.components import connected_components
from streakline.llm.storage import stored

WIDTH = 5


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle of every text, sorted.

    Letters A to Z count as lower case. A text of fewer words than a shingle has is
    one shingle; a text without words has none.
    """
    data, offsets = ts.scan(texts)
    data = ts.LOWER[data]
    words = ts.spans(data, offsets, ~ts.among(ts.SPACES))
    word = ts.hashes(data, words.start, words.end)
    found, place = ts.windows(word, words.row, WIDTH)
    rows, hashes = [words.row[place]], [found]
    length = np.bincount(words.row, minlength=len(texts))
    for n in range(1, WIDTH):
        short = np.flatnonzero(length[words.row] == n)
        whole, at = ts.windows(word[short], words.row[short], n)
        rows.append(words.row[short][at])
        hashes.append(ts.mixed(whole + np.uint64(n)))
    row, found = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(row, kind="stable")
    row, found = row[order], found[order]
    # Sorting text by text is several times faster than one sort by both keys.
    first = ts.runs(row, len(texts)).tolist()
    for start, end in zip(first, first[1:]):
        found[start:end].sort()
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


def _set_ids(row: np.ndarray, found: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's set."""
    total = np.zeros(len(found) + 1, np.uint64)
    np.cumsum(ts.mixed(found), out=total[1:])
    first = ts.runs(row, len(size))
    return ts.mixed(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``n_shingles`` and ``set_id`` of each document's text; the id is null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ts.slices(batches, "text"):
            row, found = shingles(batch.column("text"))
            size = np.bincount(row, minlength=batch.num_rows)
            ids = pa.array(_set_ids(row, found, size), mask=size == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(size), ids], ["doc_id", "text_id", "n_shingles", "set_id"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_id long, n_shingles long, set_id long")


def _enumerate(row: np.ndarray, found: np.ndarray, size: np.ndarray, set_id: np.ndarray, below: bool) -> tuple:
    """Signatures of sets in their own band, or in the band below for those that can have a partner there."""
    band = np.maximum(np.frexp(size.astype(float))[1] - 1, 0)
    if below:
        chosen = (size > 0) & (band > 0) & (3 * size < 4 * (1 << band))
        band, differ = band - 1, 2 * size // 7
    else:
        chosen, differ = size > 0, size // 3
    # With 128 more parts, a passage that unrelated short texts share makes up too few of them.
    parts = ((1 << np.maximum(band, 0)) + 128).astype(np.uint64)
    kept = chosen[row]
    row, found = row[kept], found[kept]
    part = ((found >> np.uint64(32)) * parts[row]) >> np.uint64(32)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (part[1:] != part[:-1])
    at = np.flatnonzero(new)
    content = np.add.reduceat(ts.mixed(found), at) if len(at) else np.zeros(0, np.uint64)
    signature = ts.mixed(content + part[at] * np.uint64(64) + band[row[at]].astype(np.uint64))
    # Of its filled parts, a set shares with a similar set all but those that differ.
    shared = np.bincount(row[at], minlength=len(size)) - differ
    # Sets whose shingles crowd into too few parts meet under one more signature.
    crowded = np.flatnonzero(chosen & (shared < 1))
    row = np.concatenate([row[at], crowded])
    signature = np.concatenate([signature, ts.mixed(band[crowded].astype(np.uint64))])
    return signature.view(np.int64), set_id[row], (np.maximum(shared, 1) * 64 + band)[row]


def signatures(docs: DataFrame) -> DataFrame:
    """Signatures of all distinct sets: signature, set_id and ``kind``.

    The kind is 64 times the number of signatures that a similar set shares at
    least, plus the band.
    """
    names = ["signature", "set_id", "kind"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in ts.slices(batches, "text"):
            row, found = shingles(batch.column("text"))
            size = np.bincount(row, minlength=batch.num_rows)
            set_id = _set_ids(row, found, size)
            for i, x in enumerate(set_id.tolist()):  # copies within a task count once
                if x in seen:
                    size[i] = 0
                seen.add(x)
            for below in (False, True):
                columns = _enumerate(row, found, size, set_id, below)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(t)) for x, t in zip(columns, (np.int64, np.int64, np.int32))], names)

    return docs.select("text").mapInArrow(run, "signature long, set_id long, kind int")


def telling_signatures(docs: DataFrame) -> DataFrame:
    """For each set the rarest signatures by which every similar set can be found.

    ``centre`` is the holder whose signatures are the most widely held: in a group
    of near copies, the one from which the others stem.
    """
    holders = Window.partitionBy("signature")
    common = (
        signatures(docs)
        .withColumn("first", F.min("set_id").over(holders))
        .withColumn("last", F.max("set_id").over(holders))
        .withColumn("holders", F.count("*").over(holders))
        .where("first < last")
        .drop("first", "last")
    )
    own = Window.partitionBy("set_id", "kind")
    return (
        common.repartition("set_id")
        .dropDuplicates(["set_id", "kind", "signature"])
        .withColumn("spare", F.count("*").over(own) - F.shiftright("kind", 6))
        .withColumn("known", F.sum("holders").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("holders", "signature")))
        .where("place <= spare + 1")
        .withColumn("centre", F.max(F.struct("known", "set_id")).over(holders)["set_id"])
        .select("signature", "set_id", "centre")
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose similarity is at least ``percent``, compared shingle by shingle."""
    sides = [texts.select(F.col("set_id").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ts.slices(batches, "text_a"):
            sets = [shingles(batch.column(f"text_{x}")) for x in ("a", "b")]
            keys = [ts.mixed(found + ts.mixed(row.astype(np.uint64))) for row, found in sets]
            size = [np.bincount(row, minlength=batch.num_rows) for row, _ in sets]
            both = np.bincount(sets[0][0][np.isin(keys[0], keys[1])], minlength=batch.num_rows)
            alike = pa.array(100 * both >= percent * (size[0] + size[1] - both))
            yield batch.select(["a", "b"]).filter(alike)

    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _overlaps(left: tuple, right: tuple, n_left: int, n_right: int, step: int = 4096) -> np.ndarray:
    """Number of common shingles of each pair of sets, given as rows and hashes of shingles."""
    shared = np.intersect1d(left[1], right[1])
    total = np.zeros((n_left, n_right), np.float32)
    for at in range(0, len(shared), step):
        part, holds = shared[at : at + step], []
        for (row, found), n in ((left, n_left), (right, n_right)):
            place = np.minimum(np.searchsorted(part, found), len(part) - 1)
            held = part[place] == found
            holds.append(np.zeros((n, len(part)), np.float32))
            holds[-1][row[held], place[held]] = 1
        total += holds[0] @ holds[1].T
    return total


def similar_across(telling: DataFrame, roots: DataFrame, texts: DataFrame, percent: int, block: int = 400) -> DataFrame:
    """Similar pairs (a, b) that share a telling signature and have different roots so far.

    Sets whose signatures have one centre are compared in blocks of bounded size.
    Those already connected with the centre aren't compared with each other. Of a
    set's similar pairs in a block, one for each root is returned.
    """
    group = Window.partitionBy("centre")
    placed = (
        telling.select("centre", "set_id").distinct()
        .join(roots, F.col("set_id") == F.col("node"), "left")
        .select("centre", "set_id", F.coalesce("root", "set_id").alias("root"))
        .withColumn("main", F.max(F.when(F.col("set_id") == F.col("centre"), F.col("root"))).over(group))
        .withColumn("apart", F.max(F.col("root") != F.col("main")).over(group))
        .withColumn("blocks", F.ceil(F.count("*").over(group) / block).cast("int"))
        .where("apart")
    )
    placed = placed.withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")).join(texts, "set_id")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    names = ["centre", "left_block", "right_block"]
    left = placed.where("root <> main").withColumn("left_block", F.col("own")).withColumn("right_block", every)
    right = placed.select(*(F.col(x).alias(x) for x in placed.columns))  # apart from the left side's columns
    right = right.withColumn("right_block", F.col("own")).withColumn("left_block", every)

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(pa.array(x.text, pa.string())) for x in (a, b)]
        size = [np.bincount(row, minlength=len(x)) for (row, _), x in zip(sets, (a, b))]
        both = _overlaps(*sets, len(a), len(b))
        alike = 100 * both >= percent * (size[0][:, None] + size[1] - both)
        i, j = np.nonzero(alike & (a.root.to_numpy()[:, None] != b.root.to_numpy()))
        found = pd.DataFrame({"a": a.set_id.to_numpy()[i], "b": b.set_id.to_numpy()[j], "root": b.root.to_numpy()[j]})
        return found.drop_duplicates(["a", "root"])[["a", "b"]]

    return left.groupBy(names).cogroup(right.groupBy(names)).applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Shingle count of each document and the group that it belongs to by similarity.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` (75 or more). ``component_id`` is the
    smallest doc_id that links reach; null ids count only if there is no other. A null or empty text has no shingles and is
    linked with nothing. Repeated rows are copies of each other; other columns are
    ignored; no rows give no rows.

    Copies are one set from the start. In a group of near copies, each set is first
    compared with the group's centre; further pairs are compared only if the sets
    aren't connected by then.
    """
    if percent < 75:
        raise ValueError("signatures are made for similarities of 75 percent or more")
    docs = docs.select("doc_id", "text")
    sets = stored(shingle_sets(docs))
    one = F.min(F.struct("text_id", F.col("doc_id").alias("held_by"))).alias("d")
    holder = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), one)
    telling = stored(telling_signatures(docs))
    wanted = stored(telling.select("set_id").distinct().join(holder, "set_id").select("set_id", F.col("d.text_id").alias("of_text"), "d.held_by"))
    texts = stored(
        docs.withColumn("text_id", F.xxhash64("text"))
        .join(broadcast_if_small(wanted), F.expr("text_id = of_text AND doc_id <=> held_by"))
        .select("set_id", "text")
        .dropDuplicates(["set_id"])
    )

    nearest = (
        telling.where("centre <> set_id")
        .groupBy("set_id", "centre").count()
        .groupBy("set_id").agg(F.max_by("centre", F.struct("count", "centre")).alias("b"))
        .withColumnRenamed("set_id", "a")
    )
    links = stored(similar_pairs(nearest, texts, percent))
    roots = connected_components(links)

    links = links.union(stored(similar_across(telling, roots, texts, percent)))
    roots = connected_components(links)

    first = holder.select("set_id", "doc_id").join(roots, F.col("set_id") == F.col("node"), "left")
    first = first.select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    component = first.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_set = first.join(component, "root").select("set_id", "component_id")
    return sets.join(of_set, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
