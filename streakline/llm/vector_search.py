"""Exact search for the vectors with the largest inner products.

Both sides are rotated so that the first coordinates hold most of the vectors'
weight. Candidates are sorted by falling length and cut into blocks. The block of the
longest vectors is searched first; its k-th best score tells which of the other
blocks can still matter to a query, since no product exceeds that of the two lengths.
Within a block, the product of the first coordinates, plus the product of the lengths
of the rest, bounds the full product (Cauchy-Schwarz); only candidates whose bound
reaches the query's current k-th best score are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakline.llm.sampling import in_share
from streakline.llm.storage import stored

#: Score of a missing result; its negative is a number too.
_NONE = -np.iinfo(np.int64).max

def quantised(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """Rows whose vector is complete and finite, as whole numbers floor(levels * x) in ``q``."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(levels) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(F.coalesce(finite, F.lit(False)))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(whole).alias("q"))
    )


def rotation(vectors: DataFrame, rows: int = 5000) -> np.ndarray:
    """Orthogonal matrix whose first columns hold most of the weight, from about ``rows`` vectors.

    The sample decides only how fast the search is, not what it finds.
    """
    share = rows / max(1, vectors.count())
    sample = vectors.where(in_share(share, "vec_id")).select("q").limit(2 * rows).toPandas().q
    width = max(map(len, sample), default=0)
    kept = [x for x in sample if len(x) == width]
    return np.linalg.svd(np.array(kept, float).reshape(len(kept), width), full_matrices=True)[2].T if width else np.eye(0)


def _merge(ids: np.ndarray, scores: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray, k: int) -> tuple:
    """The k best of both, by falling score and then by id, for each query."""
    ids, scores = np.hstack([ids, new_ids]), np.hstack([scores, new_scores])
    best = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)


def best_products(
    query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int,
    floor: np.ndarray | float = _NONE, head: int = 16, step: int = 512,
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best vectors but itself; missing ones have the lowest score there is.

    Vectors that score less than a query's ``floor`` needn't be found.
    """
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    vec_ids, vectors = vec_ids[order], vectors[order]
    turned_q, turned_v = queries @ turn, vectors @ turn
    rest_q, rest_v = np.linalg.norm(turned_q[:, head:], axis=1), np.linalg.norm(turned_v[:, head:], axis=1)
    length_q, length_v = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    ids, scores = np.full((len(queries), k), -1), np.full((len(queries), k), _NONE)
    for at in range(0, len(vectors), step):
        part = slice(at, at + step)
        worst = np.maximum(scores[:, -1], floor).astype(float)
        open_q = np.flatnonzero(length_q * length_v[at] + 1e-3 >= worst)
        if not len(open_q):
            break  # all that follow are shorter
        bound = turned_q[open_q, :head] @ turned_v[part, :head].T + np.outer(rest_q[open_q], rest_v[part])
        hope = (bound * (1 + 1e-9) + 1e-3 >= worst[open_q, None]) & (query_ids[open_q, None] != vec_ids[part])
        rows = np.flatnonzero(hope.any(1))
        columns = np.flatnonzero(hope[rows].any(0))
        if not len(rows):
            continue
        # Whole numbers below 2**53 are exact as doubles.
        exact = (queries[open_q[rows]] @ vectors[part][columns].T).astype(np.int64)
        exact = np.where(hope[np.ix_(rows, columns)], exact, _NONE)
        new_ids = np.where(exact == _NONE, -1, vec_ids[part][columns])
        at_q = open_q[rows]
        ids[at_q], scores[at_q] = _merge(ids[at_q], scores[at_q], new_ids, exact, k)
    return ids, scores


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, levels: int = 256, query_block: int = 2000, vector_block: int = 10_000
) -> DataFrame:
    """For each query row the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the query rows
    by their vec_id. Components become whole numbers floor(levels * x), so scores
    are exact. Gives query_id, rank from 1, vec_id and score; ties go to the
    smaller vec_id. Rows with a null id, or a null, empty, incomplete or non-finite
    vector, take no part. Vectors are compared only with those of their own size.
    Of rows with one id the greatest vector counts. No rows give no rows.

    Queries and vectors are dealt into blocks of bounded size, vectors by their
    length. A task compares one block of queries with one of vectors, and only the k
    best of each pair of blocks are shuffled.
    """
    n_vectors = -(-vectors.count() // vector_block) or 1
    length = F.sqrt(F.aggregate("q", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = quantised(vectors, levels).where(F.size("q") > 0).withColumns({"size": F.size("q"), "length": length})
    by_length = rows.repartitionByRange(n_vectors, "size", F.desc("length"), "vec_id")
    rows = stored(by_length.withColumn("vector_block", F.spark_partition_id()))
    turn = vectors.sparkSession.sparkContext.broadcast(rotation(rows))
    n_queries = -(-rows.where(is_query).count() // query_block) or 1

    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, v = (np.array(x.q.tolist(), float) for x in (queries, others))
        axes = turn.value if len(turn.value) == q.shape[1] else np.eye(q.shape[1])
        ids, scores = best_products(queries.vec_id.to_numpy(), q, others.vec_id.to_numpy(), v, axes, k, queries.floor.to_numpy())
        found = scores > _NONE
        query_ids = np.broadcast_to(queries.vec_id.to_numpy()[:, None], ids.shape)
        return pd.DataFrame({"query_id": query_ids[found], "vec_id": ids[found], "score": scores[found]})

    keys = ["size", "vector_block", "query_block"]

    def search(queries: DataFrame) -> DataFrame:
        """The best of the vector block that each query row names."""
        others = rows.select("vec_id", "q", "size", "vector_block").join(queries.select(keys).distinct(), keys[:2])
        # Both sides come from one table; renaming tells their columns apart.
        others = others.toDF(*others.columns)
        return queries.groupBy(keys).cogroup(others.groupBy(keys)).applyInPandas(compare, "query_id long, vec_id long, score long")

    block = F.struct("vector_block", "longest")
    blocks = (
        rows.groupBy("size", "vector_block").agg(F.max("length").alias("longest"))
        .groupBy("size").agg(F.array_sort(F.collect_list(block)).alias("blocks"))
    )
    queries = (
        rows.where(is_query).drop("vector_block")
        .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).cast("int"))
        .join(blocks, "size")
    )
    first = stored(search(queries.withColumns({"vector_block": F.col("blocks")[0]["vector_block"], "floor": F.lit(_NONE)}).drop("blocks")))
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    known = queries.join(floors, "vec_id", "left").fillna(_NONE, ["floor"])
    # The margin covers rounding.
    may_matter = lambda x: x["longest"] * F.col("length") * (1 + 1e-9) + 1e-3 >= F.col("floor")
    later = F.filter(F.slice("blocks", F.lit(2), F.size("blocks")), may_matter)
    rest = search(known.withColumn("vector_block", F.explode(F.transform(later, lambda x: x["vector_block"]))).drop("blocks"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = first.union(rest).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
