"""Exact k highest inner products for many query vectors.

The dimensions are cut into slices, so a score is a sum of slice scores, and three
phases find the top k without ranking all of them:

1. every task lists the vectors that lead in some slice, with their full scores; the
   k-th highest of all lists is a safe cutoff, as the true k-th can only be higher;
2. the cutoff goes out to all tasks.  A vector that reaches it must reach an equal
   share of it in at least one slice, so only such entries are collected;
3. their full scores are resolved exactly and the k best are ranked.

Scores are integers: components are scaled and rounded down first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 2
# Query vectors that are broadcast at a time; further ones take another pass.
QUERY_BLOCK = 4096
# Scores that a task holds at a time.
BLOCK_SCORES = 2_000_000
FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, v`` with ``floor(scale * x)`` per component.

    Leaves out null and empty vectors and those with a null or non-finite component.
    """
    x = F.col(embedding)
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False))
    )
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return vectors.where(usable & F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("v"))


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column, zeros after the end of shorter ones."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def slice_scores(rows: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """For each slice the inner products of all rows with all queries, exactly."""
    bound = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    kind = np.float64 if bound < 2**53 else np.int64  # floats are exact below that, and much faster
    cuts = np.array_split(np.arange(rows.shape[1]), SLICES)
    return [(rows[:, cut].astype(kind) @ queries[:, cut].T.astype(kind)).astype(np.int64) for cut in cuts]


def best_entries(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, ties to the smaller vector id."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], vec[keep], score[keep]


def search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of entries that hold the top k of each of these queries."""
    sc = vectors.sparkSession.sparkContext
    shared = sc.broadcast((ids, queries))
    step = max(1, BLOCK_SCORES // len(ids))

    def scan(choose) -> DataFrame:
        """Run ``choose`` (slice scores -> row and query numbers) over all vectors; each task keeps its best."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, queries = shared.value
            best = tuple(np.empty(0, np.int64) for _ in range(3))
            for batch in batches:
                for start in range(0, len(batch), step):
                    part = batch.slice(start, step)
                    vec = part.column("vec_id").to_numpy()
                    scores = slice_scores(as_matrix(part.column("v"), queries.shape[1]), queries)
                    row, query = choose(scores)
                    other = vec[row] != ids[query]
                    row, query = row[other], query[other]
                    entries = (ids[query], vec[row], sum(s[row, query] for s in scores))
                    best = best_entries(*(np.concatenate(pair) for pair in zip(best, entries, strict=True)), k)
            yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), best, strict=True)))

        return vectors.mapInArrow(run, FOUND)

    def slice_leaders(scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        # One more than k, since a query leads its own list.
        most = min(k + 1, len(scores[0]))
        rows = np.sort(np.vstack([np.argpartition(-s, most - 1, axis=0)[:most] for s in scores]), axis=0)
        new = np.vstack([np.ones((1, rows.shape[1]), bool), rows[1:] != rows[:-1]])
        at, query = np.nonzero(new)
        return rows[at, query], query

    kth = scan(slice_leaders).withColumn("rank", ranked()).where(F.col("rank") == k)
    cutoffs = np.full(len(ids), np.iinfo(np.int64).min)
    for query, score in kth.select("query_id", "score").toPandas().itertuples(index=False):
        cutoffs[np.searchsorted(ids, query)] = score
    shared_cutoffs = sc.broadcast(cutoffs)

    def enough(scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        cutoffs = shared_cutoffs.value
        share = np.floor_divide(cutoffs, SLICES)
        row, query = np.nonzero(np.logical_or.reduce([s >= share for s in scores]))
        reached = sum(s[row, query] for s in scores) >= cutoffs[query]
        return row[reached], query[reached]

    return scan(enough)


def ranked():
    return F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of every query.

    Both inputs are ``vec_id, v`` as ``integer_vectors`` gives them.  A query is not
    compared with the vector of its own id; a repeated query id counts once; fewer than
    ``k`` other vectors give fewer rows.  Shorter vectors count as padded with zeros.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    bounds = queries.select("vec_id").distinct().orderBy("vec_id")
    found, after = None, None
    while True:
        rest = bounds if after is None else bounds.where(F.col("vec_id") > after)
        block = rest.limit(QUERY_BLOCK)
        rows = queries.join(F.broadcast(block), "vec_id").dropDuplicates(["vec_id"]).orderBy("vec_id").toArrow().combine_chunks()
        if not len(rows):
            break
        ids = rows.column("vec_id").to_numpy()
        matrix = as_matrix(rows.column("v").combine_chunks(), width)
        part = search_block(vectors, ids, matrix, k)
        found = part if found is None else found.unionByName(part)
        after = int(ids[-1])
    if found is None:
        found = spark.createDataFrame([], FOUND)
    return found.withColumn("rank", ranked()).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
