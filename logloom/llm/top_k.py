"""Exact nearest neighbours by integer inner product, with branch and bound over dimensions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that one task compares.
BLOCK_ROWS, QUERY_ROWS = 8_192, 4_096
#: Dimensions accumulated between two rounds of dropping candidates.
STEP = 16
FOUND = "query_id long, query long, vec_id long, score long"


class Block:
    """Candidates in ascending order of their ids, stored by dimension.

    ``norms[b]`` holds the length of what each vector has from dimension ``b * STEP`` on.
    """

    def __init__(self, table: pa.Table):
        vectors = table["vector"].combine_chunks()
        rows = np.asarray(vectors.flatten()).reshape(len(vectors), -1)
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        self.ids, self.columns = table["id"].to_numpy()[order], np.ascontiguousarray(rows[order].T)
        squares = np.square(self.columns.astype(np.float64))
        self.norms = [np.sqrt(squares[start:].sum(axis=0)) for start in range(0, len(squares), STEP)]

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest inner products; of equals, the smaller id wins.

        After each block of dimensions a score can still change by the product of the two
        remaining lengths at most. Candidates that cannot reach the k-th best lower bound are
        dropped, and the others move together.
        """
        left = np.flatnonzero(self.ids != query_id)
        scores = np.zeros(len(left), np.int64)
        for b, start in enumerate(range(0, len(query), STEP)):
            if b and len(left) > k:
                change = self.norms[b][left] * np.sqrt(np.square(query[start:].astype(np.float64)).sum()) + 1
                floor = np.partition(scores - change, len(left) - k)[len(left) - k]
                keep = scores + change >= floor
                left, scores = left[keep], scores[keep]
            scores = scores + query[start:start + STEP] @ self.columns[start:start + STEP][:, left]
        order = np.lexsort((left, -scores))[:k]
        return self.ids[left[order]], scores[order]


def usable_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Distinct ``id`` and integer ``vector``, without vectors that are null or hold nulls, NaN or infinities."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & finite)
            .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")).distinct())


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS,
                query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables have ``id`` (long) and ``vector`` (array<long>). Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id. Rows with the query's own id are
    not its neighbours, and only vectors of the same length are compared. Queries with fewer
    candidates get them all. An id with several different vectors is ranked for each of them.

    Candidates and queries are dealt into blocks of bounded size, and each pair of blocks is
    one group of work. Only ``k`` rows of a query leave a group.
    """
    def dealt(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        blocks = -(-rows.count() // size) or 1
        return rows.withColumn("number", F.xxhash64("id", "vector")).withColumn("dims", F.size("vector")), blocks

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if candidates.num_rows and queries.num_rows:
            block = Block(candidates)
            for own, number, vector in zip(queries["id"].to_pylist(), queries["number"].to_pylist(), queries["vector"]):
                rows += [(own, number, *found) for found in zip(*(x.tolist() for x in block.best(own, np.asarray(vector.values), k)))]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], ["query_id", "query", "vec_id", "score"])

    (candidates, n), (queries, m) = dealt(candidates, block_rows), dealt(queries, query_rows)
    numbered = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    candidates = candidates.withColumn("block", F.pmod("number", F.lit(n))).withColumn("part", numbered(m))
    queries = queries.withColumn("part", F.pmod("number", F.lit(m))).withColumn("block", numbered(n))
    keys = ["dims", "block", "part"]
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(run, FOUND)
    ranked = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
