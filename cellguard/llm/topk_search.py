"""Exact top-k search by inner product with MaxScore pruning over sharded postings.

A vector's components are its terms.  A shard keeps, for each term, the postings
of all its vectors and the least and greatest weight, which bound what the term
can add to a score.  For a query the terms are ordered by that bound.  Postings of
the essential terms are traversed for every vector; the rest are probed only for
vectors whose score so far, plus the bounds of the terms to come, still reaches
the k-th best.  Each shard returns its best k, and merging those is exact.

Shards and blocks of queries have fixed sizes, so memory does not grow with the
data; every block of queries meets every shard by an equi-join on the shard.

Odd input: vectors that are null, empty, or hold a null or non-finite component
take no part; nor do those whose length differs from the most frequent one.  Rows that
repeat an id count once, with the greatest vector.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.session import materialize


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


class Postings:
    """The postings of one shard: a row per term, in order of vector id."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.least, self.most = weights.min(axis=1), weights.max(axis=1)

    def best(self, query_id: int, query: np.ndarray, k: int, lead_terms: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best vectors, the query's own left out."""
        bound = np.maximum(query * self.least, query * self.most)
        order = np.argsort(-np.abs(query) * (self.most - self.least), kind="stable")
        ahead = np.concatenate([np.cumsum(bound[order][::-1])[::-1], [0]])
        alive = np.flatnonzero(self.ids != query_id)
        if len(alive) > k:
            # The leaders by the strongest terms, scored in full, give a floor for the k-th best.
            lead = order[:lead_terms]
            first = query[lead] @ self.weights[lead]
            leaders = alive[np.argpartition(-first[alive], k - 1)[:k]]
            floor = (query @ self.weights[:, leaders]).min()
        else:
            floor = -np.inf
        # Essential are the terms without which no vector reaches the floor.
        weak = np.flatnonzero(ahead < floor)
        essential = int(weak[0]) if len(weak) else len(query)
        score = (query[order[:essential]] @ self.weights[order[:essential]])[alive]
        for at in range(essential, len(query), 4):
            stay = score + ahead[at] >= floor
            alive, score = alive[stay], score[stay]
            terms = order[at:at + 4]
            score = score + query[terms] @ self.weights[np.ix_(terms, alive)]
        top = np.lexsort((self.ids[alive], -score))[:k]
        return alive[top], score[top]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, query_rows: int = 512,
          id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query: ``query_id, rank, <id>, score``.

    Both tables have an id and an array of integers, small enough for their
    products to be exact in double precision.  A vector is never its own match.
    """
    def prepared(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
        return own.filter(usable(F.col("v")) & F.col("id").isNotNull()).groupBy("id").agg(F.max("v").alias("v"))

    vectors = prepared(vectors)
    sizes = vectors.groupBy(F.size("v").alias("terms")).count().orderBy(F.desc("count"), "terms").limit(1).collect()
    terms, n = (sizes[0]["terms"], sizes[0]["count"]) if sizes else (0, 0)
    shards = -(-n // shard_rows) or 1

    def packed(df: DataFrame, parts: int, key: str) -> DataFrame:
        """One row per part: its ids and its weights, term by term."""
        def pack(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("id")
            weights = np.stack(pdf["v"].to_numpy()).T.astype("<f8")
            return pd.DataFrame({key: [pdf["part"].iloc[0]], f"{key}_ids": [pdf["id"].to_numpy("<i8").tobytes()],
                                 f"{key}_weights": [weights.tobytes()]})
        return (df.filter(F.size("v") == terms).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .groupBy("part").applyInPandas(pack, f"{key} int, {key}_ids binary, {key}_weights binary"))

    queries = prepared(queries)
    blocks = -(-queries.count() // query_rows) or 1
    index = materialize(packed(vectors, shards, "shard"), "postings")
    asked = packed(queries, blocks, "block").withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = np.frombuffer(row["shard_ids"], "<i8")
                postings = Postings(ids, np.frombuffer(row["shard_weights"], "<f8").reshape(terms, len(ids)))
                asks = np.frombuffer(row["block_ids"], "<i8")
                found = [postings.best(q, v, k) for q, v in
                         zip(asks, np.frombuffer(row["block_weights"], "<f8").reshape(terms, len(asks)).T)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asks, [len(x) for x, _ in found])),
                     pa.array(np.concatenate([ids[x] for x, _ in found])),
                     pa.array(np.concatenate([s for _, s in found]).astype(np.int64))], names=["query_id", "id", "score"])

    # Blocks meet shards by a shuffle at every size.  Spark would judge the blocks by their size before each is repeated
    # per shard, and gather all of those copies in one process.  Of the two sides it buffers the one row of a shard.
    each = (asked.join(index.hint("merge"), F.col("shard") == F.col("to"))
            .select("shard", "shard_ids", "shard_weights", "block", "block_ids", "block_weights")
            .mapInArrow(search, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (each.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
