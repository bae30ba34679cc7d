"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets of similar length.  For a query that already
has ``k`` good scores, a bucket can only add to them if some vector in it
forms a small enough angle with the query; the cosine that is needed follows
from the bucket's longest vector.  Buckets that would need a cosine above 1 are
never looked at.  In the others, a low threshold prunes by vector length and a
high one by the query's largest coordinates.  What is left is multiplied out.

Spark deals blocks of vectors and the queries that need them to tasks; within a
task, numpy works on one block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from packetlens.session import cut_lineage
from packetlens.sources.tables import read_table

BLOCK_VECTORS = 8192
QUERIES_AT_ONCE = 32_768  # that meet a block in one task
BUCKETS_PER_DOUBLING = 4
COORDINATE_COSINE = 0.3  # from this threshold on, coordinates prune more than lengths
SLACK = 1e-9  # against rounding in bounds

BLOCK = ["dims", "bucket", "block"]
RESULT = "query_id bigint, vec_id bigint, score bigint"


def scaled_integers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null for vectors with a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(vector.isNotNull() & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _within_reach(units: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors that may reach ``cosine`` with the unit ``query``, by its two largest coordinates."""
    inside = np.ones(len(units), bool)
    for f in np.argsort(-np.abs(query))[:2]:
        spread = np.sqrt(max(0.0, (1 - query[f] ** 2) * (1 - cosine**2))) + SLACK
        x = units[:, f]
        # A vector at the angle asked for, or a smaller one, lies in this band,
        # unless the angle to the axis itself is smaller still.
        low = query[f] * cosine - spread if query[f] > -cosine else -1.0
        high = query[f] * cosine + spread if query[f] < cosine else 1.0
        inside &= (x >= low) & (x <= high)
    return inside


def search_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The block's ``k`` best vectors for each query, of those that reach its threshold."""
    out: list[tuple[np.ndarray, ...]] = []
    if len(vectors) and len(queries):
        matrix = lambda column: np.stack(column.to_numpy()).reshape(len(column), -1)
        ids, ints, asked = vectors["vec_id"].to_numpy(), matrix(vectors["vector"]), matrix(queries["query"])
        lengths = np.sqrt((ints.astype(float) ** 2).sum(1))
        order = np.argsort(-lengths)
        ids, ints, lengths = ids[order], ints[order], lengths[order]
        units = ints / np.maximum(lengths, 1e-300)[:, None]
        # Sums below 2**53 are exact as doubles, which multiply much faster.
        exact = float(np.abs(ints).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, ints.shape[1]) < 2**53
        numbers = ints.astype(float) if exact else ints
        for query_id, query, floor in zip(queries["query_id"].to_pylist(), asked, queries["threshold"].to_pylist()):
            length, rows = float(np.sqrt((query.astype(float) ** 2).sum())), slice(None)
            if floor is not None and floor > 0:
                if length == 0:
                    continue
                cosine = floor / (length * max(lengths[0], 1e-300)) - SLACK
                if cosine > 1:
                    continue
                if cosine >= COORDINATE_COSINE:
                    rows = np.flatnonzero(_within_reach(units, query / length, cosine))
                else:
                    rows = slice(0, int(np.searchsorted(-lengths, -(floor / length) * (1 - SLACK), side="right")))
            scores, found = (numbers[rows] @ query.astype(numbers.dtype)).astype(np.int64), ids[rows]
            good = found != query_id
            if floor is not None:
                good &= scores >= floor
            scores, found = scores[good], found[good]
            if len(scores) > k:
                near = scores >= np.partition(scores, -k)[-k]
                scores, found = scores[near], found[near]
            best = np.lexsort((found, -scores))[:k]
            out.append((np.full(len(best), query_id), found[best], scores[best]))
    columns = [np.concatenate(c) if out else np.empty(0, np.int64) for c in (zip(*out) if out else [()] * 3)]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; queries are
    the rows where ``is_query`` holds.  A query is not its own result.  Equal
    scores go to the smaller id.  Only vectors of one dimension are compared;
    rows without id or vector take no part, and repeated rows count once.  A
    query with fewer than ``k`` partners gets them all.
    """
    known = vectors.select("vec_id", "vector", is_query.alias("asks")).where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    measured = known.select("*", F.size("vector").alias("dims"), F.sqrt(squares).alias("length"))
    measured = cut_lineage(measured.withColumn("bucket", F.floor(F.log2(F.greatest("length", F.lit(1.0))) * BUCKETS_PER_DOUBLING).cast("int")))

    # A bucket is dealt out to blocks of bounded size: buckets are few, whatever the rows.
    sizes = measured.groupBy("dims", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = measured.join(F.broadcast(sizes), ["dims", "bucket"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    blocks = cut_lineage(dealt.groupBy(*BLOCK).agg(F.max("length").alias("longest")))
    first = blocks.groupBy("dims").agg(F.max_by(F.struct("bucket", "block"), F.struct("longest", "bucket", "block")).alias("b")).select("dims", "b.*")

    # Queries grow with the vectors, so a block meets them in parts of bounded size.
    parts = max(1, math.ceil(measured.where("asks").count() / QUERIES_AT_ONCE))

    def search(queries: DataFrame, block_keys: DataFrame) -> DataFrame:
        every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
        chosen = dealt.join(F.broadcast(block_keys.select(*BLOCK)), BLOCK).select(*BLOCK, every_part, "vec_id", "vector")
        # Both sides come from one table, so the queries' columns get names of their own.
        keys = [f"query_{c}" for c in [*BLOCK, "part"]]
        part = F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("query_part")
        asked = queries.select(*[F.col(c).alias(f"query_{c}") for c in BLOCK], part, "query_id", F.col("vector").alias("query"), "threshold")
        return chosen.groupBy(*BLOCK, "part").cogroup(asked.groupBy(*keys)).applyInArrow(lambda v, q: search_block(v, q, k), RESULT)

    # The block with the longest vectors gives each query its first scores.
    queries = measured.where("asks").select("dims", F.col("vec_id").alias("query_id"), "vector", F.col("length").alias("query_length"))
    seeds = cut_lineage(search(queries.withColumn("threshold", F.lit(None).cast("bigint")).join(F.broadcast(first), "dims"), first))
    reached = seeds.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("threshold"))
    # One row per block of BLOCK_VECTORS vectors is small enough to broadcast.
    others = blocks.join(F.broadcast(first), BLOCK, "left_anti")
    needed = queries.join(reached, "query_id", "left").join(F.broadcast(others), "dims").where(
        F.col("threshold").isNull() | (F.col("query_length") * F.col("longest") * (1 + SLACK) >= F.col("threshold"))
    )
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = seeds.unionByName(search(needed, others)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best partners of every embedding whose id is divisible by 50, among all embeddings."""
    embeddings = read_table(spark, base_dir, "embeddings").select("vec_id", scaled_integers(F.col("embedding")).alias("vector"))
    return top_products(embeddings, F.col("vec_id") % 50 == 0, 5)
