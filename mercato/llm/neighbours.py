"""Nearest neighbours by randomly rotated one-bit codes, reranked on the vectors themselves.

A vector, less the centre and rotated at random, is kept as one sign bit per
dimension with two numbers: its length, and how well the signs follow it. From these a
query estimates its distance to every vector with an error bound. Only vectors whose
lowest possible distance beats the neighbours found so far are measured exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.ordering import stored
from mercato.sources.tables import read_table

NEIGHBOURS = 10
#: Width of the error bound in standard deviations.
SURE = 3.0
#: Queries that go to the tasks at a time.
BLOCK = 2048
ROWS = 4096


def rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def coded(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length, and the cosine between each rotated vector and its signs."""
    turned = (vectors - centre) @ rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    cosine = np.abs(turned).sum(axis=1) / np.where(length > 0, length, 1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, cosine, 1.0)


def _encode(centre: np.ndarray) -> Callable:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                code, length, cosine = coded(np.stack(batch["embedding"]).astype(float), centre)
                yield batch.assign(code=[c.tobytes() for c in code], length=length, cosine=cosine)

    return encode


def _search(ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, k: int) -> Callable:
    size = len(centre)
    turned = (queries - centre) @ rotation(size)
    far = np.linalg.norm(turned, axis=1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for batch in (b.iloc[at:at + ROWS] for b in batches for at in range(0, len(b), ROWS)):
            vectors, names = np.stack(batch["embedding"]).astype(float), batch["vec_id"].to_numpy()
            length, cosine = batch["length"].to_numpy()[:, None], batch["cosine"].to_numpy()[:, None]
            bits = np.unpackbits(np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(len(batch), -1), axis=1, count=size)
            product = (bits * 2.0 - 1) @ turned.T / np.sqrt(size) / cosine
            error = SURE * far * np.sqrt(np.maximum(1 - cosine ** 2, 0)) / cosine / np.sqrt(max(size - 1, 1))
            middle = length ** 2 + far ** 2
            lowest, highest = middle - 2 * length * (product + error), middle - 2 * length * (product - error)
            for q in range(len(ids)):
                distance, name = best[q]
                if len(name) == k:
                    limit = distance[-1] ** 2
                else:  # one more than k, as the query itself may be among them
                    limit = np.partition(highest[:, q], k)[k] if len(batch) > k else np.inf
                near = np.flatnonzero((lowest[:, q] <= limit * (1 + 1e-9) + 1e-9) & (names != ids[q]))
                exact = np.sqrt(((vectors[near] - queries[q]) ** 2).sum(axis=1))
                distance, name = np.append(distance, exact), np.append(name, names[near])
                order = np.lexsort((name, distance))[:k]
                best[q] = distance[order], name[order]
        yield pd.DataFrame({"query_id": np.repeat(ids, [len(n) for _, n in best]),
                            "vec_id": np.concatenate([n for _, n in best]), "score": np.concatenate([d for d, _ in best])})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors nearest to each query: query_id, rank from 1, vec_id and score, the Euclidean distance.

    Both tables hold vec_id and embedding. A query is not its own neighbour. Ties go to the smaller vec_id.
    Rows without vec_id, and vectors that are null, zero, or hold null or non-finite numbers, take no part;
    vectors of different lengths are never neighbours. Of queries with the same vec_id one is answered;
    repeated vectors each take a place. Every vector is coded; queries are answered in blocks.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = (F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    vectors, queries = (t.select("vec_id", "embedding").where(sound) for t in (vectors, queries))
    queries = stored(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    answers = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for size, n in [tuple(r) for r in queries.groupBy(F.size("embedding")).count().collect()]:
        same = vectors.where(F.size("embedding") == size)
        means = same.agg(*[F.avg(F.col("embedding")[i]) for i in range(size)]).first()
        if means[0] is None:
            continue
        centre, fields = np.array(means, float), same.schema.simpleString()[7:-1]
        index = stored(same.mapInPandas(_encode(centre), f"{fields},code:binary,length:double,cosine:double"), "codes")
        blocks = 2 * n // BLOCK + 1
        for block in range(blocks):
            asked = queries.where((F.size("embedding") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
            if len(asked):
                search = _search(asked["vec_id"].to_numpy(), np.stack(asked["embedding"]).astype(float), centre, k)
                answers = answers.union(index.mapInPandas(search, answers.schema))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
