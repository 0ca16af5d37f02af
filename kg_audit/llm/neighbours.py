"""Approximate nearest neighbours by cross-polytope hashing.

A vector is scaled to length one and turned by three rounds of random signs and
a Hadamard transform; the signed axis it then lies nearest to is its hash. A
table joins two such hashes. Every vector is filed once per table, every query
looks into the buckets it is nearest to, and what it meets there is ranked by
exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kg_audit.llm.corpus import read, store

NEIGHBOURS = 10
TABLES = 32
PROBES = 400  # buckets that a query looks into, per table; the nearest by distance may point elsewhere
AXES_PROBED = 24  # of each of the two hashes
BLOCKS = 4  # parts of a bucket, so that one full of near copies is shared between tasks
OF_LENGTH = 1 << 40  # places for the vectors of one length
PAIRS_PER_STEP = 100_000
KEPT_PAIRS = 1_000_000
SEED = 7

FILED = "place long, is_row boolean, id long, second array<int>, vector array<float>"
PAIRS = "query_id long, vec_id long, score double"


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, whose length is a power of two."""
    n, width = vectors.shape
    step = 1
    while step < width:
        halves = vectors.reshape(n, -1, 2, step)
        vectors = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
        step *= 2
    return vectors.reshape(n, width) / np.sqrt(width)


def axis_scores(vectors: np.ndarray, tables: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per table, two rotations of the vectors as nearness to each signed axis."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    units = np.pad(units, ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, width))
    for table in signs:
        turned = []
        for rotation in table:
            y = units
            for s in rotation:
                y = hadamard(y * s)
            turned.append(np.concatenate([y, -y], axis=1))
        yield turned[0], turned[1]


def _file(every: int, tables: int, probes: int, seed: int):
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for length, batch in chain.from_iterable(b.groupby(b["embedding"].map(len)) for b in batches if len(b)):
            first_place = length * OF_LENGTH
            ids, held = batch["vec_id"].to_numpy(), batch["embedding"].to_numpy()
            vectors = np.stack(held).astype(np.float64)
            asking = np.flatnonzero(ids % every == 0)
            for table, (one, two) in enumerate(axis_scores(vectors, tables, seed)):
                size = one.shape[1]
                place = first_place + (table * size + one.argmax(axis=1)) * BLOCKS + ids % BLOCKS
                second = list(two.argmax(axis=1).astype(np.int32)[:, None])
                yield pd.DataFrame({"place": place, "is_row": True, "id": ids, "second": second, "vector": held})
                asked = []
                for q in asking:
                    a, b = np.argsort(-one[q])[:AXES_PROBED], np.argsort(-two[q])[:AXES_PROBED]
                    best = np.argsort(-(one[q][a][:, None] + two[q][b]), axis=None)[:probes]
                    for first in np.unique(best // b.size):
                        seconds = b[best[best // b.size == first] % b.size].astype(np.int32)
                        at = first_place + (table * size + a[first]) * BLOCKS
                        asked += [(at + block, False, ids[q], seconds, held[q]) for block in range(BLOCKS)]
                if asked:
                    yield pd.DataFrame(asked, columns=["place", "is_row", "id", "second", "vector"])

    return file


def nearest(pairs: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query, ties to the smaller id."""
    ranked = pairs.sort_values(["query_id", "score", "vec_id"]).drop_duplicates(["query_id", "vec_id"])
    return ranked[ranked.groupby("query_id").cumcount() < k]


def _rank(k: int):
    def distances(queries: pd.DataFrame, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        looks = np.zeros((len(queries), 1 + max(s.max() for s in [*queries["second"], *rows["second"]])), bool)
        for i, seconds in enumerate(queries["second"]):
            looks[i, seconds] = True
        q, r = np.nonzero(looks[:, np.concatenate(rows["second"].to_numpy())])
        asked, held = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (queries, rows))
        query_ids, row_ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        for at in range(0, q.size, PAIRS_PER_STEP):
            a, b = q[at : at + PAIRS_PER_STEP], r[at : at + PAIRS_PER_STEP]
            score = np.sqrt(((asked[a] - held[b]) ** 2).sum(axis=1))
            found = pd.DataFrame({"query_id": query_ids[a], "vec_id": row_ids[b], "score": score})
            yield found[found["query_id"] != found["vec_id"]]

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by place, the queries of a place first, so only queries are kept from batch to batch."""
        place, waiting, best, n = None, [], [], 0
        for batch in batches:
            for here, group in batch.groupby("place"):
                if here != place:
                    place, waiting = here, []
                asking = group[~group["is_row"]]
                if len(asking):
                    waiting.append(asking)
                rows = group[group["is_row"]]
                if waiting and len(rows):
                    for found in distances(pd.concat(waiting), rows):
                        best.append(found)
                        n += len(found)
            if n > KEPT_PAIRS:
                best = [nearest(pd.concat(best), k)]
                n = len(best[0])
                if n > KEPT_PAIRS // 2:
                    yield best.pop()
                    n = 0
        if best:
            yield nearest(pd.concat(best), k)

    return rank


def _ranked(filed: DataFrame, k: int) -> DataFrame:
    met = filed.repartition("place").sortWithinPartitions("place", "is_row")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        met.mapInPandas(_rank(k), PAIRS)
        .distinct()
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, every: int, k: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES, seed: int = SEED
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each vec_id divisible by ``every``.

    Scores are Euclidean distances of the original vectors; ties go to the
    smaller id. Null, zero and non-finite vectors take no part, nor do rows
    without an id; rows that repeat an id and vector count once. Vectors with
    different numbers of components are never compared. A query that met fewer
    than ``k`` rows, as in a small table, is compared with all of them instead.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    found = store(_ranked(rows.mapInPandas(_file(every, tables, probes, seed), FILED), k), "neighbours")

    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = store(rows.filter(F.col("vec_id") % every == 0).join(full, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    parts = 8 * BLOCKS
    same = F.array(F.lit(0)).alias("second")
    first_place = F.size("embedding") * F.lit(OF_LENGTH)
    filed = rows.select(
        (first_place + F.pmod("vec_id", F.lit(parts))).alias("place"), F.lit(True).alias("is_row"), F.col("vec_id").alias("id"), same, F.col("embedding").alias("vector")
    ).union(
        short.select(
            F.explode(F.sequence(first_place, first_place + F.lit(parts - 1))), F.lit(False), "vec_id", same, "embedding"
        )
    )
    done = short.select(F.col("vec_id").alias("query_id")).distinct()
    return found.join(done, "query_id", "left_anti").union(_ranked(filed, k))


def neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), every=100)
