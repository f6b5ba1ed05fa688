"""Nearest neighbours by cosine, found with vantage-point trees.

All vectors are dealt to shards by a hash of their ids, and queries to blocks. Every block meets every
shard in one task, which builds the shard's tree and searches it for all queries of the block. Each
shard returns its best candidates, and the best of all shards are the result.

Trees work on unit vectors with Euclidean distance, which falls as the cosine rises and obeys the
triangle inequality. An inner node splits its vectors at the median distance from a vantage point.
The inequality bounds from below how near a query can be to anything in a leaf.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
LEAF_VECTORS = 256
#: Bounds are multiplied by this before a leaf is skipped: 1 is exact, more skips more.
RELAXATION = 2.0

_SLACK = 1e-9


class VantagePointTree:
    """Leaves are ranges of ``order``; ``tests`` says how each of them is reached."""

    def __init__(self, units: np.ndarray, leaf_vectors: int = LEAF_VECTORS):
        self.units, self.order = units, np.arange(len(units))
        self.vantages: list[np.ndarray] = []
        #: For each leaf: its range, and (vantage point, least distance, greatest distance) of each node above it.
        self.leaves: list[tuple[int, int, list[tuple[int, float, float]]]] = []
        open_nodes = [(0, len(units), [])] if len(units) else []
        while open_nodes:
            low, high, tests = open_nodes.pop()
            if high - low <= leaf_vectors:
                self.leaves.append((low, high, tests))
                continue
            held = self.order[low:high]
            # The vector farthest from any one lies at the rim, where distances differ most.
            vantage = units[held[int(self._distances(units[held], units[held[0]]).argmax())]]
            distances = self._distances(units[held], vantage)
            half = len(held) // 2
            split = np.argpartition(distances, half)
            self.order[low:high], distances = held[split], distances[split]
            number = len(self.vantages)
            self.vantages.append(vantage)
            for a, b in ((0, half), (half, len(held))):
                side = distances[a:b]
                open_nodes.append((low + a, low + b, [*tests, (number, float(side.min()), float(side.max()))]))

    @staticmethod
    def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (points @ point), 0))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The least distance that each query (row) can have to a vector of each leaf (column)."""
        out = np.zeros((len(queries), len(self.leaves)))
        if not self.vantages:
            return out
        to_vantage = np.sqrt(np.maximum(2 - 2 * (queries @ np.array(self.vantages).T), 0))
        for k, (_, _, tests) in enumerate(self.leaves):
            for number, least, greatest in tests:
                away = to_vantage[:, number]
                np.maximum(out[:, k], np.maximum(away - greatest, least - away), out=out[:, k])
        return out


class Neighbours:
    """The best candidates found so far for each query: by score, then by id."""

    def __init__(self, n_queries: int, count: int):
        self.count = count
        self.scores, self.ids = np.full((n_queries, count), -np.inf), np.full((n_queries, count), np.iinfo(np.int64).max)

    def reach(self, rows: np.ndarray) -> np.ndarray:
        """How far a better candidate may be away."""
        return np.sqrt(np.maximum(2 - 2 * np.maximum(self.scores[rows, -1], -1), 0))

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes (query, score, id) triples in; ``rows`` names queries and may repeat them."""
        touched = np.unique(rows)
        rows = np.concatenate([np.repeat(touched, self.count), rows])
        scores = np.concatenate([self.scores[touched].reshape(-1), scores])
        ids = np.concatenate([self.ids[touched].reshape(-1), ids])
        best = np.lexsort((ids, -scores, rows))
        rows, scores, ids = rows[best], scores[best], ids[best]
        first = np.searchsorted(rows, touched)[:, None] + np.arange(self.count)
        self.scores[touched], self.ids[touched] = scores[first], ids[first]


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order, and their vectors; of several vectors with one id the least counts."""
    ids = np.asarray(table.column("id")).astype(np.int64)
    vectors = np.array(table.column("vector").to_pylist(), dtype=np.float64).reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], ids))
    ids, first = np.unique(ids[order], return_index=True)
    vectors = vectors[order][first]
    # Powers of two change no cosine and keep squares within range.
    return ids, np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]) if len(ids) else vectors


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int, relaxation: float
) -> Neighbours:
    """The ``count`` nearest of ``vectors`` for each query, without the query's own id."""
    lengths, query_lengths = (np.sqrt((v * v).sum(axis=1)) for v in (vectors, queries))
    tree, query_units = VantagePointTree(vectors / lengths[:, None]), queries / query_lengths[:, None]
    found = Neighbours(len(queries), count)
    bounds = tree.bounds(query_units)
    nearest_first = np.argsort(bounds, axis=1, kind="stable")
    active = np.arange(len(queries))
    for step in range(len(tree.leaves)):
        leaves = nearest_first[active, step]
        open_rows = relaxation * (bounds[active, leaves] - _SLACK) <= found.reach(active)
        active, leaves = active[open_rows], leaves[open_rows]  # later leaves have higher bounds
        for leaf in np.unique(leaves):
            rows, (low, high, _) = active[leaves == leaf], tree.leaves[leaf]
            held = tree.order[low:high]
            rough = query_units[rows] @ tree.units[held].T
            rough[query_ids[rows][:, None] == ids[held]] = -np.inf
            least = np.partition(rough, -count, axis=1)[:, -count] if len(held) > count else np.full(len(rows), -2.0)
            row, column = np.nonzero(rough >= np.maximum(least, np.maximum(found.scores[rows, -1], -2))[:, None] - _SLACK)
            row, at = rows[row], held[column]
            # Summed for each pair in the same order, so that equal vectors get equal scores.
            exact = (queries[row] * vectors[at]).sum(axis=1) / (query_lengths[row] * lengths[at])
            found.add(row, exact, ids[at])
    return found


def _searcher(count: int, relaxation: float):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        (ids, held), (query_ids, asked) = _read(vectors), _read(queries)
        found = search_shard(ids, held, query_ids, asked, count, relaxation) if len(ids) and len(query_ids) else Neighbours(0, count)
        query, place = np.nonzero(found.scores > -np.inf)
        return pa.table(
            {"query_id": query_ids[query], "id": found.ids[query, place], "score": found.scores[query, place]},
            schema=pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]),
        )

    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _part(parts: int, salt: str) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(parts)).cast("int")


def _every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    count: int = 5,
    relaxation: float = RELAXATION,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): the ``count`` nearest rows by cosine for each row with ``is_query``.

    Ranks start at 1, and ties go to the smaller id. A query never finds its own id. Queries with fewer
    candidates get fewer rows. ``relaxation`` 1 gives exact results; higher values skip more and may
    miss neighbours, most of all where vectors form no clusters.

    Vectors that are null, empty or zero, or have null or non-finite components, and rows without an id
    take no part. Vectors of different length aren't compared. Rows that repeat an id count once. Other
    columns are ignored.
    """
    vector = F.col(vector_column)
    rows = vectors.where(F.col(id_column).isNotNull() & usable(vector)).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length"), is_query.alias("asked")
    )
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).first()
    shards, blocks = -(-sizes.n // shard_vectors) or 1, -(-sizes.asked // block_queries) or 1
    held = rows.select("length", _part(shards, "shard").alias("shard"), _every(blocks).alias("block"), "id", "vector")
    asked = rows.where("asked").select("length", _every(shards).alias("shard"), _part(blocks, "block").alias("block"), "id", "vector")
    key = ["length", "shard", "block"]
    found = (
        held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_searcher(count, relaxation), "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one: query_id, rank, vec_id and cosine."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
