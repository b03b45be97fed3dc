"""Exact search for the largest inner products, by buckets of similar length.

An inner product is the cosine times both lengths.  Vectors are therefore
grouped by length and searched from the longest bucket on.  A query's score to
beat, divided by its own and the bucket's length, is the cosine that a vector
of this bucket must reach.  Above 1 the bucket is skipped.  A high cosine
leaves a narrow range for each coordinate, and the ranges of the query's
largest ones sift the bucket; under a low one only vectors that are too short
are left out.  All that remain are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgauge.llm.storage import new_folder, stored

SCALE = 1024
# Lengths in a class differ by at most this factor.
CLASS_RATIO = 0.9
# Most and fewest vectors that one task holds, and those of a bucket within it.
TILE_BYTES, LEAST_TILE_ROWS, BUCKET_ROWS = 32 << 20, 4096, 2048
QUERIES_AT_ONCE = 256
# Local cosine from which coordinates sift a bucket, and how many of them.
COORDINATE_COSINE, COORDINATES = 0.8, 4
# Sums below this are exact in doubles, in any order.
EXACT = 2.0 ** 53
LEAST, MOST = -2 ** 63, 2 ** 63 - 1


def scaled(vector, scale: int) -> np.ndarray | None:
    """Whole-number components as doubles; None if one is missing or not finite."""
    if vector is None:
        return None
    values = np.floor(np.asarray(vector, dtype=np.float64) * scale)
    return values if np.isfinite(values).all() else None


def matrix(rows) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    rows = [np.frombuffer(r, np.float64) for r in rows]
    width = max(map(len, rows), default=0)
    if all(len(r) == width for r in rows):
        return np.array(rows).reshape(len(rows), width)
    return np.array([np.pad(r, (0, width - len(r))) for r in rows])


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows as 64-bit integers, held at the limits of these."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    reach = (np.abs(left).max(initial=0) * np.abs(right).max(initial=0)) * max(1, width)
    if reach < EXACT:
        return (left @ right.T).astype(np.int64)
    whole = [[[int(v) for v in row] for row in side] for side in (left, right)]
    return np.array([[min(MOST, max(LEAST, sum(map(int.__mul__, a, b)))) for b in whole[1]] for a in whole[0]],
                    np.int64).reshape(len(left), len(right))


class Best:
    """The ``k`` best candidates so far of each query of a block."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = self.vector = self.score = np.zeros(0, np.int64)
        self.floor = np.full(queries, LEAST, np.int64)

    def add(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        query, vector, score = (np.concatenate(p) for p in (
            (self.query, query), (self.vector, vector), (self.score, score)))
        # ``~score`` falls as the score grows and cannot overflow.
        order = np.lexsort((vector, ~score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        self.query, self.vector, self.score = (p[rank < self.k] for p in (query, vector, score))


def sift(direction: np.ndarray, bucket: np.ndarray, cosine: float) -> np.ndarray:
    """Rows of unit vectors in ``bucket`` that can reach ``cosine``, by the query's largest coordinates.

    If ``a @ b >= t`` for unit vectors, each coordinate of b lies within
    ``t * a_i`` plus or minus ``sqrt((1 - t * t) * (1 - a_i * a_i))``.
    """
    rows = np.arange(len(bucket))
    for i in np.argsort(-np.abs(direction))[:COORDINATES]:
        middle = cosine * direction[i]
        slack = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - direction[i] ** 2))) + 1e-9
        rows = rows[np.abs(bucket[rows, i] - middle) <= slack]
    return rows


class Tile:
    """Candidates held by one task, in buckets from the longest vectors on."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self.units = self.vectors / np.where(self.length > 0, self.length, 1)[:, None]

    def search(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> Best:
        """Up to ``k`` candidates of each query that reach its floor, all that can be among its best."""
        best = Best(len(ids), k)
        best.floor = floors.copy()
        width = max(queries.shape[1], self.vectors.shape[1])
        queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
        own = np.sqrt((queries ** 2).sum(axis=1))
        for at in range(0, len(self.ids), BUCKET_ROWS):
            part = slice(at, at + BUCKET_ROWS)
            length = self.length[part]
            # A little less than exact, so that rounding leaves no vector out.
            floor = np.where(best.floor > 0, best.floor * (1 - 1e-9), best.floor)
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = np.where(floor > 0, floor / (own * length[0]), -1.0)
            live = np.flatnonzero(cosine <= 1)
            narrow = cosine[live] >= COORDINATE_COSINE
            for q in live[narrow]:
                rows = sift(queries[q] / own[q], self.units[part], cosine[q])
                self._verify(best, ids, queries, np.array([q]), at + rows)
            wide = live[~narrow]
            if len(wide):
                # The bucket is sorted by length: those that are long enough stand first.
                shortest = np.where(floor[wide] > 0, floor[wide] / np.where(own[wide] > 0, own[wide], 1), 0).min()
                enough = int(np.searchsorted(-length, -shortest, side="right"))
                self._verify(best, ids, queries, wide, np.arange(at, at + enough))
        return best

    def _verify(self, best: Best, ids: np.ndarray, queries: np.ndarray, some: np.ndarray, rows: np.ndarray) -> None:
        if not len(rows):
            return
        score = products(queries[some], self.vectors[rows])
        good = (score >= best.floor[some][:, None]) & (ids[some][:, None] != self.ids[rows])
        q, r = np.nonzero(good)
        if len(q):
            best.add(some[q], self.ids[rows[r]], score[q, r])


def search_tiles(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Search rows sorted by tile, with a tile's candidates before its queries."""
    name, held, tile = None, [], None
    for batch in batches:
        for (key, asks), rows in batch.groupby(["tile", "asks"], sort=True):
            if key != name:
                name, held, tile = key, [], None
            if not asks:
                held.append((rows.vec_id.to_numpy(), matrix(rows.vector)))
                continue
            if tile is None:
                width = max((v.shape[1] for _, v in held), default=0)
                tile = Tile(np.concatenate([i for i, _ in held]),
                            np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in held]))
                held = []
            for at in range(0, len(rows), QUERIES_AT_ONCE):
                some = rows.iloc[at:at + QUERIES_AT_ONCE]
                found = tile.search(some.vec_id.to_numpy(), matrix(some.vector), some.floor.to_numpy(), k)
                yield pd.DataFrame({"query_id": some.vec_id.to_numpy()[found.query], "vec_id": found.vector, "score": found.score})


def largest_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE,
                     least_rows: int = LEAST_TILE_ROWS) -> DataFrame:
    """For each of ``queries`` its ``k`` vectors with the largest inner products.

    Both tables hold ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; equal scores rank by ``vec_id``.  Results are exact.

    Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part.  A vector that is shorter than another counts as
    filled up with zeros.  A query never meets rows with its own id.  Repeated
    candidates each take a rank; of a repeated query, the row with the smallest
    vector is answered.  Scores beyond 64 bits are held at their limits.

    Every query first meets a fixed number of the longest vectors; the lowest
    of its ``k`` best there is its score to beat.  It is then sent to those
    tiles that hold long enough vectors, and tiles are searched independently.
    """
    folder = new_folder(spark, "products")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [scaled(v, scale) for v in batch.embedding]
            yield pd.DataFrame({
                "vec_id": batch.vec_id, "vector": [None if r is None else r.tobytes() for r in rows],
                "length": [0.0 if r is None else float(np.sqrt(r @ r)) for r in rows]})

    def described(table: DataFrame) -> DataFrame:
        rows = table.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
        step = -np.log(CLASS_RATIO)
        return rows.mapInPandas(describe, "vec_id long, vector binary, length double").where("vector is not null").withColumn(
            "class", F.when(F.col("length") > 0, F.floor(F.log("length") / step)).otherwise(-1).cast("long"))

    candidates = stored(described(vectors), folder, "candidates")
    asked = described(queries).groupBy("vec_id").agg(F.min(F.struct("vector", "length")).alias("row")).select("vec_id", "row.*")
    # Lengths are doubles, so there are at most some thousand classes.
    classes = candidates.groupBy("class").agg(F.count(F.lit(1)).alias("rows"), F.max("length").alias("longest"),
                                              F.max(F.length("vector")).alias("bytes")).collect()
    if not classes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = max(1, min(TILE_BYTES // max(8, *(c.bytes for c in classes)), max(least_rows, sum(c.rows for c in classes) // 32)))
    tiles = {c["class"]: -(-c.rows // size) for c in classes}
    longest = candidates.orderBy(F.desc("length"), "vec_id").limit(BUCKET_ROWS).select("vec_id", "vector").toPandas()

    def first_floors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile = Tile(longest.vec_id.to_numpy(), matrix(longest.vector))
        for batch in batches:
            for at in range(0, len(batch), QUERIES_AT_ONCE):
                some = batch.iloc[at:at + QUERIES_AT_ONCE]
                floor = tile.search(some.vec_id.to_numpy(), matrix(some.vector), np.full(len(some), LEAST, np.int64), k).floor
                reach = [[c["class"] for c in classes if f <= 0 or f * (1 - 1e-9) <= own * c.longest]
                         for f, own in zip(floor.tolist(), some.length)]
                yield pd.DataFrame({"vec_id": some.vec_id, "vector": some.vector, "floor": floor, "class": reach})

    counts = F.create_map(*[F.lit(v) for pair in tiles.items() for v in pair])
    name = lambda number: F.concat_ws("-", "class", number).alias("tile")
    sent = (asked.mapInPandas(first_floors, "vec_id long, vector binary, floor long, class array<long>")
            .withColumn("class", F.explode("class"))
            .withColumn("number", F.explode(F.sequence(F.lit(0), counts[F.col("class")] - 1)))
            .select(name("number"), F.lit(True).alias("asks"), "vec_id", "vector", "floor"))
    dealt = candidates.select(name(F.pmod(F.xxhash64("vec_id", "vector"), counts[F.col("class")])),
                              F.lit(False).alias("asks"), "vec_id", "vector", F.lit(0).cast("long").alias("floor"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(tiles.values()))
    found = dealt.union(sent).repartition(parts, "tile").sortWithinPartitions("tile", "asks").mapInPandas(
        lambda batches: search_tiles(batches, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
