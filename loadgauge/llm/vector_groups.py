"""Groups of vectors whose cosine similarity reaches a threshold.

Spherical k-means sorts the vectors of each label into cells of similar
directions.  A vector is compared, as products of blocks, with its own cell
and with every other cell that can hold a vector linked to it, so no link is
lost.  The more the vectors cluster, the fewer cells that are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgauge.llm.graph import components
from loadgauge.llm.storage import new_folder, stored

# Vectors per cell on average; labels with fewer have one cell.
CELL_ROWS = 2000
# Bounds of what is fitted on the driver and sent to every task.
MAX_CENTRES, SAMPLE_PER_CENTRE = 100_000, 30
BLOCK_ROWS = 1000
# Products of vectors and centres held at once.
PRODUCTS_AT_ONCE = 4_000_000


def _unit(vector) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction."""
    if vector is None:
        return None
    values = np.asarray(vector, dtype=np.float64)
    if not len(values) or not np.isfinite(values).all() or not values.any():
        return None
    values = values / np.abs(values).max()
    return values / np.sqrt(values @ values)


def fit_centres(rows: np.ndarray, count: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """Spherical k-means: unit centres of ``count`` cells over unit ``rows``."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(rounds):
        own = np.concatenate([(rows[i:i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(rows), 4096)])
        order = np.argsort(own, kind="stable")
        used, starts = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(rows[order], starts, axis=0)
        length = np.sqrt((sums ** 2).sum(axis=1))
        centres[used[length > 0]] = sums[length > 0] / length[length > 0, None]
    return centres


def place(units: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each vector's own cell, and the other cells with which it is compared.

    A vector y lies in cell c only if ``y @ c >= y @ o`` for the own cell o of
    x.  Within the angle of ``threshold`` around x there is such a y only if
    ``x @ (o - c) <= |o - c| * sin(angle)``.  Each two cells meet in one of
    them, by turns the lower and the higher, so that no pair is met twice.
    """
    reach = np.sqrt(max(0.0, 1 - threshold ** 2)) if threshold > 0 else 2.0
    number = np.arange(len(centres))
    own, visits = [], []
    step = max(1, PRODUCTS_AT_ONCE // len(centres))
    for at in range(0, len(units), step):
        near = units[at:at + step] @ centres.T
        first = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * (centres[first] @ centres.T)))
        mine = first[:, None]
        here = np.where((mine + number) % 2 == 0, number < mine, number > mine)
        here &= near[np.arange(len(near)), first][:, None] - near <= apart * reach + 1e-6
        own.append(first)
        visits += [np.flatnonzero(row) for row in here]
    return np.concatenate(own), visits


def _compare(block: pd.DataFrame, threshold: float) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Link counts of a block's rows, and links that span its groups."""
    block = block.sort_values("class_id")
    left, right = block[block.cut == block.top], block[block.cut == block.side]
    a, b = (np.frombuffer(b"".join(s.unit), np.float64).reshape(len(s), -1) for s in (left, right))
    near = a @ b.T >= threshold
    same = block.top.iloc[0] == block.side.iloc[0]
    if same:
        np.fill_diagonal(near, False)
    counts = [pd.DataFrame({"class_id": left.class_id, "links": near @ right.copies.to_numpy()})]
    if not same:
        counts.append(pd.DataFrame({"class_id": right.class_id, "links": near.T @ left.copies.to_numpy()}))
    # Spread the smallest id along the links until nothing changes.
    top = np.iinfo(np.int64).max
    rows, columns = left.class_id.to_numpy().copy(), right.class_id.to_numpy().copy()
    while True:
        new_rows = np.minimum(rows, np.where(near, columns[None, :], top).min(axis=1, initial=top))
        new_columns = np.minimum(columns, np.where(near, new_rows[:, None], top).min(axis=0, initial=top))
        if (new_rows == rows).all() and (new_columns == columns).all():
            break
        rows, columns = new_rows, new_columns
    links = pd.DataFrame({"a": np.concatenate([left.class_id, right.class_id]), "b": np.concatenate([rows, columns])})
    return pd.concat(counts), links[links.a != links.b].drop_duplicates()


def group_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.93, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Groups of ``vectors`` (vec_id, embedding, label) with cosines of at least ``threshold``.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` that links lead to) and
    ``kept`` (whether the row represents its group).  Only vectors with equal
    labels are compared.  Null labels, and vectors that are null, empty, zero
    or hold null or non-finite components, link with nothing, nor do vectors
    of different lengths.  Repeated rows count as vectors of their own.

    Equal vectors are merged first.  Links are exact for any number of cells.
    """
    folder = new_folder(spark, "vectors")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [None if label is None else _unit(v) for v, label in zip(batch.embedding, batch.label)]
            names = [None if u is None else hashlib.blake2b(f"{label}|".encode() + u.tobytes(), digest_size=8).digest()
                     for u, label in zip(units, batch.label)]
            yield pd.DataFrame({
                "vec_id": batch.vec_id, "class_id": [0 if n is None else int.from_bytes(n, "big", signed=True) for n in names],
                "space": [None if u is None else f"{len(u)}|{label}" for u, label in zip(units, batch.label)],
                "unit": [None if u is None else u.tobytes() for u in units]})

    described = stored(vectors.select(F.col("vec_id").cast("string"), "embedding", F.col("label").cast("string")).mapInPandas(
        describe, "vec_id string, class_id long, space string, unit binary")
        .withColumn("vec_id", F.col("vec_id").cast("long")), folder, "described")
    classes = stored(described.where("space is not null").groupBy("class_id").agg(
        F.first("space").alias("space"), F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies"),
        F.min("vec_id").alias("vec_id")), folder, "classes")

    total = classes.count()
    sizes = {r.space: r["count"] for r in classes.groupBy("space").count().where(F.col("count") > cell_rows).collect()}
    wanted = {s: max(1, min(-(-n // cell_rows), MAX_CENTRES * n // total)) for s, n in sizes.items()}
    shares = {s: min(1.0, SAMPLE_PER_CENTRE * wanted[s] / n) for s, n in sizes.items() if wanted[s] > 1}
    sample: dict[str, list] = {}
    for row in classes.select("space", "unit").sampleBy("space", shares, 1).toLocalIterator() if shares else ():
        sample.setdefault(row.space, []).append(np.frombuffer(row.unit, np.float64))
    centres = spark.sparkContext.broadcast({s: fit_centres(np.array(rows), wanted[s]) for s, rows in sample.items()})

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                own, visits = np.zeros(len(rows), np.int64), [[]] * len(rows)
                if space in centres.value:
                    units = np.frombuffer(b"".join(rows.unit), np.float64).reshape(len(rows), -1)
                    own, visits = place(units, centres.value[space], threshold)
                yield rows.assign(own=own, visits=visits)

    placed = stored(classes.select("class_id", "space", "unit", "copies").mapInPandas(
        assign, "class_id long, space string, unit binary, copies long, own long, visits array<long>"), folder, "placed")
    dealt = placed.withColumn("cell", F.explode(F.concat(F.array("own"), "visits"))).withColumn(
        "home", F.col("cell") == F.col("own")).drop("own", "visits")
    blocks = lambda rows: F.ceil(F.count_if(rows) / BLOCK_ROWS)
    cuts = dealt.groupBy("space", "cell").agg(
        blocks(F.col("home")).alias("homes"), blocks(~F.col("home")).alias("guests")).where("homes > 0")
    # Blocks of a cell's own vectors come first and meet all blocks; those of guests meet only them.
    tiles = (dealt.join(cuts, ["space", "cell"])
             .withColumn("cut", F.when(F.col("home"), F.pmod(F.xxhash64("class_id"), "homes"))
                         .otherwise(F.col("homes") + F.pmod(F.xxhash64("class_id"), "guests")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1 + F.when(
                 F.col("home"), F.col("guests")).otherwise(0))))
             .withColumns({"top": F.least("cut", "other"), "side": F.greatest("cut", "other")}).drop("homes", "guests", "home", "other"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        counts, links = _compare(block, threshold)
        # Nullable integers first: ids of 64 bits would not survive as floats.
        return pd.concat([counts[counts.links > 0].astype("Int64"), links.astype("Int64")])

    found = stored(tiles.groupBy("space", "cell", "top", "side").applyInPandas(
        compare, "class_id long, links long, a long, b long"), folder, "found")
    groups = components(found.where("a is not null").select("a", "b"), folder)
    counts = found.where("class_id is not null").groupBy("class_id").agg(F.sum("links").alias("links"))
    linked = (classes.select("class_id", "copies", "vec_id").join(counts, "class_id", "left")
              .join(groups, F.col("class_id") == F.col("node"), "left")
              .select("class_id", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "class_id").alias("component")))
    smallest = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    of_class = linked.join(smallest, "component").select("class_id", "n_links", "component_id")
    result = described.where("space is not null").select("vec_id", "class_id").join(of_class, "class_id").select(
        "vec_id", "n_links", "component_id").union(described.where("space is null").select(
            "vec_id", F.lit(0).cast("long"), "vec_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
