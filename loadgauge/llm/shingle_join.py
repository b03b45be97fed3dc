"""Groups of documents whose sets of word n-grams are nearly equal.

The overlaps of all documents are the product of the document by n-gram
incidence matrix with its transpose.  It is worked out in blocks of rows that
can hold similar documents at all; within a block, overlap counts are
accumulated and pairs below the bound that follows from the two sizes are
discarded.

Rows meet in a block when they agree in one of ``BANDS`` keys.  A key combines
the smallest n-gram under several orders of all n-grams, so that two sets agree
in it more often the more equal they are.  The number of orders per key follows
from the threshold: a pair at the threshold has no common block once in a
million times, and more equal pairs are missed less often still.  The number of
keys is the same for short and long texts.

One bit of each of these n-grams makes a sketch of the set.  It rules out rows
that merely share a passage before their sets are moved.

The exact mode leaves nothing to chance.  Two sets that overlap enough have one
of their rarest n-grams in common, so the blocks are those n-grams, and no
sketch is asked.  It counts every n-gram of the corpus and compares more rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgauge.llm.graph import components
from loadgauge.llm.storage import new_folder, stored

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Rows whose sets, and rows whose sketches, are compared with each other in one task.
BLOCK_ROWS, SKETCH_ROWS = 1000, 8000
# Keys of a set, and the share of pairs at the threshold that may agree in none.
BANDS, MISSED = 32, 1e-6

_rng = np.random.default_rng(2024)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_FACTORS = _rng.integers(1, 1 << 32, 4096, dtype=np.uint32) | np.uint32(1)
_BASE = _ODD[0]
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _grown(length: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``length``."""
    if len(_powers[0]) <= length:
        for i, base in enumerate((_BASE, _INVERSE)):
            row = np.full(2 * length + 1, base)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    return _powers


def shingles(text: str | None, n: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams.

    Words are cut at ASCII white space, A-Z in lower case.  Fewer than ``n``
    words make one shorter n-gram, none make an empty set.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace").translate(LOWER), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[raw], [True]])))
    if not len(edges):
        return np.empty(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = _grown(len(raw))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[:len(raw)], dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, _ODD[n])
    for i in range(n):
        grams = grams + words[i:len(words) - n + 1 + i] * _ODD[8 + i]
    grams = np.sort(_mix(grams))
    return grams[np.diff(grams, prepend=~grams[:1]) != 0]


def orders_per_key(percent: int) -> int:
    """How many orders a key may combine to miss a pair at the threshold once in a million times."""
    agree = 1 - MISSED ** (1 / BANDS)
    return max(1, int(math.log(agree) / math.log(percent / 100))) if percent < 100 else 1


def describe_set(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The set's keys and its sketch, 64 bits to a number."""
    each = orders_per_key(percent)
    factors = _FACTORS[:BANDS * each]
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, np.multiply.outer(short[at:at + 1024], factors).min(axis=0), out=least)
    mixed = _mix(least + _ODD[3] * np.arange(1, len(least) + 1, dtype=np.uint64))
    bits = (mixed[:len(mixed) // 64 * 64] & np.uint64(1)).astype(np.uint8)
    return _mix(mixed.reshape(BANDS, each).sum(axis=1, dtype=np.uint64)), np.packbits(bits).view(np.uint64)


def most_different_bits(percent: int) -> int:
    """Differing bits of two sketches that sets at the threshold stay below, five deviations above their mean."""
    bits = BANDS * orders_per_key(percent) // 64 * 64
    share = (1 - percent / 100) / 2
    return math.ceil(bits * share + 5 * math.sqrt(bits * share * (1 - share)))


def _links(ids: np.ndarray, sets: list[np.ndarray], groups: np.ndarray, percent: int,
           pivots: int | None = None) -> list[tuple[int, int]]:
    """Links that join different groups of a block's rows.

    One row after another, the first ``pivots`` or all, is multiplied with the
    later rows not yet known to be in its group.  Rows that a link joins need
    no further comparison, so a block of near copies takes about one product.
    """
    sizes = np.array([len(s) for s in sets])
    places = np.arange(len(sets))
    owner = np.repeat(places, sizes)
    cells, groups, out = np.concatenate(sets), groups.copy(), []
    for row, own in enumerate(sets[:pivots]):
        other = (groups != groups[row]) & (places > row)
        other &= 100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(sizes, sizes[row])
        if not other.any():
            continue
        chosen = other[owner]
        at = np.minimum(np.searchsorted(own, cells[chosen]), len(own) - 1)
        overlap = np.bincount(owner[chosen][own[at] == cells[chosen]], minlength=len(sets))
        near = np.flatnonzero(other & (100 * overlap >= percent * (sizes + sizes[row] - overlap)))
        out += [(int(ids[row]), int(ids[j])) for j in near]
        groups[np.isin(groups, groups[near])] = groups[row]
    return out


def _likely_links(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, groups: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Joins all rows of a block that may have a link to another group.

    Every such row is in one pair at least, and rows that may be linked are
    connected by the pairs; there are fewer pairs than rows.  A link between
    groups has an end outside the largest, so only those rows are tried.
    """
    _, of, members = np.unique(groups, return_inverse=True, return_counts=True)
    # Groups of equal size stay apart, so that the rows left out are one whole group.
    order = np.lexsort((of, members[of]))
    ids, sizes, sketches, groups = ids[order], sizes[order], sketches[order], groups[order]
    label, involved = np.arange(len(ids)), np.zeros(len(ids), bool)
    most = most_different_bits(percent)
    for row in range(len(ids) - members.max()):
        later = slice(row + 1, None)
        near = groups[later] != groups[row]
        near &= 100 * np.minimum(sizes[later], sizes[row]) >= percent * np.maximum(sizes[later], sizes[row])
        near = np.flatnonzero(near) + row + 1
        near = near[np.bitwise_count(sketches[near] ^ sketches[row]).sum(axis=1) <= most]
        if len(near):
            involved[near] = involved[row] = True
            if (label[near] != label[row]).any():
                label[np.isin(label, label[near])] = label[row]
    chosen = np.flatnonzero(involved)
    _, first, of = np.unique(label[chosen], return_index=True, return_inverse=True)
    return [(int(ids[i]), int(ids[j])) for i, j in zip(chosen, chosen[first][of]) if i != j]


def _name(grams: np.ndarray) -> int:
    """A set's own 64-bit id."""
    return int((_mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _rarest(grams: DataFrame, percent: int) -> DataFrame:
    """Of each set in ``grams`` (set_id, block), as many of its rarest n-grams as it needs to meet all sets linked to it."""
    holders = grams.groupBy("block").agg(F.count(F.lit(1)).alias("holders"))
    own = Window.partitionBy("set_id")
    size = F.count(F.lit(1)).over(own)
    return (grams.join(holders, "block")
            .withColumns({"place": F.row_number().over(own.orderBy("holders", "block")), "size": size})
            .where(F.col("place") <= F.col("size") - F.ceil(percent * F.col("size") / 100) + 1).select("set_id", "block"))


def _tiles(rows: DataFrame) -> DataFrame:
    """Deals the rows of each block so that any two of them meet in a tile (top, side) of its ``cuts`` by ``cuts``."""
    return (rows.withColumn("cut", F.pmod(F.xxhash64("set_id"), "cuts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
            .withColumns({"top": F.least("cut", "other"), "side": F.greatest("cut", "other")}).drop("cuts", "cut", "other"))


def near_copies(spark: SparkSession, docs: DataFrame, percent: int = 90, n: int = 3, exact: bool = False) -> DataFrame:
    """The group of near copies of every row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text), ``n_shingles``,
    the size of the text's set of word ``n``-grams, and ``component_id``, the
    smallest ``doc_id`` that links lead to; two documents are linked when the
    Jaccard similarity of their sets is at least ``percent`` %.  Null texts
    and texts without words are linked with nothing and keep their own id.  A
    null ``doc_id`` is no candidate for the smallest.  Repeated rows stay
    repeated.

    Equal sets are merged first.  Each block's rows are then compared with
    one of them, in pieces spread over tasks.  Where that leaves a block in
    several groups, sketches tell which rows may still have links between
    groups, and those are compared with each other, again in pieces.  With
    ``exact``, blocks hold every link and all rows of such blocks are compared.
    """
    folder = new_folder(spark, "near-copies")
    texts = docs.select(F.col("doc_id").cast("string"), "text", F.xxhash64("text").alias("text_hash"))
    row_key = F.xxhash64("text_hash", F.col("doc_id").cast("string"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, n) for text in batch.text]
            about = [describe_set(g, percent) if len(g) else (None, None) for g in found]
            yield pd.DataFrame({
                "doc_id": batch.doc_id, "text_hash": batch.text_hash, "n_shingles": [len(g) for g in found],
                "set_id": [_name(g) if len(g) else 0 for g in found],
                "keys": [None if k is None else k.view(np.int64) for k, _ in about],
                "sketch": [None if s is None else s.view(np.int64) for _, s in about]})

    described = stored(texts.mapInPandas(
        describe, "doc_id string, text_hash long, n_shingles long, set_id long, keys array<long>, sketch array<long>")
        .withColumn("doc_id", F.col("doc_id").cast("long")), folder, "described")
    sets = stored(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys"),
        F.first("sketch").alias("sketch"), F.min(row_key).alias("row_key")), folder, "distinct")

    def ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grams in (shingles(text, n) for text in batch.text):
                yield pd.DataFrame({"set_id": _name(grams), "block": grams.view(np.int64)})

    # The rows of each block that has more than one, and one of them as its pivot.
    # Both uses of the cells read the same columns, so that they are shuffled once.
    if exact:
        one_each = texts.withColumn("row_key", row_key).join(sets.select("row_key"), "row_key", "left_semi").select("text")
        keys = _rarest(stored(one_each.mapInPandas(ngrams, "set_id long, block long").distinct(), folder, "ngrams"), percent)
    else:
        keys = sets.select("set_id", F.explode("keys").alias("block"))
    cells = keys.repartition("block")
    pivots = (cells.groupBy("block").agg(F.min("set_id").alias("pivot"), F.count(F.lit(1)).alias("rows"))
              .where("rows > 1").select("block", "pivot"))
    blocks = stored(cells.join(pivots, "block"), folder, "blocks")
    sketches = sets.select("set_id", "size", "sketch")

    # Rows that may be linked to the pivot of a block; sketches rule out most others.
    words = BANDS * orders_per_key(percent) // 64
    differing = sum((F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("pivot_sketch", F.lit(i)))) for i in range(words)),
                    F.lit(0))
    most = 64 * words if exact else most_different_bits(percent)
    pairs = stored(blocks.where("set_id <> pivot").select("pivot", "set_id").distinct().join(sketches, "set_id")
                   .join(sketches.toDF("pivot", "pivot_size", "pivot_sketch"), "pivot")
                   .where(100 * F.least("size", "pivot_size") >= percent * F.greatest("size", "pivot_size"))
                   .where(differing <= most).select("pivot", "set_id"), folder, "pairs")

    def incidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {_name(g): g.tobytes() for g in (shingles(text, n) for text in batch.text.drop_duplicates())}
            yield pd.DataFrame({"set_id": list(found), "grams": list(found.values())}).astype({"set_id": "int64"})

    def incidence_of(wanted: DataFrame, name: str) -> DataFrame:
        """The sets named by ``wanted``, built from one row of each; only repeated rows may repeat a set.

        The list of rows is written first: while it is small, the planner
        sends it to the texts instead of shuffling them.
        """
        chosen = stored(sets.join(wanted.distinct(), "set_id", "left_semi").select("row_key"), folder, f"{name}-keys")
        return stored(texts.withColumn("row_key", row_key).join(chosen, "row_key", "left_semi").select("text")
                      .mapInPandas(incidence, "set_id long, grams binary"), folder, name)

    def compare(pivots: int | None):
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            batch = batch.drop_duplicates("set_id").sort_values(["first", "set_id"], ascending=False)
            found = _links(batch.set_id.to_numpy(), [np.frombuffer(g, np.uint64) for g in batch.grams],
                           batch.group.to_numpy(), percent, pivots)
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        return run

    # One row of each block against the others; every piece has a copy of that row.
    rows = incidence_of(pairs.select("set_id").union(pairs.select("pivot")), "rows")
    pieces = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("pieces"))
    dealt = (pairs.join(pieces, "pivot").select("pivot", "set_id", F.pmod(F.xxhash64("set_id"), "pieces").alias("piece"))
             .union(pieces.select("pivot", F.col("pivot").alias("set_id"),
                                  F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))))
    star = stored(dealt.join(rows, "set_id").withColumns({"first": F.col("pivot") == F.col("set_id"),
                                                          "group": F.col("set_id")})
                  .groupBy("pivot", "piece").applyInPandas(compare(1), "a long, b long"), folder, "star")
    # A row linked to several pivots stays linked to the smallest, and that one to the others; most of these links repeat.
    smallest_pivot = F.min("a").over(Window.partitionBy("b"))
    star = stored(star.withColumn("to", smallest_pivot).select(
        F.col("to").alias("a"), F.when(F.col("a") == F.col("to"), F.col("b")).otherwise(F.col("a")).alias("b")).distinct(),
        folder, "star-links")
    groups = components(star, folder, "star-groups")

    # Rows of blocks in several groups that may be linked across groups.
    grouped = stored(blocks.join(groups, F.col("set_id") == F.col("node"), "left")
                     .select("block", "set_id", F.coalesce("component", "set_id").alias("group")), folder, "grouped")
    unsettled = (grouped.groupBy("block").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                              F.ceil(F.count(F.lit(1)) / SKETCH_ROWS).alias("cuts"))
                 .where("low <> high").select("block", "cuts"))

    # Tiles hold few bytes but take long, so their partitions are not merged by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sift(batch: pd.DataFrame) -> pd.DataFrame:
        found = _likely_links(batch.set_id.to_numpy(), batch["size"].to_numpy(),
                              np.array(batch.sketch.tolist(), dtype=np.int64).view(np.uint64), batch.group.to_numpy(), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    if exact:
        clusters = stored(grouped.join(unsettled, "block").select("set_id", "block"), folder, "clusters")
    else:
        likely = stored(_tiles(grouped.join(unsettled, "block")).join(sketches, "set_id")
                        .repartition(tasks, "block", "top", "side").groupBy("block", "top", "side")
                        .applyInPandas(sift, "a long, b long"), folder, "likely")
        clusters = components(likely, folder, "clusters").withColumnsRenamed({"node": "set_id", "component": "block"})
    cuts = clusters.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("cuts"))
    tiles = _tiles(clusters.join(groups, F.col("set_id") == F.col("node"), "left").join(cuts, "block")
                   .select("set_id", F.coalesce("component", "set_id").alias("group"), "block", "cuts"))
    rest = stored(tiles.withColumn("first", F.lit(False)).join(incidence_of(clusters.select("set_id"), "cluster-rows"), "set_id")
                  .repartition(tasks, "block", "top", "side").groupBy("block", "top", "side").applyInPandas(compare(None), "a long, b long"), folder, "rest")
    found = components(star.union(rest), folder, "groups")

    of_set = stored(sets.select("set_id", "doc_id").join(found, F.col("set_id") == F.col("node"), "left")
                    .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")), folder, "sets")
    smallest = of_set.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = of_set.join(smallest, "component").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
