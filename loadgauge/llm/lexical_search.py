"""Ranked full-text search with range-maximum tables over posting lists.

Documents are searched in shards.  Within a shard each term has a list of the
documents that hold it, with the term's impact on their scores, and a sparse
table that gives the largest impact in any stretch of the list.  For an item,
the sum of its terms' largest impacts bounds the scores of an interval of
documents.  The search takes the intervals with the highest bounds first,
scores the document of the largest impact in each, and splits the interval
there, until no bound reaches the lowest score of the best documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgauge.llm.storage import new_folder, stored

# Lower-cases ASCII letters and turns all other ASCII characters but digits into blanks.
TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
# Bounds of what a task holds: documents of a shard and their postings, and terms of the items searched at once.
SHARD_DOCUMENTS, SHARD_POSTINGS, TERMS_AT_ONCE = 8192, 1_000_000, 2_000_000
INTERVALS_AT_ONCE = 64


def terms(text: bytes) -> list[bytes]:
    """Words of letters, digits and all characters beyond ASCII of a UTF-8 text."""
    return text.translate(TERM_BYTES).split()


class Shard:
    """Posting lists of some documents, one after another, under a common sparse table."""

    def __init__(self, ids: np.ndarray, term: np.ndarray, document: np.ndarray, impact: np.ndarray):
        """``ids`` ascending; ``document`` holds places in ``ids``."""
        order = np.lexsort((document, term))
        self.ids, self.size = ids, max(1, len(ids))
        # A posting's key orders by term, then document; the last one belongs to no term.
        self.keys = np.append(term[order].astype(np.int64) * self.size + document[order], np.iinfo(np.int64).max)
        self.impacts = np.append(impact[order], 0)
        levels, reach = [np.arange(len(self.keys), dtype=np.int32)], 1
        while 2 * reach <= np.bincount(term, minlength=1).max():
            low = levels[-1]
            high = np.append(low[reach:], np.repeat(low[-1:], reach))
            levels.append(np.where(self.impacts[high] > self.impacts[low], high, low))
            reach *= 2
        self.levels = np.array(levels)

    def largest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and impact of the largest posting in each stretch; 0 for an empty one."""
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        first, second = self.levels[level, start], self.levels[level, np.maximum(end - (1 << level), 0)]
        place = np.where(self.impacts[second] > self.impacts[first], second, first)
        return place, np.where(end > start, self.impacts[place], 0)

    def search(self, wanted: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that reach ``floor``, with all of the ``k`` best."""
        base = wanted.astype(np.int64) * self.size
        start, end = (np.searchsorted(self.keys, edge)[None] for edge in (base, base + self.size))
        scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        bound = top = None
        while True:
            if bound is None:
                place, most = self.largest(start, end)
                bound, top = most.sum(axis=1), place[np.arange(len(place)), most.argmax(axis=1)]
            live = np.flatnonzero(bound >= max(floor, 1))
            if not len(live):
                return scores, self.ids[found]
            live = live[np.argsort(-bound[live], kind="stable")]
            now, later = live[:INTERVALS_AT_ONCE], live[INTERVALS_AT_ONCE:]
            document = self.keys[top[now]] % self.size
            place = np.searchsorted(self.keys, base + document[:, None])
            holds = self.keys[place] == base + document[:, None]
            scores = np.append(scores, np.where(holds, self.impacts[place], 0).sum(axis=1))
            found = np.append(found, document)
            if len(scores) > k:
                floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
                scores, found = scores[scores >= floor], found[scores >= floor]
            # Both sides of each document that was scored.
            left, right = np.concatenate([start[now], place + holds]), np.concatenate([place, end[now]])
            spot, most = self.largest(left, right)
            start, end = np.concatenate([start[later], left]), np.concatenate([end[later], right])
            bound = np.concatenate([bound[later], most.sum(axis=1)])
            top = np.concatenate([top[later], spot[np.arange(len(spot)), most.argmax(axis=1)]])


def _index(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length of each document and how often it holds each numbered term."""
    for batch in batches:
        lengths, ends, found, counts = [], [0], [], []
        for text in batch.column("text").to_pylist():
            words = terms(text)
            lengths.append(len(words))
            for word, count in Counter(words).items():
                if word in numbers:
                    found.append(numbers[word])
                    counts.append(count)
            ends.append(len(found))
        offsets = pa.array(ends, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], names=["doc_id", "length", "terms", "counts"])


def _shards(batches: Iterator[pa.RecordBatch], weight: np.ndarray, documents: int, words: int) -> Iterator[Shard]:
    held, rows, postings = [], 0, 0

    def build() -> Shard:
        table = pa.Table.from_batches(held).combine_chunks().sort_by("doc_id")
        ids, length = (table.column(c).to_numpy() for c in ("doc_id", "length"))
        term, count = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        place = np.repeat(np.arange(len(ids)), table.column("terms").combine_chunks().value_lengths().to_numpy())
        norm = 50 + (50 * length * documents) // words
        return Shard(ids, term, place, weight[term] * ((1_000_000_000 * count) // (1000 * count + 20 * norm[place])))

    for batch in batches:
        for at in range(0, batch.num_rows, SHARD_DOCUMENTS // 8):
            part = batch.slice(at, SHARD_DOCUMENTS // 8)
            held.append(part)
            rows += part.num_rows
            postings += len(part.column("terms").flatten())
            if rows >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                yield build()
                held, rows, postings = [], 0, 0
    if held:
        yield build()


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each of ``items`` (item_id, text) best.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores rank by ``doc_id``.  A score sums, over the item's distinct terms,
    a weight that falls with the number of documents holding the term, times a
    share that grows with the term's occurrences and falls with the document's
    length, all in whole numbers.  Results are exact.

    A null text has no terms; such items and items that match nothing have no
    rows.  Documents without an id count in the statistics but are not ranked.
    Repeated documents each take a rank.  Rows of one ``item_id`` are one item.

    Documents are read once for each two million terms of items, which is
    nearly always once, and never shuffled.
    """
    folder = new_folder(spark, "search")

    def item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"item": batch["item"], "term": [sorted(set(terms(t))) for t in batch.text]}).explode("term")

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    asked = stored(items.select(F.struct(F.col("item_id")).alias("item"), text).select(F.to_json("item").alias("item"), text)
                   .mapInPandas(item_terms, "item string, term binary").where("term is not null").distinct(), folder, "items")
    blocks = max(1, -(-asked.count() // TERMS_AT_ONCE))
    corpus = docs.select(F.col("doc_id").cast("long"), text)
    parts = [_search(spark, corpus, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), k, folder, block)
             for block in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    item_id = F.from_json("item", items.select("item_id").schema)["item_id"].alias("item_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(item_id, "rank", "doc_id", "score")


def _search(spark: SparkSession, corpus: DataFrame, asked: DataFrame, k: int, folder: str, block: int) -> DataFrame:
    """Candidates for the ``k`` best documents of a block of items, at most ``k`` from each task."""
    rows = asked.toPandas()
    names, wanted = sorted(rows["item"].unique()), sorted(rows.term.unique())
    numbers = spark.sparkContext.broadcast({bytes(t): n for n, t in enumerate(wanted)})
    index = stored(corpus.mapInArrow(lambda batches: _index(batches, numbers.value),
                                     "doc_id long, length long, terms array<int>, counts array<long>").where("length > 0"),
                   folder, f"index-{block}")
    documents, words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(1))).first()
    holders = np.zeros(len(wanted), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row.term] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    of_item = [np.array(v) for _, v in sorted(
        rows.assign(number=[numbers.value[bytes(t)] for t in rows.term]).groupby("item").number.apply(list).items())]
    plan = spark.sparkContext.broadcast((weight, names, of_item))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, names, of_item = plan.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in names]
        for shard in _shards(batches, weight, documents, words):
            for i, wanted in enumerate(of_item):
                scores, ids = best[i]
                more, places = shard.search(wanted, k, int(scores[-1]) if len(scores) == k else 0)
                scores, ids = np.append(scores, more), np.append(ids, places)
                first = np.lexsort((ids, -scores))[:k]
                best[i] = scores[first], ids[first]
        for name, (scores, ids) in zip(names, best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(ids), pa.string()), pa.array(ids), pa.array(scores)],
                                                 names=["item", "doc_id", "score"])

    return index.where("doc_id is not null").mapInArrow(search, "item string, doc_id long, score long")
