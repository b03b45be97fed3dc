"""Finds passages of benchmark items in documents.

All ten-word windows of all items form one Aho-Corasick automaton, so a text
is scanned once however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Windows per automaton, about 1 GB at ten words each; more are scanned for in turn.
MAX_WINDOWS = 1_000_000
# Bytes of UTF-8 text: A-Z to lower case, ASCII other than letters and digits to blanks.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def fold(text: str | None) -> list[str]:
    """Normalised words, one character per byte, so that slices stay cheap."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).decode("latin-1").split(" ")


def words(text: str | None) -> list[str]:
    return [w for w in fold(text) if w]


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of ``items`` (item_id, text), each with its item ids.

    An item of fewer than ``size`` words is one window, one without words
    none.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.item_id, batch.text):
                own = words(text)
                rows += [(" ".join(own[i:i + size]), item) for i in range(max(1, len(own) - size + 1)) if own]
            yield pd.DataFrame(rows, columns=["passage", "item"])

    return (items.select(F.col("item_id").cast("string").alias("item_id"), "text")
            .mapInPandas(cut, "passage string, item string")
            .groupBy("passage").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _automaton(found: list) -> object:
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for passage, items in found:
        automaton.add_word(f" {passage} ", (passage.count(" ") + 1, len(passage) + 2, tuple(items)))
    automaton.make_automaton()
    return automaton


def _scan(text: str | None, automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged hit ranges of word numbers, and the items found."""
    own = words(text)
    line = f" {' '.join(own)} "
    spans, items, seen, at = [], set(), 0, 0
    for end, (count, length, ids) in automaton.iter(line):
        # Blanks before the passage's last word tell that word's number.
        seen += line.count(" ", at, end)
        at = end
        spans.append((seen - count, seen))
        items.update(ids)
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return len(own), merged, items


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                  max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages in its text.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (sorted ids of the items with such windows) and ``passages``,
    the hit stretches as character offsets ``start`` and ``end`` of the
    original text.  Columns of ``docs`` with these names are replaced.  Words
    are runs of letters, digits and all non-ASCII characters, A-Z in lower
    case.  Null and empty texts have no words.  An item whose id is null
    counts for ``n_hit`` but is not listed.

    Up to ``max_windows`` windows are sent to every task as one automaton; a
    larger benchmark is scanned for in several such parts.
    """
    found = windows(benchmark, size)
    added = ("n_words", "n_hit", "items", "passages")
    kept = [c for c in docs.columns if c.lower() not in added]
    total = found.count()
    parts = max(1, -(-total // max_windows))
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast([(r.passage, r["items"]) for r in found.where(
        F.pmod(F.xxhash64("passage"), F.lit(parts)) == part).toLocalIterator()]) for part in range(parts)]

    @F.pandas_udf("n_words long, n_hit long, items array<string>, passages array<struct<start:long,end:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept_automaton = _automaton(shared[0].value) if parts == 1 else None
        for texts in batches:
            result = [[0, [], set()] for _ in texts]
            for part in shared:
                automaton = kept_automaton or _automaton(part.value)
                for row, text in zip(result, texts):
                    row[0], spans, items = _scan(text, automaton)
                    row[1] += spans
                    row[2] |= items
            rows = []
            for (count, spans, items), text in zip(result, texts):
                hit = sorted({n for first, last in spans for n in range(first, last)})
                rows.append((count, len(hit), sorted(items), _stretches(text, hit)))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "passages"])

    return docs.select(*[F.col(f"`{c}`") for c in kept], scan(F.col("text")).alias("_scan")).select(
        *[F.col(f"`{c}`") for c in kept], "_scan.*")


def _stretches(text: str | None, hit: list[int]) -> list[dict]:
    """Character offsets of runs of consecutive hit words."""
    if not hit:
        return []
    offsets = [m.span() for m in WORD.finditer(text)]
    starts = [n for i, n in enumerate(hit) if not i or hit[i - 1] != n - 1]
    ends = [n for i, n in enumerate(hit) if i + 1 == len(hit) or hit[i + 1] != n + 1]
    return [{"start": offsets[a][0], "end": offsets[b][1]} for a, b in zip(starts, ends)]

