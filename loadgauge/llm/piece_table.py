"""Fill-in-middle training texts, arranged with a piece table.

A document is a list of pieces: descriptors (buffer, start, end) over its text
and over the sentinels, neither of which is ever changed.  Cutting a document
splits a piece, an arrangement is a permutation of the pieces, and the inverse
permutation leads back to the text.  Checksums read the pieces one after
another, without putting the text together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTINELS = {"P": b"<P>", "S": b"<S>", "M": b"<M>"}
TEXT, MARKS = 0, 1
# Pieces of a cut document, in the order of its text, then its sentinels.
PREFIX, MIDDLE, SUFFIX, P, S, M = range(6)
ARRANGEMENTS = {"plain": (PREFIX,), "psm": (P, PREFIX, S, SUFFIX, M, MIDDLE), "spm": (S, SUFFIX, P, PREFIX, M, MIDDLE)}
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

REARRANGED = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, output binary"
RESTORED = "restored_sha256 string, restored binary"

Piece = tuple[int, int, int]


def token_ends(text: bytes) -> np.ndarray:
    """Where each token of a UTF-8 text ends: a word with the blanks before it, or the blanks at the end."""
    blank = BLANK[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(~blank[:-1] & blank[1:]) + 1, [len(text)] if text else []).astype(np.int64)


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """``pieces`` with the last one split ``at`` a place in its buffer."""
    buffer, start, end = pieces[-1]
    return [*pieces[:-1], (buffer, start, at), (buffer, at, end)]


def arrange(pieces: list[Piece], form: str) -> list[Piece]:
    return [pieces[i] for i in ARRANGEMENTS[form]]


def undo(pieces: list[Piece], form: str) -> list[Piece]:
    """Pieces of an arranged document, back in the order of its text."""
    return [pieces[i] for i in np.argsort(ARRANGEMENTS[form])[:3]]


def slices(buffers: tuple[bytes, ...], pieces: list[Piece]):
    return (memoryview(buffers[buffer])[start:end] for buffer, start, end in pieces)


def digest(buffers: tuple[bytes, ...], pieces: list[Piece]) -> str:
    """SHA-256 of the pieces' bytes in their order."""
    total = hashlib.sha256()
    for part in slices(buffers, pieces):
        total.update(part)
    return total.hexdigest()


def characters(buffers: tuple[bytes, ...], piece: Piece) -> int:
    """Code points of a piece: its bytes but for those that continue a character."""
    buffer, start, end = piece
    return int(np.count_nonzero((np.frombuffer(buffers[buffer], np.uint8)[start:end] & 0xC0) != 0x80))


def _mark_pieces() -> tuple[bytes, list[Piece]]:
    buffer = b"".join(SENTINELS.values())
    return buffer, [(MARKS, buffer.index(mark), buffer.index(mark) + len(mark)) for mark in SENTINELS.values()]


def _rearranged(text: pd.Series, first: pd.Series, second: pd.Series, wanted: pd.Series) -> pd.DataFrame:
    marks, mark_pieces = _mark_pieces()
    rows = []
    for body, one, other, form in zip(text, first, second, wanted):
        buffers = (body, marks)
        ends = token_ends(body)
        if not body or any(mark in body for mark in SENTINELS.values()):
            form = "plain"
        pieces, lengths = [(TEXT, 0, len(body))], (None, None)
        if form != "plain":
            stops = np.append(0, ends)
            for units in sorted((one % len(stops), other % len(stops))):
                pieces = cut(pieces, int(stops[units]))
            lengths = characters(buffers, pieces[PREFIX]), characters(buffers, pieces[MIDDLE])
        arranged = arrange(pieces + mark_pieces, form)
        rows.append((len(ends), form, *lengths, digest(buffers, arranged), b"".join(slices(buffers, arranged))))
    return pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output_sha256", "output"]).astype(
        {"prefix_chars": "Int64", "middle_chars": "Int64"})


def _restored(output: pd.Series, forms: pd.Series) -> pd.DataFrame:
    marks, mark_pieces = _mark_pieces()
    rows = []
    for body, form in zip(output, forms):
        buffers, pieces = (body, marks), [(TEXT, 0, len(body))]
        if form != "plain":
            for which in ARRANGEMENTS[form]:
                if which >= P:
                    mark = marks[slice(*mark_pieces[which - P][1:])]
                    at = body.index(mark, pieces[-1][1])
                    pieces = cut(cut(pieces, at), at + len(mark))
            pieces = undo(pieces[1:], form)
        rows.append((digest(buffers, pieces), b"".join(slices(buffers, pieces))))
    return pd.DataFrame(rows, columns=["restored_sha256", "restored"])


def _with(docs: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``docs`` with fields of ``result`` as columns, in place of columns of the same name."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    return docs.select(*kept, result.alias("_result")).select(
        *kept, *[F.col("_result")[name].alias(name) for name in names])


def rearrange(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Cut documents (doc_id, text) in three and put the middle last.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of
    them with the suffix before the prefix; both choices and the cuts, which
    fall between tokens, follow from ``seed`` and ``doc_id`` alone.  Adds
    ``n`` (tokens), ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars``,
    ``middle_chars`` (null if plain), ``output`` and its ``output_sha256``.
    These take the place of columns of the same name.

    A null text counts as empty.  Texts that are empty or hold a sentinel stay
    as they are.  Repeated rows give equal results, as do all rows without an
    id that have equal texts.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(key, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    form = F.when(h3 % 100 >= percent, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    arranged = _with(docs, F.pandas_udf(_rearranged, REARRANGED)(text, h1, h2, form),
                     ["n", "form", "prefix_chars", "middle_chars", "output_sha256", "output"])
    return arranged.withColumn("output", F.col("output").cast("string"))


def restore(arranged: DataFrame) -> DataFrame:
    """The original text of rearranged documents, from ``output`` and ``form`` alone.

    Adds ``restored`` and its ``restored_sha256``, in place of columns of the
    same name.  A null output counts as an empty plain text.
    """
    form = F.when(F.col("output").isNotNull(), F.col("form"))
    back = _with(arranged, F.pandas_udf(_restored, RESTORED)(
        F.coalesce("output", F.lit("")).cast("binary"), F.coalesce(form, F.lit("plain"))), ["restored_sha256", "restored"])
    return back.withColumn("restored", F.col("restored").cast("string"))
