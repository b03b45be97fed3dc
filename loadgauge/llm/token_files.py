"""Token ids of a corpus as flat binary files that training jobs map into memory.

Each partition of the corpus, in the order asked for, becomes three files, or
four where documents lack an id:

* ``tokens-*``: the ids of its documents one after another, unsigned
  little-endian integers of 2 bytes where every id fits, else of 4;
* ``offsets-*``: for each document and for the end, the number of ids before
  it in the partition, unsigned 64-bit integers;
* ``ids-*``: the document ids, signed 64-bit integers;
* ``missing-*``: for each document a byte that is 1 if its id is null.

The index table has one row per partition with the file names and ``base``,
the number of ids in all earlier partitions (a running sum over the counts).
``base`` plus a document's offset is its place in the whole corpus.  It is
written as the Parquet table ``index`` beside the files, so that programs
without Spark find everything from the folder alone.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgauge.llm.storage import new_folder, open_file, stored, write_file

# White space as the tokenizer's split pattern sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A blank belongs to the word after it; other white space stands alone.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Pieces of these characters alone are split on as the pattern splits them:
# English endings, letters, digits and signs, each with its leading blank.
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"[ !-~{LETTER}]*")
PART = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTER}]+| ?[0-9]+| ?[^ 0-9{LETTER}]+")
CACHED_PIECES = 600_000
LONGEST_CACHED = 40


def _byte_names() -> dict[int, int]:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class Encoder(dict):
    """Encodes texts with a tokenizers file, each distinct word once.

    Byte-level pre-tokenization never lets a token reach over the start of a
    word with its leading blank, so the ids of a text are those of its words
    in a row.  The mapping itself holds the ids of the pieces met so far.
    Tokenizers of any other kind get whole texts, and so do texts that hold
    one of the vocabulary's added tokens, such as an end-of-text mark.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                        and split.get("use_regex", True) and not spec.get("normalizer"))
        self.names = _byte_names()
        self.added = [token["content"] for token in spec.get("added_tokens") or ()]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not PLAIN.fullmatch(piece):
            ids = self._whole(piece)
        elif len(parts := PART.findall(piece)) > 1:
            ids = b"".join(map(self.__getitem__, parts))
        else:
            name = piece.encode().decode("latin-1").translate(self.names)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(name)]).tobytes()
        if len(piece) <= LONGEST_CACHED:
            self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, unsigned 32-bit integers."""
        out = []
        for text in texts:
            if len(self) > CACHED_PIECES:
                self.clear()
            by_word = self.by_word and not any(token in text for token in self.added)
            ids = b"".join(map(self.__getitem__, PIECE.findall(text))) if by_word else self._whole(text)
            out.append(np.frombuffer(ids, dtype=np.uint32))
        return out


@cache
def encoder(path: str) -> Encoder:
    """One encoder per process, so that later tasks find its words."""
    return Encoder(path)


def _writer(folder: str, tokenizer: str, end_id: int, width: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Names are new for every attempt; only those of attempts whose rows
        # reach the index are ever read.
        name = uuid.uuid4().hex
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        missing: list[np.ndarray] = []

        def tokens():
            end = np.array([end_id], dtype=width).tobytes()
            for batch in batches:
                missing.append(batch.missing.to_numpy("u1"))
                ids.append(batch.doc_id.to_numpy("<i8"))
                encoded = encoder(tokenizer).encode(batch.text.fillna("").tolist())
                lengths.append(np.array([len(e) + 1 for e in encoded], dtype="<u8"))
                yield b"".join(part for e in encoded for part in (e.astype(width).tobytes(), end))

        write_file(f"{folder}/tokens-{name}", tokens())
        if not ids:
            return
        sizes = np.concatenate(lengths)
        write_file(f"{folder}/offsets-{name}", [np.concatenate([[0], np.cumsum(sizes)]).astype("<u8").tobytes()])
        write_file(f"{folder}/ids-{name}", [np.concatenate(ids).tobytes()])
        without_id = np.concatenate(missing)
        if without_id.any():
            write_file(f"{folder}/missing-{name}", [without_id.tobytes()])
        yield pd.DataFrame({"name": [name], "documents": [len(sizes)], "missing_ids": [int(without_id.sum())],
                            "tokens": [int(sizes.sum())]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, vocabulary: int,
                      by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every whole text and write the files in the order of ``by``.

    ``tokenizer`` is a tokenizers file that every executor can open,
    ``vocabulary`` one more than its largest id.  Each document ends with
    ``end_id``; a null or empty text is that id alone.  Null keys come first,
    and a null ``doc_id`` is read back as null.  Equal keys are in the order of
    their texts' hashes.  Repeated rows are written each time; an empty table gives an empty index.  Returns the
    index as written to ``folder``/index.
    """
    width = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
    # Keys are sampled on the driver, so texts only enter them as hashes.
    order = [F.asc_nulls_first(c) for c in (*by, F.xxhash64("text"))]
    ordered = (docs.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
               .sortWithinPartitions(*order))
    write = _writer(folder, tokenizer, end_id, width)

    def numbered(batches):
        part = []

        def texts():
            for batch in batches:
                part[:] = [int(batch.part.iloc[0])] if len(batch) else part
                yield batch
        for row in write(texts()):
            yield row.assign(part=part[0])

    parts = stored(ordered.select(
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.isnull("doc_id").alias("missing"),
        "text", "part").mapInPandas(
        numbered, "name string, documents long, missing_ids long, tokens long, part int"), folder, "parts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(parts.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).withColumn(
        "width", F.lit(width)).withColumn("folder", F.lit(folder)), folder, "index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The files are mapped into memory, so a task holds one document's ids at a
    time.  ``ids_crc32`` is the CRC-32 of the ids as unsigned little-endian
    32-bit integers, for comparing copies.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                with (open_file(f"{part.folder}/tokens-{part.name}") as token_file,
                      open_file(f"{part.folder}/offsets-{part.name}") as offset_file,
                      open_file(f"{part.folder}/ids-{part.name}") as id_file):
                    size = np.dtype(part.width).itemsize
                    offsets = np.frombuffer(offset_file.read(), dtype="<u8").astype("int64")
                    ids = pd.array(np.frombuffer(id_file.read(), dtype="<i8"), dtype="Int64")
                    if part.missing_ids:
                        with open_file(f"{part.folder}/missing-{part.name}") as missing_file:
                            ids[np.frombuffer(missing_file.read(), dtype=bool)] = pd.NA
                    sums = [zlib.crc32(np.frombuffer(token_file.read_at(int(b - a) * size, int(a) * size),
                                                     dtype=part.width).astype("<u4").tobytes())
                            for a, b in zip(offsets[:-1], offsets[1:])]
                    yield pd.DataFrame({"doc_id": ids, "start": offsets[:-1] + part.base,
                                        "n_tokens": np.diff(offsets), "ids_crc32": sums})

    # As many partitions as files: each file is much work, though its row is small.
    spread = index.repartition(max(1, index.count()), "part")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_corpus(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, vocabulary: int,
                    by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write ``docs`` in ascending order of ``by`` and read the files back."""
    folder = new_folder(spark, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer, end_id, vocabulary, by))
