"""Intermediate tables and plain files in the folder that all executors share."""

from __future__ import annotations

import itertools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from loadgauge.session import checkpoint_root


def new_folder(spark: SparkSession, job: str) -> str:
    """A path of its own for one run of ``job`` below ``spark.checkpoint.dir``."""
    return os.path.join(checkpoint_root(spark), "loadgauge", "llm", f"{job}-{uuid.uuid4().hex}")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once below ``folder`` and read it back.

    Cuts the lineage: later stages restart from the written table when
    executors are lost, and nothing above it is computed twice.
    """
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve(path: str):
    """``(file system, path)`` for a URI or local path, as executors open it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_file(path: str, chunks) -> int:
    """Write the byte strings in ``chunks`` to a new file; its length.

    Without any chunk, no file is made and the length is 0.
    """
    chunks = iter(chunks)
    first = next(chunks, None)
    if first is None:
        return 0
    filesystem, local = _resolve(path)
    filesystem.create_dir(os.path.dirname(local), recursive=True)
    size = 0
    with filesystem.open_output_stream(local) as out:
        for chunk in itertools.chain([first], chunks):
            out.write(chunk)
            size += len(chunk)
    return size


def open_file(path: str):
    """A random-access file; memory-mapped where the shared folder is mounted."""
    import pyarrow as pa
    from pyarrow import fs

    filesystem, local = _resolve(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(local)
    return filesystem.open_input_file(local)
