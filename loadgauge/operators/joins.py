"""Join helpers that keep the large side where it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest size, in bytes, of a run-level table (a few narrow columns per run)
# that is shipped whole to every task.  Beyond it the join falls back to a
# shuffle, where adaptive execution splits skewed partitions.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead of Spark's hashed relation, on top of the column values.
_ROW_OVERHEAD = 16


def _fixed_width(dtype: T.DataType) -> int | None:
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return None
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return None
    return 8


def size_bound(df: DataFrame) -> int:
    """An upper bound of the table's size in bytes, measured with one aggregate.

    Rows times the widest value of every variable-width column (in bytes)
    plus eight bytes per fixed-width column and a per-row overhead.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fixed = 0
    for f in df.schema.fields:
        width = _fixed_width(f.dataType)
        if width is not None:
            fixed += width
        elif isinstance(f.dataType, (T.StringType, T.BinaryType)):
            aggs.append(F.coalesce(F.max(F.octet_length(F.col(f.name))), F.lit(0)).alias(f.name))
        else:
            aggs.append(F.coalesce(F.max(F.octet_length(F.to_json(F.col(f.name)))), F.lit(0)).alias(f.name))
    row = df.agg(*aggs).first()
    widest = sum(row[i] for i in range(1, len(aggs)))
    return row["_rows"] * (fixed + widest + _ROW_OVERHEAD)


def bounded_broadcast(small: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast only after bounding its size.

    The bound is computed over a run-level table, never over request rows,
    so it is cheap; when the table may exceed ``max_bytes`` it is returned as
    is and the planner picks a shuffle join.
    """
    if size_bound(small) <= max_bytes:
        return F.broadcast(small)
    return small
