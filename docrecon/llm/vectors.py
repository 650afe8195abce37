"""Vector columns: which rows can be compared, and equal vectors as one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can take part.

    Vectors that are null, empty or all zero, or hold null or non-finite components, are left out.
    """
    plain = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return plain.where("id IS NOT NULL").where(F.coalesce(
        finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def by_length(batch: pa.RecordBatch, rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batch in parts of at most so many rows with equally long vectors, and those as a matrix."""
    lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for start in range(0, len(at), rows):
            part = batch.take(pa.array(at[start:start + rows]))
            yield part, np.asarray(part.column("vector").flatten()).reshape(len(part), -1)
