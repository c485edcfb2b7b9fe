"""Vectors of whole numbers, whose sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are held within this bound, so that products of vectors of up to 1024 entries fit in 64 bits.
LIMIT = 1 << 26


def fixed_point(rows: DataFrame, column: str, scale: float, shift: int = 0) -> DataFrame:
    """``rows`` with ``x``: each entry c of the vector in ``column`` as floor(scale * c) + shift.

    Rows whose vector is null, or has a null or non-finite entry, are left out. Vectors that are
    shorter than the longest one count as ending in zeros.
    """
    vector = F.transform(column, lambda c: c.cast("double"))
    whole = rows.where(F.col(column).isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf")))))
    shortest, longest = whole.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if shortest != longest:
        vector = F.concat(vector, F.array_repeat(F.lit(0.0), F.lit(longest) - F.size(column)))
    held = F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), c * scale))) + shift)
    return whole.withColumn("x", held)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of ``column``, all of one length, as rows."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1 if len(flat) else 0)
