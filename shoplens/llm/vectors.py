"""Reading vectors from array columns, and dealing out comparisons of all pairs in tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there, has components and only finite ones."""
    infinite = (F.lit(float("inf")), F.lit(float("-inf")))
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & ~x.isin(*infinite))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & good, F.lit(False))


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; all must have the same length."""
    flat = column.combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(flat), -1)
