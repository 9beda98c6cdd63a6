"""Reading vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all parts finite, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column, whose lists are equally long, as a matrix in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


#: Whole components stay below this, so that squares and products of any two vectors of up to 256 components fit a long.
LARGEST = 2**27


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, in double precision.

    Null where the vector or a component is null, not finite, or too large (``LARGEST``).
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST)
    return F.when(~F.exists(scaled, bad), F.transform(scaled, lambda x: F.floor(x).cast("int")))
