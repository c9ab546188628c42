"""Vectors as Spark columns and as arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, not empty, finite throughout and not all zeros."""
    v = F.col(column)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(v.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(v, lambda x: x != 0))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long vectors as one array of double precision."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))
