"""What the vector operators share: which vectors count, and their packed form."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def stacked(column: pd.Series) -> np.ndarray:
    """Vectors of one length as a matrix in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64)


def usual_length(vectors: DataFrame, column: str) -> int | None:
    """The length that most usable vectors have, the smaller one in a tie."""
    row = (
        vectors.where(usable(F.col(column))).groupBy(F.size(column).alias("length")).count()
        .orderBy(F.desc("count"), "length").first()
    )
    return None if row is None else row["length"]
