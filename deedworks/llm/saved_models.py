"""Persist models as Parquet tables of named arrays, so they can be reused across runs."""

from __future__ import annotations

from collections.abc import Mapping
from io import BytesIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from deedworks.sources.scratch import literal_table


def _serialize_array(values: ArrayLike) -> bytes:
    np.save(buffer := BytesIO(), values, allow_pickle=False)
    return buffer.getvalue()


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write arrays to a new path, each serialized in NumPy's ``.npy`` format."""
    rows = ((name, _serialize_array(values)) for name, values in arrays.items())
    literal_table(spark, rows, "name string, npy binary").coalesce(1).write.parquet(
        path
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, keyed by name."""
    return {
        name: np.load(BytesIO(npy)) for name, npy in spark.read.parquet(path).collect()
    }
