"""Sums of cross products, from which correlations and least squares are computed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlake.session import scratch_path


def complete_rows(df: DataFrame, numbers: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """The rows in which all ``numbers``, taken as doubles, are finite and no label is NULL.

    These columns are stored once, as the fits read them several times; ``df`` is evaluated in one pass.
    """
    path = scratch_path(df.sparkSession, "complete_rows")
    df.select(*(F.col(c).cast("double").alias(c) for c in numbers), *labels).write.parquet(path)
    finite = [f"isnotnull({c}) AND NOT isnan({c}) AND abs({c}) != double('inf')" for c in numbers]
    return df.sparkSession.read.parquet(path).filter(" AND ".join([*finite, *(f"isnotnull({c})" for c in labels)]))


def cross_products(df: DataFrame, columns: list[Column]) -> np.ndarray:
    """The sum over all rows of the product of every two columns, as a symmetric matrix.

    Each task adds up one matrix over its rows, so what is shuffled and collected depends
    on the number of columns alone.  A product with a NULL counts as 0.
    """
    k = len(columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            x = np.column_stack([pc.fill_null(c, 0.0).to_numpy(zero_copy_only=False) for c in batch.columns])
            total += x.T @ x
        i, j = np.indices((k, k), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())],
                                         ["i", "j", "s"])

    numbers = df.select(*[c.cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    sums = numbers.mapInArrow(add_up, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
    matrix = np.zeros((k, k))
    for row in sums.collect():
        matrix[row.i, row.j] = row.s
    return matrix
