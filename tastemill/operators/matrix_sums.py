"""Distributed sum of fixed-shape matrices over a DataFrame of any size."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import flat_values

_CHUNK_LENGTH = 8192


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of ``df`` and sum the resulting matrices.

    Each task computes a partial sum and splits it into chunks. Spark aggregates the chunks by
    offset, so the driver collects only one matrix regardless of the number of tasks.
    """
    size = math.prod(shape)
    offsets = np.append(np.arange(0, size, _CHUNK_LENGTH), size).astype(np.int32)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape))
        chunks = pa.ListArray.from_arrays(offsets, partial_sum.ravel())
        yield pa.record_batch({"start": offsets[:-1], "piece": chunks})

    chunks = (
        df.mapInArrow(sum_partition, "start int, piece array<double>")
        .groupBy("start")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("piece")))).alias(
                "piece"
            )
        )
        .toArrow()
    )
    if not len(chunks):
        return np.zeros(shape)
    return flat_values(chunks.sort_by("start")["piece"]).reshape(shape)
