"""Embeddings quantized to integer vectors, so that sums and products are exact.

A ``vector`` is an array of longs, or of integer-valued doubles, which can have any magnitude.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    format_string,
    raise_error,
    transform,
    when,
)

from chaincrew.llm.arrays import lengths_to_offsets, item_row_indices, item_positions

# Overflow sentinel: scores saturate at plus or minus this value.
OVERFLOW_SCORE = 2**63 - 1


def to_integer_vectors(
    df: DataFrame, column: str, scale: int, *extra_columns: Column
) -> DataFrame:
    """Select ``vec_id``, ``vector`` quantized to ``floor(scale * x)``, and any extra columns.

    Only null vectors and vectors with a null or non-finite component are dropped.
    """

    def safe_floor(x: Column) -> Column:
        # Larger doubles are already integers, and Spark's floor would clamp them to a long.
        return when(F.abs(x) < 2.0**52, floor(x).cast("double")).otherwise(x)

    embedding = col(column).cast("array<double>")
    valid_df = df.filter(forall(embedding, lambda x: F.abs(x) < math.inf))
    vector = transform(embedding, lambda x: safe_floor(x * scale))
    return valid_df.select(
        col("vec_id").cast("long"), vector.alias("vector"), *extra_columns
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    shape = len(lengths), int(lengths.max(initial=0))
    if len(components) == math.prod(shape):
        return components.reshape(shape)
    matrix = np.zeros(shape, components.dtype)
    offsets = lengths_to_offsets(lengths)
    matrix[item_row_indices(offsets), item_positions(offsets)] = components
    return matrix


def max_abs(matrix: np.ndarray) -> int:
    """Return the largest absolute value."""
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def to_bigint(matrix: np.ndarray) -> np.ndarray:
    """Convert to Python integers, which are slow but never overflow."""
    return np.frompyfunc(int, 1, 1)(matrix)


def to_int64(matrix: np.ndarray) -> np.ndarray:
    """Clip and cast to int64. Products involving clipped values need ``fix_overflowed_scores``."""
    return matrix.clip(-(2**62), 2**62).astype(np.int64)


def fix_overflowed_scores(
    scores: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Recompute exactly, in place, the inner products that may have overflowed 64 bits.

    A score that is still too large saturates at ``OVERFLOW_SCORE``, so it ranks above all that fit.
    """
    if max_abs(left) * max_abs(right) * left.shape[1] >= 2**61:
        may_overflow = (
            np.abs(left.astype(float)) @ np.abs(right.astype(float)).T >= 2.0**61
        )
        for row in np.flatnonzero(may_overflow.any(axis=1)):
            exact_scores = to_bigint(right[may_overflow[row]]) @ to_bigint(left[row])
            scores[row, may_overflow[row]] = exact_scores.clip(
                -OVERFLOW_SCORE, OVERFLOW_SCORE
            )
    return scores


def raise_on_overflow(score_column: str, *id_columns: str) -> Column:
    """Return the score column, raising an error with the vector ids if it overflows 64 bits."""
    message = format_string(
        "The score of vectors %d and %d does not fit 64 bits", *id_columns
    )
    checked = when(F.abs(score_column) < OVERFLOW_SCORE, col(score_column)).otherwise(
        raise_error(message)
    )
    return checked.alias(score_column)
