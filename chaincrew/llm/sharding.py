"""Uniform random shuffle into shards of exact size, using one exchange and only built-in functions.

Under a uniform random permutation, the row counts sent from input partitions to shards follow a
multivariate hypergeometric distribution (Gustedt, 2003). This small communication matrix is sampled
first. Each partition then permutes its rows and assigns them to shards according to its row of the
matrix, and each shard permutes the rows it receives.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    shiftrightunsigned,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from chaincrew.sources.workspace import materialize

# Size limit of the communication matrix. Input partitions are coalesced (no shuffle) to fit it.
_MAX_MATRIX_CELLS = 1 << 20


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one, with the larger shards first. Assignment does not depend on
    column values, so nulls, long texts, ties and duplicates need no special handling. Existing
    ``shard`` and ``slot`` columns are replaced. The result is deterministic for the same seed and
    input partitions.
    """
    if not 0 < n_shards <= _MAX_MATRIX_CELLS:
        raise ValueError(f"n_shards must be between 1 and {_MAX_MATRIX_CELLS}")
    permuted = _permute_locally(
        df.drop("shard", "slot"), _MAX_MATRIX_CELLS // n_shards, seed
    )
    partition_sizes = dict(sorted(permuted.groupBy("origin").count().collect()))
    matrix = sample_communication_matrix(list(partition_sizes.values()), n_shards, seed)
    boundaries = [
        {"origin": partition_id, "ends": ends}
        for partition_id, ends in zip(
            partition_sizes, matrix.cumsum(axis=1).tolist(), strict=True
        )
    ]
    boundaries_col = from_json(
        lit(json.dumps(boundaries)), "array<struct<origin int, ends array<long>>>"
    )
    boundaries_df = df.sparkSession.range(1).select(inline(boundaries_col))
    sharded = permuted.join(broadcast(boundaries_df), "origin").withColumn(
        "shard", size(F.filter("ends", lambda end: end <= col("position")))
    )
    n_tasks = max(
        len(partition_sizes),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    n_buckets = min(4 * n_tasks, _MAX_MATRIX_CELLS) // n_shards + 1
    return _permute_shards(sharded, n_buckets, seed).select("row.*", "shard", "slot")


def sample_communication_matrix(
    partition_sizes: Sequence[int], n_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that each partition sends to each shard."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(partition_sizes), n_shards)
    capacity = [base_size + (shard < remainder) for shard in range(n_shards)]
    matrix = np.zeros((len(partition_sizes), n_shards), np.int64)
    for partition_index, n_unassigned in enumerate(partition_sizes):
        remaining_capacity = sum(capacity)
        for shard in range(n_shards):
            remaining_capacity -= capacity[shard]
            n_assigned = sample_hypergeometric(
                rng, capacity[shard], remaining_capacity, n_unassigned
            )
            matrix[partition_index, shard] = n_assigned
            capacity[shard] -= n_assigned
            n_unassigned -= n_assigned
    return matrix


def sample_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Sample the number of good items in ``n_draws`` draws without replacement.

    NumPy's sampler is limited to a billion items. This one uses inverse transform sampling over all
    values whose probability is non-negligible in double precision.
    """
    mean = n_draws * n_good / max(n_good + n_bad, 1)
    half_width = 10 * math.sqrt(mean) + 40
    low = max(0, n_draws - n_bad, int(mean - half_width))
    high = min(n_draws, n_good, int(mean + half_width))
    k = np.arange(low, high, dtype=float)
    pmf_ratios = (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    log_weights = np.concatenate([[0], np.cumsum(np.log(pmf_ratios))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _permute_locally(df: DataFrame, max_partitions: int, seed: int) -> DataFrame:
    """Number each partition's rows in random order.

    The result is materialized so that task retries cannot change the numbering.
    """
    nested = df.select(struct("*").alias("row")).coalesce(max_partitions)
    shuffled = nested.withColumn("ticket", rand(seed)).sortWithinPartitions("ticket")
    numbered = shuffled.select(
        "row",
        spark_partition_id().alias("origin"),
        # The lower 33 bits hold the row index within the partition.
        (monotonically_increasing_id() % (1 << 33)).alias("position"),
    )
    return materialize(numbered, "permuted")


def _permute_shards(sharded: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Order each shard by a new random key, using range buckets to avoid sorting a whole shard."""
    sort_key = (
        shiftrightunsigned(xxhash64(lit(seed), "origin", "position"), 11) / 2.0**53
    )
    bucketed = sharded.withColumns(
        {"ticket": sort_key, "piece": floor(sort_key * n_buckets)}
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    bucket_counts = bucketed.groupBy("shard", "piece").count()
    bucket_offsets = bucket_counts.select(
        "shard", "piece", (running_total - col("count")).alias("start")
    )
    bucket_window = Window.partitionBy("shard", "piece").orderBy(
        "ticket", "origin", "position"
    )
    with_offsets = bucketed.join(broadcast(bucket_offsets), ["shard", "piece"])
    return with_offsets.withColumn(
        "slot", col("start") + row_number().over(bucket_window) - 1
    )
