"""Task sizing for grouped computations: bound the rows per task and split expensive groups."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaincrew.sources.workspace import materialize

# Session config for the maximum rows of one group in a task. 0 forces the distributed path.
TASK_LIMIT_SETTING = "spark.chaincrew.maxTaskRows"
DEFAULT_TASK_LIMIT = 250_000


def task_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may hold."""
    return int(spark.conf.get(TASK_LIMIT_SETTING, str(DEFAULT_TASK_LIMIT)))


def fill_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    local_fn: Callable[[pa.Table], pa.Table],
    distributed_fn: Callable[[DataFrame], DataFrame],
    schema: StructType,
) -> DataFrame:
    """Run an iterative computation per group, locally or distributed depending on group size.

    Groups within the task limit go to ``local_fn``, which iterates in one task without shuffling.
    All larger groups go to ``distributed_fn`` in one call. The two must give equivalent results.
    Keys must have low cardinality, such as season and week, and ``df`` is scanned more than once.
    """
    spark, keys = df.sparkSession, list(keys)

    def apply_locally(groups_df: DataFrame) -> DataFrame:
        # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
        # Several partitions per core make it unlikely that two groups hash to the same one.
        repartitioned_df = groups_df.repartition(
            4 * spark.sparkContext.defaultParallelism, *keys
        )
        return repartitioned_df.groupBy(*keys).applyInArrow(
            local_fn, schema.toNullable()
        )

    oversized_keys = (
        df.groupBy(*keys).count().where(col("count") > task_limit(spark)).drop("count")
    )
    if oversized_keys.isEmpty():
        return apply_locally(df)
    oversized_keys = broadcast(materialize(oversized_keys, "oversized"))
    distributed_result = distributed_fn(df.join(oversized_keys, keys, "left_semi"))
    return apply_locally(df.join(oversized_keys, keys, "left_anti")).unionByName(
        distributed_result
    )


def apply_by_group_cost(
    df: DataFrame,
    keys: Sequence[str],
    n_units: int,
    local_fn: Callable[[pa.Table, range], Iterable[pa.Table]],
    distributed_fn: Callable[[DataFrame], DataFrame],
    schema: StructType,
) -> DataFrame:
    """Like ``apply_by_group_size``, for ``n_units`` independent work units such as fits or trials.

    A group can fit in one task and still cost more than one core's share of the job. Such a group
    is replicated to several tasks, and each call to ``local_fn`` receives the range of units to
    process. The caller combines the partial results. Any number of groups is supported, but keys
    must not be null.
    """
    keys, max_rows = list(keys), task_limit(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))

    def collect_largest_groups(sizes_df: DataFrame) -> pa.Table:
        return sizes_df.orderBy(desc("_size"), *keys).limit(2 * n_cores).toArrow()

    largest_groups = collect_largest_groups(group_sizes)
    if not len(largest_groups) or largest_groups["_size"][0].as_py() <= max_rows:
        return _partition_and_apply(df, largest_groups, n_units, local_fn, schema)
    oversized_keys = materialize(
        group_sizes.where(f"_size > {max_rows}").drop("_size"), "oversized"
    )
    small_df, large_df = (
        df.join(oversized_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    largest_groups = collect_largest_groups(group_sizes.where(f"_size <= {max_rows}"))
    return _partition_and_apply(
        small_df, largest_groups, n_units, local_fn, schema
    ).unionByName(distributed_fn(large_df))


def split_work_units(
    group_sizes: Sequence[int], n_units: int, n_cores: int
) -> list[list[range]]:
    """Split each group's work units into ranges that cost at most about one core's share."""
    total_size, ranges = sum(group_sizes), []
    for size in group_sizes:
        n_splits = min(n_units, math.ceil(size * n_cores / total_size))
        ranges.append(
            [
                range(n_units * i // n_splits, n_units * (i + 1) // n_splits)
                for i in range(n_splits)
            ]
        )
    return ranges


def _partition_and_apply(
    df: DataFrame,
    largest_groups: pa.Table,
    n_units: int,
    local_fn: Callable[[pa.Table, range], Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Apply ``local_fn`` with one task per split of the largest groups; hash-partition the rest."""
    spark = df.sparkSession
    keys = largest_groups.drop_columns("_size").column_names
    n_cores = spark.sparkContext.defaultParallelism
    arrow_schema = to_arrow_schema(schema.toNullable())
    ranges_by_group = split_work_units(
        largest_groups["_size"].to_pylist(), n_units, n_cores
    )
    splits = [
        (group_index, units)
        for group_index, ranges in enumerate(ranges_by_group)
        for units in ranges
    ]
    assignments = largest_groups.select(keys).take(
        pa.array([group_index for group_index, _ in splits], pa.int32())
    )
    for name, values in (
        ("_task", range(len(splits))),
        ("_start", [units.start for _, units in splits]),
        ("_stop", [units.stop for _, units in splits]),
    ):
        assignments = assignments.append_column(name, pa.array(values, pa.int32()))
    n_hash_partitions = 1
    if len(largest_groups) == 2 * n_cores:
        n_hash_partitions = max(
            2 * n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    hash_partition_id = pmod(F.hash(*keys), lit(n_hash_partitions)) + len(splits)
    partitioned_df = (
        df.join(broadcast(spark.createDataFrame(assignments)), keys, "left")
        .fillna({"_start": 0, "_stop": n_units})
        .withColumn("_task", coalesce("_task", hash_partition_id))
        .repartitionById(len(splits) + n_hash_partitions, "_task")
    )

    def process_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        units = range(group["_start"][0].as_py(), group["_stop"][0].as_py())
        for result in local_fn(group.drop_columns(["_task", "_start", "_stop"]), units):
            yield from result.select(arrow_schema.names).cast(arrow_schema).to_batches()

    return partitioned_df.groupBy("_task", *keys).applyInArrow(
        process_split, schema.toNullable()
    )
