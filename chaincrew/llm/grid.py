"""Block nested-loop search of queries against all candidates.

Each task holds one query block in memory and streams one stripe of candidates, so memory use is
independent of stripe size. Both sides are hash-partitioned by id to avoid skew from hot values.
Each candidate is shuffled once per query block, so only once for a small query set.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit, pmod

from chaincrew.functions.expressions import named
from chaincrew.llm.tasks import ColumnBatch, map_batches

QUERY_BLOCK_SIZE = 16_384

# Bounds on pairs per task: enough to amortize task startup, but at most a few minutes of work.
_LEAST_PAIRS, _MOST_PAIRS = 1 << 18, 1 << 32

SearchFunction = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[ColumnBatch]]


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: SearchFunction,
    schema: str,
    query_block_size: int = QUERY_BLOCK_SIZE,
    blocking_key: str | None = None,
) -> DataFrame:
    """Apply ``search_fn`` to query blocks and candidate batches, covering each pair once.

    Both inputs need a non-null ``vec_id`` and are read twice. Set ``blocking_key`` if only pairs
    that match on that column matter. Most other pairs are then skipped, and both sides are passed
    to ``search_fn`` sorted by that column.
    """
    spark = queries.sparkSession
    n_buckets = (
        math.ceil(max(queries.count(), 1) / query_block_size) if blocking_key else 1
    )
    bucket = pmod(F.hash(blocking_key), lit(n_buckets)) if blocking_key else lit(0)
    combined = queries.withColumn("is_query", lit(True)).unionByName(
        candidates.withColumn("is_query", lit(False)), allowMissingColumns=True
    )
    combined = combined.withColumn("lane", bucket)
    sizes = combined.groupBy("lane").agg(
        *named(a="count_if(is_query)", b="count_if(NOT is_query)")
    )
    grids, n_tasks = _plan_grids(
        sizes.collect(), query_block_size, spark.sparkContext.defaultParallelism
    )
    index_expr = "int(pmod(xxhash64(vec_id), if(is_query, n_blocks, n_stripes))) AS own"
    replicate_expr = (
        "explode(sequence(0, if(is_query, n_stripes, n_blocks) - 1)) AS other"
    )
    task_expr = (
        "first_task + if(is_query, own * n_stripes + other, other * n_stripes + own)"
    )
    partitioned = (
        combined.join(broadcast(spark.createDataFrame(grids)), "lane")
        .selectExpr("*", index_expr, replicate_expr)
        .select(*combined.drop("lane").columns, *named(task=task_expr))
        .repartitionById(max(n_tasks, 1), "task")
        .sortWithinPartitions(desc("is_query"), *filter(None, [blocking_key]))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[ColumnBatch]:
        query_batches = []
        for batch in batches:
            n_queries = batch["is_query"].true_count
            query_batches.append(batch[:n_queries])
            if n_queries < len(batch):
                block = pa.Table.from_batches(query_batches)
                stripe = chain([batch[n_queries:]], batches)
                yield from search_fn(block, stripe) if len(block) else ()
                query_batches = []

    return map_batches(partitioned, search_partition, schema)


def _plan_grids(
    bucket_sizes: list[tuple], query_block_size: int, n_cores: int
) -> tuple[pa.Table, int]:
    """Return the block-by-stripe grid of each bucket with both sides, and the total task count."""
    total_pairs = sum(
        n_queries * n_candidates for _, n_queries, n_candidates in bucket_sizes
    )
    pairs_per_task = min(max(total_pairs / n_cores, _LEAST_PAIRS), _MOST_PAIRS)
    columns = ("lane", "n_blocks", "n_stripes", "first_task")
    grids = []
    n_tasks = 0
    for bucket, n_queries, n_candidates in sorted(bucket_sizes):
        if n_queries and n_candidates:
            n_blocks = math.ceil(n_queries / query_block_size)
            n_stripes = math.ceil(n_queries * n_candidates / n_blocks / pairs_per_task)
            grids.append(
                dict(zip(columns, (bucket, n_blocks, n_stripes, n_tasks), strict=True))
            )
            n_tasks += n_blocks * n_stripes
    return (
        pa.Table.from_pylist(grids, pa.schema(dict.fromkeys(columns, pa.int32()))),
        n_tasks,
    )
