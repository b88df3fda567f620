"""A large string-keyed lookup table stored as sorted, memory-mapped arrays of 64-bit digests.

The table is hash-partitioned into shards of bounded size. Each is written as an uncompressed Arrow
file sorted by the keys' xxHash digests. Opening a shard needs no deserialization, and all workers
on a machine share its pages. Each batch of keys is looked up with a vectorized binary search. The
stored and requested keys are then compared in full, so hash collisions never cause false matches.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from chaincrew.llm.arrays import (
    lengths_to_offsets,
    item_row_indices,
    item_positions,
    run_offsets,
)
from chaincrew.llm.tasks import ColumnBatch, map_batches, open_filesystem, ship_library
from chaincrew.operators.joins import skew_safe_join
from chaincrew.sources import files
from chaincrew.sources.workspace import materialize

SHARD_BYTES = 32 << 20

_MANIFEST_SCHEMA = "shard int, n_shards int, name string, n_bytes long"
_ENTRY_BYTES = 32

_shipped_files: set[tuple[str, str]] = set()


def digest_of(key: Column) -> Column:
    """Return the 64-bit xxHash of a string key."""
    return xxhash64(key)


class Shard:
    """A zero-copy view of one shard file. Only matching entries are copied out of its buffer."""

    def __init__(self, content: pa.Buffer) -> None:
        batch = pa.ipc.open_file(content).get_batch(0)
        self.digests = batch["digest"].to_numpy(zero_copy_only=True)
        self._entries = batch.drop_columns("digest")

    def find(
        self, keys: pa.Array, digests: np.ndarray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the indices of the ``keys`` present in this shard and their entries."""
        start, end = (
            np.searchsorted(self.digests, digests, side) for side in ("left", "right")
        )
        candidate_offsets = lengths_to_offsets(end - start)
        key_idx = item_row_indices(candidate_offsets)
        entry_idx = start[key_idx] + item_positions(candidate_offsets)
        keys_equal = pc.equal(keys.take(key_idx), self._entries["key"].take(entry_idx))
        match_mask = keys_equal.to_numpy(zero_copy_only=False)
        return key_idx[match_mask], self._entries.take(entry_idx[match_mask])


@dataclass(frozen=True)
class DigestArray:
    """A persisted lookup table with a unique string ``key`` and the DDL schema ``columns``."""

    folder: str
    columns: str
    n_shards: int
    file_names: Mapping[int, str]
    n_bytes: int

    @classmethod
    def write(
        cls,
        entries: DataFrame,
        folder: str,
        columns: str,
        shard_bytes: int = SHARD_BYTES,
    ) -> "DigestArray":
        """Write the entries. Retried tasks create new files; only files in the manifest are read."""
        spark = entries.sparkSession
        ship_library(spark)
        fs, path = files.resolve_hadoop_path(spark, str(folder))
        fs.mkdirs(path)
        folder = fs.makeQualified(path).toString()
        entries = materialize(entries.to(StructType.fromDDL(columns)), "entries")
        (total_bytes,) = entries.selectExpr(
            f"sum(octet_length(key) + {_ENTRY_BYTES})"
        ).first()
        n_shards = math.ceil((total_bytes or 1) / shard_bytes)

        def write_shard(shard: pa.Table) -> pa.Table:
            shard_id = shard["shard"][0].as_py()
            name = f"digests-{uuid.uuid4().hex}.arrow"
            ordered = shard.drop_columns("shard").sort_by("digest").combine_chunks()
            with open_filesystem(folder).open_output_stream(name) as sink:
                with pa.ipc.new_file(sink, ordered.schema) as writer:
                    writer.write_table(ordered)
                n_bytes = sink.tell()
            record = {
                "shard": shard_id,
                "n_shards": n_shards,
                "name": name,
                "n_bytes": n_bytes,
            }
            return pa.Table.from_pylist([record], manifest_schema)

        manifest_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
        shards = (
            _assign_shards(entries, n_shards)
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
        )
        shards.applyInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/shards", mode="overwrite"
        )
        return cls.open(spark, folder, columns)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, columns: str) -> "DigestArray":
        """Open an existing table by reading its shard manifest."""
        fs, path = files.resolve_hadoop_path(spark, str(folder))
        shards = (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/shards").collect()
        )
        return cls(
            fs.makeQualified(path).toString(),
            columns,
            shards[0].n_shards if shards else 1,
            {shard.shard: shard.name for shard in shards},
            sum(shard.n_bytes for shard in shards),
        )

    def find_in_place(self, df: DataFrame) -> DataFrame:
        """Replace the ``keys`` array with matching entries in ``found``, using local shard copies."""
        sc = df.sparkSession.sparkContext
        ship_library(df.sparkSession)
        for name in self.file_names.values():
            if (sc.applicationId, name) not in _shipped_files:
                _, path = files.resolve_hadoop_path(
                    df.sparkSession, f"{self.folder}/{name}"
                )
                sc.addFile(path.toUri().toString())
                _shipped_files.add((sc.applicationId, name))
        entry_type = StructType.fromDDL(self.columns)
        schema = to_arrow_schema(entry_type)

        def open_local_shard(name: str) -> Shard:
            return Shard(pa.memory_map(SparkFiles.get(name)).read_buffer())

        def lookup(keys: pa.Array, digests: pa.Array) -> pa.Array:
            hits = list(
                self._probe(
                    keys.flatten(), digests.flatten().to_numpy(), open_local_shard
                )
            )
            key_idx = np.concatenate(
                [np.empty(0, np.intp), *[positions for positions, _ in hits]]
            )
            entries = pa.Table.from_batches(
                [matches.cast(schema) for _, matches in hits], schema
            )
            order = np.argsort(key_idx)
            offsets = np.searchsorted(
                key_idx[order], lengths_to_offsets(keys.value_lengths().to_numpy())
            )
            fields = [column.combine_chunks() for column in entries.take(order).columns]
            matches = pa.StructArray.from_arrays(fields, schema.names)
            return pa.ListArray.from_arrays(offsets.astype(np.int32), matches)

        found_col = arrow_udf(lookup, ArrayType(entry_type))(
            "keys", transform("keys", digest_of)
        )
        # The explode stops Spark from inlining the `keys` expression into both UDF arguments.
        with_keys = df.withColumn("keys", explode(array("keys")))
        return with_keys.withColumn("found", found_col).drop("keys")

    def find_by_shuffle(self, df: DataFrame) -> DataFrame:
        """Like ``find_in_place``, but scales to any table size by shuffling distinct keys by shard."""

        def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            @cache
            def load_shard(name: str) -> Shard:
                return Shard(
                    open_filesystem(self.folder).open_input_file(name).read_buffer()
                )

            for batch in batches:
                for _, matches in self._probe(
                    batch["key"], batch["digest"].to_numpy(), load_shard
                ):
                    yield dict(zip(matches.column_names, matches.columns, strict=True))

        df = materialize(df, "probes")
        exploded = (
            df.select("keys").distinct().select("keys", explode("keys").alias("key"))
        )
        # Each task reads one shard, but a shard may be read by several tasks.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = self.n_shards * math.ceil(n_partitions / self.n_shards)
        lookup_keys = _assign_shards(exploded.select("key").distinct(), n_tasks)
        partitioned = lookup_keys.repartitionById(n_tasks, "shard")
        entries = map_batches(partitioned, probe_partition, self.columns).selectExpr(
            "key", "struct(*) AS entry"
        )
        matches = (
            skew_safe_join(exploded, entries, "key")
            .groupBy("keys")
            .agg(collect_list("entry"))
        )
        joined = skew_safe_join(df, matches.toDF("keys", "found"), "keys", "left")
        return joined.withColumn("found", coalesce("found", array())).drop("keys")

    def _probe(
        self, keys: pa.Array, digests: np.ndarray, open_shard
    ) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """Group the keys by shard and call ``Shard.find`` for each group."""
        shard_ids = digests % self.n_shards
        order = np.argsort(shard_ids)
        runs = run_offsets(shard_ids[order])
        for start, end in zip(runs[:-1], runs[1:], strict=True):
            key_idx = order[start:end]
            if name := self.file_names.get(int(shard_ids[key_idx[0]])):
                positions, entries = open_shard(name).find(
                    keys.take(key_idx), digests[key_idx]
                )
                yield key_idx[positions], entries


def _assign_shards(df: DataFrame, n_shards: int) -> DataFrame:
    hashed = df.withColumn("digest", digest_of(col("key")))
    return hashed.withColumn("shard", pmod("digest", lit(n_shards)).cast("int"))
