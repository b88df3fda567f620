"""Helpers for running this package's NumPy code in Spark tasks on chunks of bounded size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import chaincrew
from chaincrew.llm.arrays import chunk_slices
from chaincrew.sources import files
from chaincrew.sources.workspace import make_scratch_path

ColumnBatch = Mapping[str, Iterable]

# Small chunks keep intermediate arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, once per application."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids:
        return
    package_dir = Path(chaincrew.__file__).parent
    # If the library was imported from an archive, it was already distributed with --py-files.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{make_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_app_ids.add(app_id)


def open_filesystem(uri: str) -> FileSystem:
    """Open a shared directory by Hadoop-style URI from a task. Local files are memory-mapped."""
    if uri.startswith("file:"):
        return SubTreeFileSystem(
            uri.removeprefix("file:"), LocalFileSystem(use_mmap=True)
        )
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return SubTreeFileSystem(path, fs)


def release_unused_memory() -> None:
    """Release unused memory that the Arrow and glibc allocators retain in a long-lived worker."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must yield name-to-column mappings."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The worker is reused, and its next task may need this memory outside Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
    sized_by: str = "text",
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but split batches into chunks by the byte size of ``sized_by``."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[row_slice]
                for row_slice in chunk_slices(batch[sized_by], portion_bytes)
            )

    return map_batches(df, lambda batches: func(iter_chunks(batches)), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    **chunk_options,
) -> DataFrame:
    """Like ``map_partitions``, but apply a stateless ``func`` to each chunk independently."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema, **chunk_options)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], ColumnBatch], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps a text column to a struct. Other columns stay in the JVM."""
    ship_library(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.RecordBatch.from_pydict(
                func(texts[row_slice]), arrow_schema
            ).to_struct_array()
            for row_slice in chunk_slices(texts, CHUNK_BYTES)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    return arrow_udf(process_texts, return_type)
