"""Store a tokenized corpus as Arrow files of fixed-length sequences that a trainer can memory-map.

Each file uses the Arrow IPC file format: record batches followed by a footer that indexes them.
Each row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit if the vocabulary requires it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their end offsets in it.

The ``manifest`` Parquet table lists the files in order. Each task attempt writes to a unique file
name and only committed attempts are listed, so readers never see output from failed attempts, such
as those on a lost executor.
"""

import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from chaincrew.llm.arrays import TOKEN_DTYPE, from_flat
from chaincrew.llm.corpus import select_texts
from chaincrew.llm.tasks import map_partitions
from chaincrew.llm.tokenizing import ENCODING_CHUNK_BYTES, JsonTokenizer

_MANIFEST_SCHEMA = "part int, file string, n_tokens long, n_sequences long"
_TOKENS_PER_BATCH = 1 << 19
_MAX_OPEN_FILES = 512


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: JsonTokenizer,
    end_id: int,
    sequence_length: int = 2048,
) -> None:
    """Tokenize the documents and write them in ``doc_id`` order, each followed by ``end_id``.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Every
    row is written, including duplicates. Null ids sort last, and ties are broken by text hash.
    Empty input produces an empty manifest. Fails if ``folder`` already contains a manifest.
    """
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    id_type = np.uint16 if max(tokenizer.n_ids - 1, end_id) < 2**16 else np.uint32
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    write_partition = partial(
        _write_file, folder, broadcast_tokenizer, end_id, sequence_length, id_type
    )
    manifest = map_partitions(
        sorted_docs,
        write_partition,
        _MANIFEST_SCHEMA,
        portion_bytes=ENCODING_CHUNK_BYTES,
    )
    # There is at most one row per task, so all rows fit in a single window partition.
    window = Window.partitionBy(col("part") < 0).orderBy("part")
    offset_cols = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(window) - col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    manifest.withColumns(offset_cols).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset) and ``ids``."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    repartitioned = manifest.repartitionByRange(max(1, manifest.count()), "first_token")
    read_partition = partial(_read_files, folder)
    return map_partitions(
        repartitioned,
        read_partition,
        "doc_id long, start long, ids binary",
        sized_by="file",
    )


class TokenSequences:
    """A random-access dataset of the sequences in a directory, for use in a training data loader.

    Open files are kept in an LRU cache. A pickled copy, as in a data loader worker, reopens them.
    """

    def __init__(self, folder: str) -> None:
        self._folder = folder
        fs, path = _locate(f"{folder}/manifest")
        manifest = pq.read_table(path, filesystem=fs).sort_by("part")
        self._files = manifest["file"].to_pylist()
        self._starts = manifest["first_sequence"].to_numpy()
        self._length = int(manifest["n_sequences"].to_numpy().sum())
        self._reader = lru_cache(_MAX_OPEN_FILES)(_open_arrow_file)

    def __reduce__(self):
        return TokenSequences, (self._folder,)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask, as zero-copy views for local files."""
        if not 0 <= index < self._length:
            raise IndexError(index)
        file_index = np.searchsorted(self._starts, index, "right") - 1
        reader = self._reader(f"{self._folder}/{self._files[file_index]}")
        sequences_per_batch = int(reader.schema.metadata[b"sequences_per_batch"])
        batch_index, row_index = divmod(
            int(index - self._starts[file_index]), sequences_per_batch
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


class _SequenceBatcher:
    """Buffers tokenized documents and emits record batches with a fixed number of sequences."""

    def __init__(self, length: int, id_type: type) -> None:
        sequences_per_batch = max(1, _TOKENS_PER_BATCH // length)
        self.n_tokens = 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            },
            {"sequences_per_batch": str(sequences_per_batch)},
        )
        self._length = length
        self._batch_tokens = sequences_per_batch * length
        self._ids = np.empty(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_ends = np.empty(0, np.int64)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_ends: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Append documents to the buffer and yield any full batches."""
        self.n_tokens += len(token_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_ends = np.concatenate([self._doc_ends, len(self._ids) + doc_ends])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        while len(self._ids) >= self._batch_tokens:
            yield self._take(self._batch_tokens)

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Flush the remaining tokens, padding the last sequence."""
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        length = self._length
        padding = (0, -n_tokens % length)
        token_ids = np.pad(self._ids[:n_tokens], padding)
        mask = np.pad(np.ones(n_tokens, bool), padding)
        cumulative_docs = np.searchsorted(
            self._doc_ends, np.arange(0, len(token_ids) + 1, length), "right"
        )
        n_docs = int(cumulative_docs[-1])
        offsets = pa.array(cumulative_docs, pa.int32())
        doc_ends = pa.array((self._doc_ends[:n_docs] - 1) % length + 1, pa.int32())
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(token_ids), length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            pa.ListArray.from_arrays(offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(offsets, doc_ends),
        ]
        self._ids = self._ids[n_tokens:]
        self._doc_ids, self._doc_ends = (
            self._doc_ids[n_docs:],
            self._doc_ends[n_docs:] - n_tokens,
        )
        return pa.record_batch(columns, self.schema)


def _write_file(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    length: int,
    id_type: type,
    parts: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    if (first_chunk := next(parts, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    fs, path = _locate(folder)
    fs.create_dir(path)
    batcher = _SequenceBatcher(length, id_type)
    with (
        fs.open_output_stream(f"{path}/{file_name}") as sink,
        pa.ipc.new_file(sink, batcher.schema) as writer,
    ):
        for chunk in chain([first_chunk], parts):
            token_ids, offsets = tokenizer.value.encode_documents(chunk["text"], end_id)
            for batch in batcher.add(chunk["doc_id"], token_ids, offsets[1:]):
                writer.write_batch(batch)
        for batch in batcher.finish():
            writer.write_batch(batch)
    yield {
        "part": [partition_id],
        "file": [file_name],
        "n_tokens": [batcher.n_tokens],
        "n_sequences": [-(-batcher.n_tokens // length)],
    }


def _read_files(folder: str, parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in parts:
        for entry in chunk.to_pylist():
            yield from _read_documents(
                _open_arrow_file(f"{folder}/{entry['file']}"), entry["first_token"]
            )


def _read_documents(reader: pa.RecordBatchFileReader, start: int) -> Iterator[dict]:
    buffered_ids = []
    for batch_index in range(reader.num_record_batches):
        batch = reader.get_batch(batch_index)
        n_buffered = sum(map(len, buffered_ids))
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        buffered_ids.append(unpadded_ids.to_numpy())
        row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
        if len(row_indices):
            doc_ends = (
                row_indices * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            offsets = np.concatenate([[0], n_buffered + doc_ends])
            token_ids = np.concatenate(buffered_ids, dtype=TOKEN_DTYPE)
            yield {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "ids": from_flat(token_ids, offsets),
            }
            start = start + offsets[-1]
            buffered_ids = [token_ids[offsets[-1] :]]


def _open_arrow_file(uri: str) -> pa.RecordBatchFileReader:
    fs, path = _locate(uri)
    is_local = isinstance(fs, LocalFileSystem)
    return pa.ipc.open_file(
        pa.memory_map(path) if is_local else fs.open_input_file(path)
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to an Arrow file system and path."""
    if ":/" not in (path := uri.removeprefix("file:")):
        return LocalFileSystem(), str(Path(path).absolute())
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
