"""Parquet tables with one directory per value of a partition column."""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from chaincrew.sources import files
from chaincrew.sources.workspace import resolve_output_dir


class _PendingCommit(NamedTuple):
    """A pending overwrite whose rows are fully written to the hidden staging directory ``copy``."""

    copy: str
    schema: str
    partitions: list | None
    order_by: list[str]


@dataclass(frozen=True)
class Table:
    """A table partitioned by a non-null, low-cardinality column, such as a season or week.

    A schema file next to the data preserves column order and makes an empty table readable. It is
    written last, so it also serves as a success marker.

    Spark overwrites a partition by deleting it and then renaming the new one, so a failure in
    between would lose data. Existing partitions are therefore left untouched until the new rows
    are fully staged and a commit marker points to them. While the marker is set, ``read`` serves
    those partitions from staging, and the next write completes the commit. Overwrites thus appear
    atomic wherever a job fails, and new rows may be derived from the table itself.

    ``then_by`` lists the subpartition columns.
    """

    spark: SparkSession
    path: str
    partition_by: str = "season"
    then_by: Sequence[str] = ()

    @classmethod
    def named(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        partition_by: str = "season",
    ) -> "Table":
        """Return the table with the given name in a job's output directory."""
        return cls(
            spark, f"{resolve_output_dir(spark, output_dir)}/{name}", partition_by
        )

    def exists(self) -> bool:
        """Return whether a full write of the table has completed."""
        return bool(
            files.read_text_file(self.spark, self._schema_note) or self._pending_swap()
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if not (commit := self._pending_swap()):
            return self._in_place(partitions)
        df = self._incoming(commit)
        if commit.partitions is not None:
            unchanged = self._in_place(partitions).filter(
                ~self._among(commit.partitions)
            )
            df = unchanged.unionByName(df, allowMissingColumns=True).to(
                unchanged.schema
            )
        return df if partitions is None else df.filter(self._among(partitions))

    def overwrite(self, df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df``, optionally sorted, and return the stored rows."""
        self._replace(df, None, order_by)
        return self.read()

    def append(self, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Append rows, creating the table if needed. A failure may leave a partial append."""
        if not self.exists():
            self._replace(df, None, order_by)
            return
        self._finish_swap()
        self._revoke_stamps(None)
        self._writer(df, order_by).mode("append").parquet(self.path)

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> None:
        """Idempotently append the rows whose keys, which must be non-null, are not yet stored.

        Rows with equal keys must be in the same partition. ``df`` is read several times.
        """
        if not self.exists():
            self._replace(df, None, order_by)
        elif partitions := self.partitions_of(df):
            self.append(
                df.join(self.read(partitions), list(keys), "left_anti"), order_by
            )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection, order_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others untouched."""
        self._replace(df, list(partitions), order_by)

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        partitions: Collection | None = None,
    ) -> None:
        """Upsert ``updates``, matching stored rows on ``keys`` with null-safe equality.

        ``partitions`` lists the partitions to search and rewrite, and must cover ``updates``.
        If omitted, only partitions that lose or gain a row are rewritten, but finding them
        requires scanning all stored keys unless ``keys`` includes the partition column.
        ``updates`` is read several times.
        """
        if not self.exists():
            self._replace(updates, None)
            return
        changed_keys = updates.select(
            *[col(key).alias(f"changed_{key}") for key in keys]
        ).distinct()
        join_condition = expr(" AND ".join(f"{key} <=> changed_{key}" for key in keys))
        if partitions is None:
            affected = updates
            if self.partition_by not in keys:
                affected = updates.unionByName(
                    self.read().join(changed_keys, join_condition, "left_semi")
                )
            partitions = self.partitions_of(affected)
        if partitions:
            unchanged = self.read(partitions).join(
                changed_keys, join_condition, "left_anti"
            )
            self.replace_partitions(unchanged.unionByName(updates), partitions)

    def stored_partitions(self) -> list[int]:
        """List the values of an integer partition column, including those in a pending commit."""
        values = {
            int(path.removeprefix(self._folder(""))) for path in self._folders(None)
        }
        if commit := self._pending_swap():
            values.update(self.partitions_of(self._incoming(commit)))
        return sorted(values)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def stamps(self) -> dict:
        """Return completion labels by partition, with the table-level label under None."""
        return dict(self.recall("stamps") or [])

    def stamp(self, label: str, partition: int | None = None) -> None:
        """Mark the table or one partition as complete. The next write to it clears the marker."""
        self.stamp_partitions({partition: label})

    def stamp_partitions(self, labels: Mapping) -> None:
        """Mark several partitions as complete. Each label may be any JSON value."""
        self._keep_stamps(self.stamps() | dict(labels))

    def has_stamp(self, label: str, partition: int | None = None) -> bool:
        """Return whether the table or partition is still marked complete with this label."""
        return self.stamps().get(partition) == label

    def remember(self, name: str, value) -> None:
        """Save a small JSON value as metadata. Unlike a completion marker, it survives writes."""
        files.write_text_file(
            self.spark, f"{self.path}/_{name}.json", json.dumps(value)
        )

    def recall(self, name: str):
        """Return the metadata value last saved under ``name``, or None."""
        return json.loads(
            files.read_text_file(self.spark, f"{self.path}/_{name}.json") or "null"
        )

    def _in_place(self, partitions: Collection | None) -> DataFrame:
        schema_json = files.read_text_file(self.spark, self._schema_note)
        if not schema_json:
            raise FileNotFoundError(f"No complete table at {self.path}")
        schema = StructType.fromJson(json.loads(schema_json))
        reader = self.spark.read.schema(schema)
        if partitions is None:
            return reader.parquet(self.path).to(schema.toNullable())
        # Pass explicit partition paths to avoid listing files in the other partitions.
        df = reader.option("basePath", self.path).parquet(*self._folders(partitions))
        return df.to(schema.toNullable()).filter(self._among(partitions))

    def _incoming(self, commit: _PendingCommit) -> DataFrame:
        schema = StructType.fromJson(json.loads(commit.schema))
        return self.spark.read.schema(schema).parquet(f"{self.path}/{commit.copy}/rows")

    def _replace(
        self, df: DataFrame, partitions: list | None, order_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the given partitions, or the whole table if ``partitions`` is None."""
        self._finish_swap()
        if not (self.exists() and self._folders(partitions)):
            self._revoke_stamps(partitions)
            self._put_in_place(df, partitions, order_by)
            return
        commit = _PendingCommit(
            f"_incoming-{uuid.uuid4().hex}", df.schema.json(), partitions, [*order_by]
        )
        fs, staging_path = files.resolve_hadoop_path(
            self.spark, f"{self.path}/{commit.copy}"
        )
        try:
            df.write.parquet(f"{self.path}/{commit.copy}/rows")
            self._revoke_stamps(partitions)
            self.remember("swap", commit)
            self._finish_swap()
        finally:
            if not self._pending_swap():
                fs.delete(staging_path, True)

    def _pending_swap(self) -> _PendingCommit | None:
        commit_fields = self.recall("swap")
        return commit_fields and _PendingCommit(*commit_fields)

    def _finish_swap(self) -> None:
        if commit := self._pending_swap():
            self._put_in_place(
                self._incoming(commit), commit.partitions, commit.order_by
            )
            self.remember("swap", None)

    def _put_in_place(
        self, df: DataFrame, partitions: list | None, order_by: Sequence[str]
    ) -> None:
        partition_dirs = self._folders(partitions)
        for _ in self.then_by:
            partition_dirs = [
                child
                for parent in partition_dirs
                for child in files.list_visible_paths(self.spark, parent)
            ]
        old_files = [
            next(files.list_visible_paths(self.spark, path), None)
            for path in partition_dirs
        ]
        writer = self._writer(df, order_by).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        # Dynamic overwrite skips partitions with no new rows, so clear any that still have old files.
        for path, old_file in zip(partition_dirs, old_files, strict=True):
            if old_file and files.exists(self.spark, old_file):
                df.drop(*self._layout).limit(0).write.mode("overwrite").parquet(path)
        if partitions is None:
            files.write_text_file(self.spark, self._schema_note, df.schema.json())

    def _revoke_stamps(self, partitions: list | None) -> None:
        labels = self.stamps()
        stale_keys = labels if partitions is None else [None, *partitions]
        self._keep_stamps({key: labels[key] for key in labels if key not in stale_keys})

    def _keep_stamps(self, labels: dict) -> None:
        if labels != self.stamps():
            self.remember("stamps", list(labels.items()))

    def _writer(self, df: DataFrame, order_by: Sequence[str] = ()) -> DataFrameWriter:
        # Both shuffles split large partitions across tasks and coalesce small ones.
        if order_by:
            sort_columns = [*self._layout, *order_by]
            repartitioned = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        else:
            repartitioned = df.hint("rebalance", *self._layout)
        return repartitioned.write.partitionBy(*self._layout)

    def _folder(self, value) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _folders(self, partitions: Collection | None) -> list[str]:
        """List the existing directories of the given partitions, or of all partitions if None."""
        if partitions is None:
            entries = files.list_visible_paths(self.spark, self.path)
            return [path for path in entries if path.startswith(self._folder(""))]
        return [
            path
            for path in map(self._folder, partitions)
            if files.exists(self.spark, path)
        ]

    def _among(self, partitions: Collection) -> Column:
        return col(self.partition_by).isin(list(partitions))

    @property
    def _layout(self) -> list[str]:
        return [self.partition_by, *self.then_by]

    @property
    def _schema_note(self) -> str:
        return f"{self.path}/_schema.json"
