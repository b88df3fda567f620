"""Materialize intermediate results on shared storage so they survive executor loss."""

import itertools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from chaincrew.sources import files

# Uniquely named directories that this process has written intermediate results to.
_owned_dirs: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chaincrew-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application for cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/chaincrew-{app_id}/{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the job's output directory, defaulting to a new scratch path for trial runs."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else make_scratch_path(spark, "output")
    )


def materialize(
    df: DataFrame, label: str, session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, optionally in another session.

    This truncates the lineage and gives the planner accurate sizes for choosing join strategies.
    """
    spark = session or df.sparkSession
    return _write_and_reload(spark, df, make_scratch_path(spark, label))


class LoopCheckpointer:
    """Checkpoints loop state to two alternating directories to keep storage bounded.

    Each saved state may depend on the previous checkpoint, but not on any older one.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._paths = itertools.cycle(
            [make_scratch_path(spark, label), make_scratch_path(spark, label)]
        )

    def save(self, state: DataFrame) -> DataFrame:
        """Checkpoint the next state and return the reloaded DataFrame."""
        return _write_and_reload(self._spark, state, next(self._paths))


def delete_intermediates(spark: SparkSession) -> None:
    """Delete all data materialized by this process. Call only once no job result is needed."""
    while _owned_dirs:
        fs, path = files.resolve_hadoop_path(spark, _owned_dirs.pop())
        fs.delete(path, True)


def _write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    _owned_dirs.add(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
