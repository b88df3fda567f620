"""Save and load fitted models."""

from pyspark.sql import SparkSession

from chaincrew.operators.regression import LinearModel
from chaincrew.sources.workspace import resolve_output_dir


def save_model(
    spark: SparkSession, output_dir: str | None, name: str, model: LinearModel
) -> None:
    """Save a model to a job's output directory."""
    model.save(spark, f"{resolve_output_dir(spark, output_dir)}/models/{name}")


def load_model(spark: SparkSession, output_dir: str, name: str) -> LinearModel:
    """Load a saved model to score new rows without refitting."""
    return LinearModel.load(
        spark, f"{resolve_output_dir(spark, output_dir)}/models/{name}"
    )
