"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_safe_join(
    df: DataFrame, summary_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key summary in a way that lets Spark split hot keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. The summary, which
    may already be partitioned by the keys, is therefore rebalanced, and the join keys are projected
    as new columns. There is no broadcast hint: AQE broadcasts the summary if runtime statistics
    show that it is small.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    joined = df.join(summary_df.hint("rebalance"), join_keys, how)
    return joined.withColumns(
        {key: expr(f"coalesce({key}, {key})") for key in join_keys}
    )
