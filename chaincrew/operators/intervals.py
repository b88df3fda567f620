"""Match positions to their covering intervals without enumerating every pair.

Positions are 0-based within a group of ``size`` rows. A span is a dyadic interval: an aligned range
of 1, 2, 4, ... positions, as in a segment tree. An interval decomposes into at most two spans per
level, and a position belongs to exactly one span per level. Aggregating intervals per span and then
spans per position therefore counts each covering interval once, using ``size * log(size)`` rows
regardless of how much the intervals overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

SPAN_KEYS = ("span_level", "span_index")


def explode_interval_spans(df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each row into the spans that make up its half-open interval ``[start, end)``."""
    levels = _explode_levels(df, f"{end} - {start}").withColumns(
        {
            "_first": expr(f"shiftright({start} - 1, span_level) + 1"),
            "_last": expr(f"shiftright({end}, span_level) - 1"),
        }
    )
    # Skip a span if its sibling is also inside the interval, since their parent covers both.
    unpaired = "array(if(_first % 2 = 1, _first, NULL), if(_last % 2 = 0, _last, NULL))"
    spans = levels.filter("_first <= _last").selectExpr(
        "*", f"explode({unpaired}) AS span_index"
    )
    return spans.filter("span_index IS NOT NULL").drop("_first", "_last")


def explode_position_spans(df: DataFrame, position: str, size: str) -> DataFrame:
    """Explode each row into the spans that contain its position."""
    levels = _explode_levels(df, size)
    return levels.withColumn("span_index", expr(f"shiftright({position}, span_level)"))


def _explode_levels(df: DataFrame, length: str) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(sequence(0, length(bin({length})) - 1)) AS span_level"
    )
