"""Window computations over groups that may be too large for one task.

A regular window sorts each group in a single task. Here the rows are first range-partitioned into
evenly sized blocks, so a large group spans many of them. Windows then run within each block, and
values carried over from the group's other blocks are computed from one summary row per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit, spark_partition_id

from chaincrew.functions.expressions import named
from chaincrew.operators.joins import skew_safe_join
from chaincrew.sources.workspace import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by non-null ``keys`` and sorted ascending by ``order``, without ties.

    Call ``split`` first. Its result can be filtered and passed to the other methods any number of
    times, including those of an ordering with additional keys. Values are SQL expressions.

    Set ``bounded`` to use regular windows when every group is known to fit in one task.
    """

    keys: Sequence[str]
    order: Sequence[str]
    bounded: bool = False

    def split(self, df: DataFrame) -> DataFrame:
        """Assign block IDs. Range boundaries are sampled, so materialize to keep them stable."""
        if self.bounded:
            return df.withColumn(BLOCK_COLUMN, lit(0))
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()), "blocks"
        )

    def number(self, df: DataFrame, name: str, start: int = 1) -> DataFrame:
        """Number the rows of each group."""
        counted = self.totals_before(df, **{name: "1"})
        return counted.withColumn(name, expr(f"{name} + {start}"))

    def totals_before(self, df: DataFrame, **values: str) -> DataFrame:
        """Add each value's running total over the group's preceding rows (0 for the first row)."""
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return self._scan(
            df,
            values,
            of_block="sum({value})",
            inherited=f"sum({{of_block}}) OVER ({self._across_blocks} {frame})",
            of_row=f"coalesce(sum({{value}}) OVER ({self._inside_block} {frame}), 0)"
            " + coalesce({inherited}, 0)",
        )

    def previous(self, df: DataFrame, **values: str) -> DataFrame:
        """Add the ``lag`` of each value (null for the group's first row)."""
        return self._neighbor(df, values, "lag", "max_by")

    def following(self, df: DataFrame, **values: str) -> DataFrame:
        """Add the ``lead`` of each value (null for the group's last row)."""
        return self._neighbor(df, values, "lead", "min_by")

    def _neighbor(
        self, df: DataFrame, values: dict[str, str], offset_fn: str, agg_fn: str
    ) -> DataFrame:
        # Wrap in a struct to distinguish a null value from having no adjacent row in the block.
        wrapped = "named_struct('value', {value})"
        return self._scan(
            df,
            values,
            of_block=f"{agg_fn}({wrapped}, struct({', '.join(self.order)}))",
            inherited=f"{offset_fn}({{of_block}}) OVER ({self._across_blocks})",
            of_row=f"coalesce({offset_fn}({wrapped}) OVER ({self._inside_block}), {{inherited}}).value",
        )

    def _scan(
        self,
        df: DataFrame,
        values: dict[str, str],
        of_block: str,
        inherited: str,
        of_row: str,
    ) -> DataFrame:
        """Apply three SQL templates: the block aggregate, the carry-over and the per-row result."""
        results = {
            name: expr(of_row.format(value=value, inherited=f"_carried_{name}"))
            for name, value in values.items()
        }
        carried = {f"_carried_{name}": value for name, value in values.items()}
        return (
            self._inherit(df, carried, of_block, inherited)
            .withColumns(results)
            .drop(*carried)
        )

    def _inherit(
        self, df: DataFrame, values: dict[str, str], of_block: str, inherited: str
    ) -> DataFrame:
        """Add the values carried over to each row's block from the group's other blocks."""
        if self.bounded:
            return df.withColumns(dict.fromkeys(values, lit(None)))
        block_keys = [*self.keys, BLOCK_COLUMN]
        summaries = df.groupBy(*block_keys).agg(
            *named(
                **{name: of_block.format(value=value) for name, value in values.items()}
            )
        )
        carry_over = summaries.select(
            *block_keys,
            *named(**{name: inherited.format(of_block=name) for name in values}),
        )
        return df.join(carry_over, block_keys, "left")

    @property
    def _inside_block(self) -> str:
        return f"PARTITION BY {', '.join([*self.keys, BLOCK_COLUMN])} ORDER BY {', '.join(self.order)}"

    @property
    def _across_blocks(self) -> str:
        # A group has at most one summary per shuffle partition, so even a global window is small.
        return f"PARTITION BY {', '.join(self.keys) or f'{BLOCK_COLUMN} < 0'} ORDER BY {BLOCK_COLUMN}"


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Compute ``row_number`` over groups of any size."""
    ordering = Ordering(keys, order)
    return ordering.number(ordering.split(df), name, start).drop(BLOCK_COLUMN)


def rank_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Compute ``rank`` over groups of any size, ordered by non-null columns. Reads ``df`` twice."""
    ranks = _count_values(df, keys, order).selectExpr(
        *keys, *order, f"n_below + 1 AS {name}"
    )
    return skew_safe_join(df, ranks, [*keys, *order])


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute each group's exact median of a non-null column without collecting its values."""
    counts = _count_values(df, keys, [value])
    midpoints = counts.groupBy(*keys).agg(*named(half="sum(n_equal) / 2"))
    middle = skew_safe_join(counts, midpoints, keys).filter(
        "half BETWEEN n_below AND n_below + n_equal"
    )
    return middle.groupBy(*keys).agg(avg(value).alias(name))


def _count_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Count the rows equal to and below each value per group, aggregating ties before the sort."""
    ordering = Ordering(keys, order)
    counts = df.groupBy(*keys, *order).agg(*named(n_equal="count(*)"))
    return ordering.totals_before(ordering.split(counts), n_below="n_equal")
