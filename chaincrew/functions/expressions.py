"""Helpers for building columns from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword: ``named(n="count(*)")`` gives ``count(*) AS n``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def explode_rows(*rows: dict[str, str]) -> Column:
    """Explode a row in a single pass. Each dict maps one output row's column names to SQL."""
    structs = (
        ", ".join(f"'{name}', {sql}" for name, sql in row.items()) for row in rows
    )
    return expr(
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def unrolled_array_sql(template: str, length: int) -> str:
    """Return SQL for an array built by substituting each index for ``{i}`` in the template.

    Unlike ``transform``, the unrolled form supports codegen and can contain aggregates.
    """
    return f"array({', '.join(template.format(i=i) for i in range(length))})"
