"""SQL aggregate expressions with explicit handling of nulls and zero variance."""


def lenient_sum(value: str) -> str:
    """Return SQL for a sum that ignores nulls and defaults to 0."""
    return f"coalesce(sum({value}), 0)"


def strict_sum(value: str, where: str = "true") -> str:
    """Return SQL for a sum that is NaN if any row matching ``where`` has a null value.

    NaN propagates through addition, so partial sums can be rolled up to any coarser grain without
    tracking a separate null count. Apply ``nanvl(total, NULL)`` to get the final value.
    """
    return f"sum(if({where}, coalesce(double({value}), double('nan')), 0))"


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation of non-null pairs.

    The result is null if either input is constant, a case in which the built-in ``corr`` fails.
    """
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return (
        f"if({_has_multiple_values(x)} AND {_has_multiple_values(y)}, {pearson}, NULL)"
    )


def slope(x: str, y: str) -> str:
    """Return SQL for the OLS slope of y on x over non-null pairs, or null if x is constant."""
    return f"if({_has_multiple_values(x)}, try_divide(covar_pop({x}, {y}), var_pop({x})), NULL)"


def _has_multiple_values(value: str) -> str:
    return f"min({value}) < max({value})"
