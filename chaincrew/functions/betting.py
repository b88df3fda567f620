"""Column expressions for ranking betting providers and grading bets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, expr, lit, nullifzero

# Providers in priority order, most trusted first.
PROVIDER_PRIORITY = (
    "consensus",
    "teamrankings",
    "numberfire",
    "Caesars",
    "Caesars (Pennsylvania)",
    "William Hill (New Jersey)",
    "SugarHouse",
    "Bovada",
)


def provider_rank(priority: Sequence[str] = PROVIDER_PRIORITY) -> Column:
    """Return the provider's 1-based rank in ``priority``, or null if there is no exact match."""
    return nullifzero(array_position(lit(list(priority)), col("provider")))


def grade_bet(cover_margin: str, above: str = "Win", below: str = "Lose") -> Column:
    """Grade a bet by its margin against the line: ``Push`` at 0, null if the margin is null."""
    return expr(
        f"CASE sign({cover_margin}) WHEN 1 THEN '{above}' WHEN -1 THEN '{below}' WHEN 0 THEN 'Push' END"
    )
