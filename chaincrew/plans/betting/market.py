"""Spread movement over time and disagreement between providers."""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.clock import seconds_between
from chaincrew.functions.expressions import named
from chaincrew.operators.intervals import (
    SPAN_KEYS,
    explode_interval_spans,
    explode_position_spans,
)
from chaincrew.operators.joins import skew_safe_join
from chaincrew.operators.ordered import Ordering
from chaincrew.plans.betting.lines import filter_timestamped_spreads
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.workspace import materialize

_QUOTE_ORDER = ("quoted_at", "line_seq")


def summarize_spread_movement(quotes: DataFrame) -> DataFrame:
    """Summarize spread movement from the first quote to the last, per game and provider."""
    ordering = Ordering(["game_id", "provider"], _QUOTE_ORDER)
    transitions = ordering.following(
        ordering.split(_select_spreads(quotes)), next="struct(quoted_at, spread)"
    )
    transitions = transitions.withColumn(
        "held", seconds_between("quoted_at", "next.quoted_at").cast("double")
    )
    last_spread = "max(if(next IS NULL, spread, NULL))"
    return transitions.groupBy("game_id", "provider").agg(
        *named(
            n_quotes="count(*)",
            n_moves="count_if(next.spread <> spread)",
            open_spread="min_by(spread, struct(quoted_at, line_seq))",
            last_spread=last_spread,
            low_spread="min(spread)",
            high_spread="max(spread)",
            largest_move="coalesce(max(abs(next.spread - spread)), 0)",
            time_weighted_spread=f"nvl(try_divide(sum(spread * held), sum(held)), {last_spread})",
        )
    )


def build_market_snapshots(quotes: DataFrame) -> DataFrame:
    """Return each quote with a summary of all providers' active spreads as of that quote.

    A spread is valid from its position in the game's quote sequence until the provider's next quote.
    The range join runs as an equi-join on spans, which avoids pairing each quote with every provider.
    """
    intervals = materialize(
        _build_validity_intervals(_select_spreads(quotes)), "standing-spreads"
    )
    span_stats = (
        explode_interval_spans(intervals, "place", "replaced_at")
        .groupBy("game_id", *SPAN_KEYS)
        .agg(
            *named(
                n="count(*)",
                low="min(spread)",
                best="min(struct(-spread AS cost, provider))",
            )
        )
    )
    joined_df = skew_safe_join(
        explode_position_spans(intervals, "place", "n_quotes"),
        span_stats,
        ["game_id", *SPAN_KEYS],
    )
    return joined_df.groupBy("line_seq", "game_id", "provider", "spread").agg(
        *named(
            n_providers="int(sum(n))",
            low_spread="min(low)",
            high_spread="0 - min(best).cost",
            best_home_provider="min(best).provider",
        )
    )


def _select_spreads(quotes: DataFrame) -> DataFrame:
    return filter_timestamped_spreads(quotes).select(
        "game_id", "provider", "spread", *_QUOTE_ORDER
    )


def _build_validity_intervals(spreads: DataFrame) -> DataFrame:
    game_ordering = Ordering(["game_id"], _QUOTE_ORDER)
    blocks = game_ordering.split(spreads)
    numbered_df = game_ordering.number(blocks, "place", start=0)
    with_next_df = Ordering(["game_id", "provider"], _QUOTE_ORDER).following(
        numbered_df, next_place="place"
    )
    quote_counts = blocks.groupBy("game_id").agg(*named(n_quotes="count(*)"))
    return skew_safe_join(with_next_df, quote_counts, "game_id").selectExpr(
        "line_seq",
        "game_id",
        "provider",
        "spread",
        "place",
        "n_quotes",
        "coalesce(next_place, n_quotes) AS replaced_at",
    )


@job
def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's spread movement for each game."""
    return summarize_spread_movement(read_feed(spark, data_dir, "betting_lines"))


@job
def market_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of spreads across providers and the best home line as of each quote."""
    return build_market_snapshots(read_feed(spark, data_dir, "betting_lines"))
