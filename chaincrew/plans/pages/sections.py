"""Parse rating pages, each a single table with one titled section of game rows per school."""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.catalog import job
from chaincrew.functions.expressions import named
from chaincrew.functions.numbers import extract_first_number
from chaincrew.operators.html_tables import (
    DATA,
    TITLE,
    CellRule,
    TableLayout,
    parse_sectioned_rows,
    parse_table_rows,
)
from chaincrew.sources.feeds import read_feed
from chaincrew.sources.schemas import RATING_COLUMNS, SPLIT_COLUMNS

RATINGS, SPLITS = "gr", "gs"

# Positions are 1-based: four game cells, a score, then four metric triples separated by spacers.
METRIC_CELL_POSITIONS = (5, 7, 8, 9, 11, 12, 13, 15, 16, 17, 19, 20, 21)
METRIC_NAMES = {
    RATINGS: ("non_garbage_score", *RATING_COLUMNS),
    SPLITS: ("non_garbage_final_score", *SPLIT_COLUMNS),
}
N_PAGE_COLUMNS = max(METRIC_CELL_POSITIONS)

# On a splits page, any row with neither a result (W/L) nor the result header (R) starts a section.
_HEADER_ROW_RULE = CellRule(2, r"\AOpponent\Z")
LAYOUTS = {
    RATINGS: TableLayout(CellRule(2, "Game Rating"), _HEADER_ROW_RULE, min_cells=3),
    SPLITS: TableLayout(CellRule(3, r"\A(?![RLW]\Z)"), _HEADER_ROW_RULE, min_cells=3),
}

# Titles look like "<school> 2022 Game Ratings". Match greedily, as a school name may contain " 2".
_TITLE_SCHOOL_PATTERN = r"\A[^\r\n]*(?= 2)"


def cell(position: int) -> str:
    """Return SQL for the cell text at a 1-based position, which is null if the row is shorter."""
    return f"get(cells, {position - 1})"


def extract_section_rows(
    pages: DataFrame, n_columns: int | None = N_PAGE_COLUMNS
) -> DataFrame:
    """Extract the pages' game rows, each with its ``section`` number and that section's ``team``.

    By default, ``cells`` holds only the columns defined by the site's layout and ignores trailing
    ones. With ``n_columns=None`` it holds all columns, and is null for oversized rows.
    """
    rows = parse_sectioned_rows(
        pages.filter(f"kind IN {tuple(LAYOUTS)}"), LAYOUTS, n_columns=n_columns
    )
    team_expr = f"regexp_substr(heading, r'{_TITLE_SCHOOL_PATTERN}') AS team"
    return rows.filter(f"role = '{DATA}'").selectExpr(
        "page_id", "row_idx", "season", "kind", "section", team_expr, "cells"
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with its row counts and a ``status`` for its most severe issue."""
    rows = parse_sectioned_rows(
        pages.select("page_id", "kind", "html"), LAYOUTS, n_columns=0
    )
    count_exprs = {
        "n_rows": "count(*)",
        "n_sections": f"count_if(role = '{TITLE}')",
        "n_game_rows": f"count_if(role = '{DATA}')",
        "n_short_rows": f"count_if(role = '{DATA}' AND n_cells < {N_PAGE_COLUMNS})",
        "n_oversized_rows": "count_if(oversized)",
    }
    table_stats = rows.groupBy("page_id").agg(
        *named(**count_exprs, first_oversized_row="min(if(oversized, row_idx, NULL))")
    )
    status = """CASE WHEN n_rows = 0 THEN 'no table'
                     WHEN n_oversized_rows > 0 THEN 'oversized rows'
                     WHEN n_game_rows = 0 THEN 'no games'
                     WHEN n_short_rows > 0 THEN 'short rows' ELSE 'ok' END"""
    page_stats = pages.select("page_id", "season", "kind").join(
        table_stats, "page_id", "left"
    )
    return page_stats.fillna(0, list(count_exprs)).selectExpr(
        "*", f"{status} AS status"
    )


def parse_cell_values(rows: DataFrame) -> DataFrame:
    """Explode game rows into one row per metric cell, with its raw text and parsed number."""
    cells = rows.selectExpr("*", f"explode(array{METRIC_CELL_POSITIONS}) AS cell_idx")
    cell_texts = cells.filter("cell_idx <= size(cells)").selectExpr(
        "page_id", "row_idx", "cell_idx", "get(cells, cell_idx - 1) AS cell_text"
    )
    return cell_texts.withColumn("value", extract_first_number("cell_text"))


@job
def extract_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first table of every stored page as ordered rows of cell texts.

    A row whose spans make it too large to store keeps its index and has null ``cells``.
    """
    rows = parse_table_rows(
        read_feed(spark, data_dir, "rating_pages").select("page_id", "html")
    )
    return rows.select("page_id", "row_idx", "cells")


@job
def page_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split page tables into team sections and forward-fill each title's team to its game rows."""
    return extract_section_rows(
        read_feed(spark, data_dir, "rating_pages"), n_columns=None
    )


@job
def page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored pages lack a table or games, or have short or oversized rows."""
    return validate_pages(read_feed(spark, data_dir, "rating_pages"))


@job
def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the number in every rating cell, keeping the raw text for debugging parse failures."""
    return parse_cell_values(
        extract_section_rows(read_feed(spark, data_dir, "rating_pages"))
    )
