"""Tests for HTML table parsing, using synthetic well-formed and malformed pages."""

import tracemalloc
from html import escape
from itertools import count
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from chaincrew.operators import html_tables
from chaincrew.operators.html_tables import (
    BATCH_BYTES,
    CellRule,
    TableLayout,
    parse_first_table,
    parse_sectioned_rows,
    parse_table_rows,
)
from tests.support import assert_rows_equal, tuples


def parse_grid(markup):
    return [row.cells() for row in parse_first_table(markup)]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (None, []),
        ("<p>Too many requests</p>", []),
        ("<!-- <table><tr><td>old</table> --><table><tr><td>new</table>", [["new"]]),
        (
            "<script>x = '<table><td>no'</script><table><td>a<!-- <td> -->b</table>",
            [["ab"]],
        ),
        ("<table><tr><td>1</table><table><tr><td>2</table>", [["1"]]),
        ("<TABLE><THEAD><TR><TH>a<TH>b<TBODY><TR><TD>c", [["a", "b"], ["c"]]),
        (
            "<table><caption>x</caption><tr></tr><tr><td></td>stray<td>a</table>",
            [[], ["", "a"]],
        ),
        ("<table><td>&nbsp; <b>A</b>&amp;M  x\n</td>", [["A&M  x"]]),
        ("<table><td>&lt;td&gt; &amp;amp; 1 < 2", [["<td> &amp; 1 < 2"]]),
        (
            "<table><td title='a>b colspan=3' COLSPAN = \"2\"><a href='>'>x</a>",
            [["x", "x"]],
        ),
        ("<table><td colspan=0>a<td colspan=x data-colspan=3>b", [["a", "b"]]),
        (
            "<table><tr><td>a<td rowspan=3 colspan=2>b<td>c<tr><td>d<td>e<tr><td>f<tr><td>g",
            [["a", "b", "b", "c"], ["d", "b", "b", "e"], ["f", "b", "b"], ["g"]],
        ),
        ("<table><tr><td>a<table><tr><td>b</table>c<td>d</table>", [["abc", "d"]]),
        (
            "<table><tr><td>a<table><td>b</td></table></td><td>c</td>x</table>y",
            [["ab", "c"]],
        ),
        (
            "</table><td>early</td><table><tr><td>a<td rowspan=2>b<tr>",
            [["a", "b"], ["", "b"]],
        ),
    ],
)
def test_parse_first_table(markup, expected):
    assert parse_grid(markup) == expected


@given(
    st.lists(st.lists(st.text().map(str.strip), max_size=4), max_size=4), st.booleans()
)
def test_rendered_cells_round_trip(grid, close_tags):
    end_cell, end_row = ("</td>", "</tr>") if close_tags else ("", "")
    rows = ("".join(f"<td>{escape(text)}{end_cell}" for text in row) for row in grid)
    assert (
        parse_grid(f"<table>{''.join(f'<tr>{row}{end_row}' for row in rows)}</table>")
        == grid
    )


_HTML_FRAGMENTS = [
    "<table>",
    "</table>",
    "<tr>",
    "<td",
    "</td>",
    " rowspan=2",
    ">",
    "='",
    "<!--",
    "&#",
]


@example(["&#", "9" * 5000])
@given(st.lists(st.sampled_from([*_HTML_FRAGMENTS, "x", "9" * 5000])))
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(parse_grid("<table><td>" + "".join(fragments)), list)


def test_long_page_is_not_truncated(spark):
    long_page = "<table>" + "".join(f"<tr><td>{n}" for n in range(30_000))
    pages_df = spark.createDataFrame(
        [(1, long_page), (2, None)], "page_id int, html string"
    )
    last_row_df = parse_table_rows(pages_df).filter("row_idx > 29999")
    assert tuples(last_row_df) == [(1, 30_000, ["29999"], 1, False)]


@pytest.mark.parametrize("span", ["1500", "0000001500"])
def test_large_colspan_is_expanded(span):
    assert parse_grid(f"<table><td colspan={span}>a") == [["a"] * 1500]


_CELL_SPANS = st.tuples(st.integers(1, 3), st.integers(1, 3))


@given(st.lists(st.lists(_CELL_SPANS, max_size=4), max_size=5), st.integers(0, 6))
def test_span_expansion_matches_dense_grid(spans, n_columns):
    markup, filled = "<table>", {}
    for y, cells in enumerate(spans):
        markup, x = markup + "<tr>", 0
        for width, height in cells:
            x = next(column for column in count(x) if (y, column) not in filled)
            width = next((n for n in range(width) if (y, x + n) in filled), width)
            markup += f"<td colspan={width} rowspan={height}>{y}.{x}"
            filled |= {
                (y + i, x + j): f"{y}.{x}" for i in range(height) for j in range(width)
            }
    ends = [
        max((x + 1 for row, x in filled if row == y), default=0)
        for y in range(len(spans))
    ]
    grid = [[filled.get((y, x), "") for x in range(end)] for y, end in enumerate(ends)]
    assert parse_grid(markup) == grid
    actual = [
        (row.n_cells(), row.leading(n_columns).cells())
        for row in parse_first_table(markup)
    ]
    assert actual == [(len(cells), cells[:n_columns]) for cells in grid]


@pytest.mark.parametrize("span", ["9" * 8, "9" * 10, "9" * 5000], ids=len)
def test_oversized_rows_are_flagged_without_affecting_other_rows(spark, span):
    markup = (
        f"<table><tr><td>a<tr><td>b<td colspan={span} rowspan=2>c<tr><td>d<tr><td>e"
    )
    pages_df = spark.createDataFrame([(markup, "mine")], "html string, cells string")
    assert tuples(parse_table_rows(pages_df), "row_idx", "cells", "oversized") == [
        (1, ["a"], False),
        (2, None, True),
        (3, None, True),
        (4, ["e"], False),
    ]
    truncated_df = parse_table_rows(pages_df, n_columns=3).filter("oversized")
    assert tuples(truncated_df, "cells") == [(["b", "c", "c"],), (["d", "c", "c"],)]


def test_rowspan_past_last_row_adds_no_rows():
    assert parse_grid("<table><td colspan=2 rowspan=9999999999>a") == [["a", "a"]]


def test_sections_continue_across_batches_and_reset_per_page(spark, monkeypatch):
    monkeypatch.setattr(html_tables, "BATCH_BYTES", 1)
    rows = [
        "x",
        "early<td>1",
        "# one<td>",
        "name<td>",
        "a<td>2",
        "# short",
        "# two<td>",
        "b<td>3",
    ]
    markup = "<table>" + "".join(f"<tr><td>{row}" for row in rows)
    pages_df = spark.createDataFrame(
        [("list", markup)] * 2 + [(None, markup)], ["kind", "html"]
    )
    layouts = {
        "list": TableLayout(CellRule(1, "^#"), CellRule(1, "^name$"), min_cells=2)
    }
    actual_df = parse_sectioned_rows(pages_df, layouts).select(
        "row_idx", "role", "section", "heading"
    )
    roles = ["other", "data", "title", "header", "data", "other", "title", "data"]
    headings = [None, "early", *["# one"] * 4, "# two", "# two"]
    expected_per_page = list(zip(count(1), roles, [0, 0, 1, 1, 1, 1, 2, 2], headings))
    assert_rows_equal(
        tuples(actual_df),
        2 * expected_per_page + [(n, "other", 0, None) for n in range(1, 9)],
    )


def test_batch_size_and_peak_memory_are_bounded_for_large_pages(spark, monkeypatch):
    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: func)
    monkeypatch.setattr(html_tables, "fill_cores", lambda pages: stub_df)
    parse_batches = parse_table_rows(spark.sql("SELECT 1L AS page_id, '' AS html"))
    markup = "<table>" + f"<tr><td colspan=500>{'x' * 100}" * 2000
    sizes = [
        batch.nbytes
        for batch in parse_batches(
            [pa.record_batch({"page_id": [1], "html": [markup]})]
        )
    ]
    assert sum(sizes) > 10**8 and max(sizes) < 1.1 * BATCH_BYTES

    markup = "<table>" + "<tr><td>one</td><!-- --><td><b>two</b>" * 20_000
    tracemalloc.start()
    n_rows = sum(1 for _ in parse_first_table(markup))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_rows == 20_000 and peak < len(markup) / 4
