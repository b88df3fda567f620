"""Parse the first table of each stored HTML page into ordered rows of cell text.

Each page is parsed in a single streaming pass that holds only the current row and the active
rowspans. Rows are emitted in size-bounded Arrow batches, already numbered and assigned to sections,
which avoids both a table-sized value and a shuffle. Parsing runs in Python because a rowspan shifts
the cells in later rows.
"""

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaincrew.operators.sizing import fill_cores

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 1 << 22
# A little markup can expand to an arbitrarily large row. Rows over this limit are not materialized.
MAX_ROW_BYTES = 1 << 28
TITLE = "title"
HEADER = "header"
DATA = "data"
OTHER = "other"

_CELL_BYTES = 16
_MAX_COUNT_DIGITS = 18
_ROW_SCHEMA = "row_idx int, cells array<string>, n_cells bigint, oversized boolean"
_SECTION_SCHEMA = "role string, section int, heading string"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    r"<(?:t[dh]>(?P<plain_cell>[^<&]*+)</t[dh]>"
    r"|!--.*?(?:-->|\Z)"
    r"|(?P<code>script|style)\b.*?(?:</(?P=code)\s*>|\Z)"
    rf"|(?P<tag>/?t(?:[dhr]|able|head|body|foot))(?=[\s/>])(?P<attributes>{_ATTRIBUTES})>?)",
    re.I | re.S,
)
_ANY_TAG = re.compile(rf"</?[A-Za-z]{_ATTRIBUTES}>?")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s/]*))?""")
_COUNT = re.compile(r"""["']?\s*0*+([1-9][0-9]*+)\s*["']?""")


class Row(NamedTuple):
    """A run-length encoded table row, so spans take no extra memory until they are expanded.

    ``widths`` maps the index of each multi-column entry in ``texts`` to its colspan.
    """

    texts: list[str]
    widths: dict[int, int]

    def n_cells(self) -> int:
        """Return the number of columns in the expanded row."""
        return len(self.texts) - len(self.widths) + sum(self.widths.values())

    def n_bytes(self) -> int:
        """Estimate the size of the expanded row in bytes."""
        span_bytes = sum(
            (n - 1) * len(self.texts[i].encode()) for i, n in self.widths.items()
        )
        return sum(map(len, self.texts)) + span_bytes + _CELL_BYTES * self.n_cells()

    def leading(self, n_columns: int) -> "Row":
        """Return the row truncated to its first ``n_columns`` columns."""
        if not self.widths:
            return Row(self.texts[:n_columns], {})
        truncated = Row([], {})
        for i, text in enumerate(self.texts[:n_columns]):
            width = min(self.widths.get(i, 1), n_columns)
            truncated.extend(text, width)
            n_columns -= width
        return truncated

    def extend(self, text: str, width: int) -> None:
        """Append a cell that spans ``width`` columns."""
        if width > 1:
            self.widths[len(self.texts)] = width
        if width > 0:
            self.texts.append(text)

    def cells(self) -> list[str]:
        """Expand the row to one string per column."""
        if not self.widths:
            return self.texts
        cells = []
        for i, text in enumerate(self.texts):
            cells += [text] * self.widths.get(i, 1)
        return cells


class CellRule(NamedTuple):
    """A row predicate that searches the cell at the 1-based ``position`` for ``pattern``."""

    position: int
    pattern: str

    def holds(self, row: Row) -> bool:
        """Return whether the cell exists and matches the pattern."""
        cells = row.leading(self.position).cells()
        return (
            len(cells) == self.position
            and re.search(self.pattern, cells[-1]) is not None
        )


class TableLayout(NamedTuple):
    """Rules for splitting a table into sections. Rows shorter than ``min_cells`` are ``other``."""

    title: CellRule
    header: CellRule
    min_cells: int = 1

    def role(self, row: Row) -> str:
        """Classify a row as a title (which starts a section), a header, data or other."""
        if row.n_cells() < max(self.min_cells, 1):
            return OTHER
        return (
            TITLE
            if self.title.holds(row)
            else HEADER if self.header.holds(row) else DATA
        )


class _RowspanCell(NamedTuple):
    """A cell that spans the columns ``[start, end)`` through row ``last_row``."""

    start: int
    end: int
    last_row: int
    text: str


def parse_table_rows(
    pages: DataFrame, html_column: str = "html", n_columns: int | None = None
) -> DataFrame:
    """Explode each page into table rows with a 1-based ``row_idx``, ``cells`` and ``n_cells``.

    Other page columns are preserved. A spanning cell's text is repeated in every position it
    covers. A row too large to materialize is flagged ``oversized`` and has null ``cells``; other
    rows are unaffected. If ``n_columns`` is set, only that many leading cells are returned,
    including for oversized rows.
    """
    return _parse_pages(
        pages, html_column, n_columns, lambda _, rows: ((row, ()) for row in rows)
    )


def parse_sectioned_rows(
    pages: DataFrame,
    layouts: Mapping[str, TableLayout],
    kind_column: str = "kind",
    html_column: str = "html",
    n_columns: int | None = None,
) -> DataFrame:
    """Like ``parse_table_rows``, adding ``role`` and ``section`` from the page kind's layout.

    ``section`` is the running count of title rows and ``heading`` is the first cell of the
    section's first row. If a page's kind has no layout, all of its rows get the role ``other``.
    """

    def assign_sections(
        page: pa.RecordBatch, rows: Iterable[Row]
    ) -> Iterator[tuple[Row, tuple]]:
        layout = layouts.get(page[kind_column][0].as_py())
        section = 0
        heading = None
        for row in rows:
            role = layout.role(row) if layout else OTHER
            section += role == TITLE
            if role == TITLE or (heading is None and role != OTHER):
                heading = row.texts[0]
            yield row, (role, section, heading)

    return _parse_pages(pages, html_column, n_columns, assign_sections, _SECTION_SCHEMA)


def parse_first_table(page: str | None) -> Iterator[Row]:
    """Lazily yield the rows of the page's first table."""
    rowspans: list[_RowspanCell] = []
    for row_idx, (texts, cell_spans) in enumerate(_iter_raw_rows(page or "")):
        if cell_spans or rowspans:
            row, rowspans = _lay_out_row(row_idx, texts, cell_spans, rowspans)
            yield row
        else:
            yield Row(texts, {})


def _parse_pages(
    pages: DataFrame,
    html_column: str,
    n_columns: int | None,
    annotate: Callable[[pa.RecordBatch, Iterable[Row]], Iterable[tuple[Row, tuple]]],
    *extra_columns: str,
) -> DataFrame:
    row_schema = StructType.fromDDL(", ".join([_ROW_SCHEMA, *extra_columns]))
    pages = pages.drop(*row_schema.names)
    arrow_schema = to_arrow_schema(row_schema)

    def iter_sized_records(
        metadata: pa.RecordBatch, markup: pa.Array
    ) -> Iterator[tuple[int, tuple]]:
        for page_idx, html in enumerate(markup):
            page = metadata.slice(page_idx, 1)
            page_bytes = page.nbytes + _CELL_BYTES * len(arrow_schema)
            for row_idx, (row, extras) in enumerate(
                annotate(page, parse_first_table(html.as_py())), 1
            ):
                size, *values = _materialize_row(row, n_columns)
                size += page_bytes + sum(
                    len(extra) for extra in extras if isinstance(extra, str)
                )
                yield size, (page_idx, row_idx, *values, *extras)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns([html_column])
            for records in _batch_records(
                iter_sized_records(metadata, batch[html_column])
            ):
                indices, *values = zip(*records, strict=True)
                arrays = [
                    *metadata.take(list(indices)).columns,
                    *map(pa.array, values, arrow_schema.types),
                ]
                yield pa.RecordBatch.from_arrays(
                    arrays, [*metadata.column_names, *arrow_schema.names]
                )

    output_schema = StructType([*pages.drop(html_column).schema, *row_schema])
    return fill_cores(pages).mapInArrow(parse_batches, output_schema)


def _materialize_row(
    row: Row, n_columns: int | None
) -> tuple[int, list[str] | None, int, bool]:
    """Expand a row and return ``(size in bytes, cells, n_cells, oversized)``."""
    size = row.n_bytes()
    n_cells = min(row.n_cells(), 10**_MAX_COUNT_DIGITS)
    oversized = size > MAX_ROW_BYTES
    if n_columns is not None and n_cells > n_columns:
        row = row.leading(n_columns)
        size = row.n_bytes()
    if size > MAX_ROW_BYTES:
        return 0, None, n_cells, oversized
    return size, row.cells(), n_cells, oversized


def _batch_records(sized_records: Iterable[tuple[int, tuple]]) -> Iterator[list[tuple]]:
    """Group consecutive records into batches, flushing each once it reaches ``BATCH_BYTES``."""
    batch, total_bytes = [], 0
    for size, record in sized_records:
        batch.append(record)
        total_bytes += size
        if total_bytes >= BATCH_BYTES:
            yield batch
            batch, total_bytes = [], 0
    if batch:
        yield batch


def _lay_out_row(
    row_idx: int,
    texts: list[str],
    cell_spans: dict[int, tuple[int, int]],
    rowspans: list[_RowspanCell],
) -> tuple[Row, list[_RowspanCell]]:
    """Merge a row's cells with earlier rowspans; return the row and the rowspans still active."""
    row = Row([], {})
    column = 0
    pending = rowspans[::-1]
    all_rowspans = list(rowspans)
    for i, text in enumerate(texts):
        while pending and pending[-1].start <= column:
            above = pending.pop()
            row.extend(above.text, above.end - column)
            column = max(column, above.end)
        width, height = cell_spans.get(i, (1, 1))
        if height > 1:
            all_rowspans.append(
                _RowspanCell(column, column + width, row_idx + height - 1, text)
            )
        row.extend(text, width)
        column += width
    for above in reversed(pending):
        row.extend("", above.start - column)
        row.extend(above.text, above.end - max(column, above.start))
        column = max(column, above.end)
    return row, sorted(span for span in all_rowspans if span.last_row > row_idx)


def _iter_raw_rows(page: str) -> Iterator[tuple[list[str], dict[int, tuple[int, int]]]]:
    """Yield each row's unexpanded texts and its spans as ``{cell index: (colspan, rowspan)}``."""
    texts, cell_spans = None, {}
    for tag, attributes, text in _iter_table_tags(page):
        if tag in ("td", "th"):
            texts = texts or []
            if attributes and (span := _parse_cell_span(attributes)) != (1, 1):
                cell_spans[len(texts)] = span
            texts.append(text)
        elif tag not in ("/td", "/th"):
            if texts is not None:
                yield texts, cell_spans
            texts = [] if tag == "tr" else None
            cell_spans = {}
    if texts is not None:
        yield texts, cell_spans


def _iter_table_tags(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(tag, attributes, text up to the next tag)`` for the first table's structural tags.

    Comments, scripts and styles are skipped, and nested tables are flattened to their text.
    """
    tokens = _TOKEN.finditer(page)
    start = next(
        (token for token in tokens if (token["tag"] or "").lower() == "table"), None
    )
    if start is None:
        return
    position = start.end()
    depth = 1
    current_tag = None
    fragments = []
    for token in tokens:
        plain_cell, _, tag, attributes = token.groups()
        if current_tag:
            fragments.append(page[position : token.start()])
        position, tag = token.end(), tag and tag.lower()
        if tag in ("table", "/table"):
            depth += 1 if tag == "table" else -1
            if not depth:
                position = len(page)
                break
        elif depth > 1:
            fragments += [plain_cell] if current_tag and plain_cell else []
        elif tag or plain_cell is not None:
            if current_tag:
                yield *current_tag, _extract_text("".join(fragments))
            current_tag = tag and (tag, attributes)
            fragments = []
            if not tag:
                yield "td", "", plain_cell.strip()
    if current_tag:
        yield *current_tag, _extract_text("".join([*fragments, page[position:]]))


def _extract_text(markup: str) -> str:
    """Strip tags, unescape HTML entities and trim surrounding whitespace."""
    if "<" not in markup and "&" not in markup:
        return markup.strip()
    fragments = _ANY_TAG.split(markup)
    try:
        return "".join(map(unescape, fragments)).strip()
    except ValueError:
        # A numeric character reference can exceed Python's digit limit for int conversion.
        return "".join(fragments).strip()


def _parse_cell_span(attributes: str) -> tuple[int, int]:
    """Return a cell's ``(colspan, rowspan)``, defaulting missing or invalid values to 1."""
    int_attributes = {
        name.lower(): (
            int(match[1])
            if len(match[1]) <= _MAX_COUNT_DIGITS
            else 10**_MAX_COUNT_DIGITS
        )
        for name, value in _ATTRIBUTE.findall(attributes)
        if (match := _COUNT.fullmatch(value))
    }
    return int_attributes.get("colspan", 1), int_attributes.get("rowspan", 1)
