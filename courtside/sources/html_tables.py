"""Extract the tables of stored web pages, visible ones and those inside comments.

Pages are parsed with the standard library's tolerant HTML parser in Python
workers, over Arrow batches, one page at a time; Spark's own XML functions
reject HTML that is not well-formed.  Each page becomes one row carrying all of
its tables (bounded by the page's size) and the number of the first comment
that holds a marker; everything after that, header flattening, table choice and
column lookup, is done with built-in array expressions.  A page that cannot be
parsed gives a row with the error and no tables, and stops no other page.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

# The marker that identifies the comment holding the voting table on award pages.
VOTING_TABLE_MARKER = 'table id="mvp"'
# The HTML standard's limit for colspan; rowspan may reach further, but no page does.
MAX_SPAN = 1000
# A page whose tables spread to more cells than this is reported instead of read.
MAX_CELLS = 2_000_000

TABLE_TYPE = StructType([
    StructField("comment_no", IntegerType()),
    StructField("table_no", IntegerType()),
    StructField("table_id", StringType()),
    StructField("rows", ArrayType(ArrayType(StringType()))),
])

PAGE_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("league_id", LongType()),
    StructField("season", StringType()),
    StructField("marker_comment", IntegerType()),
    StructField("tables", ArrayType(TABLE_TYPE)),
    StructField("error", StringType()),
])

_ARROW_TABLE = pa.struct([("comment_no", pa.int32()), ("table_no", pa.int32()),
                          ("table_id", pa.string()), ("rows", pa.list_(pa.list_(pa.string())))])
_ARROW_SCHEMA = pa.schema([("page_id", pa.int64()), ("league_id", pa.int64()),
                           ("season", pa.string()), ("marker_comment", pa.int32()),
                           ("tables", pa.list_(_ARROW_TABLE)), ("error", pa.string())])


class _Table:
    __slots__ = ("table_id", "rows", "row", "cell", "span", "depth", "held", "cells")

    def __init__(self, table_id):
        self.table_id = table_id
        self.depth, self.cells = 1, 0
        # By column, the text that cells of earlier rows still hold and for how many rows.
        self.held: dict[int, tuple[str, int]] = {}
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.span = 1

    def close_cell(self):
        if self.cell is not None:
            if self.row is None:
                self.row = []
            self.fill_held()
            text = "".join(self.cell).strip()
            if self.depth > 1:
                self.held |= {len(self.row) + i: (text, self.depth - 1) for i in range(self.span)}
            self.add([text] * self.span)
            self.cell = None

    def add(self, texts):
        self.cells += len(texts)
        if self.cells > MAX_CELLS:
            raise ValueError(f"a table has more than {MAX_CELLS} cells")
        self.row.extend(texts)

    def fill_held(self):
        """Place the cells that reach down from earlier rows to where this row has got."""
        while len(self.row) in self.held:
            text, rows = self.held.pop(at := len(self.row))
            if rows > 1:
                self.held[at] = text, rows - 1
            self.add([text])

    def close_row(self):
        self.close_cell()
        if self.row is not None:
            self.fill_held()
            self.rows.append(self.row)
            self.row = None


def _span(value) -> int:
    try:
        return min(max(int(str(value).strip()), 1), MAX_SPAN)
    except (TypeError, ValueError):
        return 1


class TableParser(HTMLParser):
    """Collects ``<table>`` rows (cells of th and td, colspan repeated) and comment texts.

    With ``rowspans``, a cell also repeats in the rows that its rowspan covers.
    """

    def __init__(self, rowspans: bool = False):
        super().__init__(convert_charrefs=True)
        self.rowspans = rowspans
        self.tables: list[_Table] = []
        self.open: list[_Table] = []
        self.comments: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            table = _Table(dict(attrs).get("id"))
            self.tables.append(table)
            self.open.append(table)
        elif not self.open:
            return
        elif tag == "tr":
            self.open[-1].close_row()
            self.open[-1].row = []
        elif tag in ("td", "th"):
            table = self.open[-1]
            table.close_cell()
            table.cell = []
            table.span = _span(dict(attrs).get("colspan", 1))
            table.depth = _span(dict(attrs).get("rowspan", 1)) if self.rowspans else 1

    def handle_endtag(self, tag):
        if not self.open:
            return
        if tag in ("td", "th"):
            self.open[-1].close_cell()
        elif tag == "tr":
            self.open[-1].close_row()
        elif tag == "table":
            self.open.pop().close_row()

    def handle_data(self, data):
        if self.open and self.open[-1].cell is not None:
            self.open[-1].cell.append(data)

    def handle_comment(self, data):
        self.comments.append(data)

    def parse_bogus_comment(self, i, report=1):
        """Markup like ``<!x>`` is skipped as a comment but is none that a page's author wrote."""
        return super().parse_bogus_comment(i, 0)

    def parse_marked_section(self, i, report=1):
        """An unknown ``<![name[`` is skipped like other stray markup instead of ending the page."""
        try:
            return super().parse_marked_section(i, 0)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def finish(self) -> list[_Table]:
        self.close()
        while self.open:
            self.open.pop().close_row()
        return self.tables


def parse_tables(html: str, rowspans: bool = False) -> tuple[list[_Table], list[str]]:
    parser = TableParser(rowspans)
    parser.feed(html)
    return parser.finish(), parser.comments


def page_tables(html: str | None, marker: str = VOTING_TABLE_MARKER, rowspans: bool = False):
    """(first comment number holding ``marker`` or None, list of table dicts) of one page."""
    if html is None:
        return None, []
    visible, comments = parse_tables(html, rowspans)
    out = [{"comment_no": 0, "table_no": i, "table_id": t.table_id, "rows": t.rows}
           for i, t in enumerate(visible, start=1)]
    marker_comment = None
    for k, text in enumerate(comments, start=1):
        if marker_comment is None and marker in text:
            marker_comment = k
        if "<table" not in text.lower():
            continue
        inner, _ = parse_tables(text, rowspans)
        out.extend({"comment_no": k, "table_no": i, "table_id": t.table_id, "rows": t.rows}
                   for i, t in enumerate(inner, start=1))
    return marker_comment, out


def _page_batches(marker: str, rowspans: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                page = batch.slice(at, 1)
                error = None
                try:
                    found, tables = page_tables(page.column("html")[0].as_py(), marker, rowspans)
                except Exception as e:
                    found, tables, error = None, [], f"{type(e).__name__}: {e}"
                yield pa.RecordBatch.from_arrays(
                    [page.column("page_id").cast(pa.int64()), page.column("league_id"),
                     page.column("season"), pa.array([found], pa.int32()),
                     pa.array([tables], pa.list_(_ARROW_TABLE)), pa.array([error], pa.string())], schema=_ARROW_SCHEMA)
    return run


def extract_page_tables(pages: DataFrame, marker: str = VOTING_TABLE_MARKER, rowspans: bool = False) -> DataFrame:
    """One row per page with html: page_id, league_id, season, marker_comment, tables, error."""
    return (pages.where("html IS NOT NULL").select("page_id", "league_id", "season", "html")
                 .mapInArrow(_page_batches(marker, rowspans), PAGE_SCHEMA))
