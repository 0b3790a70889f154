"""Saved HTML pages of the registry's search portal, parsed inside tasks.

Two kinds of stored page are read:

* result pages, whose ``table`` with id ``grid`` holds the registry rows;
* form pages, whose ``select`` option lists name the provinces and towns.

Pages are rows of a table (``body`` bytes in windows-1252, or ``html``
text), so each task parses the pages of its partition with the standard
library's ``html.parser``; the results come back as DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, MapType, StringType, StructField,
                               StructType)

from cellguard.functions.text import strip_py
from cellguard.sources.frames import frame_of_rows


def decode_cp1252(body: bytes) -> str:
    """windows-1252 text; bytes the code page leaves undefined are dropped."""
    return bytes(body).decode("cp1252", errors="ignore")


def is_blank_py(s: str) -> bool:
    return strip_py(s) == ""


class _GridParser(HTMLParser):
    """Collects the rows with ``td`` cells of the table with a given id.

    Each cell is kept as the list of its text fragments (the text between
    tags, entities decoded), so callers can join them raw or stripped.
    """

    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.found = False
        self.depth = 0            # table nesting depth inside the grid
        self.rows: list[list[list[str]]] = []
        self._row: list[list[str]] | None = None
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif dict(attrs).get("id") == self.table_id and not self.found:
                self.found = True
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = [] if tag == "td" else None
            if tag == "td":
                self._row.append(self._cell)

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            if self.depth == 1:
                self._close_row()
            self.depth -= 1
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.depth >= 1 and self._cell is not None:
            self._cell.append(data)

    def _close_cell(self):
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row:
            self.rows.append(self._row)
        self._row = None


def grid_rows(html: str, table_id: str = "grid") -> list[list[list[str]]] | None:
    """Rows with ``td`` cells of the table ``table_id``; None when it is absent."""
    p = _GridParser(table_id)
    p.feed(html)
    p.close()
    p._close_row()
    return p.rows if p.found else None


def verbatim_records(html: str, table_id: str = "grid") -> list[dict[str, str]]:
    """Grid rows keyed by header, cell text untouched.

    The first cell of every row (a button) is dropped; the first row is the
    header, its texts stripped; rows whose cells are all blank are dropped;
    no grid, or fewer than two rows, gives nothing.
    """
    rows = grid_rows(html, table_id)
    if not rows or len(rows) < 2:
        return []
    header = [strip_py("".join(c)) for c in rows[0][1:]]
    out = []
    for row in rows[1:]:
        texts = ["".join(c) for c in row[1:]]
        if all(is_blank_py(t) for t in texts):
            continue
        cells: dict[str, str] = {}
        for h, t in zip(header, texts):
            cells.setdefault(h, t)
        out.append(cells)
    return out


def stripped_records(html: str, table_id: str = "grid") -> list[dict[str, str]] | None:
    """Grid rows keyed by header, each text fragment stripped and joined.

    Every cell is kept, the first one included; rows whose cells are all
    empty are dropped.  None when the page has no grid.
    """
    rows = grid_rows(html, table_id)
    if rows is None:
        return None
    lists = [["".join(strip_py(f) for f in c) for c in row] for row in rows]
    if not lists:
        return []
    header, out = lists[0], []
    for texts in lists[1:]:
        if all(t == "" for t in texts):
            continue
        cells: dict[str, str] = {}
        for h, t in zip(header, texts):
            cells.setdefault(h, t)
        out.append(cells)
    return out


_CELLS = MapType(StringType(), StringType())


_RESULT_ROWS = StructType([StructField("page_id", LongType(), False),
                           StructField("row_no", LongType(), False),
                           StructField("cells", _CELLS, True)])


def result_frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The grid rows of ``page_id, body`` frames, one frame per page, so that one page's rows are in memory at a time."""
    for pdf in batches:
        for pid, body in zip(pdf["page_id"], pdf["body"]):
            records = verbatim_records(decode_cp1252(body))
            if records:
                yield frame_of_rows([(int(pid), n, cells) for n, cells in enumerate(records, start=1)], _RESULT_ROWS)


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """``page_id, row_no, cells``: verbatim grid rows of every page."""
    return pages.select("page_id", "body").mapInPandas(result_frames, _RESULT_ROWS)


def import_pages(pages: DataFrame, keys: Sequence[str] = ("page_id", "file_name")) -> DataFrame:
    """``*keys, row_no, cells, error``: stripped grid rows of each page's ``body``.

    A page without a grid gives one row with ``row_no`` 0, null cells and
    the error ``'no grid'``; a page the parser cannot read gives its error
    text.  Failed pages never stop the import.
    """
    schema = StructType([*(pages.schema[k] for k in keys),
                         StructField("row_no", LongType(), False),
                         StructField("cells", _CELLS, True),
                         StructField("error", StringType(), True)])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for *key, body in pdf.itertuples(index=False):  # one page's rows in memory at a time
                try:
                    recs = stripped_records(decode_cp1252(body))
                except Exception as exc:  # a broken page becomes an error row
                    yield frame_of_rows([(*key, 0, None, f"unreadable: {exc}")], schema)
                    continue
                if recs is None:
                    yield frame_of_rows([(*key, 0, None, "no grid")], schema)
                elif recs:
                    yield frame_of_rows([(*key, n, cells, None) for n, cells in enumerate(recs, start=1)], schema)

    return pages.select(*keys, "body").mapInPandas(parse, schema)


def page_files(spark: SparkSession, folder: str, pattern: str = "*.xls") -> DataFrame:
    """``file_name, body`` of each file in a folder whose name has the pattern.

    Spark lists empty files but gives no row for them, so their names are added.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    read = files.select(F.substring_index("path", "/", -1).alias("file_name"), F.col("content").alias("body"))
    listed = spark.createDataFrame([(unquote(f.rsplit("/", 1)[-1]),) for f in files.inputFiles()], "file_name string")
    return read.unionByName(listed.join(read.select("file_name"), "file_name", "left_anti")
                            .select("file_name", F.lit(b"").alias("body")))


# --------------------------------------------------------------------------
# form pages with option lists
# --------------------------------------------------------------------------

class _SelectParser(HTMLParser):
    """Collects ``(value or None, label)`` options of every ``select`` by name."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.selects: dict[str, list[tuple[str | None, str]]] = {}
        self._select: str | None = None
        self._option: list | None = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "select":
            self._select = a.get("name") or ""
            self.selects.setdefault(self._select, [])
        elif tag == "option" and self._select is not None:
            self._finish_option()
            self._option = [a.get("value"), []]

    def handle_endtag(self, tag):
        if tag == "option":
            self._finish_option()
        elif tag == "select":
            self._finish_option()
            self._select = None

    def handle_data(self, data):
        if self._option is not None:
            self._option[1].append(data)

    def _finish_option(self):
        if self._option is not None and self._select is not None:
            self.selects[self._select].append((self._option[0], strip_py("".join(self._option[1]))))
        self._option = None


def select_options(html: str, name_suffix: str) -> list[tuple[str | None, str]] | None:
    """Options of the first ``select`` whose name ends with ``name_suffix``."""
    p = _SelectParser()
    p.feed(html)
    p.close()
    for name, opts in p.selects.items():
        if name.endswith(name_suffix):
            return opts
    return None


def catalog_pairs(html: str, parent_value: str, parent_suffix: str = "cmbProvincia",
                  child_suffix: str = "cmbMunicipio", skip_values=("TODOS",)) -> list[tuple[str, str]]:
    """``(parent label, child label)`` for every listed child of one form page."""
    parents = select_options(html, parent_suffix)
    children = select_options(html, child_suffix)
    if parents is None or children is None:
        return []
    label = next((lab for v, lab in parents if v == parent_value), None)
    if label is None:
        return []
    return [(label, lab) for v, lab in children if v is not None and v not in skip_values]


def town_catalog_from_pages(pages: DataFrame) -> DataFrame:
    """``province, town`` pairs from form pages that requested a province."""
    schema = StructType([StructField("province", StringType(), True),
                         StructField("town", StringType(), True)])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for value, html in zip(pdf["province_value"], pdf["html"]):
                if value is None or (isinstance(value, float) and pd.isna(value)):
                    continue
                rows.extend(catalog_pairs(html, value))
            yield frame_of_rows(rows, schema)

    return pages.select("province_value", "html").mapInPandas(parse, schema)
