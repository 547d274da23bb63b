"""Extracting index member tables from fetched HTML pages.

Pages are parsed where they are stored, one ``mapInPandas`` task per partition of
pages, with the standard library's ``html.parser``; only the extracted rows travel on.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARSED_SCHEMA = (
    "page_id BIGINT, symbol STRING, security STRING, sector STRING, sub_industry STRING, error STRING"
)
MEMBER_COLUMNS = ["page_id", "symbol", "security", "sector", "sub_industry"]


class _MemberTable(HTMLParser):
    """Collects the rows and cells of the first table whose class names contain ``wikitable``.

    A cell's text is the concatenation of its text pieces, each stripped of surrounding
    white space; entities are decoded by the parser.  A cell of a table nested in a cell
    also counts for the rows around it, and its text for the cells around it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self.depth = 0
        self.rows: list[list[list[str]]] = []
        # Rows and cells not yet closed, outermost first, with the depth of their table.
        self.open_rows: list[tuple[int, list[list[str]]]] = []
        self.open_cells: list[tuple[int, list[str]]] = []

    def _close(self, depth: int) -> None:
        """Closes all rows and cells of the table at ``depth`` and of those inside it."""
        self.open_rows = [row for row in self.open_rows if row[0] < depth]
        self.open_cells = [cell for cell in self.open_cells if cell[0] < depth]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.done:
            return
        if tag == "table":
            if self.found:
                self.depth += 1
                return
            classes = (dict(attrs).get("class") or "").split()
            if any("wikitable" in name for name in classes):
                self.found = True
                self.depth = 1
            return
        if not self.found:
            return
        if tag == "tr":
            self._close(self.depth)
            row: list[list[str]] = []
            self.rows.append(row)
            self.open_rows.append((self.depth, row))
        elif tag in ("td", "th"):
            cell: list[str] = []
            for _, row in self.open_rows:
                row.append(cell)
            self.open_cells.append((self.depth, cell))

    def handle_endtag(self, tag: str) -> None:
        if not self.found or self.done:
            return
        if tag == "table":
            self._close(self.depth)
            self.depth -= 1
            if self.depth == 0:
                self.done = True
        elif tag in ("td", "th"):
            if self.open_cells:
                self.open_cells.pop()
        elif tag == "tr":
            self._close(self.depth)

    def handle_data(self, data: str) -> None:
        if self.found and not self.done:
            for _, cell in self.open_cells:
                cell.append(data)


def _cell_text(pieces: list[str]) -> str:
    return "".join(p.strip() for p in pieces if p.strip())


def parse_member_page(page_id: int, html: str) -> list[dict]:
    """Member rows of one page, or a single row carrying an ``error``."""
    parser = _MemberTable()
    parser.feed(html or "")
    parser.close()
    if not parser.found:
        return [{"page_id": page_id, "error": "no member table"}]
    out = []
    for cells in parser.rows[1:]:
        if len(cells) < 4:
            continue
        text = [_cell_text(c) for c in cells[:4]]
        out.append({
            "page_id": page_id,
            "symbol": text[0].replace(".", "-"),
            "security": text[1],
            "sector": text[2],
            "sub_industry": text[3],
            "error": None,
        })
    if not out:
        return [{"page_id": page_id, "error": "member table has no rows"}]
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    text_columns = ["symbol", "security", "sector", "sub_industry", "error"]
    for batch in batches:
        rows: list[dict] = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            rows.extend(parse_member_page(int(page_id), html))
        out = {"page_id": pd.Series([r["page_id"] for r in rows], dtype="int64")}
        for name in text_columns:
            out[name] = pd.Series([r.get(name) for r in rows], dtype=object)
        yield pd.DataFrame(out)


def parse_member_pages(pages: DataFrame) -> DataFrame:
    """Every page parsed: member rows, plus one row with ``error`` for each page that has
    no member table or no kept row."""
    return pages.select("page_id", "html").mapInPandas(_parse_batches, PARSED_SCHEMA)


def extract_members(pages: DataFrame) -> DataFrame:
    """``page_id, symbol, security, sector, sub_industry`` of every kept table row."""
    return parse_member_pages(pages).filter(F.col("error").isNull()).select(*MEMBER_COLUMNS)


def page_errors(parsed: DataFrame) -> DataFrame:
    """``page_id, error`` for pages that yielded no member rows."""
    return parsed.filter(F.col("error").isNotNull()).select("page_id", "error")


def sector_of_tickers(members: DataFrame) -> DataFrame:
    """``symbol, sector``: one sector per symbol (the least when pages disagree).

    A ticker matches a symbol after replacing each ``.`` with ``-``; the result is a
    small dimension (one row per listed symbol).
    """
    return members.groupBy("symbol").agg(F.min("sector").alias("sector"))


def with_sector(df: DataFrame, sectors: DataFrame, ticker: str = "ticker") -> DataFrame:
    """Adds ``sector`` to rows whose ticker is listed; other rows are dropped."""
    keyed = df.withColumn("_symbol", F.translate(F.col(ticker), ".", "-"))
    return keyed.join(sectors.withColumnRenamed("symbol", "_symbol"), "_symbol").drop("_symbol")
