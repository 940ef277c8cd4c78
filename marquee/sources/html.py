"""Stored HTML pages to element rows.

One ``mapInArrow`` step parses each page with the standard library's
``html.parser`` and emits, in document order:

* a ``page`` row for every input page (so pages with nothing extractable still
  appear downstream),
* a ``heading`` row per finished ``h1``-``h6`` element with its text,
* a ``table`` row per table start,
* a ``row`` row per finished table row with its ``td`` cells (text and link texts),
* a ``text`` row per text node inside an ``article`` element, with the
  article's position (``table_pos``) and the class of the nearest enclosing
  element that has one (``cls``).

Rows left unfinished where a truncated body ends are not emitted.  A page that
fails to parse keeps whatever was emitted before the failure; it never fails
the job.  All extraction rules are DataFrame logic over these rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CELL_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("links", T.ArrayType(T.StringType())),
])

ELEMENT_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("table_pos", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("heading", T.StringType()),
    T.StructField("cells", T.ArrayType(CELL_TYPE)),
    T.StructField("cls", T.StringType()),
]

_ARROW_TYPES = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.string(),
                pa.list_(pa.struct([("text", pa.string()), ("links", pa.list_(pa.string()))])), pa.string()]

# Page text that Spark hands to Python at once; its own limit counts rows, whose bodies may be long.
BATCH_BYTES = 4 << 20
# Page text whose elements are held as Python objects, which take many times its size.
PIECE_CHARS = 1 << 18

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _ElementParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.out: list[tuple] = []
        self.pos = 0
        self.tables: list[dict] = []
        self.heading: list[str] | None = None
        self.heading_pos = 0
        self.link: list[str] | None = None
        self.open: list[tuple[str, str | None, int]] = []

    # -- helpers -----------------------------------------------------------
    def _table(self):
        return self.tables[-1] if self.tables else None

    def _close_cell(self) -> None:
        t = self._table()
        if t is None or t["row"] is None or t["cell"] is None:
            return
        cell = t["cell"]
        if self.link is not None:
            cell["links"].append("".join(self.link).strip())
            self.link = None
        t["row"]["cells"].append({"text": "".join(cell["parts"]), "links": cell["links"]})
        t["cell"] = None

    def _close_row(self) -> None:
        t = self._table()
        if t is None or t["row"] is None:
            return
        self._close_cell()
        row = t["row"]
        self.out.append(("row", row["pos"], t["pos"], row["no"], None, row["cells"], None))
        t["row"] = None

    # -- parser callbacks --------------------------------------------------
    def handle_starttag(self, tag, attrs) -> None:
        self.pos += 1
        if tag not in _VOID:
            self.open.append((tag, dict(attrs).get("class"), self.pos))
        t = self._table()
        if tag == "table":
            self.tables.append({"pos": self.pos, "rows": 0, "row": None, "cell": None})
            self.out.append(("table", self.pos, self.pos, None, None, None, None))
        elif tag == "tr" and t is not None:
            self._close_row()
            t["rows"] += 1
            t["row"] = {"pos": self.pos, "no": t["rows"], "cells": []}
        elif tag == "td" and t is not None and t["row"] is not None:
            self._close_cell()
            t["cell"] = {"parts": [], "links": []}
        elif tag == "a" and t is not None and t["cell"] is not None:
            self.link = []
        elif tag in _HEADINGS:
            self.heading = []
            self.heading_pos = self.pos

    def handle_endtag(self, tag) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
        t = self._table()
        if tag == "a" and self.link is not None and t is not None and t["cell"] is not None:
            t["cell"]["links"].append("".join(self.link).strip())
            self.link = None
        elif tag == "td":
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table" and t is not None:
            self._close_row()
            self.tables.pop()
        elif tag in _HEADINGS and self.heading is not None:
            self.out.append(("heading", self.heading_pos, None, None, "".join(self.heading), None, None))
            self.heading = None

    def handle_data(self, data) -> None:
        article = next((p for tag, _, p in reversed(self.open) if tag == "article"), None)
        if article is not None:
            self.pos += 1
            cls = next((c for _, c, _ in reversed(self.open) if c), None)
            self.out.append(("text", self.pos, article, None, data, None, cls))
        if self.heading is not None:
            self.heading.append(data)
        t = self._table()
        if t is not None and t["cell"] is not None:
            t["cell"]["parts"].append(data)
            if self.link is not None:
                self.link.append(data)


def page_elements(body: str | None) -> list[tuple]:
    """Element tuples (kind, pos, table_pos, row_no, heading, cells, cls) of one page."""
    out: list[tuple] = [("page", 0, None, None, None, None, None)]
    if not body:
        return out
    parser = _ElementParser()
    try:
        parser.feed(body)
    except Exception:
        pass
    # Open rows, cells and headings at the end of input are unfinished: dropped.
    out.extend(parser.out)
    return out


def element_batches(batches: Iterator[pa.RecordBatch], piece: int = PIECE_CHARS) -> Iterator[pa.RecordBatch]:
    """Elements of pages whose last column is the body, after the page's other columns.

    Pages are parsed one by one, and their elements leave once the bodies reach
    ``piece`` characters, so memory depends on neither the batch nor the table.
    """
    names = [f.name for f in ELEMENT_FIELDS]
    for batch in batches:
        keys, bodies = batch.select(batch.schema.names[:-1]), batch.column(batch.num_columns - 1)
        elements, counts, chars, start = [], [], 0, 0
        for at in range(len(bodies)):
            body = bodies[at].as_py()
            found = page_elements(body)
            elements += found
            counts.append(len(found))
            chars += len(body or "")
            if chars >= piece or at + 1 == len(bodies):
                pages = pa.array(np.repeat(np.arange(start, at + 1), counts))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*elements), _ARROW_TYPES)]
                yield pa.RecordBatch.from_arrays([*keys.take(pages).columns, *columns], [*keys.schema.names, *names])
                elements, counts, chars, start = [], [], 0, at + 1


def parse_pages(pages: DataFrame, keys: Sequence[str] = ("fetch_id",), body: str = "body") -> DataFrame:
    """One row per page element, carrying the page's ``keys``.

    Sets the session's Arrow batch size for the Python step.
    """
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    schema = T.StructType([pages.schema[k] for k in keys] + ELEMENT_FIELDS)
    return pages.select(*keys, body).mapInArrow(element_batches, schema)
