"""Spreadsheet workbooks (.xlsx) ingested as one all-text table.

Workbooks are read as binary files, one row per file, and parsed inside the tasks: a workbook
is a zip of XML parts, so its cells are read with the standard library (shared strings,
inline strings, numbers and date serials).  The first row of the chosen sheet holds the
headers.  A first pass reads only header rows to fix the output columns; the second pass emits
every data row with each value as text, plus the file and sheet it came from.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callfunnel.session import ship_code

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
# Built-in number formats that display dates.
_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)
# Parsed rows are handed back to Spark in chunks of this many, so a large sheet is streamed.
ROWS_PER_CHUNK = 10000


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_M}t")) for si in root.findall("m:si", _NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iter(f"{_M}numFmt")}
    xfs = root.find("m:cellXfs", _NS)
    out = set()
    for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fid, "")).lower()
        if fid in _DATE_FORMATS or (fid in custom and re.search(r"[dy]", code)):
            out.add(i)
    return out


def _sheet_path(zf: zipfile.ZipFile, sheet: str | None) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    chosen = sheets[0] if sheet is None else next(
        (s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        return None
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS)
                  if r.get("Id") == rid)
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _cell_text(c, strings: list[str], dates: set[int]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{_M}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "b", "e"):
        return v.text
    if int(c.get("s", "0")) in dates:
        moment = _EPOCH + dt.timedelta(days=float(v.text))
        return moment.date().isoformat() if moment.time() == dt.time(0) else moment.isoformat(" ")
    return v.text


def sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[list[str | None]]:
    """Rows of one sheet (the first when ``sheet`` is None) as lists of cell texts."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        path = _sheet_path(zf, sheet)
        if path is None:
            return
        strings, dates = _shared_strings(zf), _date_styles(zf)
        with zf.open(path) as fh:
            data = None
            for event, elem in ET.iterparse(fh, events=("start", "end")):
                if elem.tag == f"{_M}sheetData":
                    data = elem
                if event == "start" or elem.tag != f"{_M}row":
                    continue
                cells: dict[int, str | None] = {}
                at = -1
                for c in elem.findall("m:c", _NS):
                    at = _col_index(c.get("r")) if c.get("r") else at + 1  # references may lack
                    cells[at] = _cell_text(c, strings, dates)
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]
                data.clear()  # rows that were read take no more memory


def _headers(batches, sheet):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            first = next(sheet_rows(content, sheet), [])
            out.extend((path, i, (h or "").strip()) for i, h in enumerate(first))
        yield pd.DataFrame(out, columns=["path", "position", "header"])


def read_workbooks(spark: SparkSession, folder: str, sheet: str | None = None,
                   pattern: str = "*.xlsx") -> DataFrame:
    """All workbooks under ``folder`` as one table of text columns named by the header row,
    with ``source_file`` and ``sheet`` columns.  Columns are matched by header name across
    files; a header missing from a file reads null there."""
    ship_code("callfunnel")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    header_schema = "path string, position int, header string"
    headers = files.mapInPandas(lambda it: _headers(it, sheet), header_schema)
    names = [r["header"] for r in headers.filter(F.col("header") != "")
             .groupBy("header").agg(F.min("position").alias("p")).orderBy("p", "header")
             .collect()]
    schema = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("sheet", T.StringType())]
                          + [T.StructField(n, T.StringType()) for n in names])

    def rows(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                it = sheet_rows(content, sheet)
                first = next(it, None)
                if first is None:
                    continue
                index = {(h or "").strip(): i for i, h in enumerate(first) if (h or "").strip()}
                out = []
                for values in it:
                    if not any(v not in (None, "") for v in values):
                        continue
                    rec = [path, sheet or "first"]
                    for n in names:
                        i = index.get(n)
                        rec.append(values[i] if i is not None and i < len(values) else None)
                    out.append(rec)
                    if len(out) >= ROWS_PER_CHUNK:
                        yield pd.DataFrame(out, columns=schema.fieldNames())
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=schema.fieldNames())

    return files.mapInPandas(rows, schema)


def _check_sheet(content: bytes, sheet: str | None) -> None:
    """Raise an error if the sheet breaks off somewhere; much faster than reading its rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        path = _sheet_path(zf, sheet)
        if path is not None:
            with zf.open(path) as fh:
                expat.ParserCreate().ParseFile(fh)


def read_bound(files: DataFrame, bind: Callable[[list[str]], dict[str, str | None]],
               names: list[str], required: tuple[str, ...] = (),
               sheet: str | None = None) -> DataFrame:
    """Stored workbooks (``file_name``, ``content``) as one table of the text columns ``names``.

    ``bind`` says, from the headers of one file, which of them each name reads (none: null).  A
    file that can't be opened or lacks the ``sheet`` (by default the first) or a ``required`` column
    gives a single row that says so in ``problem``; that column is null elsewhere.  Rows are passed
    on while the sheet is read, so a large one isn't held in memory.
    """
    ship_code("callfunnel")
    columns = ["file_name", "problem", *names]

    def table(content: bytes) -> tuple[str | None, Iterator[list[str | None]]]:
        try:
            _check_sheet(content, sheet)
            rows = sheet_rows(content, sheet)
            first = next(rows, None)
        except (zipfile.BadZipFile, zlib.error, ET.ParseError, expat.ExpatError, KeyError,
                EOFError) as broken:
            return f"can't be opened: {type(broken).__name__}", iter(())
        if first is None and sheet is not None:
            return f"no rows in a sheet {sheet}", iter(())
        first = first or []
        found = bind([header or "" for header in first])
        missing = [name for name in required if found.get(name) is None]
        if missing:
            return f"no column for {', '.join(missing)}", iter(())
        at = [first.index(found[n]) if found.get(n) else None for n in names]
        return None, ([row[i] if i is not None and i < len(row) else None for i in at]
                      for row in rows if any(row))

    def rows(batches):
        for pdf in batches:
            for name, content in zip(pdf["file_name"], pdf["content"]):
                problem, found = table(content)
                if problem:
                    found = iter([[None] * len(names)])
                while part := list(islice(found, ROWS_PER_CHUNK)):
                    yield pd.DataFrame([[name, problem, *row] for row in part], columns=columns)

    schema = ", ".join(f"`{c}` string" for c in columns)
    return files.select("file_name", "content").mapInPandas(rows, schema)
