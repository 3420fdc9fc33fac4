"""Folders of spreadsheet workbooks (.xlsx) read as one Spark table.

Spark has no spreadsheet source.  The files are listed by a ``binaryFile`` scan,
so each workbook is one row and the cluster reads many workbooks in parallel;
``mapInPandas`` then opens each workbook's first sheet with the standard library
(a workbook is a zip of XML parts) and streams its rows out in Arrow batches.  The
first sheet row is the header; cells are matched to the requested schema by
header name, so column order may differ between workbooks and absent columns are
NULL.  One workbook cannot be split, so parallelism comes from having many.

Cell kinds handled: shared strings, inline strings, formula strings, numbers,
booleans, errors (read as NULL) and sparse rows with skipped cells.  Numbers read
into a timestamp or date column are spreadsheet serial days (1900 date system).
Spreadsheet numbers are doubles, so integers beyond 2**53 (long ids) must be
stored as text; integer text is read exactly.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day zero of spreadsheet serial dates in the 1900 date system.
SERIAL_EPOCH = dt.datetime(1899, 12, 30)
BATCH_ROWS = 10_000
_CELL_REF = re.compile(r"([A-Z]+)(\d*)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """All text of a string item, joining rich-text runs."""
    return "".join(t.text or "" for t in el.iter(f"{NS}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(f"{NS}sheets/{NS}sheet")
    rid = sheet.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{NS}si")]


def _cell_value(c, shared: list[str]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_ = c.find(f"{NS}is")
        return _text(is_) if is_ is not None else None
    v = c.find(f"{NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return v.text == "1"
    if kind == "e":
        return None
    if kind in ("str", "d"):
        return v.text
    x = float(v.text)
    return int(x) if x.is_integer() and abs(x) < 2**53 else x


def sheet_rows(content: bytes) -> Iterator[list]:
    """Rows of the first sheet as lists of cell values, gaps filled with None."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(zf)
    with zf.open(_first_sheet_path(zf)) as fh:
        for _, el in ElementTree.iterparse(fh, events=("end",)):
            if el.tag != f"{NS}row":
                continue
            values: list = []
            for c in el.iter(f"{NS}c"):
                ref = c.get("r")
                idx = _column_index(ref) if ref else len(values)
                values.extend([None] * (idx - len(values)))
                values.append(_cell_value(c, shared))
            el.clear()
            yield values


def _convert(value, dtype: T.DataType):
    if value is None or value == "":
        return None
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            ts = SERIAL_EPOCH + dt.timedelta(days=float(value))
            return ts.date() if isinstance(dtype, T.DateType) else ts
        return pd.Timestamp(str(value)).to_pydatetime() if not isinstance(dtype, T.DateType) else pd.Timestamp(str(value)).date()
    if isinstance(dtype, T.BooleanType):
        if isinstance(value, bool):
            return value
        s = str(value).strip().lower()
        return True if s in ("true", "1") else False if s in ("false", "0") else None
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        if isinstance(value, str):
            # Integer text is exact; ids beyond 2**53 are stored as text for that reason.
            text = value.strip()
            if text.lstrip("+-").isdigit():
                return int(text)
        try:
            x = float(value)
        except ValueError:
            return None
        return int(x) if x.is_integer() else None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        try:
            return float(value)
        except ValueError:
            return None
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _parse_files(schema: T.StructType, path_column: str | None):
    fields = list(schema.fields)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                rows = sheet_rows(content)
                header = next(rows, None)
                if header is None:
                    continue
                where = {str(h).strip(): i for i, h in enumerate(header) if h is not None}
                picks = [(f, where.get(f.name)) for f in fields]
                out: list[list] = []
                for values in rows:
                    if all(v is None for v in values):
                        continue
                    rec = [
                        _convert(values[i] if i is not None and i < len(values) else None, f.dataType)
                        for f, i in picks
                    ]
                    if path_column:
                        rec.append(path)
                    out.append(rec)
                    if len(out) >= BATCH_ROWS:
                        yield _frame(out, fields, path_column)
                        out = []
                if out:
                    yield _frame(out, fields, path_column)

    return parse


def _frame(rows: list[list], fields, path_column: str | None) -> pd.DataFrame:
    names = [f.name for f in fields] + ([path_column] if path_column else [])
    return pd.DataFrame(rows, columns=names, dtype=object)


def read_workbooks(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    glob: str = "*.xlsx",
    path_column: str | None = "source_file",
) -> DataFrame:
    """Read the first sheet of every workbook under ``folder`` into one table.

    ``schema`` names and types the columns to keep; ``path_column`` (if not None)
    adds the workbook each row came from.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
        .load(folder).select("path", "content")
    )
    out_fields = list(schema.fields) + ([T.StructField(path_column, T.StringType())] if path_column else [])
    return files.mapInPandas(_parse_files(schema, path_column), T.StructType(out_fields))
