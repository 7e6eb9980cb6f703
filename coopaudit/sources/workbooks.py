"""Spreadsheet workbook exports (``.xlsx``) read in parallel on the executors.

A folder of workbooks is listed with Spark's ``binaryFile`` source; each executor opens
its own files (an ``.xlsx`` file is a zip of XML parts) and emits the first sheet's rows
as a map from header to cell text, with the file name and the row number. Types are
applied afterwards with JVM-side casts against a declared schema. A row that does not fit
the schema is set aside with its cells and the reason, so no value is lost. A workbook holds at most 1,048,576 rows, which bounds the
work of one task.
"""

from __future__ import annotations

import html
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = "file_name string, row_number int, cells map<string,string>, problem string"


# Sheet XML is scanned with compiled regular expressions (run in C) rather than built into
# an element tree; element names may carry a namespace prefix.
_P = r"(?:[A-Za-z_][\w.-]*:)?"
_ROW = re.compile(r"<" + _P + r"row\b([^>]*?)(?:/>|>(.*?)</" + _P + r"row>)", re.S)
# A cell as spreadsheet programs write nearly all of them (column, type and value in one match),
# or else any other cell (its attributes and its content).
_CELL = re.compile(
    r'<c r="([A-Z]+)\d*"(?: s="\d+")?(?: t="(s|n|b|str)")?><v>([^<]+)</v></c>'
    r"|<" + _P + r"c\b([^>]*?)(?:/>|>(.*?)</" + _P + r"c>)", re.S)
_REF = re.compile(r'\br="([A-Z]+)\d*"')
_ROW_NUMBER = re.compile(r'\br="(\d+)"')
_TYPE = re.compile(r'\bt="(\w+)"')
_VALUE = re.compile(r"<" + _P + r"v>(.*?)</" + _P + r"v>", re.S)
_TEXT = re.compile(r"<" + _P + r"t(?:\s[^>]*)?>(.*?)</" + _P + r"t>", re.S)
_PHONETIC = re.compile(r"<" + _P + r"rPh\b.*?</" + _P + r"rPh>", re.S)
_SHARED_ITEM = re.compile(r"<" + _P + r"si\b[^>]*?(?:/>|>(.*?)</" + _P + r"si>)", re.S)


def _inline_text(raw: str | None) -> str:
    if not raw:
        return ""
    return "".join(html.unescape(t) for t in _TEXT.findall(_PHONETIC.sub("", raw) if "rPh" in raw else raw))


@cache
def _letters_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of the first sheet as (row number, cell texts). Shared strings, inline
    strings, booleans and numbers are returned as text; skipped cells are ``None``."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: dict[str, str] = {}
        if "xl/sharedStrings.xml" in book.namelist():
            items = _SHARED_ITEM.findall(book.read("xl/sharedStrings.xml").decode("utf-8"))
            shared = {str(i): _inline_text(item) for i, item in enumerate(items)}
        sheet = book.read(_first_sheet_path(book)).decode("utf-8")
    next_row = 1
    for row in _ROW.finditer(sheet):
        attrs, body = row.groups()
        number_match = _ROW_NUMBER.search(attrs)
        number = int(number_match.group(1)) if number_match else next_row
        next_row = number + 1
        cells: list[str | None] = []
        for letters, kind, text, cell_attrs, cell_body in _CELL.findall(body or ""):
            if letters:
                col = _letters_index(letters)
                if kind == "s":
                    text = shared[text.strip()]
                elif "&" in text:
                    text = html.unescape(text)
            else:
                ref = _REF.search(cell_attrs)
                col = _letters_index(ref.group(1)) if ref else len(cells)
                kind_match = _TYPE.search(cell_attrs)
                value = _VALUE.search(cell_body)
                if kind_match and kind_match.group(1) == "s" and value is not None:
                    text = shared[value.group(1).strip()]
                elif kind_match and kind_match.group(1) == "inlineStr":
                    text = _inline_text(cell_body)
                else:
                    text = html.unescape(value.group(1)) if value is not None else None
            if col == len(cells):
                cells.append(text)
                continue
            if col > len(cells):
                cells.extend([None] * (col - len(cells) + 1))
            cells[col] = text
        yield number, cells


def _keyed_rows(rows: Iterator[tuple[int, list[str | None]]]) -> Iterator[tuple[int, list[str], list[str | None], str | None]]:
    """Rows below the header as (row number, column names, cells, problem). A cell without a
    header of its own, or under a repeated one, is kept by its position."""
    _, first = next(rows, (0, []))
    header: list[str] = []
    repeated: list[str] = []
    for i, name in enumerate((h or "").strip() for h in first):
        if name and name in header:
            repeated.append(name)
        header.append(name if name and name not in header else f"column {i + 1}")
    named = {i for i, h in enumerate(first) if h and h.strip()}
    regular = len(named) == len(set(header)) == len(header) and not repeated
    for number, cells in rows:
        if not any(cells):
            continue
        if regular and len(cells) <= len(header):
            yield number, header, cells + [None] * (len(header) - len(cells)), None
            continue
        problems = [f"header {name} is repeated" for name in repeated]
        problems += [f"column {i + 1} has no header" for i, c in enumerate(cells) if c and i not in named]
        keyed: dict[str, str | None] = dict.fromkeys(header)
        keyed.update((header[i] if i < len(header) else f"column {i + 1}", c) for i, c in enumerate(cells))
        yield number, list(keyed), list(keyed.values()), "; ".join(problems) or None


_ARROW_ROWS = pa.schema(
    [("file_name", pa.string()), ("row_number", pa.int32()), ("cells", pa.map_(pa.string(), pa.string())), ("problem", pa.string())]
)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name, rows = posixpath.basename(path.as_py()), _keyed_rows(sheet_rows(content.as_py()))
            while chunk := list(islice(rows, 10000)):
                numbers, names, cells, problems = zip(*chunk)
                # All cells lie one after another; each row is a stretch of them.
                ends = pa.array(accumulate(map(len, names), initial=0), pa.int32())
                flat = [pa.array(list(chain.from_iterable(parts)), pa.string()) for parts in (names, cells)]
                columns = [pa.array([name] * len(chunk)), pa.array(numbers, pa.int32()), pa.MapArray.from_arrays(ends, *flat), pa.array(problems, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, schema=_ARROW_ROWS)


def read_workbook_rows(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder``: file name, sheet row number,
    the row's cells keyed by the header row, and what is wrong with their headers."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    return files.mapInArrow(_parse_files, ROW_SCHEMA)


# Spreadsheet dates are day counts from this epoch (the 1900 date system).
SHEET_EPOCH = "1899-12-30"


def typed_cell(cells: Column, name: str, dtype: T.DataType) -> Column:
    """The cell ``name`` cast to ``dtype``; dates also accept spreadsheet day serials."""
    text = F.trim(cells[name])
    if isinstance(dtype, T.DateType):
        serial = text.try_cast("double")
        return F.coalesce(
            F.when(serial.isNotNull(), F.date_add(F.lit(SHEET_EPOCH).cast("date"), F.floor(serial).cast("int"))),
            text.try_cast("date"),
        )
    if isinstance(dtype, T.TimestampNTZType):
        serial = text.try_cast("double")
        from_serial = F.timestamp_add(
            "SECOND",
            F.round(serial * 86400).cast("bigint"),
            F.lit(SHEET_EPOCH).cast("timestamp_ntz"),
        )
        return F.coalesce(F.when(serial.isNotNull(), from_serial), text.try_cast("timestamp_ntz"))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        number = text.try_cast("decimal(38,6)")
        return F.coalesce(text.try_cast(dtype), F.when(number == F.floor(number), number.try_cast(dtype)))
    return text.try_cast(dtype) if not isinstance(dtype, T.StringType) else cells[name]


def typed_workbook_table(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Workbook rows typed by ``schema``, after file name and row number. ``problem`` says why
    a row does not fit the schema (a missing, repeated or absent header, or a value of another
    type) and is NULL where it fits; ``cells`` keeps the texts of a row with a problem."""
    typed = rows.select("*", *[typed_cell(F.col("cells"), f.name, f.dataType).alias(f.name) for f in schema.fields])

    def misfit(field: T.StructField) -> Column:
        given = F.length(F.trim(F.col("cells")[field.name])) > 0
        return F.when(~F.map_contains_key("cells", field.name), f"no column {field.name}").when(
            given & F.col(field.name).isNull(), f"{field.name} is not of type {field.dataType.simpleString()}"
        )

    problem = F.nullif(F.concat_ws("; ", "problem", *[misfit(f) for f in schema.fields]), F.lit(""))
    return typed.select(
        "file_name", "row_number", *schema.fieldNames(), problem.alias("problem"), F.when(problem.isNotNull(), F.col("cells")).alias("cells")
    )


def ingest_workbooks(spark: SparkSession, folder: str, schema: T.StructType, target: str) -> tuple[DataFrame, DataFrame]:
    """Read every workbook of ``folder`` once, write the typed rows to ``target``, and return
    the rows that fit ``schema`` and the quarantined rest with its reasons and cell texts."""
    typed_workbook_table(read_workbook_rows(spark, folder), schema).write.mode("overwrite").parquet(target)
    table = spark.read.parquet(target)
    return table.where("problem IS NULL").drop("problem", "cells"), table.where("problem IS NOT NULL")
