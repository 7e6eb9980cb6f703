"""Readers and writers: workbooks, delimited exports with a header check, report bundles."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest
from pyspark.sql import types as T

from coopaudit.plans.review_bundle import periodic_review_bundle
from coopaudit.sources.reports import write_posting_batch
from coopaudit.sources.workbooks import ingest_workbooks, read_workbook_rows
from tests.rows import PRODUCTS, catalog

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _write_workbook(path, sheet_rows: str, shared: list[str]):
    """A minimal workbook whose first sheet lives under a non-default part name."""
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("[Content_Types].xml", "<Types/>")
        book.writestr("xl/workbook.xml", f'<workbook {NS} {REL}><sheets><sheet name="A" sheetId="1" r:id="rId7"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels",
                      f'<Relationships {PKG}><Relationship Id="rId7" Type="ws" Target="worksheets/data.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        book.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet_rows}</sheetData></worksheet>")


def test_workbook_rows_and_types(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>day</t></is></c></row>'
        '<row r="2"><c r="A2"><v>42</v></c><c r="B2" t="s"><v>2</v></c><c r="C2"><v>45292</v></c></row>'
        '<row r="4"><c r="A4"><v>7.0</v></c><c r="C4" t="str"><v>2024-02-29</v></c></row>'
        '<row r="5"></row>'
    )
    _write_workbook(folder / "export one.xlsx", rows, ["id", "name", "Niño Ñandú"])
    (folder / "notes.txt").write_text("not a workbook")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("day", T.DateType())])
    accepted, rejected = ingest_workbooks(spark, str(folder), schema, str(tmp_path / "table"))
    assert rejected.count() == 0
    assert [tuple(r) for r in accepted.orderBy("row_number").collect()] == [
        ("export one.xlsx", 2, 42, "Niño Ñandú", dt.date(2024, 1, 1)),
        ("export one.xlsx", 4, 7, None, dt.date(2024, 2, 29)),
    ]


def test_workbook_rows_that_do_not_fit_are_set_aside_whole(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    head = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
    rows = (
        '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3" t="str"><v>A2</v></c><c r="B3" t="s"><v>2</v></c></row>'  # a text in the number column
        '<row r="4"><c r="A4"><v>4</v></c><c r="C4" t="str"><v>stray</v></c></row>'  # a cell beyond the header
        '<row r="5"><c r="A5"><v>7.5</v></c></row>'
    )
    _write_workbook(folder / "a.xlsx", head + rows, ["id", "name", "Ana"])
    _write_workbook(folder / "b.xlsx", head + '<row r="2"><c r="A2"><v>5</v></c><c r="B2"><v>6</v></c></row>', ["id", "id"])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    accepted, rejected = ingest_workbooks(spark, str(folder), schema, str(tmp_path / "table"))
    assert [tuple(r) for r in accepted.collect()] == [("a.xlsx", 2, 1, "Ana")]
    found = {(r.file_name, r.row_number): (r.problem, r.cells) for r in rejected.collect()}
    assert found == {
        ("a.xlsx", 3): ("id is not of type bigint", {"id": "A2", "name": "Ana"}),
        ("a.xlsx", 4): ("column 3 has no header", {"id": "4", "name": None, "column 3": "stray"}),
        ("a.xlsx", 5): ("id is not of type bigint", {"id": "7.5", "name": None}),
        ("b.xlsx", 2): ("header id is repeated; no column name", {"id": "5", "column 2": "6"}),
    }


def test_cells_read_alike_however_they_are_written_and_go_to_spark_by_column(spark, tmp_path):
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"><v>1</v></c><c r="B2" s="4" t="s"><v>3</v></c><c r="C2" t="str"><v>a &lt; b</v></c></row>'
        '<x:row r="3"><x:c s="1" r="A3"><x:v>1</x:v></x:c><x:c t="s" r="B3"><x:v>3</x:v></x:c><x:c r="C3" t="inlineStr"><x:is><x:t>a &lt; b</x:t></x:is></x:c></x:row>'
        '<row><c><v>1</v></c><c t="s"><f>B3</f><v>3</v></c><c r="C4" t="str"><f>C3</f><v>a &lt; b</v></c></row>'
        '<row r="7"><c r="C7"><v>5</v></c><c r="A7"/></row><row r="8"><c r="B8"/></row>'
    )
    _write_workbook(tmp_path / "a.xlsx", rows, ["n", "name", "note", "Ana &amp; Luz"])
    found = read_workbook_rows(spark, str(tmp_path))
    same = {"n": "1", "name": "Ana & Luz", "note": "a < b"}
    assert [tuple(r) for r in found.orderBy("row_number").collect()] == [
        *[("a.xlsx", n, same, None) for n in (2, 3, 4)], ("a.xlsx", 7, {"n": None, "name": None, "note": "5"}, None),
    ]
    # A dictionary per row would cost more than reading the row.
    assert "MapInArrow" in found._jdf.queryExecution().sparkPlan().toString()


def test_posting_batch_is_headerless_and_ordered(spark, tmp_path):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "seq bigint, v string")
    path = write_posting_batch(df.repartition(3), str(tmp_path / "batch"))
    lines = []
    for part in sorted((tmp_path / "batch").glob("part-*")):
        lines += part.read_text().splitlines()
    assert lines == ["1,a", "2,b", "3,c"]


def test_review_bundle_writes_every_review_and_status(spark, tmp_path):
    t = catalog(spark, products=PRODUCTS)
    status = {r.review: (r.finding_count, r.note) for r in periodic_review_bundle(t, str(tmp_path)).collect()}
    assert set(status) == {"unexplained_deposits_by_dates", "early_cancellations", "movement_exceptions",
                           "onboarding_exceptions", "pending_or_unfunded_accounts", "third_party_membership"}
    assert all(count == 0 and note for count, note in status.values())
    written = spark.read.parquet(str(tmp_path / "2024-12-31" / "early_cancellations" / "rows"))
    assert written.count() == 0 and "maturity_date" in written.columns
    assert spark.read.parquet(str(tmp_path / "2024-12-31" / "review_status" / "rows")).count() == 6


def test_parameterized_query_binds_dates(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from coopaudit.sources.database import parameterized_query
    from tests.conftest import data_root

    movements = spark.read.parquet(f"{data_root()}/sf0.001/movements.parquet")
    movements.createOrReplaceTempView("movements_window_test")
    start, end = dt.date(2024, 10, 1), dt.date(2024, 12, 31)
    bound = parameterized_query(
        spark, "SELECT movement_id FROM movements_window_test WHERE movement_date BETWEEN :start AND :end",
        start=start, end=end,
    )
    expected = movements.where(F.col("movement_date").between(start, end)).select("movement_id")
    assert sorted(bound.collect()) == sorted(expected.collect())
    # A value that would break a pasted-in string stays a plain value when bound.
    assert parameterized_query(spark, "SELECT :v AS v", v="x' OR '1'='1").first().v == "x' OR '1'='1"


def test_jdbc_catalog_reads_nothing_until_a_table_is_used(spark):
    from coopaudit.sources import Tables

    # No database is reachable here: building the catalog must not connect.
    t = Tables.jdbc(spark, "jdbc:unreachable://nowhere/db", partitioning={"movements": ("movement_id", 1, 10, 4)})
    assert t.unique == frozenset()
