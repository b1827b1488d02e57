"""File sources on small files written by the test (made-up contents)."""

import io
import os
import tempfile
import zipfile

from pyspark.sql import types as T

from gearbox.sources.files import read_archives, read_csv, read_fasta, read_many, read_records


def _tmp():
    return tempfile.mkdtemp(prefix="run-")


def test_read_fasta(spark):
    d = _tmp()
    with open(os.path.join(d, "a.fasta"), "w") as f:
        f.write(">seq1 first record\nACGT\nAC\n>seq2\nGG\n")
    rows = sorted(map(tuple, read_fasta(spark, d).collect()))
    assert rows == [("seq1", "seq1 first record", "ACGTAC"), ("seq2", "seq2", "GG")]


def test_read_csv_keeps_bad_lines_aside(spark):
    d = _tmp()
    with open(os.path.join(d, "x.csv"), "w") as f:
        f.write("a;b\n1;2.5\nx;3\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType())])
    rows = read_csv(spark, d, schema, sep=";").collect()
    assert rows[0].a == 1 and rows[0]._corrupt is None and rows[1]._corrupt == "x;3"


def test_read_many_tags_files(spark):
    d = _tmp()
    for name in ("north", "south"):
        with open(os.path.join(d, f"{name}.csv"), "w") as f:
            f.write("v\n1\n")
    got = sorted(r.source for r in read_many(spark, os.path.join(d, "*.csv"), header=True).collect())
    assert got == ["north", "south"]


def test_read_records_and_archives(spark):
    d = _tmp()
    with open(os.path.join(d, "r.txt"), "w") as f:
        f.write("name: Alder\nyear: 2015\n\nname: Brisk\nyear: 2016\n")
    recs = sorted(r.record["name"] for r in read_records(spark, os.path.join(d, "r.txt")).collect())
    assert recs == ["Alder", "Brisk"]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("claims.csv", "id,amt\n1,10\n2,20\n")
    with open(os.path.join(d, "a.zip"), "wb") as f:
        f.write(buf.getvalue())
    rows = read_archives(spark, os.path.join(d, "*.zip")).collect()
    assert sorted(r.fields["amt"] for r in rows) == ["10", "20"]


def test_read_workbooks(spark):
    from gearbox.sources.files import read_workbooks

    d = _tmp()
    # a minimal made-up workbook: one shared string, one number, one inline string
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"><v>42.5</v></c></row>'
             '<row r="2"><c r="A2" t="inlineStr"><is><t>Brisk</t></is></c></row></sheetData></worksheet>')
    strings = ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
               '<si><t>Model</t></si></sst>')
    with zipfile.ZipFile(os.path.join(d, "w.xlsx"), "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", strings)
    got = sorted((r.row, r.col, r.value) for r in read_workbooks(spark, os.path.join(d, "*.xlsx")).collect())
    assert got == [(1, 1, "Model"), (1, 2, "42.5"), (2, 1, "Brisk")]
