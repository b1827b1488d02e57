"""File sources: FASTA sequence files and delimited extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_fasta(spark: SparkSession, path: str) -> DataFrame:
    """FASTA files as ``(seq_id, description, seq)``: one row per ``>`` record, the
    wrapped sequence lines joined.  Records are split by Spark's line reader where a line
    begins with ``>``, so large files are read in parallel."""
    raw = spark.read.option("lineSep", "\n>").text(path).select(F.regexp_replace("value", r"^\s*>", "").alias("value"))
    rec = raw.where(F.length(F.trim("value")) > 0).select(F.split("value", "\n", 2).alias("p"))
    header = F.trim(F.regexp_replace(F.get("p", F.lit(0)), "\\r", ""))
    body = F.coalesce(F.get("p", F.lit(1)), F.lit(""))
    return rec.select(
        F.split(header, r"\s+", 2).getItem(0).alias("seq_id"),
        header.alias("description"),
        F.regexp_replace(body, r"\s+", "").alias("seq"),
    )


def read_csv(spark: SparkSession, path: str, schema=None, sep: str = ",", null_values: str = "",
             header: bool = True, bad_records: str | None = "_corrupt") -> DataFrame:
    """Delimited text (gzip is read transparently) with a declared schema; malformed lines
    land in a ``_corrupt`` column instead of failing the read.  Without a schema every
    column is read as text (no inference pass)."""
    r = spark.read.option("header", header).option("sep", sep).option("nullValue", null_values)
    if schema is not None:
        if bad_records:
            from pyspark.sql import types as T

            schema = T.StructType(list(schema.fields) + [T.StructField(bad_records, T.StringType())])
            r = r.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", bad_records)
        r = r.schema(schema)
    return r.csv(path)


def read_many(spark: SparkSession, pattern: str, fmt: str = "csv", tag_col: str = "source", **options) -> DataFrame:
    """One glob scan over many files, each row tagged with its file's stem (no per-file loop)."""
    df = spark.read.format(fmt).options(**options).load(pattern)
    name = F.col("_metadata.file_name")
    return df.withColumn(tag_col, F.regexp_replace(name, r"\.[^.]*$", ""))


def read_common_columns(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Extracts whose schemas drift: keep only the columns every file shares, stacked by name."""
    frames = [spark.read.format(fmt).load(p) for p in paths]
    common = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
    out = frames[0].select(*common)
    for f in frames[1:]:
        out = out.unionByName(f.select(*common))
    return out


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON lines (gzip allowed) with a declared schema; broken lines are dropped."""
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)


def read_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """One row per line, or one row per file with its path when ``whole``."""
    df = spark.read.text(path, wholetext=whole)
    return df.withColumn("path", F.col("_metadata.file_path")) if whole else df


def read_records(spark: SparkSession, path: str, sep: str = ":") -> DataFrame:
    """Blank-line-separated records of ``key<sep> value`` lines as one map per record."""
    raw = spark.read.option("lineSep", "\n\n").text(path).where(F.length(F.trim("value")) > 0)
    lines = F.filter(F.split(F.trim("value"), "\n"), lambda s: F.instr(s, sep) > 0)
    entries = F.transform(lines, lambda s: F.struct(
        F.trim(F.substring_index(s, sep, 1)).alias("key"),
        F.trim(F.substr(s, F.instr(s, sep) + 1)).alias("value"),
    ))
    return raw.select(F.map_from_entries(entries).alias("record"))


def read_archives(spark: SparkSession, pattern: str, member_suffix: str = ".csv", sep: str = ",") -> DataFrame:
    """Rows of delimited members inside many zip archives: archives are listed by Spark
    (``binaryFile``) and each one is opened inside a task."""
    import csv
    import io
    import zipfile

    import pandas as pd

    def unzip(batches):
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for name in z.namelist():
                        if not name.endswith(member_suffix):
                            continue
                        text = io.StringIO(z.read(name).decode("utf-8"), newline="")
                        header, *rows = [r for r in csv.reader(text, delimiter=sep) if r] or [[]]
                        if not header:
                            continue
                        yield pd.DataFrame({"archive": path, "member": name,
                                            "fields": [dict(zip(header, r)) for r in rows]})

    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    return files.mapInPandas(unzip, schema="archive string, member string, fields map<string,string>")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None,
                  files: int | None = None) -> None:
    """Columnar write with an optional range layout: rows are range-partitioned and sorted
    on ``sort_by`` so readers can skip row groups by min/max statistics."""
    out = df
    if sort_by:
        out = out.repartitionByRange(files, *sort_by) if files else out.repartitionByRange(*sort_by)
        out = out.sortWithinPartitions(*sort_by)
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def parse_series_payloads(payloads: DataFrame, col: str = "payload") -> DataFrame:
    """Stored statistics-API responses (``Results.series[].data[]`` with year, period M01-M13
    and value) to ``(series_id, month, value)``; annual averages (M13) are dropped."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("Results", T.StructType([T.StructField("series", T.ArrayType(T.StructType([
        T.StructField("seriesID", T.StringType()),
        T.StructField("data", T.ArrayType(T.StructType([T.StructField("year", T.StringType()), T.StructField("period", T.StringType()),
                                                        T.StructField("value", T.StringType())]))),
    ])))]))])
    s = payloads.select(F.explode(F.from_json(F.col(col), schema)["Results"]["series"]).alias("s"))
    d = s.select(F.col("s.seriesID").alias("series_id"), F.explode("s.data").alias("d"))
    d = d.where(F.col("d.period").rlike("^M(0[1-9]|1[0-2])$"))
    return d.select("series_id", F.make_date(F.col("d.year").cast("int"), F.substring("d.period", 2, 2).cast("int"), F.lit(1)).alias("month"),
                    F.regexp_replace("d.value", ",", "").try_cast("double").alias("value"))


def read_workbooks(spark: SparkSession, pattern: str, sheet: int = 1) -> DataFrame:
    """Cell values of many ``.xlsx`` workbooks as ``(path, row, col, value)``: files are
    listed by Spark and each workbook is unpacked inside a task (shared strings resolved,
    numbers and inline strings kept as text)."""
    import io
    import re
    import zipfile
    import xml.etree.ElementTree as ET

    import pandas as pd

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}

    def col_index(ref: str) -> int:
        letters = re.match(r"[A-Z]+", ref).group(0)
        n = 0
        for ch in letters:
            n = n * 26 + (ord(ch) - 64)
        return n

    def cells(batches):
        for b in batches:
            out = []
            for path, content in zip(b["path"], b["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    shared = []
                    if "xl/sharedStrings.xml" in z.namelist():
                        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
                        shared = ["".join(t.text or "" for t in si.iter(f"{{{ns['m']}}}t")) for si in root.findall("m:si", ns)]
                    root = ET.fromstring(z.read(f"xl/worksheets/sheet{sheet}.xml"))
                    for c in root.iter(f"{{{ns['m']}}}c"):
                        ref, kind = c.get("r"), c.get("t")
                        v = c.find("m:v", ns)
                        if kind == "s" and v is not None:
                            val = shared[int(v.text)]
                        elif kind == "inlineStr":
                            val = "".join(t.text or "" for t in c.iter(f"{{{ns['m']}}}t"))
                        else:
                            val = v.text if v is not None else None
                        out.append((path, int(re.search(r"\d+", ref).group(0)), col_index(ref), val))
            yield pd.DataFrame(out, columns=["path", "row", "col", "value"])

    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    return files.mapInPandas(cells, schema="path string, row int, col int, value string")
