"""Ingest from outside the lake: CSV folders, spreadsheet workbooks and JDBC databases.

* ``csv_folder_ingest`` turns each CSV file of a folder into a Parquet table
  named after the file (header row, inferred types).
* ``workbook_ingest`` reads one named sheet of every workbook (``.xlsx``) in a
  folder. Files are listed and read by Spark (``binaryFile``), and each file is
  parsed inside an executor task by ``mapInPandas`` with the standard library's
  ``zipfile`` and ``xml.etree``: cell values only, no styles or formulas.
* ``jdbc_scan`` reads a query's result from a database in parallel slices of a
  numeric column; ``jdbc_truncate_reload`` truncates a table and reloads it in
  batches. Both are plain Spark JDBC options.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths directly in ``folder`` whose name ends with ``suffix`` (a metadata listing).

    A folder with such a name counts too: it is how Spark and other writers
    store one table as several part files.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(path):
        p = status.getPath()
        if p.getName().lower().endswith(suffix) and not p.getName().startswith((".", "_")):
            out.append(p.toString())
    return sorted(out)


def table_name_of(path: str) -> str:
    """Table name of a file: its base name without the extension."""
    return path.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]


def csv_folder_ingest(
    spark: SparkSession, src_folder: str, dst_folder: str, sampling_ratio: float = 1.0
) -> dict[str, DataFrame]:
    """Write each ``*.csv`` of ``src_folder`` as ``dst_folder/<name>.parquet``; other files are skipped.

    Types are inferred from the header-row CSV; ``sampling_ratio`` below 1 infers
    them from a sample, which saves a full pass over very large files.
    Returns the stored tables by name.
    """
    out: dict[str, DataFrame] = {}
    for path in _list_files(spark, src_folder, ".csv"):
        name = table_name_of(path)
        df = (
            spark.read.option("header", "true").option("inferSchema", "true")
            .option("samplingRatio", str(sampling_ratio)).csv(path)
        )
        target = f"{dst_folder.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(target)
        out[name] = spark.read.parquet(target)
    return out


# --- workbooks -------------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """Cell values of one sheet of an ``.xlsx`` file, as text, row by row (gaps are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        target = None
        for s in book.find("m:sheets", _NS):
            if s.get("name") == sheet:
                target = targets[s.get(f"{{{_REL_NS}}}id")]
        if target is None:
            return []
        target = target.lstrip("/")
        if not target.startswith("xl/"):
            target = "xl/" + target
        data = ElementTree.fromstring(z.read(target)).find("m:sheetData", _NS)
        rows: list[list[str | None]] = []
        for row in data.findall("m:row", _NS):
            values: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                col = _column_index(_CELL_REF.match(c.get("r")).group(1))
                kind = c.get("t")
                if kind == "inlineStr":
                    values[col] = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    continue
                v = c.find("m:v", _NS)
                if v is None:
                    values[col] = None
                elif kind == "s":
                    values[col] = shared[int(v.text)]
                else:
                    values[col] = v.text
            width = max(values) + 1 if values else 0
            rows.append([values.get(i) for i in range(width)])
        return rows


def workbook_ingest(
    spark: SparkSession, folder: str, sheet: str, columns: list[str], glob: str = "*.xlsx"
) -> DataFrame:
    """Rows of sheet ``sheet`` of every workbook in ``folder``, with file name and row number.

    The first row of the sheet is the header; ``columns`` names the header cells
    to keep (as text, missing ones NULL). Each file is parsed in its own task.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    schema = T.StructType(
        [T.StructField("arquivo", T.StringType()), T.StructField("linha", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                pos = {h: i for i, h in enumerate(header) if h is not None}
                out = {"arquivo": [], "linha": []}
                out.update({c: [] for c in columns})
                for n, r in enumerate(rows[1:], start=2):
                    out["arquivo"].append(table_name_of(path) + "." + path.rsplit(".", 1)[-1])
                    out["linha"].append(n)
                    for c in columns:
                        i = pos.get(c)
                        out[c].append(r[i] if i is not None and i < len(r) else None)
                yield pd.DataFrame(out, columns=["arquivo", "linha", *columns])

    # One file per partition, so large folders spread over the cluster.
    n = max(1, files.count())
    return files.repartition(n, "path").mapInPandas(parse, schema)


# --- JDBC --------------------------------------------------------------------------------------


def jdbc_scan(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 1000,
) -> DataFrame:
    """The result of ``query`` in a remote database, read in ``num_partitions`` slices.

    The query becomes a derived table, so filters and aggregation written in it run
    in the database; Spark splits the read on ``partition_column`` between the
    bounds (rows outside them land in the first or last slice, none are lost).
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) src")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_truncate_reload(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 500,
    max_connections: int | None = None,
) -> None:
    """Truncate ``table`` (keeping its definition) and insert ``df`` in batches.

    ``max_connections`` caps the writing tasks, and so the database sessions.
    """
    out = df if max_connections is None else df.coalesce(max_connections)
    writer = (
        out.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
