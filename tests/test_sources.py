"""Sources: CSV folders, workbooks and the access rules, with rows built here."""

import os
import tempfile
import zipfile

from tessera.plans import rides
from tessera.sources.ingest import csv_folder_ingest, sheet_rows, workbook_ingest
from tessera.sources.tables import trailing_months


def _xlsx(path, sheets):
    """Write a minimal workbook: {sheet name: rows of text or None}, cells as inline strings."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        names = list(sheets)
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                             for i in range(len(names)))
                   + "</Relationships>")
        for i, n in enumerate(names):
            body = []
            for r, row in enumerate(sheets[n], start=1):
                cells = "".join(
                    f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                    for c, v in enumerate(row) if v is not None)
                body.append(f'<row r="{r}">{cells}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f'<worksheet xmlns="{ns}"><sheetData>{"".join(body)}</sheetData></worksheet>')


def test_sheet_rows_reads_gaps(tmp_path):
    p = tmp_path / "a.xlsx"
    _xlsx(p, {"Licencas": [["usuario", "aplicacao"], ["ana", None], [None, "APP"]], "Outra": [["x"]]})
    assert sheet_rows(p.read_bytes(), "Licencas") == [["usuario", "aplicacao"], ["ana"], [None, "APP"]]
    assert sheet_rows(p.read_bytes(), "Nenhuma") == []


def test_workbook_ingest_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up licence sheets for the test.
    _xlsx(os.path.join(folder, "jan.xlsx"), {"Licencas": [["usuario", "aplicacao"], ["ana", "APP"], ["bia", "OUTRA"]]})
    _xlsx(os.path.join(folder, "fev.xlsx"), {"Licencas": [["aplicacao", "usuario"], ["APP", "caio"]]})
    _xlsx(os.path.join(folder, "sem.xlsx"), {"Outra": [["usuario"], ["zeca"]]})
    with open(os.path.join(folder, "notas.txt"), "w") as f:
        f.write("not a workbook")
    got = sorted(tuple(r) for r in workbook_ingest(spark, folder, "Licencas", ["usuario", "aplicacao"]).collect())
    assert got == [("fev.xlsx", 2, "caio", "APP"), ("jan.xlsx", 2, "ana", "APP"), ("jan.xlsx", 3, "bia", "OUTRA")]


def test_csv_folder_ingest_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/results.csv", "w") as f:
        f.write("raceId,points,name\n1,25,A\n2,18.5,\n")
    with open(f"{folder}/skip.txt", "w") as f:
        f.write("x")
    tables = csv_folder_ingest(spark, folder, f"{folder}/out")
    assert set(tables) == {"results"}
    df = tables["results"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 25.0, "A"), (2, 18.5, None)]


def test_access_list_and_entitlements(spark):
    # Made-up users and grants for the test.
    lic = spark.createDataFrame([("ana", "APP"), ("bia", "OUTRA")], "usuario string, aplicacao string")
    extra = spark.createDataFrame([("ADMIN", "ROOT", "*")], "ACCESS string, USERID string, GRUPO string")
    acc = sorted(tuple(r) for r in rides.access_list(lic, "APP", extra).collect())
    assert acc == [("ADMIN", "ANA", "*"), ("ADMIN", "ROOT", "*")]
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A"), (3, "A")], "id int, grupo string")
    grants = spark.createDataFrame(
        [("U", "ANA", "*"), ("U", "BIA", "A"), ("U", "CAIO", "0"), ("U", "DORA", "A"), ("U", "DORA", "*")],
        "ACCESS string, USERID string, GRUPO string")

    def ids(user):
        return sorted(r.id for r in rides.entitlement_filter(rows, grants, user).collect())

    assert ids("ana") == [1, 2, 3, 3]
    assert ids("BIA") == [1, 3, 3]
    assert ids("caio") == []
    assert ids("nobody") == []
    assert ids("dora") == [1, 2, 3, 3]


def test_trailing_months_cross_january():
    assert trailing_months(202402, 3) == [202312, 202401, 202402]
    assert trailing_months(202412, 24)[0] == 202301


def test_trailing_scan_prunes_to_months(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(202410, 1), (202412, 2), (202301, 3)], "file_month int, v int") \
        .write.partitionBy("file_month").parquet(folder + "/t")
    from tessera.sources.tables import trailing_month_scan

    df = trailing_month_scan(spark, folder + "/t", 202412, 3)
    assert sorted(r.v for r in df.collect()) == [1, 2]


def test_filtered_scan_pushes_filter_and_projection(spark):
    from tessera.sources.tables import filtered_scan

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "a", 2.0), (2, "b", 3.0)], "k int, s string, x double").write.parquet(folder + "/t")
    df = filtered_scan(spark, folder + "/t", ["k", "s"], "k > 1")
    assert [tuple(r) for r in df.collect()] == [(2, "b")]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(k), GreaterThan(k,1)]" in plan
    assert "ReadSchema: struct<k:int,s:string>" in plan


def test_sheet_rows_reads_shared_strings_and_numbers(tmp_path):
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    p = tmp_path / "shared.xlsx"
    with zipfile.ZipFile(p, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="/xl/worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>codigo</t></si>'
                   '<si><r><t>va</t></r><r><t>lor</t></r></si><si><t>Ação</t></si></sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2"><v>42</v></c><c r="C2" t="s"><v>2</v></c></row>'
                   '</sheetData></worksheet>')
    assert sheet_rows(p.read_bytes(), "S") == [["codigo", "valor"], ["42", None, "Ação"]]
