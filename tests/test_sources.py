"""Sources: declared schemas, database-or-file resolution and workbook ingestion."""

import io
import zipfile

import pytest

from callfunnel.plans import jobs, queries
from callfunnel.plans.datasets import Datasets, source_fallback
from callfunnel.sources.jdbc import jdbc_scan
from callfunnel.sources.resolve import resolve_source
from callfunnel.sources.tables import SCHEMAS, conform_schema, read_table
from callfunnel.sources.workbook import read_bound, read_workbooks


def test_unreachable_database_falls_back_to_files(spark, sf001):
    assert jdbc_scan(spark, "jdbc:unknown-driver:nowhere", "agent_activity") is None
    df, origin = resolve_source(spark, "lead_loads", sf001, url="jdbc:unknown-driver:nowhere")
    assert origin == "file" and df.schema == SCHEMAS["lead_loads"]
    report = {r.source: (r.origin, r.rows) for r in source_fallback(spark, sf001).collect()}
    assert report["lead_loads"] == ("file", read_table(spark, sf001, "lead_loads").count())


def test_conform_schema_matches_names_case_insensitively(spark, sf001):
    raw = read_table(spark, sf001, "product_groups").toDF("PRODUCT_ID", "Product_Name", "product_group")
    assert conform_schema(raw, "product_groups").schema == SCHEMAS["product_groups"]
    assert conform_schema(raw.drop("Product_Name"), "product_groups") is None


def test_bank_headers_resolve_by_pattern(spark):
    # Headers as the bank's billing extract spells them, made up for the test.
    df = spark.createDataFrame(
        [(7, 1220005, "03.- Marzo", 2026, 10.0, None, "BANCO AURORA")],
        "`ID_LINEA` bigint, `OT` bigint, `MES_DEL_SERVICIO` string, `ANO DEL SERVICIO` int, "
        "`IMPTE PROVISION` double, `IMPTE FACT. REAL` double, `Cliente` string")
    got = conform_schema(df, "billing_lines")
    assert got.schema == SCHEMAS["billing_lines"]
    row = got.first()
    assert (row.line_id, row.work_order, row.service_year, row.client_name, row.portfolio) == \
        (7, 1220005, 2026, "BANCO AURORA", None)
    assert conform_schema(df.drop("OT"), "billing_lines") is None


def _renamed(spark, sf001, folder, name, names):
    """A data folder whose table ``name`` has other headers."""
    stored = spark.read.parquet(f"{sf001}/{name}.parquet").withColumnsRenamed(names)
    stored.write.parquet(f"{folder}/{name}.parquet")
    return Datasets(spark, str(folder))


def test_renamed_ledger_measure_keeps_its_figures(spark, sf001, tmp_path):
    ds = _renamed(spark, sf001, tmp_path, "client_ledger",
                  {"tc_titular": "TDC Titular", "day": "Fecha"})
    binding = {r.role: r.column_name for r in ds.ledger_column_binding.collect()}
    assert binding["tc_t"] == "TDC Titular"
    want = Datasets(spark, sf001).ledger_conform
    total = want.agg({"tc_t": "sum"}).first()[0]
    assert total > 0 and ds.ledger_conform.agg({"tc_t": "sum"}).first()[0] == total
    assert ds.ledger_conform.count() == want.count()


def test_renamed_billing_columns_keep_their_lines(spark, sf001, tmp_path):
    ds = _renamed(spark, sf001, tmp_path, "billing_lines", {
        "work_order": "OT", "service_month": "MES_DEL_SERVICIO", "provisioned": "Impte Provision"})
    want = sorted(Datasets(spark, sf001).billing_monthly.collect())
    assert want and sorted(ds.billing_monthly.collect()) == want


def test_missing_required_column_is_an_error(spark, sf001, tmp_path):
    ds = _renamed(spark, sf001, tmp_path, "billing_lines", {"provisioned": "x"})
    with pytest.raises(ValueError, match="provisioned"):
        ds.billing_conform


def test_find_column_order():
    from callfunnel.operators.conform import find_column
    cols = ["nREGISTROS_CARGA", "REGISTROS"]
    assert find_column(cols, "NREGISTROS", "REGISTROS") == "nREGISTROS_CARGA"
    assert find_column(["CAMPAÑA", "CARTERA"], "CARTERA", "CAMPANA") == "CARTERA"
    assert find_column(["x"], "y") is None
    assert find_column(["TOTAL", "OT"], "OT") == "OT"


def _workbook(rows, summary=False):
    """A minimal workbook with shared and inline strings, made up for the test.

    Its sheet may follow a summary.
    """
    strings = ["CODIGO", "MONTO"]
    cells = []
    for n, row in enumerate(rows, start=1):
        cs = []
        for i, v in enumerate(row):
            ref = f"{chr(65 + i)}{n}"
            if isinstance(v, str) and v in strings:
                cs.append(f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>')
            elif isinstance(v, str):
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            elif v is not None:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{n}">{"".join(cs)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        first = '<sheet name="resumen" sheetId="2" r:id="rId2"/>' if summary else ""
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>{first}'
                                       f'<sheet name="base" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    f'relationships"><Relationship Id="rId1" Type="{rel}/worksheet" '
                    f'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="{rel}/worksheet" '
                    'Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet2.xml",
                    f'<worksheet {ns}><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(
            f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml",
                    f'<worksheet {ns}><sheetData>{"".join(cells)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks_ingested_as_text(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(_workbook([["CODIGO", "MONTO"], ["EJ01", 12.5], ["EJ02", None]]))
    (tmp_path / "b.xlsx").write_bytes(_workbook([["MONTO", "CODIGO"], [7, "EJ03"], [None, None]]))
    df = read_workbooks(spark, str(tmp_path))
    assert df.columns == ["source_file", "sheet", "CODIGO", "MONTO"]
    got = sorted((r.CODIGO, r.MONTO) for r in df.collect())
    assert got == [("EJ01", "12.5"), ("EJ02", None), ("EJ03", "7")]


def test_offline_reconciliation_binds_each_file_by_its_headers(spark, sf001, tmp_path):
    ledger = [_workbook([["Fecha", "OFICINA", "AVANCE_EXTERNO Nro. Op.", "Avance Externo Monto MM$"],
                         ["2026-02-03", "1", "7", 100], ["total", "1", 99, 99]]),
              _workbook([["Avance\u00a0Externo Monto MM$", "FECHA", "Avance Externo Nro. Op."],
                         ["s/i", "2026-02-04", " 5 "]])]
    billing = [_workbook([["OT", "CLIENTE", "NOMBRE CARTERA", "MES_DEL_SERVICIO",
                           "ANO DEL SERVICIO", "Impte Provision (CLP)", "IMPTE FACT. REAL"],
                          [1220005, "Banco Aurora", "WEB", "02.- Febrero", 2026, 10.5, "x"],
                          [1220005, "Banco Boreal", "WEB", "02.- Febrero", 2026, 99, 99]]),
               _workbook([["IMPTE_FACT_REAL", "AÑO DEL SERVICIO", "Mes del Servicio", "CAMPAÑA",
                           "cliente", " OT", "IMPTE PROVISION"],
                          [4, 2026, "2", "WEB", "AURORA", "1220005", 20]]),
               _workbook([["OT", "CLIENTE"], [1220005, "AURORA"]]), b"PK broke off"]
    rows = [(i, source, f"{source}{i}", content) for source, files in
            (("ledger", ledger), ("billing", billing)) for i, content in enumerate(files)]
    folder = tmp_path / "data"
    for name in ("agent_activity", "product_groups", "product_work_orders"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0 if name == "agent_activity" else 99) \
            .write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(rows, "file_id long, source string, file_name string, content binary") \
        .write.parquet(f"{folder}/source_workbooks.parquet")
    got = jobs.offline_reconciliation(spark, str(folder), str(tmp_path / "out")).collect()
    assert [(r.work_order, r.month, r.portfolio, r.provisioned, r.invoiced, r.client_operations,
             r.client_amount) for r in got] == [(1220005, "2026-02", "WEB", 30, 4, 12, 100)]
    run = jobs.latest_run(spark, str(tmp_path / "out"), "offline_reconciliation")
    problems = dict(spark.read.parquet(f"{run}/problems").collect())
    assert set(problems) == {"billing2", "billing3"} and "service_month" in problems["billing2"]


def test_offline_agent_results_equal_those_of_a_table(spark, sf001, tmp_path):
    agents = [r[0] for r in spark.read.parquet(f"{sf001}/agent_commissions.parquet")
              .select("agent_code").distinct().orderBy("agent_code").limit(40).collect()]
    sales = [(agents[n % len(agents)], 202601 + n % 3, ("avance", "TC Titular", "CONSUMO", "TDC")[n % 4],
              n % 7, 1000.0 * n) for n in range(30_000)]
    files = [[["TIPO", " codigo_usuario", "Periodo", "MONTO ", "q"],
              *((t, a, p, f"{m}75", f" {q}.9") for a, p, t, q, m in sales[:25_000])],
             [["CODIGO\u00a0USUARIO", "PERIODO", "TIPO", "Q", "MONTO"], *sales[25_000:],
              [agents[0], "s/i", "AVANCE", 5, 5], [agents[0], 202601.5, "AVANCE", 5, 5],
              [None] * 5, [agents[1], 202602, "AVANCE", "1,5", "s/i"]]]
    content = [_workbook(rows, summary=True) for rows in files]
    broken = content[0].replace(b"xl/worksheets/sheet1.xml", b"xl/worksheets/sheet7.xml")
    content += [broken, _workbook([["PERIODO", "TIPO", "Q"]], summary=True), b"PK broke off"]
    folder = tmp_path / "data"
    for name in ("agent_activity", "product_groups", "product_work_orders"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(i, "commissions", f"file{i}", c) for i, c in enumerate(content)],
                          "file_id long, source string, file_name string, content binary") \
        .write.parquet(f"{folder}/source_workbooks.parquet")
    spark.createDataFrame(
        [(a, None, p, t, q, m, None) for a, p, t, q, m in [*sales, (agents[1], 202602, "AVANCE", 0, 0.0)]],
        SCHEMAS["agent_commissions"]).write.parquet(f"{folder}/agent_commissions.parquet")
    got = jobs.offline_agent_results(spark, str(folder), str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, queries.agent_monthly(spark, str(folder)).collect()))
    run = jobs.latest_run(spark, str(tmp_path / "out"), "offline_agent_results")
    written = spark.read.parquet(f"{run}/agent_sales")
    assert sorted(map(tuple, written.collect())) == sorted(
        map(tuple, queries.agent_sales(spark, str(folder)).collect()))
    problems = dict(spark.read.parquet(f"{run}/problems").collect())
    assert set(problems) == {"file2", "file3", "file4"} and "agent_code" in problems["file3"]


def test_a_sheet_that_breaks_off_gives_no_rows(spark):
    whole = _workbook([["CODIGO", "MONTO"], *([f"EJ{n}", n] for n in range(30_000))])
    parts = zipfile.ZipFile(io.BytesIO(whole))
    cut = io.BytesIO()
    with zipfile.ZipFile(cut, "w") as zf:
        for name in parts.namelist():
            data = parts.read(name)
            zf.writestr(name, data[:-1000] if name.endswith("sheet1.xml") else data)
    files = spark.createDataFrame([("whole", whole), ("cut", cut.getvalue())],
                                  "file_name string, content binary")
    got = read_bound(files, lambda headers: {h: h for h in headers}, ["CODIGO"], sheet="base")
    counts = {(r.file_name, r.problem is None): r["count"]
              for r in got.groupBy("file_name", "problem").count().collect()}
    assert counts == {("whole", True): 30_000, ("cut", False): 1}
