"""Whole-file gates on small made-up reports, one fault each."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from builders import landing, listing_row, raw_row
from coldstock import schemas
from coldstock.operators.quality import duplicate_stock_lines
from coldstock.plans.batch import ReportBatch
from coldstock.rules import REQUIRED_HEADERS

GOOD = dict(fecha_actualizacion="2026-03-11", empresa="Acme", almacen_raw="VELNORA",
            ubicacion="01,1,1,1", cantidad="5", peso_kg="50", producto_raw="MANGO")


def row(name, n, **over):
    cells = {**GOOD, "codigo": "PT-1", **over}
    return raw_row(name, n, **cells)


@pytest.fixture(scope="module")
def verdicts(spark):
    files = [
        listing_row("ok.xlsx"),
        listing_row("broken.xlsx", header=None, error="File is not a zip file"),
        listing_row("nolote.xlsx", header=[h for h in REQUIRED_HEADERS if h != "Lote"]),
        listing_row("accent.xlsx", header=[h.replace("Almacén", "Almacen") for h in REQUIRED_HEADERS]),
        listing_row("nodate.xlsx"),
        listing_row("negative.xlsx"),
        listing_row("negative_nocode.xlsx"),
        listing_row("fraction.xlsx"),
        listing_row("fraction_nocode.xlsx"),
        listing_row("whole_float.xlsx"),
        listing_row("empty.xlsx"),
        listing_row("norows.xlsx"),
        listing_row("monthfirst.xlsx"),
        listing_row("~$ok.xlsx", header=None),
        listing_row("ok.csv", header=None),
        listing_row("old.xlsx", path="landing/archivo/old.xlsx", header=None),
        listing_row("UPPER.XLSX"),
    ]
    rows = [
        row("ok.xlsx", 2), row("nolote.xlsx", 2), row("accent.xlsx", 2),
        row("nodate.xlsx", 2, fecha_actualizacion="sin fecha"),
        row("nodate.xlsx", 3, fecha_actualizacion="31/02/2026"),
        row("negative.xlsx", 2, cantidad="-54", peso_kg="-540"),
        row("negative_nocode.xlsx", 2), row("negative_nocode.xlsx", 3, codigo=None, ubicacion="01,-3,1,1"),
        row("fraction.xlsx", 2, cantidad="2.5"),
        row("fraction_nocode.xlsx", 2), row("fraction_nocode.xlsx", 3, codigo="nan", cantidad="2.5"),
        row("whole_float.xlsx", 2, cantidad="37.0"),
        row("empty.xlsx", 2, codigo=""), row("empty.xlsx", 3, codigo="None"),
        row("monthfirst.xlsx", 2, fecha_actualizacion=None),
        row("monthfirst.xlsx", 3, fecha_actualizacion="05/03/2026 08:00"),
        row("monthfirst.xlsx", 4, fecha_actualizacion="2026-01-01"),
        row("UPPER.XLSX", 2),
    ]
    batch = ReportBatch(landing(spark, files, rows))
    return {r.source_file: r for r in batch.verdicts.collect()}, batch


def test_only_top_level_reports_are_judged(verdicts):
    got, _ = verdicts
    assert "~$ok.xlsx" not in got and "ok.csv" not in got and "old.xlsx" not in got
    assert "UPPER.XLSX" in got


@pytest.mark.parametrize("name,estado,fecha", [
    ("ok.xlsx", "PROCESADO", "2026-03-11"),
    ("broken.xlsx", "ERROR", ""),
    ("nolote.xlsx", "ERROR", ""),
    ("accent.xlsx", "ERROR", ""),
    ("nodate.xlsx", "ERROR", ""),
    ("negative.xlsx", "ERROR_NEGATIVOS", "2026-03-11"),
    ("negative_nocode.xlsx", "ERROR_NEGATIVOS", "2026-03-11"),
    ("fraction.xlsx", "ERROR", "2026-03-11"),
    ("fraction_nocode.xlsx", "PROCESADO", "2026-03-11"),
    ("whole_float.xlsx", "PROCESADO", "2026-03-11"),
    ("empty.xlsx", "ERROR", "2026-03-11"),
    ("norows.xlsx", "ERROR", ""),
    ("monthfirst.xlsx", "PROCESADO", "2026-05-03"),
])
def test_first_failing_gate_decides(verdicts, name, estado, fecha):
    got, _ = verdicts
    assert (got[name].estado, got[name].fecha_archivo) == (estado, fecha)


def test_messages(verdicts):
    got, _ = verdicts
    assert got["broken.xlsx"].observacion == "File is not a zip file"
    assert got["nolote.xlsx"].observacion == "Faltan columnas: Lote"
    assert got["accent.xlsx"].observacion == "Faltan columnas: Almacén"
    assert got["nodate.xlsx"].observacion == "No se encontraron fechas válidas en 'Fecha Actualización'"
    assert got["negative.xlsx"].observacion == "Valores negativos detectados. Corregir Excel original."
    assert got["ok.xlsx"].observacion.startswith("OK")


def test_negative_findings_are_cells_not_rows(verdicts):
    _, batch = verdicts
    found = sorted((r.source_file, r.sheet_row, r.columna, r.valor)
                   for r in batch.negative_findings.collect())
    assert found == [("negative.xlsx", 2, "Cantidad", -54.0),
                     ("negative.xlsx", 2, "Presentación", -540.0),
                     ("negative_nocode.xlsx", 3, "Rack", -3.0)]


def test_winner_is_last_name_among_accepted(spark):
    files = [listing_row("a.xlsx"), listing_row("B.xlsx"), listing_row("c.xlsx")]
    rows = [row("a.xlsx", 2), row("B.xlsx", 2), row("c.xlsx", 2, cantidad="-1")]
    winners = ReportBatch(landing(spark, files, rows)).winners.collect()
    assert [(w.fecha_corte, w.source_file, w.n_aceptados) for w in winners] == [
        (dt.date(2026, 3, 11), "B.xlsx", 2)]


def test_an_empty_header_cell_does_not_hide_a_missing_column(spark):
    from coldstock.operators.validation import required_columns_check
    from coldstock.rules import DEFAULT_RULES

    header = [h for h in DEFAULT_RULES.required_headers if h != "Lote"] + [None]
    listing = spark.createDataFrame(
        [("a.xlsx", "a.xlsx", header)], "path string, source_file string, header array<string>"
    )
    row = required_columns_check(listing).first()
    assert (row.faltantes, row.ok) == ("Lote", False)


def test_only_a_time_of_day_may_follow_a_date(spark):
    from coldstock.functions.dates import update_date

    cells = ["2026-03-11 pendiente", "2026-03-11 10:15", "2026-03-11 10:15:30.5", "3/11/2026 9:05", "2026-03-11"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    found = [r.d and str(r.d) for r in rows.select("i", update_date("c").alias("d")).orderBy("i").collect()]
    assert found == [None] + ["2026-03-11"] * 4


def test_dates_are_turned_round_without_a_date_format(spark):
    from coldstock.functions.dates import day_first_date, update_date

    cells = ["2026-3-11", "31/02/2026", "5/1/2026", "13/12/2026", "12/13/2026", "5-1-2026", "5/1-2026", "5/1/26", "x"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    found = rows.select("i", day_first_date("c").cast("string").alias("d"), update_date("c").cast("string").alias("u"))
    days, updates = zip(*[(r.d, r.u) for r in found.orderBy("i").collect()], strict=True)
    assert days == (None, None, "2026-01-05", "2026-12-13", None, "2026-01-05", None, None, None)
    assert updates == (None, None, "2026-05-01", "2026-12-13", "2026-12-13", None, None, None, None)
    assert "gettimestamp" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_are_found_without_shuffling_their_cells(spark):
    cells = [
        {"codigo": "A", "empresa": "x", "lote": None}, {"codigo": "A", "empresa": "x", "lote": None},
        {"codigo": "A", "empresa": "x", "lote": ""}, {"codigo": "A", "empresa": None, "almacen_raw": "x"},
        {"codigo": None, "empresa": "ab", "almacen_raw": "c"}, {"codigo": None, "empresa": "a", "almacen_raw": "bc"},
        {"codigo": None, "empresa": "a", "almacen_raw": "bc"}, {"codigo": "A", "empresa": "x "},
    ]
    rows = spark.createDataFrame([raw_row("r.xlsx", n, **c) for n, c in enumerate(cells, 2)], schemas.RAW_ROWS)
    found = duplicate_stock_lines(rows)
    assert sorted(map(tuple, found.collect())) == [("r.xlsx", 2, 2, "A"), ("r.xlsx", 7, 2, None)]
    dealt = re.findall(r"hashpartitioning\((.*)", found._jdf.queryExecution().executedPlan().toString())
    assert dealt and not any("almacen_raw" in keys for keys in dealt)
