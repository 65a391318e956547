"""Golden rows worked out by hand: one report through cleaning and the fact."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import landing, listing_row, raw_row
from coldstock.plans.batch import ReportBatch
from coldstock.rules import Rules

# A warehouse operator whose home warehouse is ANDESCOLD (the rules are parameters).
HOME_RULES = Rules(
    home_warehouse="ANDESCOLD",
    warehouse_rules=(("ANDESCOLD", "ANDESCOLD"), ("MARFRIO", "MARFRIO"),
                     ("BOREAL", "BOREAL COLD")),
)

NBSP = " "


def golden_rows():
    # Made-up report lines covering each cleaning rule once.
    base = dict(empresa="Agro Sur", lote="L1", fecha_caducidad="05/03/2028",
                fecha_fabricacion="05/03/2026")
    later = "2026-03-10 08:30:00"
    return [
        raw_row("reporte.xlsx", 2, fecha_actualizacion=None, almacen_raw="ANDESCOLD NORTE DISPONIBLE",
                ubicacion="03,16,03,04", codigo="PT-PAL-049", cantidad="54", peso_kg="540",
                producto_raw="PALTA ORGANICO CUBOS 10KG", **base),
        raw_row("reporte.xlsx", 3, fecha_actualizacion="2026-03-11 08:30:00",
                almacen_raw="ANDESCOLD NORTE DISPONIBLE", ubicacion="01,01,01,01", codigo=" ",
                cantidad="1", peso_kg="10", producto_raw="MANGO", **base),
        raw_row("reporte.xlsx", 4, fecha_actualizacion=later, almacen_raw="Andescold Norte Reempaque",
                ubicacion="Recepcion", codigo=" pt-man-001", cantidad=f"1{NBSP}200", peso_kg="545",
                producto_raw="Mango  orgánico  chunks", **base),
        raw_row("reporte.xlsx", 5, fecha_actualizacion=later, almacen_raw="ANDESCOLD",
                ubicacion="04,01,01,01", codigo="PT-MAR-002", cantidad="10", peso_kg="125",
                producto_raw="MARACUYÁ PULPA", **base),
        raw_row("reporte.xlsx", 6, fecha_actualizacion=later, almacen_raw="BOREAL REEMPAQUE",
                ubicacion=None, codigo="PT-FRE-003", cantidad="s/d", peso_kg="1015",
                producto_raw="FRESA ORGANICA IQF", **base),
        raw_row("reporte.xlsx", 7, fecha_actualizacion=later, almacen_raw="MARFRIO PLANTA",
                ubicacion="01, 16, 3, 4", codigo="PT-PIN-004", cantidad="0", peso_kg=None,
                producto_raw="CONVENCIONAL PIÑA TROZOS", **base),
        raw_row("reporte.xlsx", 8, fecha_actualizacion=later, almacen_raw=" Frio Norte ",
                ubicacion="1,2,3,5F", codigo="PT-MIX-005", cantidad="7", peso_kg="25",
                producto_raw="PALTA Y MANGO MIX", **base),
    ]


EXPECTED = [
    (2, "PT-PAL-049", "ANDESCOLD", "DISPONIBLE", "CÁMARA 03", 4, 54, 0.54, "PALTA", "CUBOS 10KG",
     "ORGÁNICO", "CAM03-R016-N03-P04", "POSICION"),
    (3, "PT-MAN-001", "ANDESCOLD", "REEMPAQUE", "RECEPCIÓN", None, 1200, 0.55, "MANGO", "chunks",
     "ORGÁNICO", None, "RECEPCION"),
    (4, "PT-MAR-002", "ANDESCOLD", "DISPONIBLE", "04", 1, 10, 0.12, "OTROS", "MARACUYÁ PULPA",
     "CONVENCIONAL", None, "SIN_UBICACION"),
    (5, "PT-FRE-003", "BOREAL COLD", "DISPONIBLE", None, None, None, 1.01, "FRESA",
     "ORGANICA IQF", "CONVENCIONAL", None, "EXTERNO"),
    (6, "PT-PIN-004", "MARFRIO", "DISPONIBLE", "CÁMARA 01", 4, 0, None, "PIÑA", "PIÑA TROZOS",
     "CONVENCIONAL", "CAM01-R016-N03-P04", "POSICION"),
    (7, "PT-MIX-005", "Frio Norte", "DISPONIBLE", "1", None, 7, 0.02, "MANGO",
     "PALTA Y MANGO MIX", "CONVENCIONAL", None, "EXTERNO"),
]


@pytest.fixture(scope="module")
def fact(spark):
    batch = ReportBatch(landing(spark, [listing_row("reporte.xlsx")], golden_rows()), HOME_RULES)
    return batch.fact.orderBy("source_row_num").collect()


def test_fact_rows_match_hand_worked_values(fact):
    got = [(r.source_row_num, r.producto_key, r.almacen, r.estado_producto, r.camara, r.posicion,
            r.cantidad_cajas, r.toneladas, r.producto, r.presentacion, r.tipo_produccion,
            r.ubicacion_key, r.tipo_ubicacion) for r in fact]
    assert got == EXPECTED


def test_cutoff_comes_from_first_valid_update_even_on_a_dropped_row(fact):
    assert {r.fecha_corte for r in fact} == {dt.date(2026, 3, 11)}
    assert {r.fecha_key for r in fact} == {"20260311"}


def test_row_id_is_sha1_of_date_file_and_number(fact):
    assert fact[0].snapshot_row_id == "738c0af48653be3bf149714f195302df096da8d2"


def test_dates_are_day_first_and_keys_upper_case(fact):
    assert {r.fecha_caducidad for r in fact} == {dt.date(2028, 3, 5)}
    assert {r.fecha_fabricacion for r in fact} == {dt.date(2026, 3, 5)}
    assert {r.cliente_key for r in fact} == {"AGRO SUR"}
    assert [r.almacen_grupo for r in fact] == ["ANDESCOLD", "ANDESCOLD", "ANDESCOLD", "EXTERNOS",
                                              "EXTERNOS", "EXTERNOS"]
