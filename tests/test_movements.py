"""Stays, movements, storage days and corrections over small hand-made stock counts."""

from __future__ import annotations

import datetime as dt

from builders import landing, listing_row, raw_row
from coldstock import jobs
from coldstock.operators import movements
from coldstock.plans.batch import ReportBatch

D1, D2, D3 = dt.date(2026, 1, 30), dt.date(2026, 2, 2), dt.date(2026, 2, 9)
SCHEMA = ("fecha_corte date, cliente_key string, producto_key string, lote string, almacen string, camara string,"
          " rack long, nivel long, posicion long, ubicacion_key string, toneladas double")


def _fact(spark, *lines):
    """Lines of (cut-off, customer, product, rack, tonnes)."""
    return spark.createDataFrame(
        [(d, c, p, None, "HOME", "C1", r, 1, 1, f"S{r}", t) for d, c, p, r, t in lines], SCHEMA
    )


def _rows(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_a_product_that_comes_back_has_two_stays(spark):
    fact = _fact(spark, (D1, "A", "P", 1, 1.0), (D1, "B", "P", 1, 1.0), (D2, "A", "Q", 1, 1.0), (D3, "A", "P", 1, 1.0),
                 (D2, "A", "R", 2, 1.0), (D3, "A", "R", 2, 1.0), (D3, "A", "R", 9, 1.0))
    slots = spark.createDataFrame([("S1", "HOME"), ("S2", "HOME")], "ubicacion_key string, almacen string")
    assert _rows(movements.slot_dwell_time(fact, slots)) == {
        ("S1", "P", D1, D1, 1, 0, False), ("S1", "P", D3, D3, 1, 0, True),
        ("S1", "Q", D2, D2, 1, 0, False), ("S2", "R", D2, D3, 2, 7, True),
    }


def test_breaches_count_pallets_that_left_before_ones_that_expire_earlier(spark):
    day = lambda n: D2 + dt.timedelta(days=n)
    schema = "fecha_corte date, cliente_key string, producto_key string, lote string, fecha_caducidad date"
    held = {
        # (customer, product, lot, expiry): pallets at the first and second cut-off.
        ("A", "P", "old", day(5)): (3, 1),  # two left, one waits
        ("A", "P", "new", day(9)): (4, 1),  # three left although "old" waits
        ("A", "P", None, day(9)): (1, 0),  # one more, without a lot
        ("A", "P", "older", day(5)): (1, 0),  # as old as the one that waits: no breach
        ("A", "P", "gone off", day(-1)): (1, 1),  # expired stock may stay
        ("A", "P", "undated", None): (5, 5),
        ("A", "Q", "new", day(9)): (1, 0),  # nothing of this product waits
        ("A", "Q", "arrived", day(1)): (0, 2),  # new arrivals don't count
        (None, "P", "today", day(0)): (1, 1),  # expires on the cut-off itself
        (None, "P", "new", day(1)): (1, 0),
        ("B", "P", "new", day(9)): (2, 2),
    }
    lines = [(date, *lot) for lot, counts in held.items() for date, n in zip((D1, D2), counts, strict=True) for _ in range(n)]
    # A cut-off whose only line has no expiry is still the one before the next.
    lines += [(D3, "A", "P", "undated", None), (D3 + dt.timedelta(days=1), "A", "P", "old", day(5))]
    assert _rows(movements.fefo_breaches(spark.createDataFrame(lines, schema))) == {
        (D2, D1, "A", "P", 7, 4, day(5)), (D2, D1, None, "P", 1, 1, day(0)),
    }


def test_movements_balance_and_tell_relocated_pallets(spark):
    fact = _fact(spark, (D1, "A", "P", 1, 1.0), (D1, "A", "P", 2, 1.0), (D1, None, "P", 3, 1.0),
                 (D2, "A", "P", 1, 1.0), (D2, "A", "P", 5, 1.0), (D2, "A", "P", 6, 1.0), (D2, "A", "Q", 7, 1.0))
    assert _rows(movements.stock_movements(fact)) == {(D2, D1, "A", 2, 2, 0, 1, 4), (D2, D1, None, 1, 0, 1, 0, 0)}


def test_storage_days_cross_the_month_end(spark):
    fact = _fact(spark, (D1, "A", "P", 1, 0.1), (D1, "A", "P", 2, None), (D2, "A", "P", 1, 0.5), (D3, "B", "P", 1, 2.0))
    assert _rows(movements.customer_storage_days(fact)) == {
        ("2026-01", "A", 4, 0.2), ("2026-02", "A", 2 + 7, 3.6), ("2026-02", "B", 1, 2.0)
    }


def test_a_correction_lists_added_removed_and_changed_lines(spark):
    def row(report, n, code, boxes):
        return raw_row(report, n, codigo=code, cantidad=boxes, peso_kg="1000", fecha_actualizacion="11/03/2026")

    old, new = "a.xlsx", "b.xlsx"
    batch = ReportBatch(landing(spark, [listing_row(old), listing_row(new)], [
        row(old, 2, "SAME", "1"), row(old, 3, "SAME", "2"), row(old, 4, "GONE", "3"), row(old, 5, "MORE", "4"),
        row(new, 2, "SAME", "2"), row(new, 3, "SAME", "1"), row(new, 4, "MORE", "5"), row(new, 5, "NEW", None),
    ]))
    got = batch.corrections.select("source_file", "ganador", "producto_key", "cambio", "filas_antes", "filas",
                                   "cajas_antes", "cajas", "toneladas_antes", "toneladas")
    assert _rows(got) == {
        (old, new, "GONE", "ELIMINADA", 1, 0, 3, 0, 1.0, 0.0),
        (old, new, "MORE", "CAMBIADA", 1, 1, 4, 5, 1.0, 1.0),
        (old, new, "NEW", "AGREGADA", 0, 1, 0, None, 0.0, 1.0),
    }


def test_jobs_run_over_the_depot_tables(spark, tiny):
    assert jobs.slot_dwell_time(spark, tiny).filter("cortes > 1").count() > 0
    assert not jobs.report_correction_diff(spark, tiny).isEmpty()
    moves = jobs.stock_movements(spark, tiny)
    assert moves.filter("pallets <> pallets_anterior + entradas - salidas").isEmpty() and not moves.isEmpty()
