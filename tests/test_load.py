"""Load scenarios over a scratch warehouse, with made-up reports."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from builders import landing, listing_row, raw_row
from coldstock import schemas
from coldstock.operators import dimensions
from coldstock.plans.batch import ReportBatch
from coldstock.sinks import warehouse as W

T1, T2, T3 = "2026-03-12 10:00:00", "2026-03-13 10:00:00", "2026-03-14 10:00:00"


def line(name, n, date="2026-03-11", code="PT-1", client="Acme", qty="5"):
    return raw_row(name, n, fecha_actualizacion=date, empresa=client, almacen_raw="VELNORA",
                   ubicacion="01,1,1,1", codigo=code, cantidad=qty, peso_kg="50",
                   producto_raw="MANGO ORGANICO 10KG")


def capacity(spark):
    return spark.createDataFrame([("CÁMARA 01", 2, 2, 2, 1, 1, 1)],
                                 "camara string, racks long, niveles long, posiciones long, "
                                 "camara_orden long, es_operativa long, es_estructural long")


def fact_of(spark, wh):
    return sorted((r.fecha_corte, r.source_file, r.cliente) for r in
                  W.read_fact_history(spark, wh.fact_path).collect())


def test_review_export_keeps_empty_texts_apart_from_missing_ones(spark, scratch):
    rows = [line("a.xlsx", 2, client=""), line("a.xlsx", 3, client=None), line("a.xlsx", 4, client='A "quoted",\nname')]
    clean = ReportBatch(landing(spark, [listing_row("a.xlsx")], rows)).clean
    W.write_review_export(clean, scratch)
    back = W.read_review_export(spark, scratch)
    assert {r.archivo for r in back.collect()} == {"inventario_11-03-2026"}
    assert sorted(map(str, back.select(*schemas.CLEAN_NAMES).collect())) == sorted(map(str, clean.select(*schemas.CLEAN_NAMES).collect()))
    assert {r.cliente for r in back.collect()} == {"", None, 'A "quoted",\nname'}


def test_updated_dimensions_equal_a_rebuild_after_random_replacements(spark, scratch):
    pick, wh = random.Random(4), W.Warehouse(scratch)
    days = [dt.date(2026, 3, d) for d in range(1, 7)]
    blank = dict.fromkeys(schemas.FACT_NAMES)

    def replace(dates: list[dt.date]) -> None:
        rows = []
        for day in dates:
            for _ in range(pick.randint(1, 4)):
                who, what = pick.choice(["a", "A", "b", "c", None]), pick.choice("pqr")
                rows.append(blank | {"fecha_corte": day, "cliente": who, "cliente_key": who and who.upper(), "codigo": what, "producto_key": what.upper()})
        W.write_fact_partitions(spark.createDataFrame([tuple(r.values()) for r in rows], schemas.FACT), wh.fact_path)

    replace(days[:3])  # written before members were kept
    for k in range(5):
        some = pick.sample(days, 2)
        replace(some)
        W.update_dimensions(spark, some, capacity(spark), wh)
        fact = W.read_fact_history(spark, wh.fact_path)
        for name, rebuilt in (("dim_cliente", dimensions.dim_customer(fact)), ("dim_producto", dimensions.dim_product(fact)), ("dim_fecha", dimensions.dim_date(fact))):
            assert sorted(map(str, spark.read.parquet(wh.dim_path(name)).collect())) == sorted(map(str, rebuilt.collect())), (k, name)
    # An old cut-off that can no longer be read does not matter to the next load.
    old = next(d for d in days if Path(f"{scratch}/fact_inventario/fecha_corte={d}").exists())
    for part in Path(f"{scratch}/fact_inventario/fecha_corte={old}").glob("*.parquet"):
        part.write_bytes(b"unreadable")
    new = [d for d in days if d != old][:1]
    replace(new)
    W.update_dimensions(spark, new, capacity(spark), wh)
