"""Line numbering across many sheet-row buckets equals a brute-force count."""

from __future__ import annotations

import pytest

from builders import landing, listing_row, raw_row
from coldstock.operators import validation
from coldstock.plans.batch import ReportBatch


@pytest.fixture
def tiny_buckets(monkeypatch):
    monkeypatch.setattr(validation, "ROW_BUCKET", 4)


def test_numbers_follow_sheet_order_over_buckets(spark, tiny_buckets):
    # A made-up report with gaps in the sheet rows and rows without a code.
    sheet_rows = [2, 3, 5, 8, 9, 10, 11, 17, 18, 19, 25, 26, 31, 40, 41, 42, 43, 44, 60, 61]
    codes = {5: None, 10: "", 19: "nan", 40: "None", 41: "   "}
    rows = [
        raw_row("big.xlsx", n, fecha_actualizacion="2026-03-11", empresa="Acme",
                almacen_raw="VELNORA", ubicacion="01,1,1,1", codigo=codes.get(n, f"PT-{n}"),
                cantidad="1", peso_kg="10", producto_raw="MANGO")
        for n in reversed(sheet_rows)
    ] + [
        raw_row("small.xlsx", n, fecha_actualizacion="2026-03-12", empresa="Acme",
                almacen_raw="VELNORA", ubicacion="01,1,1,1", codigo=f"PT-{n}", cantidad="1",
                peso_kg="10", producto_raw="MANGO")
        for n in (7, 2, 30)
    ]
    batch = ReportBatch(landing(spark, [listing_row("big.xlsx"), listing_row("small.xlsx")], rows))
    got = {(r.source_file, r.sheet_row): r.source_row_num for r in batch.numbered.collect()}

    expected = {}
    for name in ("big.xlsx", "small.xlsx"):
        kept = sorted(n for (f, n, code) in
                      [(r[0], r[1], r[6]) for r in rows]
                      if f == name and code is not None and code.strip() not in ("", "nan", "None"))
        for position, n in enumerate(kept, start=1):
            expected[(name, n)] = position + 1
    assert got == expected
    buckets = {r.bucket for r in batch.buckets.filter("source_file = 'big.xlsx'").collect()}
    assert len(buckets) > 5
