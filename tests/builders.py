"""Small hand-built inputs: a listing and raw rows, made up for the tests."""

from __future__ import annotations

import datetime as dt

from coldstock import schemas
from coldstock.rules import REQUIRED_HEADERS
from coldstock.sources.tables import Landing

LANDED = dt.datetime(2026, 3, 12, 9, 0, 0)


def listing_row(name: str, header=REQUIRED_HEADERS, error=None, path=None, landed=LANDED,
                size=1000):
    return (path or f"landing/{name}", name, size, landed,
            list(header) if header is not None else None, error)


def raw_row(name: str, sheet_row: int, **cells):
    return (name, sheet_row, *[cells.get(c) for c in schemas.RAW_CELLS])


def landing(spark, files: list[tuple], rows: list[tuple]) -> Landing:
    return Landing(spark.createDataFrame(files, schemas.LISTING),
                   spark.createDataFrame(rows, schemas.RAW_ROWS))
