"""Cleaning of report lines into the 17-column stock line.

A pure projection: no shuffle of the rows. The row-level parsers and
classifiers are native expressions, so the whole chain runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstock import schemas
from coldstock.functions import classify as C
from coldstock.functions.dates import day_first_date, update_date
from coldstock.functions.text import (
    as_long,
    box_count,
    has_code,
    location_parts,
    number,
    numbers,
    part,
    remove_spaces,
    strip,
    tonnes,
)
from coldstock.rules import DEFAULT_RULES, Rules


def parse_quantities(rows: DataFrame) -> DataFrame:
    """Box count, weight in kg and tonnes of every report line."""
    kg = number("peso_kg")
    return rows.select(
        "source_file",
        "sheet_row",
        box_count("cantidad").alias("cajas"),
        kg.alias("peso_kg"),
        tonnes(kg).alias("toneladas"),
    )


def parse_dates(rows: DataFrame) -> DataFrame:
    """Expiry and manufacture (day first) and update date (month first) of every line."""
    return rows.select(
        "source_file",
        "sheet_row",
        day_first_date("fecha_caducidad").alias("fecha_caducidad"),
        day_first_date("fecha_fabricacion").alias("fecha_fabricacion"),
        update_date("fecha_actualizacion").alias("fecha_actualizacion"),
    )


def split_location(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Labelled chamber and numeric rack, level and position of every line."""
    split = rows.select("source_file", "sheet_row", location_parts("ubicacion").alias("_p"))
    return split.select(
        "source_file",
        "sheet_row",
        C.chamber_label(part("_p", 0), rules).alias("camara"),
        number(part("_p", 1)).alias("rack"),
        number(part("_p", 2)).alias("nivel"),
        number(part("_p", 3)).alias("posicion"),
    )


def classify_warehouse(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalised warehouse, stock status and home-or-external group of every line."""
    staged = rows.select(
        "source_file",
        "sheet_row",
        C.warehouse_name("almacen_raw", rules).alias("almacen"),
        C.stock_status("almacen_raw", rules).alias("estado_producto"),
    )
    return staged.select("*", C.warehouse_group("almacen", rules).alias("almacen_grupo"))


def classify_product(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Product family, production type and pack description of every line."""
    staged = rows.select(
        "source_file",
        "sheet_row",
        strip("producto_raw").alias("producto_raw"),
        C.product_family("producto_raw", rules).alias("producto"),
        C.production_type("producto_raw", rules).alias("tipo_produccion"),
    )
    return staged.select(
        "source_file",
        "sheet_row",
        "producto",
        "tipo_produccion",
        C.pack_description("producto_raw", F.col("producto"), rules).alias("presentacion"),
    )


def kept_lines(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines with a product code: the only row filter of the cleaning."""
    return rows.filter(has_code("codigo", rules))


def clean_lines(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean stock lines from raw rows that already carry their report's ``fecha_corte``.

    Output: ``source_file``, ``sheet_row`` and the 17 clean columns. Repeated
    lines stay.

    The numbers are parsed first, as an array, and then made whole together. Spark compiles the
    projection around such an array function in many short methods rather than one, which would
    be too long for the JVM to optimise.
    """
    split = kept_lines(rows, rules).select("*", location_parts("ubicacion").alias("_p"))
    parsed = numbers(*[F.get("_p", i) for i in (1, 2, 3)], remove_spaces("cantidad"))
    kept = split.select("*", parsed.alias("_parsed"))
    staged = kept.select(
        "source_file",
        "sheet_row",
        "fecha_corte",
        strip("empresa").alias("cliente"),
        C.warehouse_name("almacen_raw", rules).alias("almacen"),
        C.stock_status("almacen_raw", rules).alias("estado_producto"),
        C.chamber_label(part("_p", 0), rules).alias("camara"),
        F.transform("_parsed", as_long).alias("_n"),
        strip("codigo").alias("codigo"),
        tonnes(number("peso_kg")).alias("toneladas"),
        strip("lote").alias("lote"),
        day_first_date("fecha_fabricacion").alias("fecha_fabricacion"),
        day_first_date("fecha_caducidad").alias("fecha_caducidad"),
        C.product_family("producto_raw", rules).alias("producto"),
        strip("producto_raw").alias("producto_raw"),
        C.production_type("producto_raw", rules).alias("tipo_produccion"),
    )
    later = {n: F.get("_n", i) for i, n in enumerate(("rack", "nivel", "posicion", "cantidad_cajas"))}
    later["presentacion"] = C.pack_description("producto_raw", F.col("producto"), rules)
    return staged.select(
        "source_file", "sheet_row", *[later.get(n, F.col(n)).alias(n) for n in schemas.CLEAN_NAMES]
    )


def stamp_cutoff(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Rows of the winning reports only, each stamped with its report's cut-off.

    ``winners`` has one row per cut-off date, so its size is bounded by the
    number of calendar days in the history and it is broadcast.
    """
    return rows.join(F.broadcast(winners.select("source_file", "fecha_corte")), "source_file")
